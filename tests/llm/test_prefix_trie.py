"""Prefix trees of made-up conversations against a plain walk over all prefixes."""

import hashlib
import random
from collections import defaultdict

from lookbook.llm import prefix_trie
from lookbook.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    members = defaultdict(list)
    for conv, said in conversations.items():
        for d in range(len(said) + 1):
            members[said[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return rows


def check(spark, rows, conversations, everyone=None):
    turns = spark.createDataFrame(rows, SCHEMA)
    named = None if everyone is None else spark.createDataFrame([(c,) for c in everyone], "conv_id long")
    got = [tuple(r) for r in conversation_trie(turns, named).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)


def test_random_conversations_with_copies_and_gaps(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 4)
    rng = random.Random(3)
    conversations, rows = {}, []
    for conv in range(0, 180, 2):
        said = tuple((rng.choice(["user", ""]), rng.choice(["yes", "nö", ""])) for _ in range(rng.choice([0, 1, 3, 3, 5])))
        if conv % 3 == 0:
            said = (("user", "copied"), ("assistant", "answer"))
        conversations[conv - 40] = said
        numbers = [None, *range(5, 50, 7)]
        # Empty roles and texts are stored as null here.
        rows += [(conv - 40, numbers[i], role or None, text or None, "x") for i, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    check(spark, rows, conversations, conversations)


def test_deep_chain_and_wide_root(spark):
    # Each conversation goes one turn further than the one before, and many others share nothing.
    conversations = {i: tuple(("user", f"t{k}") for k in range(i + 1)) for i in range(24)}
    conversations |= {100 + i: (("user", f"only {i}"),) for i in range(40)}
    rows = [(c, k, *turn, None) for c, said in conversations.items() for k, turn in enumerate(said)]
    check(spark, rows, conversations)


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
