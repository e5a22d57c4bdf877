"""Benchmark passages found with edits, against a plain edit-distance table. All texts are made up for the test."""

import random

from lookbook.llm import decontamination
from lookbook.llm.decontamination import Pattern, match_items


def nearest_by_table(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randrange(1, 90)))
        text = "".join(rng.choices("abc ", k=rng.randrange(0, 120)))
        assert Pattern(item).nearest(text)[0] == nearest_by_table(item, text)


def test_edited_passages(spark):
    rng = random.Random(4)

    def word():
        return "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9)))

    items = {i: " ".join(word() for _ in range(30)) for i in range(8)}

    def filler():
        return " ".join(word() for _ in range(100))

    docs, expected = [(900, None), (901, ""), (902, filler())], set()
    for i, item in items.items():
        changed = list(item)
        for place in rng.sample(range(len(item)), len(item) // 16):
            changed[place] = "z"
        shouted = item.upper().replace(" ", " \n ")
        for k, passage in enumerate([item, "".join(changed), shouted, item[: len(item) // 2]]):
            docs.append((10 * i + k, f"{filler()} {passage} {filler()}"))
            if k < 3:
                expected.add((10 * i + k, i))
    bench = spark.createDataFrame([*items.items(), (8, items[0]), (9, None), (10, "the"), (None, "")], "item_id long, text string")
    frame = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, matches int")
    got = match_items(frame, bench).collect()
    assert len(got) == len(docs)
    found = {(r.doc_id, m.item_id) for r in got for m in r.matches}
    assert found == expected | {(d, 8) for d, i in expected if i == 0}


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is 15% of 240?"), (2, "art")], "item_id long, text string")
    texts = ["He asked: what is  15% of 240? Nobody knew.", "what is 15% of 241?", "Party at the start", "a party of art"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, m.item_id, m.distance, m.start, m.short) for r in match_items(docs, items).collect() for m in r.matches}
    assert found == {(0, 1, 0, 10, True), (3, 2, 0, 11, True)}


def test_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, "".join(rng.choices("abcdefgh ", k=200)).strip()) for i in range(40)]
    docs = [(i, f"before {items[i][1]} and {items[(i + 7) % 40][1]} after") for i in range(40)] + [(99, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")

    def found():
        matched = match_items(frame, bench)
        steps = matched._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow")
        rows = matched.collect()
        assert len(rows) == len(docs)
        return steps, {(r.doc_id, *m) for r in rows for m in r.matches}

    _, expected = found()
    assert {(d, i) for d, i, *_ in expected} == {(d, i) for d in range(40) for i in (d, (d + 7) % 40)}
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1000)
    assert found() == (1, expected)
    monkeypatch.setattr(decontamination, "BLOCKS_PER_JOB", 3)
    assert found() == (1, expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert match_items(docs, items).first().matches == []
    assert match_items(docs.where("doc_id = 2"), items).count() == 0
