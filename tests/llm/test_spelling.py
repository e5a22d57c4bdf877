"""Spelling variants of made-up words against a comparison of all pairs."""

import random

import pytest

from lookbook.llm import spelling
from lookbook.llm.spelling import Acceptor, document_variants, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_words(seed, n, letters="abé", most=9):
    rng = random.Random(seed)
    return {"".join(rng.choice(letters) for _ in range(rng.randint(1, most))): rng.choice([1, 2, 3, 9, 40]) for _ in range(n)}


@pytest.mark.parametrize("together", [20_000, 3])
def test_all_pairs_are_found_once(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "MOST_TOGETHER", together)
    counts = made_up_words(together, 700) | {"x" * 3000: 5, "x" * 3001: 50, "x" * 1500 + "y" + "x" * 1499: 7}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == brute_force(counts)


def test_acceptor_shares_endings():
    machine = Acceptor()
    start = machine.start(["bake", "cake", "lake"])
    assert len(set(machine.moves[start].values())) == 1
    assert sorted(machine.pairs(start)) == [("bake", "cake"), ("bake", "lake"), ("cake", "lake")]


def test_words_of_documents(spark):
    texts = ["Colour colour COLOUR Colour color color, color? colours", None, "", "tiny tiny tiny", "colour_colour naïve naïve NAïVE"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    assert {tuple(r) for r in document_variants(docs).collect()} == {
        ("colour", None, "colour", 6, 1, None),
        ("color", "colour", "colour", 3, 1, 6),
        ("naïve", None, "naïve", 3, 0, None),
    }


def test_empty_vocabulary(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
