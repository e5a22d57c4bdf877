"""Near-duplicate components against all pairs compared by brute force. All texts are made up for the test."""

import random

import pytest

from lookbook.llm.near_duplicates import keep_one_of_each, near_duplicates


def shingles(text, words):
    found = " ".join((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()).split()
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1)))


def components(texts, words, percent):
    sets = {i: shingles(t, words) for i, t in texts.items()}
    label = {i: i for i in texts}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = root(i), root(j)
                label[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (3, 85)])
def test_components_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [None, "", " \n", "One two", "one  TWO", "one", "É a b c d e f", "é a b c d e f"]
    for _ in range(12):
        text = rng.choices(vocabulary, k=rng.choice([20, 60, 150]))
        texts.append(" ".join(text))
        # A drifting family: each copy changes a few words of the one before.
        for _ in range(rng.randrange(8)):
            text = list(text)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    texts += [texts[-1]] * 40
    docs = {3 * i + 1: t for i, t in enumerate(texts)}
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame, words, percent).collect()}
    assert got == components(docs, words, percent)


def test_repeated_and_null_ids_and_empty_table(spark):
    long_text = " ".join(f"x{i}" for i in range(50_000))
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "g h i j k l"), (9, "G H I J K L"), (2, long_text), (2, long_text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(0, 2, 7), (2, 49_996, 2), (2, 49_996, 2), (7, 2, 7), (7, 2, 7), (9, 2, 7)]
    assert near_duplicates(docs.where("doc_id = 99")).count() == 0
    blank = spark.createDataFrame([(5, " "), (6, None)], "doc_id long, text string")
    kept = keep_one_of_each(docs.union(blank)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 2, 5, 6, 7]
