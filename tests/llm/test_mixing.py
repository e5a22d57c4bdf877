"""Mixes of made-up documents against exact budgets worked out in plain Python."""

from collections import defaultdict

import pytest

from lookbook.llm.mixing import document_mix, mix, mixed_texts

SCHEMA = "doc_id long, source string, text string, size string"


def targets(sizes, weights, total, most=3):
    """Share ``total`` by weight; whatever a source cannot take goes to the others, again and again."""
    full, out = set(), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in full and w > 0}
        left = total - sum(most * sizes[s] for s in full)
        out = {s: most * sizes[s] if s in full else left * free[s] / sum(free.values()) if s in free else 0 for s in sizes}
        over = {s for s in free if out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def documents():
    rows = [(i, "big", "word " * (1 + i % 7), "x") for i in range(300)]
    rows += [(1000 + i, "small", "one two three", "x") for i in range(5)]
    rows += [(2000 + i, None, f"text of no source {i}", None) for i in range(40)]
    rows += [(3000, "empty", None, "x"), (3001, "empty", " \n ", "x"), (3002, "unweighted", "a b c", "x")]
    return rows + [(4000, "one", "many words here " * 2000, "x")] + [(5000, "copies", "the same row", "x")] * 9


def test_takes_each_budget_exactly(spark):
    rows = documents()
    weights = {"big": 5.0, "small": 2.0, None: 1.0, "empty": 1.0, "one": 0.5, "copies": 0.1}
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    got = mix(spark.createDataFrame(rows, SCHEMA), table).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in got:
        assert 0 <= row.taken <= 3 * row["size"] and row["size"] == len((row.text or "").split())
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
    expected = targets(sizes, weights | {"unweighted": 0}, sum(sizes.values()))
    assert len(got) == len(rows)
    for row in got:
        assert row.target == pytest.approx(expected[row.source]) and row.source_size == sizes[row.source]
    # Nine equal rows share what is left at their cut, which loses less than a word for each.
    assert all(abs(taken[s] - expected[s]) <= (9 if s == "copies" else 0.5) for s in sizes)


def test_texts_have_the_words_taken(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "one two  three four " * (i % 3), None) for i in range(60)], SCHEMA)
    weights = spark.createDataFrame([("a", 4.0), ("b", 1.0)], "source string, weight double")
    mixed = mix(docs, weights)
    read = defaultdict(int)
    for row in mixed_texts(mixed).collect():
        read[row.doc_id] += len(row.text.split())
    assert dict(read) == {r.doc_id: r.taken for r in mixed.collect() if r.taken}


def test_empty_table(spark):
    weights = spark.createDataFrame([], "source string, weight double")
    assert mix(spark.createDataFrame([], SCHEMA), weights).collect() == []


def test_documents_mix_the_same_again(spark, data_dir):
    first = document_mix(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(first) == sorted(document_mix(spark, f"{data_dir}/sf0.001").collect())
    assert {len(first)} == {spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()}
