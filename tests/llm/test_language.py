"""Language identification: accuracy on texts that were not learned from, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from lookbook.llm.language import document_languages, identify, train


def test_held_out_accuracy(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right, kept, rows = found.join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int")), F.count("*")
    ).first()
    assert rows > 100 and right > 0.97 and kept > 0.98


def test_unlearned_language_is_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null and length(text) >= 100")
    docs = docs.select("doc_id", "text", "lang")
    for left_out in ("en", "fr"):
        found = identify(docs, train(docs.where(F.col("lang") != left_out)))
        shares = {r[0]: r[1] for r in found.groupBy(F.col("lang") == left_out).agg(F.avg(F.col("rejected").cast("int"))).collect()}
        assert shares[True] > 0.95 and shares[False] < 0.02, (left_out, shares)


def test_copies_count_once(spark):
    words = {"aa": "bana tuna lima kolo", "bb": "strych zdrav przed grzyb"}
    labelled = [(f"{text} {'xyz'[i % 3] * i}", lang) for lang, text in words.items() for i in range(20)]
    once, often = (train(spark.createDataFrame(rows, "text string, lang string")) for rows in (labelled, labelled + labelled[3:4] * 500))
    assert once.languages == often.languages
    for a, b in zip(once[1:], often[1:], strict=True):
        assert np.allclose(a, b)


def test_odd_rows(spark):
    words = {"aa": "bana tuna lima kolo", "bb": "strych zdrav przed grzyb"}
    labelled = [(f"{text} {i}", lang) for lang, text in words.items() for i in range(20)]
    model = train(spark.createDataFrame([*labelled, (None, "cc"), ("123", "dd"), ("abc", None)], "text string, lang string"))
    assert set(model.languages) == {"aa", "bb"}
    texts = [None, "", "12 :-)", "Bana LIMA", "strych zdrav przed grzyb " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = identify(docs.union(docs), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[::2]] == ["und", "und", "und", "aa", "bb"] == [r.lang_pred for r in got[1::2]]
    assert [r.rejected for r in got[::2]] == [True, True, True, False, False]
    nothing = train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
