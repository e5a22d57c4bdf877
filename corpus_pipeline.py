"""Preparation of a document table for language-model training.

Each stage takes the documents that its predecessor kept and returns those it
keeps itself, with the same columns. The last one adds the piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.llm import decontamination, language, near_duplicates, pieces, quality
from lookbook.sources.storage import fresh_dir


# Benchmark items with fewer characters are words that any document may have.
TELLING_CHARS = 12


def clean_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove navigation and boilerplate lines, and documents that fail the quality rules."""
    kept = quality.judge_documents(docs).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents in none of the labelled languages."""
    found = language.identify(docs, language.train(docs))
    return found.where("not rejected").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, also a slightly changed one; single short words do not count."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    telling = F.exists("matches", lambda m: ~m["short"] | (m["length"] >= TELLING_CHARS))
    return decontamination.match_items(docs, items).where(~telling).select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    return pieces.encode(docs, pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)))


STAGES = [
    ("quality rules", clean_lines),
    ("language", known_languages),
    ("near copies", without_copies),
    ("benchmark passages", without_benchmark),
    ("piece ids", to_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``; each writes its result before the next begins."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
