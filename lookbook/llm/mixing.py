"""Mixing sources of documents to target weights, counted in words.

Every document gets a hash-random key. Within a source, documents are sorted by
key over many tasks, and running totals of their words tell where the source's
budget is used up. So each source has one cut: documents before it are taken
once more than those behind it, and the one at the cut gives the words that are
left. A source with a budget above its size is read several times.

The cuts are a table with one row for each source. Applied to any copy of the
documents they give the same mix, without moving a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.llm.text import words
from lookbook.operators.batching import global_position
from lookbook.operators.ordered import running_totals
from lookbook.operators.relational import broadcast_if_small
from lookbook.sources.storage import materialize

# A source is read this often at most.
MOST_READS = 3
MEASURES = ["size", "mix_key"]
RESULTS = ["source_size", "target", "taken"]


def measure(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words of ``text`` (null: 0), and ``mix_key``, the document's random key.

    Input columns with these names are replaced.
    """
    size = F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long")
    return docs.drop(*MEASURES).withColumns({"size": size, "mix_key": F.xxhash64("doc_id", "text")})


def _level(shares: DataFrame, budget: float, most: int) -> float:
    """The words that a weight of 1 buys, once sources at ``most`` times their size have passed on their excess."""
    level, before = 0.0, -1
    while True:
        limit = most * F.col("source_size")
        full = limit <= level * F.col("weight")
        found = shares.agg(
            F.count(F.when(full, 1)).alias("full"),
            F.sum(F.when(full, limit)).alias("given"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not found.weight:
            return float("inf")
        if found.full == before:
            return level
        level, before = (budget - (found.given or 0)) / found.weight, found.full


def plan_mix(measured: DataFrame, weights: DataFrame, share: float = 1.0, most: int = MOST_READS) -> DataFrame:
    """Where to cut each source of ``measured`` (source, size, mix_key) so that words follow ``weights`` (source, weight).

    All sources together give ``share`` times their words. A target stops at ``most`` times the source's
    size, and the excess goes to the others by weight. Sources without a positive weight give nothing.
    Null is a source like any other. Returns one row for each source: ``mix_source``, ``source_size``,
    ``target``, ``reads`` (how often all of it is taken), ``cut_key``, ``cut_words`` and ``cut_size``
    (words still to take from the documents with that key, and their size).
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = weights.where("weight > 0").select(F.col("source").alias("_source"), F.col("weight").cast("double"))
    shares = sizes.join(weight, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    shares = materialize(shares.fillna(0.0, ["weight"]), "shares")
    weighted = shares.where("weight > 0")
    total = shares.agg(F.sum("source_size")).first()[0] or 0
    level = _level(weighted, share * total, most)
    limit = (most * F.col("source_size")).cast("double")
    target = F.when(F.col("weight") > 0, F.least(limit, F.lit(level) * F.col("weight"))).otherwise(0.0)
    budget = F.round(target).cast("long")
    planned = shares.select(
        F.col("source").alias("mix_source"),
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).alias("reads"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"),
    )
    planned = broadcast_if_small(planned)

    keyed = measured.where("size > 0").groupBy("source", "mix_key").agg(F.sum("size").alias("size"))
    placed = running_totals(keyed, ["source"], ["mix_key"], sums=["size"])
    before = F.col("running_size") - F.col("size")
    at_cut = F.col("source").eqNullSafe(F.col("mix_source")) & (before <= F.col("rest")) & (F.col("running_size") > F.col("rest"))
    cuts = placed.join(planned, at_cut).select(
        F.col("source").alias("cut_source"),
        F.col("mix_key").alias("cut_key"),
        (F.col("rest") - before).alias("cut_words"),
        F.col("size").alias("cut_size"),
    )
    return planned.join(cuts, F.col("mix_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")


def apply_mix(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``, the words that the mix takes from a document with repeats counted.

    Documents with equal keys, such as repeated rows, share what is taken at a cut in proportion to their sizes.
    """
    cut = broadcast_if_small(plan)
    size, key = F.col("size"), F.col("mix_key")
    more = F.when(key < F.col("cut_key"), size).when(
        key == F.col("cut_key"), F.floor(size.cast("decimal(20,0)") * F.col("cut_words") / F.col("cut_size"))
    )
    taken = (size * F.col("reads") + F.coalesce(more, F.lit(0))).cast("long")
    kept = measured.drop(*RESULTS)
    joined = kept.join(cut, F.col("source").eqNullSafe(F.col("mix_source")))
    return joined.select(*[F.col(f"`{c}`") for c in kept.columns], "source_size", "target", taken.alias("taken"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: int = MOST_READS) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to ``docs`` (doc_id, source, text and others).

    An empty table gives an empty one. Null and blank texts have no words and give none.
    """
    measured = measure(docs)
    plan = plan_mix(materialize(measured.select("source", *MEASURES), "measured"), weights, share, most)
    return apply_mix(measured, plan).drop("mix_key")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: one row for each time that a document of ``mix`` is read, numbered by ``epoch`` from 0.

    A document read in part gives its first words, separated by single blanks.
    """
    rows = mixed.where("taken > 0").withColumn("epoch", F.explode(F.expr("sequence(0, cast((taken - 1) div size as int))")))
    left = F.col("taken") - F.col("epoch") * F.col("size")
    cut = F.array_join(F.slice(words(F.col("text")), F.lit(1), left.cast("int")), " ")
    return rows.withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(cut))


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``(source, weight)``: the weights of ``cycle`` over and over, for sources in code-point order with null last."""
    sources = global_position(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    return sources.select("source", F.element_at(F.array(*map(F.lit, cycle)), (F.col("pos") % len(cycle) + 1).cast("int")).alias("weight"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents with source weights 5, 2 and 1 in turn, to as many words as there are."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    measured = materialize(measure(docs).drop("text"), "measured")
    plan = plan_mix(measured, cyclic_weights(measured, (5.0, 2.0, 1.0)))
    return apply_mix(measured, plan).select("doc_id", "size", "source_size", "target", "taken")
