"""Even shards of records by sampled splitters.

Records are ordered by a key. A sample drawn in proportion to record size
gives the boundaries of many small key ranges; every range is then measured,
and ranges that came out too full are sampled again and subdivided. With the
exact size of each range known, every record gets its place in the whole
order by looking at its own range alone, and each shard takes the records
whose middle falls into its equal part of all bytes.

The result depends on no sample: samples only decide how the work is split.
The sort key ends with a number for each row, so equal keys, however many,
are divided like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookbook.sources.storage import materialize

RECORD_OVERHEAD = 16
SHARDS = 40
RANGES_PER_SHARD = 4
# Expected sample rows for each range; a range is overfull at twice its planned size.
SAMPLE_PER_RANGE = 50
ORDER = ["_key", "_row"]


def _range_of(splitters: list, low: int = 0) -> Column:
    """Number of splitters at or before a row: a binary search written as nested conditions."""
    if not splitters:
        return F.lit(low)
    middle = len(splitters) // 2
    key, row = splitters[middle]
    before = F.col("_row") < row
    if key is not None:
        before = F.col("_key").isNull() | (F.col("_key") < key) | ((F.col("_key") == key) & before)
    else:
        before = F.col("_key").isNull() & before
    return F.when(before, _range_of(splitters[:middle], low)).otherwise(
        _range_of(splitters[middle + 1 :], low + middle + 1)
    )


def _sampled_splitters(rows: DataFrame, bytes_of: DataFrame, planned: float, seed: int) -> list:
    """Quantile boundaries inside the ranges of ``bytes_of`` (range, bytes), from a size-weighted sample.

    Only a number of rows set by the number of ranges is expected in the
    sample, and only the boundaries reach the driver.
    """
    chance = F.col("size") * SAMPLE_PER_RANGE / F.lit(planned)
    draw = F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.join(F.broadcast(bytes_of), "_range").where(draw < chance)
    order = Window.partitionBy("_range").orderBy(*ORDER)
    weight = F.sum(F.greatest(F.col("size").cast("double"), F.lit(planned / SAMPLE_PER_RANGE))).over(order)
    stepped = sample.withColumn("_step", F.floor(weight / planned))
    stepped = stepped.withColumn("_last", F.coalesce(F.lag("_step").over(order), F.lit(0)))
    return [(r["_key"], r["_row"]) for r in stepped.where("_step > _last").select(*ORDER).collect()]


def assign_shards(records: DataFrame, key: str, size: str, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0) to every record.

    Shards follow the order of ``key`` and differ from an equal share of all
    bytes by less than the records at their two ends. ``size`` must be a
    positive whole number. Records with a null key come first, equal keys
    keep their order of reading, and an empty table gives an empty result.
    """
    rows = records.select(
        F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("_record"),
        F.col(key).alias("_key"),
        F.col(size).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("_row"),
    )
    rows = materialize(rows, "records")
    total = rows.agg(F.sum("size")).first()[0] or 0
    planned = max(total / (shards * RANGES_PER_SHARD), 1.0)
    splitters, seed = [], 0
    while True:
        ranged = rows.withColumn("_range", _range_of(splitters))
        measured = ranged.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        measured = materialize(measured, "ranges")
        overfull = measured.where((F.col("_bytes") > 2 * planned) & (F.col("_rows") > 1)).select("_range")
        found = set(_sampled_splitters(ranged, overfull, planned, seed)) - set(splitters)
        if not found:
            break
        splitters = sorted({*splitters, *found}, key=lambda s: (s[0] is not None, s[0], s[1]))
        seed += 1

    # One row for each range, so this window is as small as the list of boundaries.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = measured.select(
        "_range",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
    )
    inside = Window.partitionBy("_range").orderBy(*ORDER)
    middle = F.col("_bytes_before") + F.sum("size").over(inside) - F.col("size") / 2
    placed = ranged.join(F.broadcast(offsets), "_range").select(
        "_record",
        F.least(F.floor(middle * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(inside) - 1).alias("_place"),
    )
    placed = materialize(placed, "placed")
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))
    own = [F.col("_record")[c].alias(c) for c in records.columns if c not in ("shard", "slot")]
    return placed.join(F.broadcast(starts), "shard").select(
        *own, "shard", (F.col("_place") - F.col("_start")).cast("long").alias("slot")
    )


def write_shards(assigned: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write each shard to its own folder under ``path``, in slot order."""
    assigned.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
