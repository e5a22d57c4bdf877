"""Global positions and contiguous batches without a single-partition window.

A global ``row_number()`` or ``ntile()`` moves every row into one task.
Here rows are range-partitioned on the sort key, sorted inside each
partition and numbered by ``monotonically_increasing_id``; a per-partition
count gives each partition its starting offset. Only one row per partition
reaches the offset computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookbook.sources.storage import materialize


def global_position(df: DataFrame, order: list[Column], out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``out`` position in the total order ``order`` (made unique by the caller)."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # Range boundaries are sampled anew whenever the plan runs, so sizes and rows come from one stored copy.
    ranged = materialize(ranged.withColumn("_row", F.monotonically_increasing_id()), "positions")
    ranged = ranged.withColumn("_pid", F.shiftright("_row", 33))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_row") - F.shiftleft("_pid", 33)
    return ranged.join(F.broadcast(offsets), "_pid").withColumn(out, position).drop("_pid", "_row", "_offset")


def batch_of_position(pos, n, k) -> Column:
    """0-based batch of position ``pos`` when n keys are split into k batches.

    Sizes differ by at most one, larger batches first: with q = n div k and
    r = n mod k, the first r batches hold q + 1 keys and the rest q.
    """
    pos, n, k = (F.col(c) if isinstance(c, str) else c for c in (pos, n, k))
    q = F.floor(n / k)
    r = n - q * k
    head = r * (q + 1)
    return F.when(pos < head, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - head) / q)).cast("int")


def assign_batches(keys: DataFrame, key: str = "id", chunk_size: int = 100) -> DataFrame:
    """Split distinct keys, ascending, into k = floor(n / chunk_size) + 1 contiguous batches.

    Returns ``(pos, key, batch)``; empty batches have no rows.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    positioned = global_position(distinct, [F.col(key).asc()])
    total = distinct.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.floor(F.col("_n") / chunk_size) + 1)
    joined = positioned.crossJoin(F.broadcast(total))
    return joined.select("pos", key, batch_of_position("pos", "_n", "_k").alias("batch"))


def batch_key_lists(batches: DataFrame, key: str = "id") -> DataFrame:
    """One comma-separated key list per batch, in ascending position order."""
    agg = batches.groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct("pos", key))).alias("_keys"), F.min("pos").alias("first_pos")
    )
    return agg.select(
        "batch",
        F.array_join(F.transform("_keys", lambda e: e[key].cast("string")), ",").alias("ids"),
        F.size("_keys").cast("int").alias("n_ids"),
        "first_pos",
    )
