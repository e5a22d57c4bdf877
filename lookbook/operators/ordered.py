"""Order-dependent operators that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
when a single item holds a large share of a feed that task holds that
share. These operators split each key's rows into time buckets, work
inside each (key, bucket), and stitch bucket boundaries together through
a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookbook.sources.storage import materialize


def previous_value(
    df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column, out: str = "prev"
) -> DataFrame:
    """Add ``out``: ``value`` of the row before each row of the same ``key``.

    Rows are ordered by ``order`` (ascending, made unique by the caller);
    ``bucket`` must never decrease along that order (for example the hour
    of the first order column). The lag runs per (key, bucket); the first
    row of a bucket takes the last value of the key's previous non-empty
    bucket, found with a lag over the per-bucket summary.
    """
    rows = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = rows.withColumn("_lag", F.lag(value).over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    last = rows.groupBy(key, "_bucket").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carry = last.select(
        key, "_bucket", F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_carry")
    )
    joined = rows.join(carry, [key, "_bucket"])
    return joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag"))).drop(
        "_bucket", "_lag", "_first", "_carry"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values).

    Rows are first counted per distinct (group, value), so a group's work
    is bounded by its number of distinct values, not its row count; the
    middle ranks are then found with a running count over those values.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("_n", F.sum("_c").over(group)).withColumn("_cum", F.sum("_c").over(running))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    agg = counted.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= lo_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_rank, F.col(value))).alias("_hi"),
    )
    return agg.select(*keys, ((F.col("_lo") + F.col("_hi")) / 2.0).alias(out))


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str] = (), xors: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_<column>``: the total of a column over a group's rows up to and including each row.

    Totals are sums for the columns ``sums`` and exclusive ors for ``xors``. Rows of a group are ordered by
    ``order``, ascending; rows equal in it come in any order. Null keys form a group.

    Rows are dealt to tasks by ranges of keys and order, so a large group spreads over many tasks. Each task
    totals its own part of a group. What earlier parts add is known from one row for each part that continues
    a group, which is fewer rows than there are tasks.
    """
    keys, order = list(keys), list(order)
    merged = {c: (F.sum, lambda a, b: a + b) for c in sums} | {c: (F.bit_xor, lambda a, b: a.bitwiseXOR(b)) for c in xors}
    dealt = materialize(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = dealt.select("*", *[total(c).over(within).alias(f"running_{c}") for c, (total, _) in merged.items()])
    parts = dealt.groupBy(*keys, "_part").agg(*[total(c).alias(c) for c, (total, _) in merged.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_part").alias("_p"),
        F.count(F.lit(1)).over(earlier).alias("_earlier"),
        *[total(c).over(earlier).alias(f"_carried_{c}") for c, (total, _) in merged.items()],
    ).where("_earlier > 0")
    same = F.col("_part") == F.col("_p")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    joined = rows.join(F.broadcast(materialize(carried, "carried")), same, "left")
    out = {c: add(F.col(f"running_{c}"), F.coalesce(f"_carried_{c}", F.lit(0))) for c, (_, add) in merged.items()}
    return joined.select(*df.columns, *[value.alias(f"running_{c}") for c, value in out.items()])


def latest_before(
    df: DataFrame, facts: DataFrame, key: str, time: str, facts_time: str, order: Sequence[Column], bucket_micros: int
) -> DataFrame:
    """Add ``_fact``: for each row of ``df``, the row of ``facts`` with the same ``key`` and the latest time not after its own.

    Facts of equal time are told apart by ``order``: the one with the least values is taken. Rows without such
    a fact, or with a null ``key``, stay and get null.

    Both sides meet within buckets of ``bucket_micros`` of time, so a hot key spreads over many tasks. What a bucket
    begins with comes from a summary with one row for each key and bucket.
    """
    columns = [c for c in facts.columns if c != key]
    fact = F.struct(*columns)
    facts = facts.where(F.col(key).isNotNull()).groupBy(key, F.unix_micros(facts_time).alias("_t")).agg(
        F.min_by(fact, F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])).alias("_fact")
    )
    asked = df.select(key, F.unix_micros(time).alias("_t"), F.struct(*df.columns).alias("_row"))
    both = facts.unionByName(asked, allowMissingColumns=True).withColumn("_bucket", F.floor(F.col("_t") / bucket_micros))
    # At equal times facts come first, as their _row is null.
    upto = Window.partitionBy(key, "_bucket").orderBy("_t", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_found", F.last("_fact", ignorenulls=True).over(upto)).where("_row is not null")
    ends = both.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_fact").isNotNull(), F.struct("_t", "_fact"))).alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_bucket", F.last("_end", ignorenulls=True).over(earlier)["_fact"].alias("_carried"))
    joined = within.drop("_fact").join(carried, [key, "_bucket"], "left")
    return joined.select("_row.*", F.coalesce("_found", "_carried").alias("_fact"))
