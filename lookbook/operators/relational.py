"""Generic relational building blocks, with column names as parameters.

The domain plans are thin compositions of these. Each is a plain
DataFrame transformation, so Catalyst sees (and optimises) the whole plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from lookbook.sources.storage import materialize, materialize_counted

# Largest row count of a side that may be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _ascending_key(df: DataFrame, name: str, direction: str) -> Column:
    """Key whose ascending order is the wanted order of ``name``."""
    if direction == "asc":
        return F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(F.col(name))
    if isinstance(dtype, NumericType):
        return -F.col(name)
    raise TypeError(f"cannot order {name} ({dtype}) descending in an aggregate")


def best_per_group(
    df: DataFrame,
    keys,
    order: Sequence[tuple[str, str]],
    drop_null: Sequence[str] = (),
) -> DataFrame:
    """Keep one whole row per group: the first by ``order``.

    ``order`` is a list of ``(column, "asc"|"desc")``; the last entries should
    make the choice unique. Rows with a null in ``drop_null`` never win.

    Runs as ``min_by`` in a hash aggregate, which combines map-side before
    the shuffle, so a key holding a large share of the rows costs one small
    partial row per task instead of a skewed sort.
    """
    keys = _as_list(keys)
    for name in drop_null:
        df = df.where(F.col(name).isNotNull())
    payload = [c for c in df.columns if c not in keys]
    rank = F.struct(*[_ascending_key(df, n, d).alias(f"k{i}") for i, (n, d) in enumerate(order)])
    best = F.min_by(F.struct(*payload), rank).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """``(key, est_quotes)``: values that hold at least ``share`` of all rows, with their row counts.

    Counts combine map-side, so a value with many rows costs one small row per task. Null is a value like any other.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_quotes"))
    total = df.agg(F.count(F.lit(1)).alias("_rows"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("est_quotes") / F.col("_rows") >= share).drop("_rows")


def exclude_keys(df: DataFrame, excluded: DataFrame, on) -> DataFrame:
    """Drop rows whose key appears in ``excluded``: a left anti join.

    Unlike ``NOT IN`` this can run as a sort-merge join at any size. Null
    keys never match, so callers filter them where they must not pass.
    """
    return df.join(excluded, on=on, how="left_anti")


def upsert_by_key(base: DataFrame, updates: DataFrame, keys, order) -> DataFrame:
    """Replace whole rows by key, insert new keys, keep the rest.

    The first update per key by ``order`` wins, so applying the same updates
    twice gives the same table.
    """
    keys = _as_list(keys)
    latest = best_per_group(updates, keys, order)
    kept = base.join(latest.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(latest.select(*base.columns))


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, stored: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small enough.

    A computed side is first written once to the shared work folder; the
    write job counts its rows, and the join reuses the copy instead of
    running the side's lineage again. A ``stored`` side (a filter or
    projection of a table already on storage) is counted in place, since
    counting it costs no more than a scan. Past the bound the side is left
    to the planner's shuffle joins.
    """
    if stored:
        return F.broadcast(df) if df.count() <= max_rows else df
    side, rows = materialize_counted(df, "side")
    return F.broadcast(side) if rows <= max_rows else side


def pair_with(left: DataFrame, small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every combination of ``left`` rows with ``small`` rows.

    Used only where the result is by definition one row per combination
    (an account and every catalogue look it could still unlock). ``small``
    is a catalogue-sized side. Under the bound it is broadcast and each
    ``left`` task emits its own pairs with no shuffle. Past the bound the
    pairs are laid out on a grid: ``small`` is split into chunks of at most
    ``max_rows`` rows and ``left`` into buckets, every left row is sent to
    each chunk of its bucket and every chunk row to each bucket, and the
    two meet in an equi-join on (bucket, chunk). Each task then holds one
    bounded chunk, and all tasks share the work evenly. Grid cells come
    from hashes of row contents, so a recomputed task gets the same rows.
    """
    side, n = materialize_counted(small, "side")
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n <= max_rows:
        # A short list of left rows may be one tiny partition, yet it makes most of the result.
        return left.repartition(partitions).crossJoin(F.broadcast(side))
    chunks = -(-n // max_rows)
    buckets = max(1, partitions // chunks)
    cell = ["_grid_bucket", "_grid_chunk"]
    lhs = left.withColumn(cell[0], F.pmod(F.xxhash64(*left.columns), F.lit(buckets))).withColumn(
        cell[1], F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<bigint>"))
    )
    rhs = side.withColumn(cell[1], F.pmod(F.xxhash64(*side.columns), F.lit(chunks))).withColumn(
        cell[0], F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>"))
    )
    return lhs.join(rhs, cell).drop(*cell)


def remaining_in_order(
    owners: DataFrame,
    offered: DataFrame,
    held: DataFrame,
    by: str,
    value: str,
    order: Sequence[str],
    lists: Sequence[str] = (),
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    first: int | None = None,
) -> DataFrame:
    """For each row of ``owners``, the offered values that it doesn't hold yet: adds ``value`` and its ``position`` from 1.

    ``offered`` has distinct whole numbers ``value``, sorted by ``order`` (nulls first). With ``lists``, each combination of these
    columns has its own list, and an owner gets the one that it names. ``held`` (``by``, ``value``) says what owners hold.

    The result is one row for each owner and remaining value, and none of these rows is ever shuffled: the
    lists are sorted once and sent to all tasks, and each owner takes what it holds out of its list. That
    needs the held values of an owner together, of which there are at most as many as there are to
    hold. Beyond ``max_rows`` offered rows, owners and values are paired, filtered and ranked by shuffles.

    With ``first``, each owner gets only so many values, the first that it doesn't hold. They are found near the top of the
    list, as it can only be passed over what an owner holds. This goes without ``lists``.
    """
    lists = list(lists)
    if first is not None:
        held = materialize(held.select(by, value), "held")
        most = held.groupBy(by).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
        offered = offered.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(first + most)
    side, n = materialize_counted(offered.select(*lists, *order, *[c for c in [value] if c not in order]), "offered")
    tasks = int(owners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n > max_rows:
        pairs = owners.join(side, lists) if lists else pair_with(owners, side, max_rows)
        rank = Window.partitionBy(*owners.columns).orderBy(*[F.col(c).asc_nulls_first() for c in order])
        left = exclude_keys(pairs, held.select(by, value), [by, value]).withColumn("position", F.row_number().over(rank))
        left = left if first is None else left.where(F.col("position") <= first)
        return left.select(*owners.columns, "position", value)
    entry = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(value).alias("v"))
    ordered = side.groupBy(*lists).agg(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["v"]).alias("_offered"))
    holdings = held.select(by, value).groupBy(by).agg(F.collect_set(value).alias("_held"))
    known = owners.join(holdings, by, "left").repartition(tasks)
    paired = known.join(F.broadcast(ordered), lists) if lists else known.crossJoin(F.broadcast(ordered))
    none = F.array().cast("array<bigint>")
    holds = F.coalesce("_held", none)
    near = "_offered" if first is None else F.slice("_offered", 1, first + F.size(holds))
    left = F.array_except(near, holds)
    left = left if first is None else F.slice(left, 1, first)
    return paired.select(*owners.columns, F.posexplode(left).alias("position", value)).withColumn("position", F.col("position") + 1)
