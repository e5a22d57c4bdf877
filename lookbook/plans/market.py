"""Market quote feed: current quotes, daily statistics and alerts.

The quote feed is the largest table and is skewed: one item carries about
a tenth of the rows. Aggregations here rely on map-side combining
(``min_by``/``max_by``, counts, sums), order-dependent work goes through
the bucketed operators in ``lookbook.operators.ordered``, and joins to
catalogue-sized sides broadcast them after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookbook.functions.columns import EQUIPMENT_TYPES, MICROS_PER_HOUR, utc_day, utc_hour_start
from lookbook.operators.ordered import exact_median, previous_value
from lookbook.operators.relational import best_per_group, broadcast_if_small, heavy_hitters
from lookbook.plans.catalog import catalogue
from lookbook.sources.tables import read_raw

# Order that picks an item's current quote: newest market time, then newest
# arrival, then the lower ask and bid.
CURRENT_QUOTE_ORDER = [
    ("observed_at", "desc"),
    ("ingested_at", "desc"),
    ("sell_price", "asc"),
    ("buy_price", "asc"),
]

# End of the period the feed covers, for staleness.
PERIOD_END = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def complete_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("buy_price").isNotNull() & F.col("sell_price").isNotNull())


def current_quotes(quotes: DataFrame) -> DataFrame:
    """Each item's current quote: its latest well-formed observation."""
    best = best_per_group(
        complete_quotes(quotes).select(
            "item_id", "buy_price", "sell_price", "buy_qty", "sell_qty", "observed_at", "ingested_at"
        ),
        "item_id",
        CURRENT_QUOTE_ORDER,
    )
    return best.select(
        "item_id",
        F.col("buy_price").alias("buy"),
        F.col("sell_price").alias("sell"),
        "buy_qty",
        "sell_qty",
        "observed_at",
    )


def read_current_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_quotes(read_raw(spark, base_dir, "quote_records"))


def distinct_asks(quotes: DataFrame) -> DataFrame:
    """Distinct feed rows (exact repeats once) that carry an ask."""
    return quotes.distinct().where(F.col("sell_price").isNotNull())


def daily_price_stats(quotes: DataFrame) -> DataFrame:
    rows = distinct_asks(quotes).withColumn("day", utc_day("observed_at"))
    last_key = F.struct("observed_at", "ingested_at", (-F.col("sell_price")).alias("s"))
    return rows.groupBy("item_id", "day").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("sell_price").alias("low_sell"),
        F.max("sell_price").alias("high_sell"),
        F.avg("sell_price").alias("avg_sell"),
        F.max_by("sell_price", last_key).alias("last_sell"),
    )


def item_daily_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ask statistics per item: count, low, high, mean and closing ask."""
    return daily_price_stats(read_raw(spark, base_dir, "quote_records"))


def price_change_day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing ask per item and day against the item's previous quoted day."""
    daily = item_daily_price_stats(spark, base_dir).select("item_id", "day", F.col("last_sell").alias("close"))
    w = Window.partitionBy("item_id").orderBy("day")
    out = daily.withColumn("prev_day", F.lag("day").over(w)).withColumn("prev_close", F.lag("close").over(w))
    change = F.col("close") - F.col("prev_close")
    pct = F.when(F.col("prev_close") != 0, change / F.col("prev_close"))
    return out.select("item_id", "day", "close", "prev_day", "prev_close", change.alias("change"), pct.alias("pct_change"))


def price_moving_average_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of daily closing asks per item."""
    daily = item_daily_price_stats(spark, base_dir).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("item_id").orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "item_id",
        "day",
        F.avg("last_sell").over(w).alias("ma7"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_used"),
    )


def price_volatility_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread of each item's daily closing ask over the period."""
    daily = item_daily_price_stats(spark, base_dir)
    agg = daily.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("last_sell").alias("mean_close"),
        F.stddev_samp("last_sell").alias("stddev_close"),
    )
    cv = F.when(F.col("mean_close") != 0, F.col("stddev_close") / F.col("mean_close"))
    return agg.where(F.col("days") >= 2).withColumn("cv", cv)


def bid_ask_spread_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current spread of every quoted item, absolute and relative to the ask."""
    cur = read_current_quotes(spark, base_dir)
    spread = F.col("sell") - F.col("buy")
    return cur.select(
        "item_id", "buy", "sell", spread.alias("spread"), F.when(F.col("sell") != 0, spread / F.col("sell")).alias("spread_ratio")
    )


def late_quote_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per market day: rows, rows arriving over an hour late, and the largest delay."""
    q = read_raw(spark, base_dir, "quote_records")
    delay = F.unix_micros("ingested_at") - F.unix_micros("observed_at")
    return q.groupBy(utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((delay > MICROS_PER_HOUR).cast("long")).alias("late_rows"),
        F.max(F.floor(delay / 1_000_000)).cast("long").alias("max_delay_seconds"),
    )


# An ask falling to 7/10 of the previous ask or lower raises an alert; kept
# as integers so the boundary compares exactly.
DROP_ALERT_NUMERATOR = 7
DROP_ALERT_DENOMINATOR = 10


def drop_alerts(quotes: DataFrame) -> DataFrame:
    rows = distinct_asks(quotes).select("item_id", "observed_at", "ingested_at", "sell_price")
    with_prev = previous_value(
        rows,
        "item_id",
        ["observed_at", "ingested_at", "sell_price"],
        "sell_price",
        utc_hour_start("observed_at"),
        out="prev_sell",
    )
    hit = (F.col("prev_sell") > 0) & (
        F.col("sell_price") * DROP_ALERT_DENOMINATOR <= F.col("prev_sell") * DROP_ALERT_NUMERATOR
    )
    return with_prev.where(hit).select(
        "item_id",
        "observed_at",
        "ingested_at",
        "prev_sell",
        F.col("sell_price").alias("sell"),
        (1 - F.col("sell_price") / F.col("prev_sell")).alias("drop"),
    )


def price_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes whose ask fell by 30% or more from the item's previous quote."""
    return drop_alerts(read_raw(spark, base_dir, "quote_records"))


def top_quoted_items(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` items with the most quote rows (a top-k report)."""
    counts = read_raw(spark, base_dir, "quote_records").groupBy("item_id").agg(F.count(F.lit(1)).alias("quotes"))
    top = counts.orderBy(F.col("quotes").desc(), "item_id").limit(n)
    w = Window.orderBy(F.col("quotes").desc(), "item_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "quotes")


def quote_freshness_by_item(spark: SparkSession, base_dir: str, period_end: dt.datetime = PERIOD_END) -> DataFrame:
    """Age in hours of each item's newest quote at the end of the period."""
    q = read_raw(spark, base_dir, "quote_records")
    agg = q.groupBy("item_id").agg(F.max("observed_at").alias("last_observed"), F.count(F.lit(1)).alias("quotes"))
    end_micros = int(period_end.timestamp()) * 1_000_000
    age = (F.lit(end_micros) - F.unix_micros("last_observed")) / float(MICROS_PER_HOUR)
    return agg.withColumn("age_hours", age)


# A quote is anomalous when its ask is beyond this factor of the day's median.
ANOMALY_FACTOR = 3


def price_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes whose ask is over three times, or under a third of, the item's median that day."""
    rows = (
        read_raw(spark, base_dir, "quote_records")
        .distinct()
        .where(F.col("sell_price") > 0)
        .withColumn("day", utc_day("observed_at"))
    )
    medians = exact_median(rows, ["item_id", "day"], "sell_price", out="median_sell")
    joined = rows.join(medians, ["item_id", "day"])
    # The median is a whole or half number, so both sides compare exactly.
    far = (F.col("sell_price") > ANOMALY_FACTOR * F.col("median_sell")) | (
        F.col("sell_price") * ANOMALY_FACTOR < F.col("median_sell")
    )
    return joined.where(far).select(
        "item_id",
        "observed_at",
        "ingested_at",
        F.col("sell_price").alias("sell"),
        "median_sell",
        (F.col("sell_price") / F.col("median_sell")).alias("ratio"),
    )


def skin_price_floor_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per skin and day, the lowest ask among items unlocking it, and which item."""
    items = catalogue(spark, base_dir).where(F.col("skin").isNotNull()).select(F.col("id").alias("item_id"), "skin")
    rows = distinct_asks(read_raw(spark, base_dir, "quote_records")).select("item_id", "sell_price", "observed_at")
    joined = rows.join(broadcast_if_small(items), "item_id").withColumn("day", utc_day("observed_at"))
    agg = joined.groupBy("skin", "day").agg(
        F.min(F.struct("sell_price", "item_id")).alias("_floor"),
        F.countDistinct("item_id").alias("items_quoted"),
    )
    return agg.select(
        "skin", "day", F.col("_floor.sell_price").alias("floor_sell"), F.col("_floor.item_id").alias("floor_item"), "items_quoted"
    )


def quoted_equipment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equipment items with a skin joined to their current quote."""
    items = catalogue(spark, base_dir).where(F.col("type").isin(EQUIPMENT_TYPES) & F.col("skin").isNotNull())
    cur = read_current_quotes(spark, base_dir).select(F.col("item_id").alias("id"), "buy", "sell")
    return items.select("id", "skin").join(cur, "id")


def cheapest_item_per_skin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per skin, the currently cheapest equipment item unlocking it."""
    offers = quoted_equipment(spark, base_dir)
    best = best_per_group(offers, "skin", [("sell", "asc"), ("id", "asc")])
    items = catalogue(spark, base_dir).where(F.col("type").isin(EQUIPMENT_TYPES) & F.col("skin").isNotNull())
    counts = items.groupBy("skin").agg(F.count(F.lit(1)).alias("items"))
    return best.join(counts, "skin").select("skin", "id", "sell", "buy", "items")


def join_back_winners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per skin, every equipment item tied at the lowest current ask."""
    offers = quoted_equipment(spark, base_dir)
    floors = offers.groupBy("skin").agg(F.min("sell").alias("sell"))
    winners = offers.join(floors, ["skin", "sell"], "left_semi")
    tied = winners.groupBy("skin").agg(F.count(F.lit(1)).alias("tied"))
    return winners.join(tied, "skin").select("skin", "id", "sell", "tied")


def approx_sell_percentiles_by_rarity(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current asks per rarity.

    ``percentile_approx`` with ``accuracy`` keeps rank error within
    n / accuracy and returns values present in the group.
    """
    cur = read_current_quotes(spark, base_dir).select(F.col("item_id").alias("id"), "sell")
    items = catalogue(spark, base_dir).select("id", "rarity")
    joined = cur.join(items, "id")
    agg = joined.groupBy("rarity").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("sell", [0.5, 0.9], accuracy).alias("_p"),
    )
    return agg.select("rarity", "n", F.col("_p")[0].alias("p50_sell"), F.col("_p")[1].alias("p90_sell"))


def approx_distinct_items_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct item estimate per market day."""
    q = read_raw(spark, base_dir, "quote_records")
    return q.groupBy(utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("item_id", rsd).alias("distinct_items")
    )


def heavy_hitter_items(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Items carrying at least ``share`` of all quote rows."""
    return heavy_hitters(read_raw(spark, base_dir, "quote_records"), "item_id", share)


def unknown_item_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item ids used by quotes, orders and minis that the catalogue lacks."""
    known = catalogue(spark, base_dir).select(F.col("id").alias("item_id"))
    parts = []
    for source in ["quote_records", "buy_orders", "mini_defs"]:
        counts = read_raw(spark, base_dir, source).groupBy("item_id").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(source).alias("source"), "item_id", "rows"))
    refs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return refs.join(known, "item_id", "left_anti").select("source", "item_id", "rows")
