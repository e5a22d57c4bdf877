"""Open buy orders: per-item order book, per-account exposure, duplicates, and orders that the market has met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookbook.functions.columns import MICROS_PER_HOUR
from lookbook.plans.market import read_current_quotes
from lookbook.sources.storage import materialize
from lookbook.sources.tables import read_raw


def _committed():
    return F.sum(F.col("price") * F.col("quantity")).alias("committed")


def order_book_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item: orders, accounts, units, bid range and copper committed."""
    o = read_raw(spark, base_dir, "buy_orders")
    return o.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum("quantity").cast("long").alias("units"),
        F.max("price").alias("max_bid"),
        F.min("price").alias("min_bid"),
        _committed(),
    )


def account_order_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: orders, distinct items, units, copper committed, oldest order."""
    o = read_raw(spark, base_dir, "buy_orders")
    return o.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("item_id").alias("items"),
        F.sum("quantity").cast("long").alias("units"),
        _committed(),
        F.min("created").alias("oldest"),
    )


def duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """(account, item) pairs with several open orders, with their bid spread."""
    o = read_raw(spark, base_dir, "buy_orders")
    agg = o.groupBy("account_id", "item_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
    return agg.where(F.col("orders") > 1)


def orders_outbid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open orders bidding below the item's current best market bid."""
    o = read_raw(spark, base_dir, "buy_orders").select("order_id", "account_id", "item_id", "price")
    cur = read_current_quotes(spark, base_dir).select("item_id", F.col("buy").alias("market_buy"))
    joined = o.join(cur, "item_id").where(F.col("market_buy") > F.col("price"))
    return joined.select(
        "order_id", "account_id", "item_id", "price", "market_buy", (F.col("market_buy") - F.col("price")).alias("gap")
    )


def _hour(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / MICROS_PER_HOUR)


def first_meeting_asks(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each order of ``orders`` that an ask has met since it was created, with ``met_at`` and that ask as ``sell``.

    An order looks ahead by steps. The item's lowest ask of each day gives the first later day that meets the bid,
    and the lowest of each hour the first such hour. Within an hour only asks below all earlier ones can be
    first, so many orders that wait for the same hour are compared with few quotes. The order's own day and hour,
    of which it may have missed a part, are looked at in full.
    """
    asks = quotes.where((F.col("sell_qty") > 0) & F.col("sell_price").isNotNull()).select(
        "item_id", "observed_at", F.col("sell_price").alias("sell"), _hour("observed_at").alias("hour")
    )
    day = F.floor(F.col("hour") / 24)
    hours = materialize(asks.groupBy("item_id", "hour").agg(F.min("sell").alias("low")).withColumn("day", day), "hourly-lows")
    lows = hours.groupBy("item_id", "day").agg(F.min("low").alias("low"))
    days = lows.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("day", "low"))).alias("days"))

    placed = orders.withColumn("_hour", _hour("created")).withColumn("_day", F.floor(F.col("_hour") / 24))
    meets = F.filter("days", lambda d: (d["day"] > F.col("_day")) & (d["low"] <= F.col("price")))
    later_day = F.get(meets, F.lit(0))["day"]
    by_day = placed.join(days, "item_id").withColumn("day", F.explode(F.array_compact(F.array("_day", later_day)))).drop("days")
    met = (F.col("hour") > F.col("_hour")) & (F.col("low") <= F.col("price"))
    found = by_day.join(hours, ["item_id", "day"], "left").groupBy(*placed.columns).agg(F.min(F.when(met, F.col("hour"))).alias("later_hour"))
    found = materialize(found, "hours-met")

    same_hour = found.join(asks, "item_id").where("hour = _hour and observed_at >= created and sell <= price")
    before = Window.partitionBy("item_id", "hour").orderBy("observed_at", "sell").rowsBetween(Window.unboundedPreceding, -1)
    records = asks.withColumn("_lowest", F.min("sell").over(before)).where("_lowest is null or sell < _lowest").drop("_lowest")
    later = found.join(records, "item_id").where("hour = later_hour and sell <= price")
    columns = [*orders.columns, "observed_at", "sell"]
    meeting = same_hour.select(*columns).unionByName(later.select(*columns))
    first = meeting.groupBy(*orders.columns).agg(F.min(F.struct("observed_at", "sell")).alias("_first"))
    return first.select(*orders.columns, F.col("_first.observed_at").alias("met_at"), F.col("_first.sell").alias("sell"))


def orders_met_by_ask(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open orders whose bid some ask has met since they were placed, so the account should be fetched again."""
    orders = read_raw(spark, base_dir, "buy_orders").select("order_id", "account_id", "item_id", "price", "created")
    met = first_meeting_asks(orders, read_raw(spark, base_dir, "quote_records"))
    hours = (F.unix_micros("met_at") - F.unix_micros("created")) / float(MICROS_PER_HOUR)
    return met.select("order_id", "account_id", "item_id", "price", "met_at", "sell", hours.alias("hours_open"))
