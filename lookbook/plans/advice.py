"""Advice to accounts: looks that have become cheap, orders that no longer help, and bids likely to be met.

A look is what an account unlocks: the skin of an equipment item, or a mini item itself. What a look costs
is the same for every account, so it is worked out once for each look and only then brought to the accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.functions.columns import utc_day
from lookbook.operators.relational import best_per_group, broadcast_if_small, remaining_in_order
from lookbook.plans.market import current_quotes, read_current_quotes
from lookbook.plans.wardrobe import Wardrobes, equipment_items, look_code, mini_items
from lookbook.sources.storage import materialize
from lookbook.sources.tables import read_raw

UTC = dt.timezone.utc
# The week whose asks are compared with those of the days before it.
WEEK_START, WEEK_END = dt.datetime(2026, 6, 24, tzinfo=UTC), dt.datetime(2026, 7, 1, tzinfo=UTC)
DAYS_BEFORE = 90
# Days from which a bid may start, days that it waits, and the start days from which it must be met.
FIRST_BID_DAY, LAST_BID_DAY = dt.date(2026, 4, 1), dt.date(2026, 6, 24)
BID_DAYS = 7
MET_START_DAYS = 68


def item_looks(items: DataFrame) -> DataFrame:
    """``(id, code)``: the look, as a number, of every catalogue item that unlocks one."""
    skins = equipment_items(items).select("id", look_code(F.lit("skin"), F.col("skin")).alias("code"))
    return skins.unionByName(mini_items(items).select("id", look_code(F.lit("mini"), F.col("id")).alias("code")))


def asks(quotes: DataFrame) -> DataFrame:
    """Quotes with units on sale at a known price."""
    return quotes.where((F.col("sell_qty") > 0) & F.col("sell_price").isNotNull())


def new_lows(looks: DataFrame, quotes: DataFrame, start: dt.datetime, end: dt.datetime, days_before: int) -> DataFrame:
    """``(code, id, sell, seen_at, previous_low)``: looks offered from ``start`` to ``end`` for less than ever in the days before.

    Asks are first reduced to one row for each item, so a hot item costs each task one row.
    """
    inside = F.col("observed_at") >= F.lit(start)
    period = asks(quotes).where((F.col("observed_at") >= F.lit(start - dt.timedelta(days=days_before))) & (F.col("observed_at") < F.lit(end)))
    latest_first = -F.unix_micros("observed_at")
    lows = period.groupBy(F.col("item_id").alias("id")).agg(
        F.min(F.when(inside, F.struct("sell_price", latest_first.alias("age")))).alias("low"),
        F.min(F.when(~inside, F.col("sell_price"))).alias("before"),
    )
    by_look = lows.join(looks, "id").groupBy("code").agg(
        F.min(F.when(F.col("low").isNotNull(), F.struct("low.sell_price", "id", "low.age"))).alias("low"),
        F.min("before").alias("previous_low"),
    )
    return by_look.where("low.sell_price < previous_low").select(
        "code",
        F.col("low.id").alias("id"),
        F.col("low.sell_price").alias("sell"),
        F.timestamp_micros(-F.col("low.age")).alias("seen_at"),
        "previous_low",
    )


def alert_new_lows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, looks it misses that were offered in the last week for less than at any time in the 90 days before."""
    w = Wardrobes(spark, base_dir)
    quotes = read_raw(spark, base_dir, "quote_records")
    lows = materialize(new_lows(item_looks(w.items), quotes, WEEK_START, WEEK_END, DAYS_BEFORE), "new-lows")
    held = w.blocked_looks().select("account_id", look_code(F.col("kind"), F.col("look")).alias("code"))
    # Rows of a look come together, so stored files hold the look once and only the account for each row.
    missed = remaining_in_order(lows, w.accounts(), held, "code", "account_id", ["account_id"])
    mini = F.col("code") < 0
    return missed.select(
        "account_id",
        F.when(mini, "mini").otherwise("skin").alias("kind"),
        F.when(mini, -1 - F.col("code")).otherwise(F.col("code")).alias("look"),
        "id",
        "sell",
        "seen_at",
        "previous_low",
    )


def _advice(owned: Column, best: Column) -> Column:
    return (
        F.when(owned, "owned")
        .when(best != F.col("order_id"), "repeated")
        .when(F.col("sell") <= F.col("price"), "buy now")
        .otherwise("keep")
    )


def review_open_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every open order for a look, with the look's cheapest item on sale and what to do about the order.

    An order is "owned" if its account has the look already, "repeated" if another order of the account for
    the look bids more (or as much, and is older by number), "buy now" if the market asks no more than
    it bids, and else "keep". Orders for items that unlock nothing are left out.
    """
    w = Wardrobes(spark, base_dir)
    looks = materialize(item_looks(w.items), "item-looks")
    on_sale = current_quotes(read_raw(spark, base_dir, "quote_records")).where("sell_qty > 0")
    offers = looks.join(on_sale.select(F.col("item_id").alias("id"), "sell"), "id")
    cheapest = best_per_group(offers, "code", [("sell", "asc"), ("id", "asc")])

    orders = read_raw(spark, base_dir, "buy_orders").select("order_id", "account_id", "item_id", "price")
    orders = orders.join(broadcast_if_small(looks.withColumnRenamed("id", "item_id"), stored=True), "item_id")
    key = ["account_id", "code"]
    strongest = orders.groupBy(*key).agg(F.min(F.struct((-F.col("price")).alias("p"), "order_id"))["order_id"].alias("best"))
    strongest = materialize(strongest, "strongest-orders")
    skins = w.skins().select("account_id", look_code(F.lit("skin"), F.col("skinid")).alias("code"))
    minis = w.minis().select("account_id", look_code(F.lit("mini"), F.col("miniid")).alias("code"))
    # Accounts own far more looks than they order, so only those on order go on.
    on_order = broadcast_if_small(strongest.select(*key), stored=True)
    owned = skins.unionByName(minis).join(on_order, key, "left_semi").distinct().withColumn("owned", F.lit(True))
    standing = strongest.join(owned, key, "left")
    judged = orders.join(standing, key).join(broadcast_if_small(cheapest), "code", "left")
    advice = _advice(F.col("owned").isNotNull(), F.col("best"))
    return judged.select("order_id", "account_id", "item_id", "price", advice.alias("advice"), "id", "sell")


def usual_bids(quotes: DataFrame, first: dt.date, last: dt.date, wait_days: int, met_days: int) -> DataFrame:
    """``(item_id, bid, days_met)``: the lowest bid that some ask meets within ``wait_days``, from at least ``met_days`` start days.

    Start days run from ``first`` to ``last``. The lowest ask within reach of a start day is the least bid
    that is met from it, so the answer is the ``met_days``-th lowest of these. An item has at most one
    of them for each start day, however many quotes it has.
    """
    day = F.unix_date(utc_day("observed_at"))
    start, end = [(d - dt.date(1970, 1, 1)).days for d in (first, last)]
    daily = asks(quotes).groupBy("item_id", day.alias("day")).agg(F.min("sell_price").alias("low"))
    daily = daily.where(F.col("day").between(start, end + wait_days - 1))
    starts = F.sequence(F.greatest(F.col("day") - (wait_days - 1), F.lit(start)), F.least("day", F.lit(end)))
    reach = daily.select("item_id", "low", F.explode(starts).alias("start")).groupBy("item_id", "start").agg(F.min("low").alias("low"))
    ordered = reach.groupBy("item_id").agg(F.sort_array(F.collect_list("low")).alias("lows")).where(F.size("lows") >= met_days)
    found = ordered.withColumn("bid", F.element_at("lows", met_days))
    return found.select("item_id", "bid", F.size(F.filter("lows", lambda low: low <= F.col("bid"))).cast("long").alias("days_met"))


def suggest_bids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per item, the lowest bid that would have been met within a week from 80% of the days since April, and the current ask."""
    quotes = read_raw(spark, base_dir, "quote_records")
    bids = usual_bids(quotes, FIRST_BID_DAY, LAST_BID_DAY, BID_DAYS, MET_START_DAYS)
    return bids.join(read_current_quotes(spark, base_dir).select("item_id", "sell"), "item_id", "left")
