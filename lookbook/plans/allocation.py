"""Sharing the units on sale among the accounts that need them.

Every account that misses a look wants one unit of it. A look's units are ranked
by price, its accounts by id, and equal ranks meet. Offers stay ranges of ranks
however many units they hold, and so do the accounts between two that have the
look. Only accounts that get a unit are listed. So the work follows the units handed
out and the wardrobes, not all pairs of accounts and looks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookbook.operators.batching import global_position
from lookbook.operators.ordered import running_totals
from lookbook.operators.relational import broadcast_if_small
from lookbook.plans.market import read_current_quotes
from lookbook.plans.wardrobe import Wardrobes, equipment_items, mini_items
from lookbook.sources.storage import materialize

LOOK = ["kind", "look"]
# Ranks of a look are listed by tasks in stretches of this length.
STRETCH = 10_000
# Offers and accounts of a look meet in blocks of this many ranks.
BLOCK = 64


def units_on_sale(w: Wardrobes, quotes: DataFrame) -> DataFrame:
    """``(kind, look, id, skin, sell, first, last)``: the range of ranks that each offer's units take, cheapest first, from 1."""
    skins = equipment_items(w.items).select(F.lit("skin").alias("kind"), F.col("skin").alias("look"), "id", "skin")
    minis = mini_items(w.items).select(F.lit("mini").alias("kind"), F.col("id").alias("look"), "id", "skin")
    sale = quotes.where("sell_qty > 0").select(F.col("item_id").alias("id"), "sell", F.col("sell_qty").cast("long").alias("units"))
    ranked = running_totals(skins.unionByName(minis).join(sale, "id"), LOOK, ["sell", "id"], sums=["units"])
    first = F.col("running_units") - F.col("units") + 1
    return ranked.select(*LOOK, "id", "skin", "sell", first.alias("first"), F.col("running_units").alias("last"))


def allocate(w: Wardrobes, quotes: DataFrame) -> DataFrame:
    """``(account_id, id, kind, skin, sell)``: the unit that each account gets of each look it misses, while units last."""
    offers = materialize(units_on_sale(w, quotes), "offers")
    accounts = materialize(global_position(w.accounts(), [F.col("account_id").asc()]).select("account_id", (F.col("pos") + 1).alias("place")), "places")
    n_accounts = accounts.count()
    by_id = broadcast_if_small(accounts, stored=True)

    supply = offers.groupBy(*LOOK).agg(F.max("last").alias("units"))
    blocked = materialize(w.blocked_looks().join(broadcast_if_small(supply.select(*LOOK)), LOOK).join(by_id, "account_id").select(*LOOK, "place"), "blocked")

    # After each blocked account, and before the first, places run side by side with ranks up to the next one.
    by_place = Window.partitionBy(*LOOK).orderBy("place")
    fronts = blocked.unionByName(supply.select(*LOOK, F.lit(0).cast("long").alias("place"))).select(
        *LOOK, "place", (F.row_number().over(by_place) - 1).cast("long").alias("passed"), F.lead("place").over(by_place).alias("next")
    )
    end = F.least(F.coalesce(F.col("next") - 1, F.lit(n_accounts)), F.col("units") + F.col("passed"))
    runs = fronts.join(supply, LOOK).select(*LOOK, "passed", (F.col("place") + 1).alias("start"), end.alias("end")).where("start <= end")
    starts = runs.withColumn("start", F.explode(F.expr(f"sequence(start, end, {STRETCH}L)")))
    tasks = int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = starts.repartition(tasks, *LOOK, "start").select(
        *LOOK, "passed", F.explode(F.sequence("start", F.least("end", F.col("start") + STRETCH - 1))).alias("place")
    )
    served = listed.select(*LOOK, "place", (F.col("place") - F.col("passed")).alias("rank")).withColumn(
        "block", F.floor((F.col("rank") - 1) / BLOCK)
    )

    last = F.least("last", F.lit(n_accounts))
    blocks = F.sequence(F.floor((F.col("first") - 1) / BLOCK), F.floor((last - 1) / BLOCK))
    ranges = offers.where(F.col("first") <= n_accounts).withColumn("block", F.explode(blocks))
    matched = served.join(ranges, [*LOOK, "block"]).where("rank between first and last")
    return matched.join(by_id, "place").select("account_id", "id", "kind", "skin", "sell")


def allocate_market_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who gets which unit now on sale, if all accounts buy what they miss."""
    return allocate(Wardrobes(spark, base_dir), read_current_quotes(spark, base_dir))
