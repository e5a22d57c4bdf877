"""What changed in the accounts' reports since an earlier moment.

The earlier report is made anew from the rows that had been received by then. A
look's price is the same for every account that misses it, so the change for an
account without any looks is one total over all looks. Each account's own change
is that total, corrected at the looks that it has now or had before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.operators.relational import broadcast_if_small
from lookbook.plans.report import Market

SINCE = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
LOOK = ["kind", "look"]


def look_prices(m: Market) -> DataFrame:
    """``(kind, look, sell)``: what a report line costs for each look on offer."""
    skins = m.skin_winners().select(F.lit("skin").alias("kind"), F.col("skin").alias("look"), "sell")
    return skins.unionByName(m.mini_offers().select(F.lit("mini").alias("kind"), F.col("id").alias("look"), "sell"))


def _changes(had: Column, has: Column) -> dict[str, Column]:
    """A look's share in each total, for an account that had it before or has it now."""
    old, new = F.col("old"), F.col("new")
    before, now = old.isNotNull() & ~had, new.isNotNull() & ~has

    def only(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(0)

    return {
        "cost_before": only(before, old),
        "gone": only(before & ~now, old),
        "added": only(now & ~before, new),
        "repriced": only(before & now, new - old),
        "cost_now": only(now, new),
    }


def cost_changes(earlier: Market, now: Market) -> DataFrame:
    """Per account of the earlier report: the cost of all its lines then and now, and what the difference comes from.

    ``gone`` is the former cost of looks that only the earlier report has, ``added`` the present cost of looks that only
    the new one has, and ``repriced`` the change in price of those in both. All are in copper.
    """
    old = look_prices(earlier).withColumnRenamed("sell", "old")
    prices = broadcast_if_small(old.join(look_prices(now).withColumnRenamed("sell", "new"), LOOK, "full"))
    no, yes = F.lit(False), F.lit(True)
    missed = _changes(no, no)
    whole = prices.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(f"all_{c}") for c, v in missed.items()])
    owned = earlier.w.blocked_looks().select("*", yes.alias("had"), no.alias("has")).unionByName(
        now.w.blocked_looks().select("*", no.alias("had"), yes.alias("has"))
    )
    owned = owned.groupBy("account_id", *LOOK).agg(F.max("had").alias("had"), F.max("has").alias("has"))
    own = _changes(F.col("had"), F.col("has"))
    corrected = owned.join(prices, LOOK).groupBy("account_id").agg(*[F.sum(own[c] - missed[c]).alias(c) for c in own])
    out = earlier.w.accounts().crossJoin(F.broadcast(whole)).join(corrected, "account_id", "left")
    return out.select("account_id", *[(F.col(f"all_{c}") + F.coalesce(c, F.lit(0))).alias(c) for c in own])


def completion_cost_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each account's cost to complete its wardrobe changed since the start of June, and why."""
    return cost_changes(Market(spark, base_dir, before=SINCE), Market(spark, base_dir))
