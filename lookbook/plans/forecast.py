"""Daily price forecasts per item, from its level and a cycle shared by the market.

An item's ask moves around its median. The movement is fitted as a level and one
wave, whose size and phase are the item's own. All items share the length of the
wave. The length that would have forecast the last learning days best, learning
only from the days before them, is used; no wave at all is among the choices.
"""

from __future__ import annotations

import datetime as dt
import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.functions.columns import utc_day
from lookbook.operators.ordered import exact_median
from lookbook.operators.relational import broadcast_if_small
from lookbook.sources.storage import materialize
from lookbook.sources.tables import read_raw

LEARN_UNTIL = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
DAYS_AHEAD = 30
# Lengths of the wave in days that are tried; 0 is no wave.
WAVE_DAYS = [0, 7, 14, 30, 60, 90, 120, 150, 180, 210, 240, 300, 365]
# Quotes further from an item's median than this, as a logarithm, count as if they were so far.
FARTHEST = 1.0
# An item starts with so many imagined quotes at its median, which keeps forecasts from few quotes close to it.
LEVEL_QUOTES, WAVE_QUOTES = 1.0, 2.0

log = logging.getLogger(__name__)


def _wave(day: Column, wave: Column) -> tuple[Column, Column]:
    angle = 2 * math.pi * day / wave
    return F.when(wave > 0, F.sin(angle)).otherwise(0.0), F.when(wave > 0, F.cos(angle)).otherwise(0.0)


def fit_waves(daily: DataFrame, waves: list[int]) -> DataFrame:
    """``(item_id, wave, level, up, over)``: least-squares fit of ``daily`` (item_id, day number, n, moved) for each wave length.

    ``moved`` is the sum of the day's distances from the item's median, over ``n`` quotes.
    """
    # An item's days come together first, so its sums for all wave lengths are made where they are.
    tried = daily.repartition("item_id").withColumn("wave", F.explode(F.array(*map(F.lit, waves))))
    s, c = _wave(F.col("day"), F.col("wave"))
    terms = {"s": s, "c": c, "ss": s * s, "sc": s * c, "cc": c * c}
    sums = tried.groupBy("item_id", "wave").agg(
        (F.sum("n") + LEVEL_QUOTES).alias("n"),
        *[F.sum(F.col("n") * term).alias(name) for name, term in terms.items()],
        F.sum("moved").alias("m"),
        F.sum(F.col("moved") * s).alias("ms"),
        F.sum(F.col("moved") * c).alias("mc"),
    )
    n, s, c, sc, m, ms, mc = (F.col(x) for x in ("n", "s", "c", "sc", "m", "ms", "mc"))
    ss, cc = F.col("ss") + WAVE_QUOTES, F.col("cc") + WAVE_QUOTES
    # Three equations in three unknowns, by Cramer's rule.
    whole = n * (ss * cc - sc * sc) - s * (s * cc - c * sc) + c * (s * sc - c * ss)
    level = m * (ss * cc - sc * sc) - s * (ms * cc - mc * sc) + c * (ms * sc - mc * ss)
    up = n * (ms * cc - mc * sc) - m * (s * cc - c * sc) + c * (s * mc - c * ms)
    over = n * (ss * mc - sc * ms) - s * (s * mc - c * ms) + m * (s * sc - c * ss)
    return sums.select("item_id", "wave", (level / whole).alias("level"), (up / whole).alias("up"), (over / whole).alias("over"))


def _expected(day: Column) -> Column:
    s, c = _wave(day, F.col("wave"))
    return F.col("level") + F.col("up") * s + F.col("over") * c


def best_wave(daily: DataFrame, held_out_from: int) -> int:
    """The wave length with the smallest error on the days from ``held_out_from`` on, learning from those before."""
    fits = fit_waves(daily.where(F.col("day") < held_out_from), WAVE_DAYS)
    held_out = daily.where(F.col("day") >= held_out_from).join(fits, "item_id")
    mean = F.col("moved") / F.col("n")
    scores = held_out.groupBy("wave").agg(
        (F.sum(F.col("n") * F.abs(mean - _expected(F.col("day")))) / F.sum("n")).alias("error"),
        (F.sum(F.col("n") * F.abs(mean)) / F.sum("n")).alias("median_error"),
    )
    ranked = scores.orderBy("error", "wave").collect()
    if not ranked:
        return 0
    log.info("held-out error %.4f with a wave of %d days, %.4f with the median", ranked[0].error, ranked[0].wave, ranked[0].median_error)
    return ranked[0].wave


def forecast_prices(quotes: DataFrame, until: dt.datetime, days: int = DAYS_AHEAD) -> DataFrame:
    """``(item_id, day, sell)``: the ask expected on each of the ``days`` from ``until`` on, in copper.

    Learns from distinct quotes with an ask above 0 that were received before ``until``. Items without one have no forecast.
    """
    known = materialize(
        quotes.distinct().where((F.col("sell_price") > 0) & (F.col("ingested_at") < F.lit(until))).select(
            "item_id", "sell_price", F.unix_date(utc_day("observed_at")).alias("day")
        ),
        "known-asks",
    )
    medians = broadcast_if_small(exact_median(known, ["item_id"], "sell_price"))
    distance = F.ln(F.col("sell_price") / F.col("median"))
    moved = F.greatest(F.least(distance, F.lit(FARTHEST)), F.lit(-FARTHEST))
    daily = known.join(medians, "item_id").groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum(moved).alias("moved"))
    daily = materialize(daily, "daily-moves")
    first = (until.date() - dt.date(1970, 1, 1)).days
    fits = fit_waves(daily, [best_wave(daily, first - days)]).join(medians, "item_id")
    ahead = fits.withColumn("number", F.explode(F.sequence(F.lit(first), F.lit(first + days - 1))))
    return ahead.select(
        "item_id", F.date_from_unix_date("number").alias("day"), (F.col("median") * F.exp(_expected(F.col("number")))).alias("sell")
    )


def forecast_errors(forecasts: DataFrame, quotes: DataFrame, until: dt.datetime) -> DataFrame:
    """One row: ``quotes`` on forecast days, their mean ``error`` as a logarithm, and ``median_error``, that of each item's earlier median."""
    asks = quotes.distinct().where("sell_price > 0")
    medians = exact_median(asks.where(F.col("ingested_at") < F.lit(until)), ["item_id"], "sell_price")
    seen = asks.select("item_id", "sell_price", utc_day("observed_at").alias("day"))
    scored = seen.join(forecasts, ["item_id", "day"]).join(medians, "item_id")
    return scored.agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(F.abs(F.ln(F.col("sell_price") / F.col("sell")))).alias("error"),
        F.avg(F.abs(F.ln(F.col("sell_price") / F.col("median")))).alias("median_error"),
    )


def forecast_item_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's daily ask in June, expected from what was received before."""
    return forecast_prices(read_raw(spark, base_dir, "quote_records"), LEARN_UNTIL)
