"""Keep the growing quote feed affordable by thinning out its old days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.functions.columns import utc_day
from lookbook.plans.market import complete_quotes
from lookbook.schemas import QUOTE_RECORDS
from lookbook.sources.snapshots import publish_snapshot, read_current
from lookbook.sources.storage import fresh_dir
from lookbook.sources.tables import read_raw

# Days from this moment on keep all their quotes.
KEEP_ALL_FROM = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def thin_quotes(quotes: DataFrame, keep_all_from: dt.datetime) -> DataFrame:
    """Distinct quotes from ``keep_all_from`` on, and of each item's earlier days the last, the cheapest and the dearest quote.

    Earlier quotes without a bid or an ask go. An item's current quote is the last one of its day, so it stays.
    Thinning a thinned feed changes nothing. Each day's choice is one aggregate that combines map-side, so
    old quotes are never shuffled whole.
    """
    recent = quotes.where(F.col("observed_at") >= F.lit(keep_all_from)).select(*QUOTE_RECORDS.names).distinct()
    old = complete_quotes(quotes.where(F.col("observed_at") < F.lit(keep_all_from)))
    # Sorts later quotes first. It has every column, so it fixes one choice and the row can be read from it.
    row = F.struct(
        (-F.unix_micros("observed_at")).alias("seen"),
        (-F.unix_micros("ingested_at")).alias("came"),
        *["sell_price", "buy_price", "sell_qty", "buy_qty", "whitelisted"],
    )
    kept = old.groupBy("item_id", utc_day("observed_at").alias("day")).agg(
        F.min(row).alias("last"),
        F.min(F.struct("sell_price", row.alias("row"))).alias("low"),
        F.min(F.struct((-F.col("sell_price")).alias("dear"), row.alias("row"))).alias("high"),
    )
    rows = kept.select("item_id", F.explode(F.array_distinct(F.array("last", "low.row", "high.row"))).alias("q")).select("item_id", "q.*")
    times = {"observed_at": F.timestamp_micros(-F.col("seen")), "ingested_at": F.timestamp_micros(-F.col("came"))}
    return recent.unionByName(rows.withColumns(times).select(*QUOTE_RECORDS.names))


def store_thinned(quotes: DataFrame, root: str, keep_all_from: dt.datetime = KEEP_ALL_FROM) -> str:
    """Write the thinned ``quotes`` as the next snapshot of the feed table at ``root``; return its path.

    ``quotes`` may be the table's current snapshot. Readers see the whole old feed until the new one is complete,
    also when a run fails.
    """
    return publish_snapshot(thin_quotes(quotes, keep_all_from), root)


def thin_old_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote feed with days before June thinned out, written as a stored table and read back."""
    root = fresh_dir(spark, "thinned-quotes")
    store_thinned(read_raw(spark, base_dir, "quote_records"), root)
    return read_current(spark, root, QUOTE_RECORDS)
