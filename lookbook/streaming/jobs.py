"""Streaming jobs over the quote feed and wardrobe listings.

Each job is incremental: given a feed path, a checkpoint folder and an
output folder, it processes the files that arrived since its last run and
updates its output. The ``(spark, base_dir)`` functions at the bottom run
a job once over a landing folder in fresh folders under the session's
checkpoint root and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.functions.columns import parse_id_array
from lookbook.operators.relational import best_per_group
from lookbook.plans.market import CURRENT_QUOTE_ORDER, complete_quotes
from lookbook.schemas import QUOTE_RECORDS, WARDROBE_LISTINGS
from lookbook.sources.storage import fresh_dir
from lookbook.sources.tables import table_path
from lookbook.streaming.feeds import FOLD_AFTER, fold_log, latest_by_key, read_feed, read_log, run_available, upsert_log_writer


def current_quotes_update(feed: DataFrame) -> DataFrame:
    """Streaming aggregation: each item's current quote, as changed rows per batch.

    State is one row per item. A late row with an older market time loses
    to the held quote, so it never replaces a newer one; an exact repeat
    changes nothing.
    """
    rows = complete_quotes(feed).select(
        "item_id", "buy_price", "sell_price", "buy_qty", "sell_qty", "observed_at", "ingested_at"
    )
    best = best_per_group(rows, "item_id", CURRENT_QUOTE_ORDER)
    return best.select(
        "item_id",
        F.col("buy_price").alias("buy"),
        F.col("sell_price").alias("sell"),
        "buy_qty",
        "sell_qty",
        "observed_at",
    )


def run_current_quotes(spark: SparkSession, feed_path: str, checkpoint: str, table: str, fold_after: int = FOLD_AFTER) -> None:
    """Upsert newly arrived quotes into the current-quotes table at ``table``."""
    updates = current_quotes_update(read_feed(spark, feed_path, QUOTE_RECORDS))
    run_available(updates.writeStream.outputMode("update").foreachBatch(upsert_log_writer(table)), checkpoint)
    fold_log(spark, table, latest_by_key("item_id"), fold_after)


def read_current_quotes_table(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, table, latest_by_key("item_id"))


def hourly_windows(quotes: DataFrame) -> DataFrame:
    """Per item and UTC market hour: quote count, lowest ask and highest bid."""
    agg = quotes.groupBy("item_id", F.window("observed_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("quotes"), F.min("sell_price").alias("min_sell"), F.max("buy_price").alias("max_buy")
    )
    return agg.select("item_id", F.col("window.start").alias("window_start"), "quotes", "min_sell", "max_buy")


def run_hourly_windows(spark: SparkSession, feed_path: str, checkpoint: str, table: str, fold_after: int = FOLD_AFTER) -> None:
    """Store the windows of each micro-batch; rows may arrive however late, as no state is kept."""
    write = upsert_log_writer(table)
    feed = read_feed(spark, feed_path, QUOTE_RECORDS)
    run_available(feed.writeStream.foreachBatch(lambda batch, n: write(hourly_windows(batch), n)), checkpoint)
    fold_log(spark, table, merge_windows, fold_after)


def merge_windows(log: DataFrame) -> DataFrame:
    return log.groupBy("item_id", "window_start").agg(
        F.sum("quotes").alias("quotes"), F.min("min_sell").alias("min_sell"), F.max("max_buy").alias("max_buy")
    )


def read_hourly_windows(spark: SparkSession, table: str) -> DataFrame:
    """The windows of all micro-batches, merged."""
    return read_log(spark, table, merge_windows)


def run_dedup(spark: SparkSession, feed_path: str, checkpoint: str, table: str, fold_after: int = FOLD_AFTER) -> None:
    """Store the distinct rows of each micro-batch; rows may arrive however late, as no state is kept."""
    write = upsert_log_writer(table)
    feed = read_feed(spark, feed_path, QUOTE_RECORDS)
    run_available(feed.writeStream.foreachBatch(lambda batch, n: write(batch.distinct(), n)), checkpoint)
    fold_log(spark, table, merge_repeats, fold_after)


def merge_repeats(log: DataFrame) -> DataFrame:
    return log.select(*QUOTE_RECORDS.names).distinct()


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    """Each distinct feed row once, also if its copies came in different micro-batches."""
    return read_log(spark, table, merge_repeats)


def wardrobe_latest_update(listings: DataFrame) -> DataFrame:
    """Per (account, kind): latest usable listing, its id count and ids, and failed fetches."""
    parsed = listings.withColumn("ids", parse_id_array("body"))
    usable = (F.col("status") == 200) & F.col("ids").isNotNull()
    latest = F.max(F.when(usable, F.struct("fetched_at", "ids"))).alias("latest")
    failed = F.sum(F.when(usable, 0).otherwise(1)).cast("long").alias("failed_fetches")
    agg = parsed.groupBy("account_id", "kind").agg(latest, failed)
    return agg.select(
        "account_id",
        "kind",
        F.col("latest.fetched_at").alias("fetched_at"),
        F.size("latest.ids").cast("long").alias("ids"),
        "failed_fetches",
        F.col("latest.ids").alias("owned_ids"),
    )


WARDROBE_KEY = ["account_id", "kind"]
latest_wardrobes = latest_by_key(*WARDROBE_KEY)
latest_ownership = latest_by_key(*WARDROBE_KEY, "id")


def ownership_changes(latest: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """``(account_id, kind, id, owned)``: ids that accounts gained or lost between two states of their listings."""
    none = F.array().cast("array<long>")
    before = earlier.select(*WARDROBE_KEY, F.col("owned_ids").alias("had")) if earlier is not None else None
    both = latest.join(before, WARDROBE_KEY, "left") if before is not None else latest.withColumn("had", none)
    had, has = F.coalesce("had", none), F.coalesce("owned_ids", none)
    gained = both.select(*WARDROBE_KEY, F.explode(F.array_except(has, had)).alias("id"), F.lit(True).alias("owned"))
    return gained.unionByName(both.select(*WARDROBE_KEY, F.explode(F.array_except(had, has)).alias("id"), F.lit(False).alias("owned")))


def run_wardrobe_latest(spark: SparkSession, feed_path: str, checkpoint: str, table: str, fold_after: int = FOLD_AFTER) -> None:
    """Keep two tables under ``table`` current: each account's latest listings, and the ids that it owns.

    Of the ids, a micro-batch writes only those gained or lost since the batch before it. A retried batch is compared
    with the same earlier state, so it writes the same changes again.
    """
    listings, ids = f"{table}/listings", f"{table}/ids"

    def write(batch: DataFrame, number: int) -> None:
        upsert_log_writer(listings)(batch, number)
        now = batch.sparkSession.read.schema(batch.schema).parquet(f"{listings}/batch={number}")
        changes = ownership_changes(now, read_log(batch.sparkSession, listings, latest_wardrobes, before=number))
        upsert_log_writer(ids)(changes, number)

    updates = wardrobe_latest_update(read_feed(spark, feed_path, WARDROBE_LISTINGS))
    run_available(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    fold_log(spark, listings, latest_wardrobes, fold_after)
    fold_log(spark, ids, latest_ownership, fold_after)


def read_wardrobe_latest(spark: SparkSession, table: str) -> DataFrame:
    """Each account's latest usable listing of either kind, with its number of failed fetches."""
    latest = read_log(spark, f"{table}/listings", latest_wardrobes)
    return latest.where(F.col("fetched_at").isNotNull()).select(*WARDROBE_KEY, "fetched_at", "ids", "failed_fetches")


def read_owned_ids(spark: SparkSession, table: str) -> DataFrame:
    """``(account_id, kind, id)``: what each account owns by its latest usable listings."""
    return read_log(spark, f"{table}/ids", latest_ownership).where("owned").drop("owned")


def _once(spark: SparkSession, purpose: str):
    root = fresh_dir(spark, purpose)
    return f"{root}/checkpoint", f"{root}/table"


def stream_current_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current quote of every item, maintained by the streaming job."""
    checkpoint, table = _once(spark, "current-quotes")
    run_current_quotes(spark, table_path(base_dir, "quote_records"), checkpoint, table)
    return read_current_quotes_table(spark, table)


def quote_hourly_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly per-item quote windows, maintained by the streaming job."""
    checkpoint, table = _once(spark, "hourly-windows")
    run_hourly_windows(spark, table_path(base_dir, "quote_records"), checkpoint, table)
    return read_hourly_windows(spark, table)


def dedup_quote_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote feed with exact repeats removed, written by the streaming job."""
    checkpoint, table = _once(spark, "dedup-quotes")
    run_dedup(spark, table_path(base_dir, "quote_records"), checkpoint, table)
    return read_deduplicated(spark, table)


def stream_wardrobe_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest usable listing per account and kind, maintained by the streaming job."""
    checkpoint, table = _once(spark, "wardrobe-latest")
    run_wardrobe_latest(spark, table_path(base_dir, "wardrobe_listings"), checkpoint, table)
    return read_wardrobe_latest(spark, table)


def stream_price_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price drop alerts maintained by the streaming job; equal to the batch alerts."""
    from lookbook.streaming.alerts import read_drop_alerts, run_drop_alerts

    root = fresh_dir(spark, "drop-alerts")
    run_drop_alerts(spark, table_path(base_dir, "quote_records"), f"{root}/checkpoint", root)
    return read_drop_alerts(spark, root)
