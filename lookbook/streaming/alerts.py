"""Price drop alerts maintained from the quote feed as a stream.

An alert depends on the quote before it in market-time order, and late
rows change predecessors, so alerts are recomputed where the new rows
land. Rows are kept in a table partitioned by market day (one file per
day per batch) and grouped into market-hour buckets for the work. Each
micro-batch:

1. appends its distinct rows to the row table;
2. brings a per-(item, hour) summary holding each hour's last quote up to date;
3. recomputes, for every (item, hour) it touched and the item's next
   non-empty hour (whose first row may have gained a new predecessor),
   the complete alert set of that hour, taking the previous non-empty
   hour's last quote as the first row's predecessor;
4. writes those sets to an upsert log that replaces a bucket's set.

The summary is split into parts by item, and a micro-batch reads only the parts
of its own items. Work per batch is bounded by the hours the batch touches, so an item
carrying a large share of the feed never puts its whole history in one
task, and retries are harmless: rows are de-duplicated on read and every
log folder is named by its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookbook.functions.columns import MICROS_PER_HOUR
from lookbook.plans.market import DROP_ALERT_DENOMINATOR, DROP_ALERT_NUMERATOR
from lookbook.schemas import QUOTE_RECORDS
from lookbook.streaming.feeds import FOLD_AFTER, fold_log, latest_by_key, read_feed, read_log, run_available, upsert_log_writer

ROW_COLUMNS = ["item_id", "observed_at", "ingested_at", "sell_price"]
ORDER = ["observed_at", "ingested_at", "sell_price"]
# An item's market hour, with its day, by which stored rows are partitioned.
BUCKET = ["item_id", "day", "bucket"]
ALERT_COLUMNS = ["item_id", "observed_at", "ingested_at", "prev_sell", "sell", "drop"]

HOURS_PER_DAY = 24
# Parts of the summary. Their numbers are the only thing that a micro-batch brings to the driver.
PARTS = 64


def _hour(ts="observed_at"):
    return F.floor(F.unix_micros(F.col(ts)) / MICROS_PER_HOUR).cast("long")


def _day_of_bucket():
    return F.floor(F.col("bucket") / HOURS_PER_DAY).cast("long")


def _latest_per_key(df: DataFrame, keys) -> DataFrame:
    newest = df.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return df.join(newest, [*keys, "batch"], "left_semi")


def _part_of_item():
    return F.pmod(F.xxhash64("item_id"), F.lit(PARTS)).cast("int")


latest_hours = latest_by_key("item_id", "bucket")


def latest_alerts(log: DataFrame) -> DataFrame:
    return _latest_per_key(log, ["item_id", "bucket"])


def read_summary(spark: SparkSession, path: str, parts: list[int], before: int) -> DataFrame:
    """Last quote of every (item, hour) in some parts of the summary, as it was before a batch."""
    return read_log(spark, path, lambda log: latest_hours(log.where(F.col("part").isin(parts))), before)


def bucket_alerts(rows: DataFrame) -> DataFrame:
    """Alerts of the rows of some (item, hour) buckets, which hold their bucket's carried predecessor as ``carry``."""
    within = Window.partitionBy(*BUCKET).orderBy(*ORDER)
    seq = rows.withColumn("_lag", F.lag("sell_price").over(within)).withColumn("_first", F.row_number().over(within) == 1)
    seq = seq.withColumn("prev_sell", F.when(F.col("_first"), F.col("carry")).otherwise(F.col("_lag")))
    hit = (F.col("prev_sell") > 0) & (F.col("sell_price") * DROP_ALERT_DENOMINATOR <= F.col("prev_sell") * DROP_ALERT_NUMERATOR)
    return seq.where(hit).select(
        "item_id",
        "bucket",
        "observed_at",
        "ingested_at",
        "prev_sell",
        F.col("sell_price").alias("sell"),
        (1 - F.col("sell_price") / F.col("prev_sell")).alias("drop"),
    )


def alert_batch_writer(root: str):
    """``foreachBatch`` function maintaining the row, summary and alert tables under ``root``."""
    rows_path, summary_path, alerts_path = f"{root}/rows", f"{root}/summary", f"{root}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Rows are dealt by hour once. Repeats are dropped, the rows written and the buckets listed where they are.
        rows = batch.where(F.col("sell_price").isNotNull()).select(*ROW_COLUMNS).withColumn("bucket", _hour())
        new = rows.withColumn("day", _day_of_bucket()).repartition("day", "bucket").distinct().persist()
        if new.isEmpty():
            new.unpersist()
            return
        new.write.mode("append").partitionBy("day").parquet(rows_path)
        touched = new.groupBy(*BUCKET).agg(F.max(F.struct(*ORDER)).alias("last")).persist()
        parts = [r.part for r in touched.select(_part_of_item().alias("part")).distinct().collect()]
        summary = touched.select("item_id", "bucket", "last")
        earlier = read_summary(spark, summary_path, parts, batch_id)
        if earlier is not None:
            known = earlier.select(*summary.columns).join(touched.select("item_id", "bucket"), ["item_id", "bucket"], "left_semi")
            summary = summary.unionByName(known).groupBy("item_id", "bucket").agg(F.max("last").alias("last"))
        split = summary.withColumn("part", _part_of_item()).repartition("part")
        split.write.mode("overwrite").partitionBy("part").parquet(f"{summary_path}/batch={batch_id}")

        items = touched.select("item_id").distinct()
        current = read_summary(spark, summary_path, parts, batch_id + 1).join(items, "item_id", "left_semi")
        marked = current.join(touched.select("item_id", "bucket", F.lit(True).alias("new")), ["item_id", "bucket"], "left")
        by_item = Window.partitionBy("item_id").orderBy("bucket")
        links = marked.select(
            "item_id", "bucket", "new", F.lag("last.sell_price").over(by_item).alias("carry"), F.lag("new").over(by_item).alias("after_new")
        )
        redo = links.where("new or after_new").select("item_id", _day_of_bucket().alias("day"), "bucket", "carry").persist()
        redo_rows = spark.read.parquet(rows_path).join(redo, BUCKET).distinct()
        alerts = bucket_alerts(redo_rows)
        markers = redo.select("item_id", "bucket", *[F.lit(None).alias(c) for c in ALERT_COLUMNS[1:]])
        typed = alerts.select("item_id", "bucket", *ALERT_COLUMNS[1:])
        out = typed.unionByName(markers.select(*[F.col(c).cast(typed.schema[c].dataType) for c in typed.columns]))
        upsert_log_writer(alerts_path)(out, batch_id)
        for kept in (new, touched, redo):
            kept.unpersist()

    return write


def run_drop_alerts(spark: SparkSession, feed_path: str, checkpoint: str, root: str, fold_after: int = FOLD_AFTER) -> None:
    """Process newly arrived feed files and update the alert tables under ``root``."""
    feed = read_feed(spark, feed_path, QUOTE_RECORDS)
    run_available(feed.writeStream.foreachBatch(alert_batch_writer(root)), checkpoint)
    fold_log(spark, f"{root}/summary", latest_hours, fold_after, ["part"])
    fold_log(spark, f"{root}/alerts", latest_alerts, fold_after)


def read_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current alerts: each (item, hour) bucket's most recently computed set."""
    return read_log(spark, f"{root}/alerts", latest_alerts).where(F.col("sell").isNotNull()).select(*ALERT_COLUMNS)
