"""Streaming sources and the change log shared by the stream jobs.

Feeds are landing folders (or glob patterns) of Parquet files read with a
declared schema; each run picks up the files not yet recorded in its
checkpoint. Results are kept as a merge-on-read log: every micro-batch writes
its rows to ``batch=<id>`` under the table folder, replacing that folder if
the batch is retried, and readers merge them, for keyed tables by keeping
the row of the highest batch per key. Offsets, state and the log together
make a restarted stream neither lose nor double-count rows.

So that reads don't grow with the number of batches, a log is folded from time to
time: the merged rows of all batches up to one are written as a base, and readers
use the newest complete base and the batches after it. Folded batches are left in
place, so readers under way and failed folds do no harm. Remove them once
no reader needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lookbook.operators.relational import best_per_group
from lookbook.sources.snapshots import complete_snapshots, numbered_folders, publish_snapshot, read_current

# A log is folded at the end of a run once so many batches came after its base.
FOLD_AFTER = 20

# Turns the rows of several batches, with their ``batch``, into those of the table, with or without ``batch``.
Merge = Callable[[DataFrame], DataFrame]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def upsert_log_writer(table_path: str):
    """``foreachBatch`` function appending a micro-batch's changed rows to the log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch={batch_id}")

    return write


def latest_by_key(*keys: str) -> Merge:
    """Keeps the row of the highest batch for each key."""
    return lambda log: best_per_group(log, list(keys), [("batch", "desc")])


def _base_root(table_path: str, upto: int) -> str:
    # Spark skips names that begin with an underscore, so a base is no part of the log.
    return f"{table_path.rstrip('/')}/_base/upto={upto}"


def _newest_base(spark: SparkSession, table_path: str, before: int | None = None) -> int | None:
    """The last batch in the newest complete base, of those that end before batch ``before``."""
    ends = numbered_folders(spark, f"{table_path.rstrip('/')}/_base", "upto=")
    ends = [n for n in sorted(ends, reverse=True) if before is None or n < before]
    return next((n for n in ends if complete_snapshots(spark, _base_root(table_path, n))), None)


def _loose_batches(spark: SparkSession, table_path: str, base: int | None, before: int | None = None) -> list[int]:
    """Complete batches after the base."""
    written = numbered_folders(spark, table_path, "batch=")
    return sorted(n for n, complete in written.items() if complete and (base is None or n > base) and (before is None or n < before))


def read_log(spark: SparkSession, table_path: str, merge: Merge, before: int | None = None) -> DataFrame | None:
    """Current rows of a log, or those from before a batch; None if nothing was written by then."""
    base = _newest_base(spark, table_path, before)
    loose = _loose_batches(spark, table_path, base, before)
    parts = []
    if base is not None:
        parts.append(read_current(spark, _base_root(table_path, base)).withColumn("batch", F.lit(base)))
    if loose:
        root = table_path.rstrip("/")
        rows = spark.read.option("basePath", root).parquet(*[f"{root}/batch={n}" for n in loose])
        parts.append(rows.withColumn("batch", F.col("batch").cast("int")))
    if not parts:
        return None
    return merge(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])).drop("batch")


def fold_log(spark: SparkSession, table_path: str, merge: Merge, fold_after: int = FOLD_AFTER, partition_by: Sequence[str] = ()) -> bool:
    """Fold all batches of a log into a new base, if at least ``fold_after`` came after the last one."""
    loose = _loose_batches(spark, table_path, _newest_base(spark, table_path))
    if len(loose) < max(1, fold_after):
        return False
    publish_snapshot(read_log(spark, table_path, merge, before=loose[-1] + 1), _base_root(table_path, loose[-1]), partition_by)
    return True


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` next time."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    q.stop()
