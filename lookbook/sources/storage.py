"""Where jobs keep durable intermediate state.

Checkpoints, stream state and written snapshots live under the session's
``spark.checkpoint.dir``, which on a cluster must name a shared folder.
Only a local-mode session without that setting falls back to a fresh
private temporary folder, so single-machine runs and tests work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="lookbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize_counted(df: DataFrame, purpose: str = "table") -> tuple[DataFrame, int]:
    """Write ``df`` once as Parquet under the work root; return the copy and its row count.

    This cuts the lineage like ``checkpoint()``, which, when eager, runs the
    plan twice: once for its count and again to write the files. Here the
    plan runs once: the row count is observed by the write job itself, and
    the copy is read back with the known schema, so no job reads its
    footers. Later scans of the copy prune columns and push filters down,
    and the planner sees real file sizes. It lives in the shared folder, so
    a lost executor loses nothing. A retried task can only raise the
    observed count, never lower it, so it stays an upper bound.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    seen = Observation(f"{purpose}-rows")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(seen.get["rows"])


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the work root and read it back."""
    return materialize_counted(df, purpose)[0]
