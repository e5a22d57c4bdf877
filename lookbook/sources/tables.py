"""Readers for the landed raw tables.

Each raw table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Reads always use the declared schema, so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookbook.schemas import RAW_TABLES

# Column that tells when a row was received.
RECEIVED_AT = {
    "item_records": "fetched_at",
    "wardrobe_listings": "fetched_at",
    "buy_orders": "created",
    "quote_records": "ingested_at",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema=None, columns=None) -> DataFrame:
    """Read a stored Parquet table, whole or only the given columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def read_raw(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read one of the raw landed tables with its declared schema."""
    return scan_table(spark, table_path(base_dir, name), RAW_TABLES[name], columns)


def read_received(spark: SparkSession, base_dir: str, name: str, before: dt.datetime | None = None) -> DataFrame:
    """A raw table as it was at ``before``: only rows received until then. Without a time, all rows.

    ``mini_defs`` has no times and always counts whole.
    """
    rows = read_raw(spark, base_dir, name)
    return rows.where(F.col(RECEIVED_AT[name]) < F.lit(before)) if before and name in RECEIVED_AT else rows
