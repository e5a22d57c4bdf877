"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW = ["item_records", "wardrobe_listings", "mini_defs", "buy_orders", "quote_records", "quote_responses", "report_requests"]


def run_duckdb(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in RAW:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    for c in pdf.columns:
        pdf[c] = pdf[c].astype(object).where(pdf[c].notna(), None)
    return rows_of(pdf, df.columns)


def duck_rows(base_dir: str, sql: str, columns, date_columns=()) -> list[tuple]:
    """DuckDB rows; ``date_columns`` come back from pandas as midnight timestamps and are turned into dates."""
    pdf = run_duckdb(base_dir, sql)
    for c in date_columns:
        pdf[c] = pdf[c].map(lambda v: None if v is None or v is pd.NaT else pd.Timestamp(v).date())
    for c in pdf.columns:
        pdf[c] = pdf[c].astype(object).where(pdf[c].notna(), None)
    return rows_of(pdf, columns)
