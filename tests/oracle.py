"""Compare a Spark DataFrame with the result of a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("invoice_feed", "invoice_store", "forecast_log", "card_scans")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        s = pd.Timestamp(v)
        return s.isoformat()
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    return v


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def rows_of(df: pd.DataFrame, columns, digits: int) -> list[tuple]:
    out = [
        tuple(None if _missing(v) else _norm(v, digits) for v in rec)
        for rec in df[list(columns)].itertuples(index=False, name=None)
    ]
    def key(r):
        return tuple((x is None, str(type(x)), (round(x, digits) if isinstance(x, float) else x) if x is not None else 0)
                     for x in r)

    return sorted(out, key=key)


def _same(x, y, digits: int) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=10.0 ** -digits, abs_tol=10.0 ** -digits)
    return x == y


def compare(spark_df, sql: str, tables_dir: str, digits: int = 6) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (doubles rounded to ``digits``)."""
    left = spark_df.toPandas()
    right = duckdb_frame(sql, tables_dir)
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    a, b = rows_of(left, left.columns, digits), rows_of(right, right.columns, digits)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(u, v, digits) for u, v in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, f"{len(a)} rows equal"
