"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{name}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits=6):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, digits) if digits is not None else v
    if hasattr(v, "as_tuple"):
        return round(float(v), digits) if digits is not None else float(v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str], digits: int | None = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, sf_dir: str, sql: str, rel: float = 1e-6) -> None:
    """The Spark DataFrame and the SQL result hold the same rows (as multisets)."""
    left = spark_df.toPandas()
    right = duck(sf_dir, sql)
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    a, b = rows_of(left, cols), rows_of(right, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def assert_rows_close(a: list[tuple], b: list[tuple], rel: float = 1e-7) -> None:
    """Equal row lists, floats compared with a relative tolerance (sums depend on addition order)."""
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
