"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("interactions", "interaction_csv", "shelf_events", "user_id_map", "book_id_map",
          "book_genres", "book_factors", "user_factors")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        # nullable integer columns come back as floats from one engine
        return int(v) if float(v).is_integer() and abs(v) < 2**53 else float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize("UTC").value if v.tzinfo is None else v.tz_convert("UTC").value
    if hasattr(v, "isoformat") and not isinstance(v, (int, float, str)):
        ts = pd.Timestamp(v)
        return ts.tz_localize("UTC").value if ts.tzinfo is None else ts.tz_convert("UTC").value
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[list(cols)].itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a = sorted(_rows(got, cols), key=_key)
    b = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"{x} != {y}"
