"""Compare a Spark DataFrame with DuckDB SQL as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("game_schedule", "scoreboard_feed", "teams", "conferences")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_multiset(df: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for row in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in row)] += 1
    return out


def spark_pandas(sdf) -> pd.DataFrame:
    rows = sdf.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=sdf.columns)


def assert_same_rows(sdf, expected: pd.DataFrame) -> None:
    got = spark_pandas(sdf)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = as_multiset(got, list(got.columns)), as_multiset(expected, list(expected.columns))
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark {only_spark}; only in SQL {only_sql}")
