"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if type(v) is datetime.date:  # DuckDB's dates arrive as timestamps
        return pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    left = spark_df.toPandas()
    right = duck(data_dir, sql)
    cols = list(left.columns)
    assert list(right.columns) == cols, (list(right.columns), cols)
    lr, rr = rows(left, cols), rows(right, cols)
    assert len(lr) == len(rr), (len(lr), len(rr))
    for a, b in zip(lr, rr):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if x == y:
                continue
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
