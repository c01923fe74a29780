"""Running reference SQL in DuckDB and comparing row multisets."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).fetchdf()
    return [tuple(norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.ndarray):
        return tuple(norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    return [f"{x:.6g}" if isinstance(x, float) else str(x) for x in row]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for ra, rb in zip(sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)):
        for x, y in zip(ra, rb):
            if isinstance(x, (float, int)) and isinstance(y, (float, int)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)


def check_against_sql(spark, job, sql: str, data_dir: str, rel: float = 1e-6):
    df = job(spark, data_dir)
    actual = spark_rows(df)
    expected = duck_rows(sql, data_dir, df.columns)
    assert_same_rows(actual, expected, rel)
    return df
