"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str):
    columns, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    got = Counter(rows_of(spark_df))
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}"
    )
