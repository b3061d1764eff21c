"""Comparison of Spark results with the DuckDB reference SQL of a query."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("orig_raw", "perf_raw", "tape_lines")


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def assert_matches(spark_df, sf_dir: str, sql: str):
    """Spark result and SQL result hold the same rows, in any order, with the same columns."""
    cols, expected = duck_rows(sf_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        assert all(_close(x, y) for x, y in zip(a, e)), f"\n spark: {a}\n  duck: {e}"
