"""Compare a Spark result with rows computed another way (DuckDB SQL or Python)."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("web_users", "web_products", "web_orders", "web_order_items", "web_reviews",
          "web_events", "web_product_costs", "documents")


# Names of column types in Spark, where they aren't DuckDB's in lower case.
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz", "hugeint": "bigint"}


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_types(root: str, sql: str) -> list[str]:
    """The types of a statement's columns, by their names in Spark."""
    names = [str(t).lower() for t in duck_connection(root).sql(sql).types]
    return [SPARK_TYPES.get(name, name) for name in names]


def duck_rows(root: str, sql: str):
    cur = duck_connection(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, ordered=False):
    cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in expected_cols], (cols, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected_rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
