"""Helpers to compare a Spark result with the result of a SQL statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

FEEDS = ("product_feed", "customer_feed", "transaction_feed")


def run_sql(feed_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over views of the feed tables of ``feed_dir``."""
    con = duckdb.connect()
    try:
        for name in FEEDS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, int):
        return ("dec", str(decimal.Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, (dt.date, dt.datetime)):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalized_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, feed_dir: str, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the SQL statement give the same columns and rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = run_sql(feed_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in s_rows] == [tuple(_norm(v) for v in r) for r in d_rows]
        return
    s = normalized_rows(s_rows)
    d = normalized_rows(d_rows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(
            f"rows differ: spark {len(s_rows)} rows, sql {len(d_rows)} rows;\n"
            f"only in spark: {only_s}\nonly in sql: {only_d}"
        )
