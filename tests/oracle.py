"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("sessions", "leads", "ya_ads", "vk_ads")


def duckdb_connection(data_dir: str, tables=RAW_TABLES):
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def run_sql(data_dir: str, sql: str):
    con = duckdb_connection(data_dir)
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        # Sums of doubles depend on their order in the last digits.
        return float(f"{value:.9g}") if abs(value) > 1 else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False):
    """The DataFrame has the SQL's columns and the same rows (as a multiset, or in order)."""
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    actual = _rows(df.collect())
    expected = _rows(expected)
    if ordered:
        assert actual == expected
    else:
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        assert not missing and not extra, (
            f"{len(actual)} rows vs {len(expected)} expected; "
            f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
        )
