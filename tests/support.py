"""Helpers shared by the tests: reference SQL in DuckDB and order-free row comparison."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("assessment_export", "status_norms", "growth_norms", "multipliers")


def data_dir(scale: str) -> str:
    """Folder of one scale of the district tables, under the TEST_DATA_DIR folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over the Parquet tables of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    """The Spark result and the reference SQL give the same columns and the same multiset of rows."""
    columns, expected = duck_rows(sql, tables_dir)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
