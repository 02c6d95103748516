"""Comparing a Spark result with the rows of an expected-result SQL query run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "user_visit_action", "city_info", "product_info", "text_lines", "people_json", "staff",
    "member_cells", "member_updates", "topic_records", "consumer_offsets",
)


def data_dir(scale: str) -> str:
    """Folder of the test tables at ``scale`` (such as ``sf0.01`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value) if value != value.to_integral_value() else int(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalize(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, tables_dir: str) -> int:
    """The DataFrame holds exactly the rows (as a multiset) of ``sql`` over ``tables_dir``."""
    names, rows = spark_rows(df)
    ref_names, ref = duckdb_rows(sql, tables_dir)
    assert names == ref_names, (names, ref_names)
    ref = [tuple(normalize(v) for v in row) for row in ref]
    got, want = Counter(rows), Counter(ref)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{len(rows)} rows vs {len(ref)} expected; extra {extra}; missing {missing}")
    return len(rows)
