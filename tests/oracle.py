"""Helpers to compare a Spark result with the same question asked in SQL on an embedded engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "vendor_master", "purchase_orders", "goods_receipts", "invoices", "payments", "po_changes", "vendor_loads",
]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required setting)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def sql_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, tables: str, sql: str) -> list[str]:
    """Differences between the Spark result and the SQL result (column names, then rows as multisets)."""
    problems = []
    cols, expected = sql_rows(tables, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = [tuple(r) for r in spark_df.collect()]
    if len(got) != len(expected):
        problems.append(f"row count differs: spark={len(got)} sql={len(expected)}")
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in expected)
    if a == b:
        return problems
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    only_a = sorted((a - b).elements(), key=key)
    only_b = sorted((b - a).elements(), key=key)
    unmatched = []
    for ra, rb in zip(only_a, only_b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            unmatched.append((ra, rb))
    if len(only_a) != len(only_b) or unmatched:
        problems.append(f"{len(only_a)} spark-only and {len(only_b)} sql-only rows; first: "
                        f"{(only_a[:2], only_b[:2])}")
    return problems
