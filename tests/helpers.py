"""Helpers for tests: run reference SQL in DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ("campaign_sends", "crm_leads", "invoice_lines", "message_log", "recipient_leads", "template_catalog")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the feed tables of ``data_dir``."""
    con = duckdb.connect()
    try:
        for t in FEED_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_finite"):
        return float(f"{float(v):.9g}")
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def differing(left, right) -> tuple[list[tuple], list[tuple]]:
    """Rows only in one of two results; numbers may differ in the last of nine digits, as sums do."""
    a, b = normalized(left), normalized(right)

    def order(row):
        return [f"{v:.5g}" if isinstance(v, float) else repr(v) for v in row]

    rows = [sorted(rest.elements(), key=order) for rest in (a - b, b - a)]
    close = len(rows[0]) == len(rows[1]) and all(
        x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1.1e-8)
        for pair in zip(*rows) for x, y in zip(*pair))
    return ([], []) if close else (rows[0], rows[1])


def compare(spark_df, data_dir: str, sql: str) -> str | None:
    """None when the Spark result equals the DuckDB result as a multiset, else a description."""
    names, drows = duck_rows(data_dir, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    if names != spark_df.columns:
        return f"columns differ: spark {spark_df.columns} duckdb {names}"
    only_s, only_d = differing(srows, drows)
    if not only_s and not only_d:
        return None
    only_s, only_d = only_s[:5], only_d[:5]
    return f"{len(srows)} spark rows vs {len(drows)} duckdb rows; only spark {only_s}; only duckdb {only_d}"
