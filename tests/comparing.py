"""Run reference SQL and compare results as bags of rows."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["transactions", "stands", "menu", "pos_lines", "staged_csv", "extract_state", "sale_exports"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str, sql: str) -> list[tuple]:
    """Run reference SQL over the exports of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected):
    a, e = as_bag(actual), as_bag(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
