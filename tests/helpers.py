"""Build small export folders from rows written in the test."""

from __future__ import annotations

import os
import tempfile

from salesmart import schemas

SCHEMAS = {
    "transactions": schemas.TRANSACTIONS,
    "stands": schemas.STANDS,
    "menu": schemas.MENU,
    "pos_lines": schemas.POS_LINES,
    "staged_csv": schemas.STAGED_LINES,
    "extract_state": schemas.EXTRACT_STATE,
}


def export_folder(spark, **tables) -> str:
    """Write each table's rows, in the given order, as one Parquet file ``<name>.parquet``."""
    folder = tempfile.mkdtemp(prefix="salesmart-exports-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def golden_folder(spark) -> str:
    """Five vendors, five products and thirty sales about a second apart on one day."""
    # Vendor, product and quantity of each sale.
    sales = [
        (3, 3, 4), (1, 3, 1), (2, 5, 4), (5, 3, 4), (3, 2, 4), (2, 2, 2),
        (2, 3, 3), (4, 4, 5), (3, 2, 3), (5, 5, 1), (5, 2, 2), (5, 2, 1),
        (4, 2, 2), (4, 3, 1), (4, 4, 5), (3, 2, 4), (1, 3, 1), (1, 4, 3),
        (2, 3, 2), (5, 4, 2), (1, 5, 3), (1, 5, 1), (4, 3, 1), (4, 4, 4),
        (3, 2, 5), (2, 2, 2), (1, 4, 5), (5, 1, 2), (5, 5, 5), (4, 5, 2),
    ]
    prices = {1: 5.0, 2: 8.0, 3: 4.0, 4: 6.5, 5: 7.0}
    tx = []
    for i, (v, p, q) in enumerate(sales, start=1):
        micro = 944129 + i * 1000
        ts = f"2026-05-11T17:54:{20 + i:02d}.{micro % 1_000_000:06d}"
        tx.append((i, ts, v, p, q, q * prices[p]))
    stands = [(i, f"Stand {i}") for i in range(1, 6)]
    menu = [(i, f"Item {i}", prices[i]) for i in range(1, 6)]
    return export_folder(spark, transactions=tx, stands=stands, menu=menu)
