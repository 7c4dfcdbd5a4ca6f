"""Withdrawn export files and merged stores, also when a step is repeated or stops half way.  All sales are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from helpers import export_folder
from salesmart import schemas
from salesmart.plans.backlog import load_exports
from salesmart.plans.merging import merge_store, merged_sales
from salesmart.plans.summary import season_to_date
from salesmart.plans.warehouse import Warehouse, new_root
from salesmart.plans.withdrawals import withdraw_export
from salesmart.sources import read_raw

EXPORTS = [
    (1, 1, 5, "2025-08-28T10:00:00", 1, 1, 1, 2.0),
    (2, 1, 5, "2025-08-28T10:00:00", 1, 1, 9, 9.0),  # known before
    (2, 2, 6, "2025-08-29T10:00:00", 2, 1, 1, 3.0),  # sold otherwise in file 3
    (2, 3, 7, "2025-08-29T11:00:00", 2, 1, 1, 4.0),  # nowhere else
    (2, 4, 8, None, 2, 1, 1, 5.0),  # rejected, good in file 3
    (2, 5, 9, "2025-08-29T12:00:00", None, 1, 1, 6.0),  # bad in file 3, good in file 4
    (3, 1, 6, "2025-08-30T10:00:00.000000", None, 1, 2, 3.5),
    (3, 2, 8, "2025-08-30T11:00:00", 2, 1, 1, 5.0),
    (3, 3, 9, "soon", 1, 1, 1, 6.0),
    (3, 4, 9, "2025-08-30T12:00:00", 1, 1, 1, 6.0),
    (4, 1, 9, "2025-08-30T13:00:00", 1, 1, 1, 6.0),
]
SALES = "transaction_id bigint, timestamp timestamp_ntz, vendor_id bigint, product_id bigint, quantity int, amount decimal(18,2)"


class Interrupted(Exception):
    """Raised in the test in place of a crash."""


def _contents(wh: Warehouse) -> dict[str, list]:
    """What the star holds, apart from its generated keys."""
    return {
        "fact": wh.star.sales.drop("sale_order").collect(),
        "times": wh.read("dim_time").drop("time_id").collect(),
        "rejected": wh.read("rejected_sales").collect(),
    }


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw(spark, export_folder(spark, stands=[(1, "Grill"), (2, None)], menu=[(1, "Soup", 1.0)]))


def _loaded(spark, raw, exports) -> Warehouse:
    wh = Warehouse(spark, new_root(spark, "store"))
    load_exports(wh, exports, raw.stands(), raw.menu())
    return wh


@pytest.mark.parametrize("stop_after", [None, "fact_sales", "rejected_sales"])
def test_withdrawn_file_leaves_no_trace(spark, raw, monkeypatch, stop_after):
    exports = spark.createDataFrame(EXPORTS, schemas.SALE_EXPORTS)
    wh, never = _loaded(spark, raw, exports), _loaded(spark, raw, exports.where("export_no != 2"))
    keys = {r.transaction_id: r.sale_id for r in wh.read("fact_sales").collect()}
    replace = Warehouse.replace

    def stop(self, name, rows):
        replace(self, name, rows)
        if name == stop_after:
            raise Interrupted

    if stop_after:
        monkeypatch.setattr(Warehouse, "replace", stop)
        with pytest.raises(Interrupted):
            withdraw_export(wh, exports, 2)
        monkeypatch.undo()
    withdraw_export(wh, exports, 2)

    expected = _contents(never)
    for name, rows in _contents(wh).items():
        assert_same_rows(rows, expected[name])
    now = {r.transaction_id: r.sale_id for r in wh.read("fact_sales").collect()}
    assert now[5] == keys[5] and now[6] == keys[6] and now[8] > max(keys.values())
    unresolved = wh.read("fact_sales").join(wh.read("dim_time"), ["time_id", "timestamp"], "left_anti")
    assert unresolved.isEmpty()
    assert season_to_date(wh).agg(F.max("total_transactions")).first()[0] == len(now)

    def written(self, name, rows):
        raise AssertionError(f"{name} was written again")

    monkeypatch.setattr(Warehouse, "replace", written)
    withdraw_export(wh, exports, 2)
    withdraw_export(wh, exports, 77)


def test_merged_stores_keep_their_ids_apart(spark, monkeypatch):
    def sales(*ids):
        return spark.createDataFrame([(i, datetime(2025, 8, 28, 10), None, 1, 1, Decimal("2.50")) for i in ids], SALES)

    wh = Warehouse(spark, new_root(spark, "merged"))
    assert merge_store(wh, "north", sales(3, 1)) == 2

    append = Warehouse.append

    def stop(self, name, rows):
        if name == "fact_sales":
            append(self, name, rows.where("sale_id = 4"))
            raise Interrupted
        append(self, name, rows)

    monkeypatch.setattr(Warehouse, "append", stop)
    with pytest.raises(Interrupted):
        merge_store(wh, "south", sales(1, 2, 3))
    monkeypatch.undo()
    assert merge_store(wh, "south", sales(1, 2, 3)) == 2
    assert merge_store(wh, "south", sales(1, 2, 3)) == 0 and merge_store(wh, "east", sales()) == 0
    assert merge_store(wh, "north", sales(1, 2, 3)) == 1
    found = {(r.sale_id, r.store, r.source_id) for r in merged_sales(wh).collect()}
    assert found == {(1, "north", 1), (2, "north", 3), (3, "south", 1), (4, "south", 2), (5, "south", 3), (6, "north", 2)}
    assert wh.count("dim_time") == 1
