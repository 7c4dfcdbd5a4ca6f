"""A load that stopped half way gets the same keys when it is run again; loads only look at what is new."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows
from helpers import export_folder
from salesmart.operators.pricing import sale_time_text
from salesmart.plans.load import load_star
from salesmart.plans.warehouse import Warehouse, new_root
from salesmart.sources import read_raw

SALES = [(i, f"2025-08-30T10:{i % 60:02d}:{i % 7:02d}", 1, 1, 1, float(i)) for i in range(1, 120)]
CATALOG = {"stands": [(1, "Grill")], "menu": [(1, "Soup", 1.0)]}


class Interrupted(Exception):
    """Raised in the test in place of a crash."""


def _load(wh, raw):
    return load_star(wh, raw.stands(), raw.menu(), raw.transactions())


@pytest.mark.parametrize("table, key", [("dim_time", "time_id"), ("fact_sales", "transaction_id")])
def test_interrupted_append_keeps_its_keys(spark, monkeypatch, table, key):
    raw = read_raw(spark, export_folder(spark, transactions=SALES, **CATALOG))
    whole, broken = Warehouse(spark, new_root(spark, "whole")), Warehouse(spark, new_root(spark, "broken"))
    _load(whole, raw)

    append = Warehouse.append

    def half(self, name, rows):
        if name != table:
            return append(self, name, rows)
        append(self, name, rows.where(F.col(key) % 3 == 1))
        raise Interrupted

    monkeypatch.setattr(Warehouse, "append", half)
    with pytest.raises(Interrupted):
        _load(broken, raw)
    monkeypatch.undo()
    _load(broken, raw)
    for name in ("dim_time", "fact_sales"):
        assert_same_rows(broken.read(name).collect(), whole.read(name).collect())


def test_second_load_dedupes_only_new_sales(spark, monkeypatch):
    from salesmart.plans import load

    old = read_raw(spark, export_folder(spark, transactions=SALES[:100], **CATALOG))
    new = read_raw(spark, export_folder(spark, transactions=SALES, **CATALOG))
    wh = Warehouse(spark, new_root(spark, "steady"))
    _load(wh, old)
    written = {}
    store = load.materialize
    monkeypatch.setattr(load, "materialize", lambda df, label="step": written.setdefault(label, store(df, label, lasting=True)))
    assert _load(wh, new).fact_sales == 19
    assert written["fresh-sales"].count() == 19
    assert [r.sale_id for r in wh.read("fact_sales").orderBy("transaction_id").collect()] == list(range(1, 120))


def test_first_row_follows_file_order_over_several_files(spark):
    folder = new_root(spark, "files")
    schema = "transaction_id bigint, timestamp string, vendor_id bigint, product_id bigint, quantity int, amount double"
    for n, amount in enumerate((3.0, 1.0, 2.0)):
        row = spark.createDataFrame([(1, "2025-08-30T10:00:00", 1, 1, 1, amount)], schema)
        row.coalesce(1).write.parquet(f"{folder}/transactions.parquet/part={n}")
    from salesmart.operators.star import first_sales, parse_transactions

    assert [r.amount for r in first_sales(parse_transactions(read_raw(spark, folder).transactions())).collect()] == [3]


def test_sale_time_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        times = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2025-03-09 02:30:00.0405'")
        found = {r[0] for r in times.select(sale_time_text("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {"2025-03-09T02:30:00.000000", "2025-03-09T02:30:00.040500"}


def test_first_rows_carry_their_file_name_once(spark):
    from salesmart.operators.star import first_sales, parse_transactions

    folder = new_root(spark, "parts")
    rows = read_raw(spark, export_folder(spark, transactions=SALES, **CATALOG)).transactions(arrival=False)
    rows.repartition(3).write.parquet(f"{folder}/transactions.parquet")
    first = first_sales(parse_transactions(read_raw(spark, folder).transactions()))
    assert first.count() == len(SALES)
    assert first._jdf.queryExecution().executedPlan().toString().count("partial_min_by(") == 1


def test_load_stores_new_rows_once_before_it_appends_them(spark, monkeypatch):
    from salesmart.operators import keys

    written = []
    monkeypatch.setattr(keys, "materialize", lambda df, label: written.append(label))
    raw = read_raw(spark, export_folder(spark, transactions=SALES, **CATALOG))
    wh = Warehouse(spark, new_root(spark, "once"))
    assert _load(wh, raw).fact_sales == len(SALES) and not written
    assert [r.sale_id for r in wh.read("fact_sales").orderBy("transaction_id").collect()] == list(range(1, len(SALES) + 1))
