"""Physical plans: pruning and pushdown reach the scan, no Python runs, heavy keys combine map-side."""

from __future__ import annotations

import pytest

from helpers import golden_folder
from salesmart.operators import reports as R
from salesmart.operators.filters import SliceFilter
from salesmart.operators.dedupe import without_stored
from salesmart.operators.star import first_sales, parse_transactions, with_time_flag
from salesmart.plans import load
from salesmart.plans.load import load_star
from salesmart.plans.reports import memory_star
from salesmart.plans.warehouse import Warehouse, new_root
from salesmart.sources import read_raw

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"]


def plan(df) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def stored(spark):
    folder = golden_folder(spark)
    raw = read_raw(spark, folder)
    wh = Warehouse(spark, new_root(spark, "plans"))
    load_star(wh, raw.stands(), raw.menu(), raw.transactions())
    return wh


def test_stored_slice_prunes_dates_and_pushes_filters(stored):
    text = plan(R.kpis(stored.star, SliceFilter("2026-05-11", "2026-05-11", vendor_ids=(1, 2))))
    assert "PartitionFilters: [isnotnull(sale_date" in text
    assert "GreaterThanOrEqual(timestamp,2026-05-11T00:00)" in text
    assert "LessThan(timestamp,2026-05-12T00:00)" in text
    assert "In(vendor_id, [1,2])" in text
    assert "dim_time" not in text.split("ReadSchema")[0]


def test_stored_reports_read_only_needed_columns(stored):
    text = plan(R.kpi_total_transactions(stored.star, SliceFilter("2026-05-11")))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("vendor_name" not in s and "product_name" not in s for s in scans)
    assert all("amount" not in s for s in scans)


def test_reports_run_without_python(spark, sf0001):
    star = memory_star(spark, sf0001)
    for report in [R.kpis, R.top_vendors, R.top_products, R.vendor_product_revenue, R.revenue_by_day,
                   R.recent_sales, R.vendor_scorecard, R.ticket_percentiles, R.approx_active_vendors,
                   R.season_totals, R.revenue_by_hour, R.vendor_daily_revenue]:
        text = plan(report(star))
        assert not any(node in text for node in PYTHON_NODES), report.__name__


def test_recent_sales_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan(R.recent_sales(memory_star(spark, sf0001)))


def test_first_row_per_key_combines_before_the_shuffle(spark, sf0001):
    text = plan(R.kpis(memory_star(spark, sf0001)))
    assert "partial_min_by(" in text and "HashAggregate" in text
    assert "hashpartitioning(transaction_id" in text


def _tree(text: str) -> list[str]:
    return text.split("\n\n")[0].splitlines()


def test_breakdowns_aggregate_before_joining_dimensions(spark, sf0001):
    tree = _tree(plan(R.top_vendors(memory_star(spark, sf0001))))
    join = next(i for i, line in enumerate(tree) if "Join" in line)
    assert any("HashAggregate" in line for line in tree[join + 1 :])


def test_loads_do_not_broadcast_stored_keys(spark, monkeypatch):
    plans, materialize = [], load.materialize

    def record(df, *args):
        plans.append(plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(load, "materialize", record)
    raw = read_raw(spark, golden_folder(spark))
    wh = Warehouse(spark, new_root(spark, "plans"))
    for _ in range(2):
        load_star(wh, raw.stands(), raw.menu(), raw.transactions())
    assert len(plans) == 4
    assert all("SortMergeJoin" in text and "BroadcastHashJoin" not in text for text in plans)


def test_sales_meet_stored_ids_without_their_time_text(spark, stored):
    rows = with_time_flag(parse_transactions(read_raw(spark, golden_folder(spark)).transactions()))
    known = stored.read("fact_sales").select("transaction_id")
    assert without_stored(rows, known.where("transaction_id > 1000"), "transaction_id") is rows
    left = without_stored(rows, known.where("transaction_id <= 10"), "transaction_id")
    exchanged = [line for line in plan(first_sales(left)).split("\n\n") if ") Exchange" in line]
    assert exchanged and not any("timestamp#" in line for line in exchanged)
    assert sorted(r.transaction_id for r in first_sales(left).collect()) == list(range(11, 31))
