"""The thirty-sale sample: known totals and rankings."""

from __future__ import annotations

import pytest

from helpers import golden_folder
from salesmart.plans import jobs, reports


@pytest.fixture(scope="module")
def golden(spark):
    return golden_folder(spark)


def test_kpis(spark, golden):
    row = reports.sales_snapshot(spark, golden).first()
    assert (row.total_revenue, row.total_transactions, row.average_ticket, row.active_vendors) == (546.0, 30, 18.2, 5)
    assert row.revenue_text == "$546.00" and row.ticket_text == "$18.20"


def test_kpis_for_vendor_and_product_lists(spark, golden):
    row = reports.sales_snapshot(spark, golden, vendor_ids=(1, 2), product_ids=(3, 4)).first()
    assert (row.total_revenue, row.total_transactions, row.active_vendors) == (80.0, 6, 2)


def test_rankings(spark, golden):
    vendors = [(r.vendor_id, r.revenue) for r in reports.top_vendors(spark, golden).collect()]
    assert vendors == [(3, 144.0), (4, 129.0), (5, 105.0), (1, 88.0), (2, 80.0)]
    products = [(r.product_id, r.revenue) for r in reports.top_products(spark, golden).collect()]
    assert products == [(2, 200.0), (4, 156.0), (5, 112.0), (3, 68.0), (1, 10.0)]


def test_pairs_days_and_recent(spark, golden):
    pairs = reports.vendor_product_revenue(spark, golden).collect()
    assert len(pairs) == 17
    best = max(pairs, key=lambda r: r.revenue)
    assert (best.vendor_id, best.product_id, best.revenue) == (3, 2, 128.0)
    assert [tuple(r) for r in reports.revenue_by_day(spark, golden).collect()] == [("2026-05-11", 546.0)]
    assert [r.transaction_id for r in reports.recent_sales(spark, golden).collect()] == list(range(30, 10, -1))


def test_star_counts_and_rerun(spark, golden):
    counts = {r.table_name: (r.first_run, r.second_run) for r in jobs.load_star(spark, golden).collect()}
    assert counts == {"dim_vendor": (5, 0), "dim_product": (5, 0), "dim_time": (30, 0), "fact_sales": (30, 0)}
    bounds = reports.date_bounds(spark, golden).first()
    assert str(bounds.dmin) == str(bounds.dmax) == "2026-05-11"


def test_breakdowns_sum_to_total_without_orphans(spark, golden):
    total = reports.kpi_total_revenue(spark, golden).first()[0]
    for report in (reports.revenue_by_day, reports.top_vendors, reports.top_products, reports.vendor_product_revenue,
                   reports.revenue_by_hour, reports.season_totals):
        column = "total_revenue" if report is reports.season_totals else "revenue"
        assert round(sum(r[column] for r in report(spark, golden).collect()), 2) == total, report.__name__
