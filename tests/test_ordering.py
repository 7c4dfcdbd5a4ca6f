"""Outputs whose order is part of the result come back in that order."""

from __future__ import annotations

from salesmart.plans import jobs, reports


def _key_nulls_first(value):
    return (value is not None, value.encode("utf-8") if isinstance(value, str) else value)


def test_extract_is_in_id_order(spark, sf001):
    ids = [r.transaction_id for r in jobs.extract_incremental(spark, sf001, cursor=20000).collect()]
    assert ids == sorted(ids) and ids[0] > 20000


def test_options_are_in_name_order(spark, sf001):
    vendors = [(r.vendor_name, r.vendor_id) for r in reports.vendor_options(spark, sf001).collect()]
    assert vendors == sorted(vendors, key=lambda v: (_key_nulls_first(v[0]), v[1]))
    products = [(r.product_name, r.product_id) for r in reports.product_options(spark, sf001).collect()]
    assert products == sorted(products, key=lambda v: (_key_nulls_first(v[0]), v[1]))


def test_rankings_and_series_order(spark, sf001):
    vendors = [(r.revenue, r.vendor_id) for r in reports.top_vendors(spark, sf001).collect()]
    assert vendors == sorted(vendors, key=lambda v: (v[0] is None, -(v[0] or 0), v[1]))
    products = [(r.revenue, r.product_id) for r in reports.top_products(spark, sf001).collect()]
    assert products == sorted(products, key=lambda v: (v[0] is None, -(v[0] or 0), v[1]))
    days = [r.period for r in reports.revenue_by_day(spark, sf001).collect()]
    assert days == sorted(days)
    recent = [r.transaction_id for r in reports.recent_sales(spark, sf001).collect()]
    assert recent == sorted(recent, reverse=True) and len(recent) == 20
