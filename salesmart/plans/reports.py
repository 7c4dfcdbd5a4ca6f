"""Report jobs over the star built from a folder of raw exports.

Each function takes a SparkSession and the folder holding the raw exports
(``stands``, ``menu``, ``transactions`` ...), builds the star a load into an
empty warehouse would produce (lazily, see ``MemoryStar``) and returns the
report as a lazy DataFrame with the report's columns.  Filtered reports take
the slice parameters ``date_start``, ``date_end``, ``vendor_ids`` and
``product_ids``; all default to "no filter".
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import reports as R
from salesmart.operators.filters import SliceFilter
from salesmart.operators.star import MemoryStar
from salesmart.sources import read_raw


def memory_star(spark: SparkSession, source_dir: str) -> MemoryStar:
    """The star of the raw exports in ``source_dir``, as lazy DataFrames."""
    raw = read_raw(spark, source_dir)
    return MemoryStar(raw.stands(), raw.menu(), raw.transactions())


def _slice(date_start=None, date_end=None, vendor_ids: Iterable[int] = (), product_ids: Iterable[int] = ()):
    return SliceFilter(date_start, date_end, tuple(vendor_ids), tuple(product_ids))


def filter_date_range(spark: SparkSession, source_dir: str, date_start=None, date_end=None) -> DataFrame:
    """Sales whose calendar date lies in the inclusive range (reversed ranges swapped)."""
    return R.slice_rows(memory_star(spark, source_dir), _slice(date_start, date_end))


def filter_vendor_product(
    spark: SparkSession, source_dir: str, date_start=None, date_end=None, vendor_ids=(), product_ids=()
) -> DataFrame:
    """The report slice: date range plus optional vendor and product id lists."""
    return R.slice_rows(memory_star(spark, source_dir), _slice(date_start, date_end, vendor_ids, product_ids))


def filter_by_name(spark: SparkSession, source_dir: str, vendor_names=(), product_names=()) -> DataFrame:
    """Sales of every vendor and product id carrying the chosen names."""
    return R.slice_by_names(memory_star(spark, source_dir), vendor_names, product_names)


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.date_bounds(memory_star(spark, source_dir))


def vendor_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.vendor_options(memory_star(spark, source_dir))


def product_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.product_options(memory_star(spark, source_dir))


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.row_counts(memory_star(spark, source_dir))


def labelled_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.labelled_row_counts(memory_star(spark, source_dir))


def _filtered(report):
    def run(spark: SparkSession, source_dir: str, date_start=None, date_end=None, vendor_ids=(), product_ids=()):
        return report(memory_star(spark, source_dir), _slice(date_start, date_end, vendor_ids, product_ids))

    run.__name__ = report.__name__
    run.__doc__ = report.__doc__
    return run


kpi_total_revenue = _filtered(R.kpi_total_revenue)
kpi_total_transactions = _filtered(R.kpi_total_transactions)
kpi_average_ticket = _filtered(R.kpi_average_ticket)
kpi_active_vendors = _filtered(R.kpi_active_vendors)
sales_snapshot = _filtered(R.sales_snapshot)
recent_sales = _filtered(R.recent_sales)
revenue_by_day = _filtered(R.revenue_by_day)
revenue_timeline = _filtered(R.revenue_timeline)
revenue_by_hour = _filtered(R.revenue_by_hour)
top_vendors = _filtered(R.top_vendors)
top_products = _filtered(R.top_products)
vendor_product_revenue = _filtered(R.vendor_product_revenue)
vendor_daily_revenue = _filtered(R.vendor_daily_revenue)
vendor_scorecard = _filtered(R.vendor_scorecard)
season_totals = _filtered(R.season_totals)
approx_active_vendors = _filtered(R.approx_active_vendors)
ticket_percentiles = _filtered(R.ticket_percentiles)
vendor_hourly_revenue = _filtered(R.vendor_hourly_revenue)
peak_hours = _filtered(R.peak_hours)


def top_vendors_for_products(
    spark: SparkSession, source_dir: str, date_start=None, date_end=None, product_names=()
) -> DataFrame:
    """Vendors ranked by revenue for the products chosen by name, over a date range."""
    return R.top_vendors_for_products(memory_star(spark, source_dir), date_start, date_end, product_names)
