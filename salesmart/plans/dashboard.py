"""One sales dashboard page: every panel for one filter.

The sales of the filter are deduplicated and stored once, with both catalogs,
and all filtered panels are built from that copy.  They therefore agree with
each other, and the exports are not read again for each panel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators import reports as R
from salesmart.operators.filters import SliceFilter
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.sources.scratch import materialize

#: Columns of the page's rows.
PAGE_COLUMNS = {
    "panel": "string",
    "position": "int",
    "metric": "string",
    "transaction_id": "bigint",
    "timestamp": "timestamp_ntz",
    "vendor_id": "bigint",
    "vendor_name": "string",
    "product_id": "bigint",
    "product_name": "string",
    "quantity": "int",
    "value": "double",
}


@dataclass(frozen=True)
class StoredSlice:
    """The sales of one filter and the catalogs, as stored tables that reports read like a star."""

    dim_vendor: DataFrame
    dim_product: DataFrame
    sales: DataFrame


def store_slice(star, flt: SliceFilter = R.NO_FILTER) -> StoredSlice:
    """Store the slice of ``flt`` once."""
    return StoredSlice(
        materialize(star.dim_vendor, "page-vendors"),
        materialize(star.dim_product, "page-products"),
        materialize(R.slice_sales(star, flt), "page-sales"),
    )


def build_page(star, flt: SliceFilter = R.NO_FILTER) -> dict[str, DataFrame]:
    """All panels of the page for one filter; bounds, options and table sizes ignore the filter."""
    own = store_slice(star, flt)
    return {
        "date_bounds": R.date_bounds(star),
        "vendor_options": R.vendor_options(own),
        "product_options": R.product_options(own),
        "row_counts": R.labelled_row_counts(star),
        "kpis": R.sales_snapshot(own),
        "recent_sales": R.recent_sales(own),
        "revenue_by_day": R.revenue_timeline(own),
        "top_vendors": R.top_vendors(own),
        "top_products": R.top_products(own),
        "vendor_product_revenue": R.vendor_product_revenue(own),
    }


def page_summary(page: dict[str, DataFrame]) -> DataFrame:
    """One row per panel: its name and number of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("panel"), "rows") for name, df in page.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _as_page_rows(rows: DataFrame, panel: str, value: str, position: str | None = None, metric: str | None = None) -> DataFrame:
    """Bring a panel into the page's columns; those it lacks are null."""
    own: dict[str, Column] = {c: F.col(c) for c in rows.columns if c in PAGE_COLUMNS}
    own |= {"panel": F.lit(panel), "value": F.col(value)}
    own |= {name: F.col(c) for name, c in (("position", position), ("metric", metric)) if c}
    return rows.select(*[own.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in PAGE_COLUMNS.items()])


def _ranked(rows: DataFrame, key: str) -> DataFrame:
    """Number a ranking by revenue, highest first and nulls last, without one task seeing all rows."""
    ordered = rows.withColumns({"_none": F.col("revenue").isNull(), "_down": -F.col("revenue")})
    return assign_surrogate_keys(ordered, ["_none", "_down", key], "_place")


def page_rows(star, flt: SliceFilter = R.NO_FILTER) -> DataFrame:
    """The contents of the page for one filter, one row per line of its six panels.

    ``position`` counts the lines of a panel in their order; product revenue
    per vendor has no order.  An empty slice leaves the four headline figures, all 0.
    """
    own = store_slice(star, flt)
    figures = ["total_revenue", "total_transactions", "average_ticket", "active_vendors"]
    lines = [F.struct(F.lit(i + 1).alias("_place"), F.lit(f).alias("_name"), F.col(f).cast("double").alias("_figure")) for i, f in enumerate(figures)]
    newest = R.newest_sales(own).withColumn("_place", F.row_number().over(Window.orderBy(F.desc("sale_order"))))
    panels = [
        _as_page_rows(R.kpis(own).select(F.inline(F.array(*lines))), "kpi", "_figure", "_place", "_name"),
        _as_page_rows(newest, "recent_sales", "amount", "_place").withColumns(
            {"vendor_id": F.lit(None).cast("bigint"), "product_id": F.lit(None).cast("bigint")}
        ),
        _as_page_rows(assign_surrogate_keys(R.revenue_by_day(own), ["period"], "_place"), "revenue_by_day", "revenue", "_place", "period"),
        _as_page_rows(_ranked(R.top_vendors(own), "vendor_id"), "top_vendors", "revenue", "_place"),
        _as_page_rows(_ranked(R.top_products(own), "product_id"), "top_products", "revenue", "_place"),
        _as_page_rows(R.vendor_product_revenue(own), "vendor_product_revenue", "revenue"),
    ]
    out = panels[0]
    for panel in panels[1:]:
        out = out.unionByName(panel)
    return out
