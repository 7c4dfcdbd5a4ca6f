"""Sales reports over a star.

Every report takes a star (an object with ``dim_vendor``, ``dim_product``,
``instants`` and ``sales`` DataFrames, see ``MemoryStar`` and ``StoredStar``)
and, where filtered, a ``SliceFilter``.  Amounts are summed exactly as
decimals and returned as doubles.  Breakdowns aggregate on ids first and join
the (unique-keyed) dimensions afterwards, so the join sees one row per group,
not one per sale; Spark decides at run time whether to broadcast a dimension.
Results are lazy; ordering is part of the result where the report defines one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cents_to_double, count_text, currency_text
from salesmart.operators.filters import SliceFilter, filter_by_names, ids_by_name
from salesmart.operators.known_ids import of_known_ids

# Display labels of the star tables; other names are shown as they are.
TABLE_LABELS = {
    "dim_vendor": "Registered vendors",
    "dim_product": "Menu items in catalog",
    "dim_time": "Distinct clock times in history",
    "fact_sales": "Individual sale lines",
}

NO_FILTER = SliceFilter()


def _revenue() -> Column:
    return cents_to_double(F.sum("amount")).alias("revenue")


def slice_sales(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """The fact rows of the slice, with their instant and load order."""
    return flt.apply(star.sales)


def slice_rows(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """The slice as sale rows: transaction_id, timestamp, vendor_id, product_id, quantity, amount."""
    return slice_sales(star, flt).select("transaction_id", "timestamp", "vendor_id", "product_id", "quantity", "amount")


def slice_by_names(star, vendor_names: Iterable[str] = (), product_names: Iterable[str] = ()) -> DataFrame:
    """Sales of the vendors and products carrying the chosen names (no date bounds)."""
    return filter_by_names(
        slice_rows(star), star.dim_vendor, star.dim_product, vendor_names, product_names
    ).select("transaction_id", "timestamp", "vendor_id", "product_id", "quantity", "amount")


def date_bounds(star) -> DataFrame:
    """First and last calendar date in the time dimension; nulls when it is empty."""
    d = F.to_date("timestamp")
    return star.instants.agg(F.min(d).alias("dmin"), F.max(d).alias("dmax"))


def vendor_options(star) -> DataFrame:
    """All vendors by name (binary order, nulls first), then id."""
    return star.dim_vendor.select("vendor_id", "vendor_name").orderBy(
        F.col("vendor_name").asc_nulls_first(), "vendor_id"
    )


def product_options(star) -> DataFrame:
    """All products by name (binary order, nulls first), then id."""
    return star.dim_product.select("product_id", "product_name").orderBy(
        F.col("product_name").asc_nulls_first(), "product_id"
    )


def row_counts(star) -> DataFrame:
    """Unfiltered row count of each of the four star tables."""
    parts = [
        ("dim_vendor", star.dim_vendor),
        ("dim_product", star.dim_product),
        ("dim_time", star.instants),
        ("fact_sales", star.sales),
    ]
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def labelled_row_counts(star) -> DataFrame:
    """Row counts with display labels: ``Area`` and ``Rows``."""
    labels = F.create_map(*[F.lit(x) for kv in TABLE_LABELS.items() for x in kv])
    return row_counts(star).select(
        F.coalesce(F.try_element_at(labels, F.col("table_name")), F.col("table_name")).alias("Area"),
        F.col("row_count").alias("Rows"),
    )


def _kpi_columns() -> list[Column]:
    total = F.sum("amount")
    return [
        cents_to_double(F.coalesce(total, F.lit(0))).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(cents_to_double(total) / F.count("amount"), F.lit(0.0)).alias("average_ticket"),
        F.count_distinct("vendor_id").alias("active_vendors"),
    ]


def kpis(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """The four headline figures of the slice in one row, computed in one pass."""
    return slice_sales(star, flt).agg(*_kpi_columns())


def kpi_total_revenue(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    return kpis(star, flt).select("total_revenue")


def kpi_total_transactions(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    return slice_sales(star, flt).agg(F.count(F.lit(1)).alias("total_transactions"))


def kpi_average_ticket(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    return kpis(star, flt).select("average_ticket")


def kpi_active_vendors(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    return slice_sales(star, flt).agg(F.count_distinct("vendor_id").alias("active_vendors"))


def sales_snapshot(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """KPIs plus display strings such as ``$1,234.50`` and ``12,345``."""
    return kpis(star, flt).select(
        "total_revenue",
        "total_transactions",
        "average_ticket",
        "active_vendors",
        currency_text("total_revenue").alias("revenue_text"),
        count_text("total_transactions").alias("transactions_text"),
        currency_text("average_ticket").alias("ticket_text"),
        count_text("active_vendors").alias("vendors_text"),
    )


def newest_sales(star, flt: SliceFilter = NO_FILTER, limit: int = 20) -> DataFrame:
    """The ``limit`` most recently loaded sales of known vendors and products, with names and ``sale_order``.

    Sales of unknown ids are left out first (``of_known_ids``), and names are
    joined to the newest rows alone.
    """
    known = of_known_ids(slice_sales(star, flt), star.dim_vendor, star.dim_product)
    newest = known.orderBy(F.col("sale_order").desc()).limit(limit)
    named = newest.join(star.dim_vendor.select("vendor_id", "vendor_name"), "vendor_id")
    return named.join(star.dim_product.select("product_id", "product_name"), "product_id")


def recent_sales(star, flt: SliceFilter = NO_FILTER, limit: int = 20) -> DataFrame:
    """The most recently loaded sales of the slice with known vendor and product, newest first."""
    return (
        newest_sales(star, flt, limit)
        .orderBy(F.col("sale_order").desc())
        .select(
            "transaction_id",
            "timestamp",
            "vendor_name",
            "product_name",
            "quantity",
            cents_to_double("amount").alias("amount"),
        )
    )


def revenue_by_day(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Revenue per calendar day with sales, as ``YYYY-MM-DD`` text, ascending."""
    daily = slice_sales(star, flt).groupBy(F.to_date("timestamp").alias("day")).agg(_revenue())
    return daily.orderBy("day").select(F.date_format("day", "yyyy-MM-dd").alias("period"), "revenue")


def revenue_timeline(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """``revenue_by_day`` with the period read back as a date; invalid periods dropped."""
    period = F.col("period")
    as_date = F.when(period.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), period.try_cast("date"))
    return (
        revenue_by_day(star, flt)
        .select(as_date.alias("period"), "revenue")
        .where(F.col("period").isNotNull())
        .orderBy("period")
    )


def revenue_by_hour(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Sales and revenue per hour of day (local sale time), ascending."""
    return (
        slice_sales(star, flt)
        .groupBy(F.hour("timestamp").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sales"), _revenue())
        .orderBy("hour")
    )


def rank_vendors(sales: DataFrame, dim_vendor: DataFrame) -> DataFrame:
    """Revenue per known vendor of ``sales``, highest first (nulls last), ties by id."""
    per_id = sales.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(_revenue())
    return (
        per_id.join(dim_vendor.select("vendor_id", "vendor_name"), "vendor_id")
        .select("vendor_id", "vendor_name", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), "vendor_id")
    )


def top_vendors(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Revenue per known vendor of the slice, highest first; no limit."""
    return rank_vendors(slice_sales(star, flt), star.dim_vendor)


def top_products(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Revenue per known product, highest first (nulls last), ties by id; no limit."""
    per_id = slice_sales(star, flt).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(_revenue())
    return (
        per_id.join(star.dim_product.select("product_id", "product_name"), "product_id")
        .select("product_id", "product_name", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), "product_id")
    )


def vendor_product_revenue(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Revenue per observed (known vendor, known product) pair, long and sparse."""
    per_pair = (
        slice_sales(star, flt)
        .where(F.col("vendor_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("vendor_id", "product_id")
        .agg(_revenue())
    )
    return (
        per_pair.join(star.dim_vendor.select("vendor_id", "vendor_name"), "vendor_id")
        .join(star.dim_product.select("product_id", "product_name"), "product_id")
        .select("vendor_id", "vendor_name", "product_id", "product_name", "revenue")
    )


def vendor_daily_revenue(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Sales count and revenue per known vendor and calendar day."""
    per_day = (
        slice_sales(star, flt)
        .where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), _revenue())
    )
    return per_day.join(star.dim_vendor.select("vendor_id", "vendor_name"), "vendor_id").select(
        "vendor_id", "vendor_name", "day", "sales", "revenue"
    )


def vendor_scorecard(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Per known vendor: revenue, sales, average ticket, product range, first and last sale."""
    total = F.sum("amount")
    per_id = (
        slice_sales(star, flt)
        .where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            cents_to_double(total).alias("revenue"),
            F.count(F.lit(1)).alias("sales"),
            (cents_to_double(total) / F.count("amount")).alias("average_ticket"),
            F.count_distinct("product_id").alias("products"),
            F.min("timestamp").alias("first_sale"),
            F.max("timestamp").alias("last_sale"),
        )
    )
    return per_id.join(star.dim_vendor.select("vendor_id", "vendor_name"), "vendor_id").select(
        "vendor_id", "vendor_name", "revenue", "sales", "average_ticket", "products", "first_sale", "last_sale"
    )


def season_totals(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """The four headline figures per calendar year of sale time."""
    return (
        slice_sales(star, flt)
        .groupBy(F.year("timestamp").cast("int").alias("year"))
        .agg(*_kpi_columns())
        .orderBy("year")
    )


def top_vendors_for_products(
    star, date_start=None, date_end=None, product_names: Iterable[str] = ()
) -> DataFrame:
    """``top_vendors`` over a date range for the products carrying the chosen names."""
    flt = SliceFilter(date_start, date_end)
    names = list(product_names)
    sales = slice_sales(star, flt)
    if names:
        chosen = ids_by_name(star.dim_product, "product_id", "product_name", names)
        sales = sales.join(chosen, "product_id", "left_semi")
    return rank_vendors(sales, star.dim_vendor)


def approx_active_vendors(star, flt: SliceFilter = NO_FILTER, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active vendors per year (1% target error)."""
    return (
        slice_sales(star, flt)
        .groupBy(F.year("timestamp").cast("int").alias("year"))
        .agg(F.approx_count_distinct("vendor_id", rsd).cast("double").alias("active_vendors_estimate"))
        .orderBy("year")
    )


def ticket_percentiles(star, flt: SliceFilter = NO_FILTER, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile amount per known vendor.

    ``percentile_approx`` merges bounded quantile sketches, so a busy vendor is
    summarised partially on every map partition; its rank error is at most
    1/``accuracy`` of the vendor's sales.
    """
    amounts = (
        slice_sales(star, flt)
        .where(F.col("amount").isNotNull() & F.col("vendor_id").isNotNull())
        .select("vendor_id", cents_to_double("amount").alias("amount"))
    )
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    # Sketch per vendor first, then keep vendors of the dimension: the join sees one row per vendor.
    per_vendor = amounts.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_vendor.join(star.dim_vendor.select("vendor_id"), "vendor_id", "left_semi").select(
        "vendor_id", "n", F.col("_q")[0].alias("median_ticket"), F.col("_q")[1].alias("p90_ticket")
    )


def labelled(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Rename columns to their display labels.

    A column without a label shows its name with spaces and a capital letter.
    """
    return df.select(*[F.col(c).alias(labels.get(c, c.replace("_", " ").capitalize())) for c in df.columns])


def labelled_report(
    star, flt: SliceFilter = NO_FILTER, labels: Mapping[str, str] = MappingProxyType({})
) -> dict[str, DataFrame]:
    """The page's tables with display labels: row counts, recent sales and the three rankings.

    ``labels`` maps column names to what the page calls them.
    """
    return {
        "row_counts": labelled_row_counts(star),
        "recent_sales": labelled(recent_sales(star, flt), labels),
        "top_vendors": labelled(top_vendors(star, flt).drop("vendor_id"), labels),
        "top_products": labelled(top_products(star, flt).drop("product_id"), labels),
        "vendor_product_revenue": labelled(vendor_product_revenue(star, flt).drop("vendor_id", "product_id"), labels),
    }


def vendor_hourly_revenue(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Sales and revenue per known vendor and hour of day, for staffing each stand."""
    per_hour = (
        slice_sales(star, flt)
        .where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id", F.hour("timestamp").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sales"), _revenue())
    )
    return per_hour.join(star.dim_vendor.select("vendor_id", "vendor_name"), "vendor_id").select(
        "vendor_id", "vendor_name", "hour", "sales", "revenue"
    )


def peak_hours(star, flt: SliceFilter = NO_FILTER) -> DataFrame:
    """Per calendar day, the hour with the highest revenue (ties: the earlier hour), ascending by day.

    The ranking runs over per-day, per-hour totals (at most 24 rows a day), never over sales.
    """
    from pyspark.sql import Window

    hourly = (
        slice_sales(star, flt)
        .groupBy(F.to_date("timestamp").alias("day"), F.hour("timestamp").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sales"), _revenue())
    )
    best = Window.partitionBy("day").orderBy(F.col("revenue").desc_nulls_last(), "hour")
    return (
        hourly.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("day", "hour", "sales", "revenue")
        .orderBy("day")
    )
