"""A daily summary beside the star, from which the headline figures of any date range follow.

Each refresh adds one line per day and range of vendor ids for the sales loaded
since the last one: revenue, counts, and the active vendors as a bitmap.  Sums
add up and bitmaps merge, so figures of any range are exact without reading a
sale again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.warehouse import Warehouse
from salesmart.plans.writer import single_writer


def refresh_daily_summary(wh: Warehouse) -> int:
    """Add the sales that the summary lacks; returns the last sale key it covers.

    New sales have keys above all earlier ones, so only they are read, and a
    refresh that is run again adds nothing.  The lines of a refresh are one file,
    which is there as a whole or not at all.
    """
    wh.create(["daily_summary", "fact_sales"])
    with single_writer(wh):
        covered = wh.read("daily_summary").agg(F.max("last_sale_id")).first()[0] or 0
        last = wh.max_key("fact_sales", "sale_id")
        if last > covered:
            sales = wh.read("fact_sales").where((F.col("sale_id") > covered) & (F.col("sale_id") <= last))
            lines = sales.groupBy("sale_date", F.bitmap_bucket_number("vendor_id").alias("vendor_range")).agg(
                F.sum("amount").alias("revenue"),
                F.count(F.lit(1)).alias("sales"),
                F.count("amount").alias("amounts"),
                F.bitmap_construct_agg(F.bitmap_bit_position("vendor_id")).alias("vendors"),
                F.lit(last).alias("last_sale_id"),
            )
            wh.append("daily_summary", lines.repartition(1))
    return last


def figures(lines: DataFrame, *by: str) -> DataFrame:
    """The four headline figures of summary lines, for each value of ``by``."""
    ranges = lines.groupBy(*by, "vendor_range").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("sales").alias("sales"),
        F.sum("amounts").alias("amounts"),
        F.bitmap_count(F.bitmap_or_agg("vendors")).alias("vendors"),
    )
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("double")
    return ranges.groupBy(*by).agg(
        revenue.alias("total_revenue"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("total_transactions"),
        F.coalesce(F.try_divide(revenue, F.sum("amounts")), F.lit(0.0)).alias("average_ticket"),
        F.coalesce(F.sum("vendors"), F.lit(0)).alias("active_vendors"),
    )


def season_to_date(wh: Warehouse) -> DataFrame:
    """For each day with sales the figures from 1 January of its year to its end."""
    lines = wh.read("daily_summary")
    days = lines.select(F.col("sale_date").alias("day"), F.year("sale_date").alias("year")).distinct()
    so_far = lines.withColumn("year", F.year("sale_date")).join(days, "year").where("sale_date <= day")
    return figures(so_far, "day")
