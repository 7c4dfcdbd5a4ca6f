"""What later exports say about sales, and what sales say about prices.

The star keeps the first exported version of a sale, and the catalogs keep one
price per product.  These reports show what that hides: corrections that never
reached the star, and the prices that products had over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import cents, parse_sale_time
from salesmart.schemas import MONEY


def missed_corrections(exports: DataFrame) -> DataFrame:
    """Sales whose last exported row differs from their first, in (``export_no``, ``row_no``) order.

    Times compare as instants and amounts to the cent; every unreadable time
    counts as missing.  ``in_star`` tells whether the first row had a time, so
    that the star holds the sale.  Only two rows per sale leave each map task.
    """
    version = F.struct(
        parse_sale_time("timestamp").alias("time"), "vendor_id", "product_id", "quantity", cents("amount").alias("amount")
    )
    order = F.struct("export_no", "row_no")
    ends = (
        exports.select("transaction_id", order.alias("_order"), version.alias("_version"))
        .groupBy("transaction_id")
        .agg(F.min_by("_version", "_order").alias("first"), F.max_by("_version", "_order").alias("last"))
    )

    def changed(field: str):
        return (~F.col(f"first.{field}").eqNullSafe(F.col(f"last.{field}"))).alias(field.replace("_id", "") + "_changed")

    return ends.where(~F.col("first").eqNullSafe(F.col("last"))).select(
        "transaction_id",
        F.col("first.time").isNotNull().alias("in_star"),
        F.col("first.time").alias("first_time"),
        F.col("last.time").alias("last_time"),
        changed("vendor_id"),
        changed("product_id"),
        changed("quantity"),
        F.col("first.amount").alias("first_amount"),
        F.col("last.amount").alias("last_amount"),
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Periods of equal price per product, recovered from clean sales.

    A sale's unit price is its amount by quantity, to the cent; sales without a
    product, a positive quantity or an amount are not used.  The most frequent
    unit price of a day, the lowest on a tie, is the product's price that day.
    Days without a used sale neither start nor end a period.  Sales are counted
    per product, day and price first, so windows run over days.
    """
    unit_price = F.round(F.col("amount") / F.col("quantity"), 2).cast(MONEY)
    counts = (
        sales.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0) & F.col("amount").isNotNull())
        .groupBy("product_id", F.to_date("timestamp").alias("day"), unit_price.alias("unit_price"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    daily = counts.groupBy("product_id", "day").agg(
        F.min_by("unit_price", F.struct(-F.col("n"), "unit_price")).alias("unit_price"), F.sum("n").alias("n")
    )
    days = Window.partitionBy("product_id").orderBy("day")
    starts = F.coalesce(F.col("unit_price") != F.lag("unit_price").over(days), F.lit(True))
    return (
        daily.withColumn("_starts", starts.cast("int"))
        .withColumn("_period", F.sum("_starts").over(days))
        .groupBy("product_id", "_period")
        .agg(
            F.min("day").alias("valid_from"),
            F.max("day").alias("valid_to"),
            F.min("unit_price").alias("unit_price"),
            F.sum("n").alias("sales"),
        )
        .drop("_period")
    )
