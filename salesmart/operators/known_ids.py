"""Sales whose vendor and product the catalogs know, and those where they do not.

Few pairs of ids are unknown, so they are found first, among the distinct pairs
of the sales, and only this short list meets the sales.  A stand with a large
part of all sales therefore never gathers in one task of a join with the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unknown_id_pairs(sales: DataFrame, vendors: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (``vendor_id``, ``product_id``) of ``sales`` with a null or unknown id.

    ``unknown_vendor`` and ``unknown_product`` tell which.  The catalogs hold every id once.
    """
    known_vendors = vendors.select("vendor_id", F.lit(True).alias("_vendor_known"))
    known_products = products.select("product_id", F.lit(True).alias("_product_known"))
    return (
        sales.select("vendor_id", "product_id")
        .distinct()
        .join(known_vendors, "vendor_id", "left")
        .join(known_products, "product_id", "left")
        .select(
            "vendor_id",
            "product_id",
            F.col("_vendor_known").isNull().alias("unknown_vendor"),
            F.col("_product_known").isNull().alias("unknown_product"),
        )
        .where(F.col("unknown_vendor") | F.col("unknown_product"))
    )


def of_known_ids(sales: DataFrame, vendors: DataFrame, products: DataFrame) -> DataFrame:
    """The sales whose vendor and product are both in the catalogs."""
    named = sales.where(F.col("vendor_id").isNotNull() & F.col("product_id").isNotNull())
    unknown = unknown_id_pairs(named, vendors, products).select("vendor_id", "product_id")
    return named.join(unknown, ["vendor_id", "product_id"], "left_anti")
