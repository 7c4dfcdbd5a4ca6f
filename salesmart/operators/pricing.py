"""Pricing of till lines and their numbering as new sales.

A till line is priced at its product's current catalog price (the first menu
row of the product in file order, to the cent): ``amount = quantity x price``
exactly, null quantity giving a null amount.  Lines whose product is null,
unknown or unpriced are left out; unknown vendors are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import assign_surrogate_keys
from salesmart.operators.star import catalog_products
from salesmart.schemas import MONEY



def distinct_lines(pos_lines: DataFrame) -> DataFrame:
    """One row per line id; re-sent lines are exact copies, so any copy will do."""
    return pos_lines.dropDuplicates(["line_id"])


def price_lines(pos_lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Priced distinct lines: line_id, rung_at, vendor_id, product_id, quantity, price, amount."""
    prices = catalog_products(menu).where(F.col("price").isNotNull()).select("product_id", "price")
    return (
        distinct_lines(pos_lines)
        .join(prices, "product_id")
        .select(
            "line_id",
            "rung_at",
            "vendor_id",
            "product_id",
            "quantity",
            "price",
            (F.col("quantity") * F.col("price")).cast(MONEY).alias("amount"),
        )
    )


def sale_time_text(moment: str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` of a zone-free time, whatever the session's time zone."""
    text = F.col(moment).cast("timestamp_ntz").cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction)


def as_new_sales(priced: DataFrame, start_after: int) -> DataFrame:
    """Number priced lines as sales above ``start_after`` in (rung_at, line_id) order."""
    numbered = assign_surrogate_keys(priced, ["rung_at", "line_id"], "transaction_id", start_after)
    return numbered.select(
        "transaction_id",
        "line_id",
        sale_time_text("rung_at").alias("timestamp"),
        "vendor_id",
        "product_id",
        "quantity",
        "amount",
    )
