"""Star-schema construction: dimensions, time dimension and sales fact.

The rules, shared by batch loads, incremental loads and streams:

* ``dim_vendor`` / ``dim_product``: one row per catalog id, from the first
  catalog row of that id in file order; later rows never change it.  Prices
  are rounded to the cent.
* ``dim_time``: one row per distinct *parsed* sale instant over all
  transaction rows, with hour, day, month and year.  Null and unparseable
  time text never gets a row.
* ``fact_sales``: per ``transaction_id`` the first row in file order, kept
  only when its time parses ("clean sales"); measures are copied, amounts
  rounded to the cent, unknown or null vendor and product ids kept.  The
  other first rows are rejected with reason ``null_time`` or ``bad_time``.

Reports read the star through ``Star.sales``: the fact with the instant of its
time key, so a date-filtered report never joins the fact to ``dim_time``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cents, parse_sale_time
from salesmart.operators.dedupe import first_per_key
from salesmart.operators.keys import assign_surrogate_keys

# Columns of a sale's first row that the star needs; all fixed-width, so the
# first-row reduction runs as a hash aggregation.
SALE_COLUMNS = ["instant", "time_missing", "vendor_id", "product_id", "quantity", "amount"]


def parse_transactions(transactions: DataFrame) -> DataFrame:
    """Add ``instant``, the parsed sale time (null when null or unparseable)."""
    return transactions.withColumn("instant", parse_sale_time("timestamp"))


def catalog_vendors(stands: DataFrame) -> DataFrame:
    """One row per vendor id: the first stands row of the id in file order."""
    return first_per_key(stands, ["vendor_id"], ["vendor_name"])


def catalog_products(menu: DataFrame) -> DataFrame:
    """One row per product id: the first menu row of the id, price to the cent."""
    first = first_per_key(menu, ["product_id"], ["product_name", "price"])
    return first.withColumn("price", cents("price"))


def first_sales(parsed: DataFrame) -> DataFrame:
    """Per transaction id its first row in file order, with ``rows`` = rows of the id.

    ``time_missing`` tells a null time text from an unparseable one.
    """
    return first_per_key(with_time_flag(parsed), ["transaction_id"], SALE_COLUMNS, copies="rows")


def with_time_flag(parsed: DataFrame) -> DataFrame:
    """Put ``time_missing`` in place of the time text, so that later steps need not move the text."""
    if "time_missing" in parsed.columns:
        return parsed
    return parsed.withColumn("time_missing", F.col("timestamp").isNull()).drop("timestamp")


def clean_sales(first: DataFrame) -> DataFrame:
    """First rows whose time parses; amount rounded to the cent."""
    return first.where(F.col("instant").isNotNull()).withColumn("amount", cents("amount"))


def rejected_sales_rows(first: DataFrame) -> DataFrame:
    """First rows whose time is null (``null_time``) or unparseable (``bad_time``)."""
    reason = F.when(F.col("time_missing"), F.lit("null_time")).otherwise(F.lit("bad_time"))
    return first.where(F.col("instant").isNull()).select("transaction_id", reason.alias("reason"), "rows")


def sale_instants(parsed: DataFrame) -> DataFrame:
    """Distinct parsed instants over all rows, as column ``timestamp``."""
    return parsed.where(F.col("instant").isNotNull()).select(F.col("instant").alias("timestamp")).distinct()


def with_time_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the calendar parts kept in ``dim_time``."""
    c = F.col(ts)
    return df.withColumns(
        {
            "hour": F.hour(c).cast("int"),
            "day": F.dayofmonth(c).cast("int"),
            "month": F.month(c).cast("int"),
            "year": F.year(c).cast("int"),
        }
    )


def number_instants(instants: DataFrame, start_after: int = 0) -> DataFrame:
    """Give distinct instants consecutive ``time_id``s in time order."""
    return with_time_parts(assign_surrogate_keys(instants, ["timestamp"], "time_id", start_after))


def number_sales(sales: DataFrame, start_after: int = 0) -> DataFrame:
    """Give distinct sales consecutive ``sale_id``s in ``transaction_id`` order."""
    return assign_surrogate_keys(sales, ["transaction_id"], "sale_id", start_after)


class MemoryStar:
    """The star that a load into an empty warehouse would build, kept as lazy DataFrames.

    ``transactions`` needs the raw sale columns plus ``_arrival``; if it has no
    ``instant`` column the time text is parsed here.  Reports only touch
    ``sales`` and the two catalog dimensions; ``dim_time`` and ``fact_sales``
    (which number keys and so run a job when first used) are built on demand.
    """

    def __init__(self, stands: DataFrame, menu: DataFrame, transactions: DataFrame):
        self._stands = stands
        self._menu = menu
        self._tx = transactions if "instant" in transactions.columns else parse_transactions(transactions)

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return catalog_vendors(self._stands)

    @cached_property
    def dim_product(self) -> DataFrame:
        return catalog_products(self._menu)

    @cached_property
    def first_sales(self) -> DataFrame:
        return first_sales(self._tx)

    @cached_property
    def clean_sales(self) -> DataFrame:
        return clean_sales(self.first_sales)

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_sales_rows(self.first_sales)

    @cached_property
    def instants(self) -> DataFrame:
        """Distinct parsed sale instants: the ``timestamp`` column of ``dim_time``."""
        return sale_instants(self._tx)

    @cached_property
    def dim_time(self) -> DataFrame:
        return number_instants(self.instants).select(
            "time_id", "timestamp", "hour", "day", "month", "year"
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        keyed = self.clean_sales.join(
            self.dim_time.select("time_id", F.col("timestamp").alias("instant")), "instant"
        )
        numbered = number_sales(keyed.select("transaction_id", "vendor_id", "product_id", "time_id", "quantity", "amount"))
        return numbered.select("sale_id", "transaction_id", "vendor_id", "product_id", "time_id", "quantity", "amount")

    @cached_property
    def sales(self) -> DataFrame:
        """Report view of the fact.  From an empty star ``sale_id`` follows
        ``transaction_id``, so the transaction id itself gives the load order."""
        return self.clean_sales.select(
            F.col("transaction_id").alias("sale_order"),
            "transaction_id",
            F.col("instant").alias("timestamp"),
            "vendor_id",
            "product_id",
            "quantity",
            "amount",
        )
