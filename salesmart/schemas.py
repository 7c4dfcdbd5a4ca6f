"""Declared schemas of every table the library reads or writes.

Schemas are never inferred: raw exports are read with the types below, and the
star is written with them.  Money is ``DECIMAL(18,2)`` inside the star so that
sums are exact and do not depend on how the data is partitioned.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw operational exports, exactly as the sources write them.
STANDS = _schema(("vendor_id", LongType()), ("vendor_name", StringType()))
MENU = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", DoubleType()))
TRANSACTIONS = _schema(
    ("transaction_id", LongType()),
    ("timestamp", StringType()),
    ("vendor_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("amount", DoubleType()),
)
POS_LINES = _schema(
    ("line_id", LongType()),
    ("rung_at", TimestampNTZType()),
    ("vendor_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
)
STAGED_LINES = _schema(("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()))
SALE_EXPORTS = StructType(_schema(("export_no", IntegerType()), ("row_no", LongType())).fields + TRANSACTIONS.fields)
EXTRACT_STATE = _schema(("run_id", LongType()), ("run_at", TimestampNTZType()), ("cursor_text", StringType()))

# Operational catalog tables kept by the warehouse (typed copies of the seeds).
VENDORS = _schema(("vendor_id", LongType()), ("vendor_name", StringType()))
PRODUCTS = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", MONEY))

# Star schema.
DIM_VENDOR = _schema(("vendor_id", LongType()), ("vendor_name", StringType()))
DIM_PRODUCT = _schema(("product_id", LongType()), ("product_name", StringType()), ("price", MONEY))
DIM_TIME = _schema(
    ("time_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("hour", IntegerType()),
    ("day", IntegerType()),
    ("month", IntegerType()),
    ("year", IntegerType()),
)
FACT_SALES = _schema(
    ("sale_id", LongType()),
    ("transaction_id", LongType()),
    ("vendor_id", LongType()),
    ("product_id", LongType()),
    ("time_id", LongType()),
    ("quantity", IntegerType()),
    ("amount", MONEY),
)

# Storage-only columns.  The fact keeps the instant of its time key so that
# date-filtered reports need no fact-to-dim_time join, and both fact_sales and
# dim_time are partitioned by the calendar date of that instant.
FACT_SALES_STORED = StructType(
    FACT_SALES.fields
    + [StructField("timestamp", TimestampNTZType(), True), StructField("sale_date", DateType(), True)]
)
DIM_TIME_STORED = StructType(DIM_TIME.fields + [StructField("sale_date", DateType(), True)])

# Sales that never enter the star, with the reason (null or unparseable time).
REJECTED_SALES = _schema(("transaction_id", LongType()), ("reason", StringType()), ("rows", LongType()))

# Where the sales of a star merged from several stores come from.
SALE_SOURCES = _schema(("sale_id", LongType()), ("store", StringType()), ("source_id", LongType()))

# Partial headline figures: one line per refresh, day and range of vendor ids, whose active ones are a bitmap.
DAILY_SUMMARY = _schema(
    ("sale_date", DateType()),
    ("vendor_range", LongType()),
    ("revenue", DecimalType(38, 2)),
    ("sales", LongType()),
    ("amounts", LongType()),
    ("vendors", BinaryType()),
    ("last_sale_id", LongType()),
)

# Staging lines that are neither a header nor a well-formed sale.
QUARANTINE = _schema(
    ("file_name", StringType()), ("line_no", IntegerType()), ("line", StringType()), ("reason", StringType())
)

# Slice of the star that every report reads.
SLICE_COLUMNS = ["transaction_id", "timestamp", "vendor_id", "product_id", "quantity", "amount"]
