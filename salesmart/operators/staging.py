"""Parsing of staged CSV lines into typed sales, with a quarantine for bad lines.

Input is one row per line: ``file_name``, ``line_no`` (1-based) and ``line``
(the raw text without its line feed).  The rules:

* one trailing carriage return is removed (CRLF files);
* line 1 equal to the header text is a header and skipped;
* fields split on commas; a field wrapped in double quotes is unquoted;
* a good line has six fields; an integer ``transaction_id``; a parseable sale
  time; ``vendor_id``, ``product_id`` and ``quantity`` integers or empty; an
  ``amount`` that is a decimal number or empty.  Integers are an optional
  minus and digits that fit their type.

Every other line goes to the quarantine with the first failing reason:
``fields``, ``id``, ``time`` or ``number``.  Everything runs as column
expressions, line by line, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import parse_sale_time, strip_one_cr

# Header line of a staged batch, in field order.
STAGING_HEADER = "transaction_id,timestamp,vendor_id,product_id,quantity,amount"
STAGING_FIELDS = STAGING_HEADER.split(",")

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _field(i: int) -> Column:
    raw = F.get(F.col("_fields"), i)
    quoted = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
    return F.when(quoted, raw.substr(F.lit(2), F.length(raw) - 2)).otherwise(raw)


def _integer(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def _optional_ok(text: Column, parsed: Column) -> Column:
    return (text == "") | parsed.isNotNull()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Type every staged line and give the reason it is bad (null when good, 'header' for headers)."""
    clean = lines.withColumn("line", strip_one_cr("line")).withColumn("_fields", F.split("line", ",", -1))
    fields = {name: _field(i) for i, name in enumerate(STAGING_FIELDS)}
    typed = clean.withColumns(
        {
            "_n": F.size("_fields"),
            "transaction_id": _integer(fields["transaction_id"], "bigint"),
            "timestamp": parse_sale_time(fields["timestamp"]),
            "vendor_id": _integer(fields["vendor_id"], "bigint"),
            "product_id": _integer(fields["product_id"], "bigint"),
            "quantity": _integer(fields["quantity"], "int"),
            "amount": F.when(fields["amount"].rlike(_DECIMAL), fields["amount"].try_cast("decimal(18,2)")),
            "_v": fields["vendor_id"],
            "_p": fields["product_id"],
            "_q": fields["quantity"],
            "_a": fields["amount"],
        }
    )
    numbers_ok = (
        _optional_ok(F.col("_v"), F.col("vendor_id"))
        & _optional_ok(F.col("_p"), F.col("product_id"))
        & _optional_ok(F.col("_q"), F.col("quantity"))
        & _optional_ok(F.col("_a"), F.col("amount"))
    )
    reason = (
        F.when((F.col("line_no") == 1) & (F.col("line") == STAGING_HEADER), F.lit("header"))
        .when(F.col("_n") != 6, F.lit("fields"))
        .when(F.col("transaction_id").isNull(), F.lit("id"))
        .when(F.col("timestamp").isNull(), F.lit("time"))
        .when(~numbers_ok, F.lit("number"))
    )
    out = typed.withColumn("reason", reason).drop("_fields", "_n", "_v", "_p", "_q", "_a")
    # A later filter on ``reason`` would otherwise be pushed below this
    # projection with every parsed field inlined into it, re-running the split
    # and the regular expressions many times per line.  Re-emitting the row
    # through a one-element generator keeps the parse evaluated once.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def good_lines(classified: DataFrame) -> DataFrame:
    """Well-formed sale lines with their typed fields."""
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "transaction_id", "timestamp", "vendor_id", "product_id", "quantity", "amount"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither the header nor a good sale, with the reason."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "header")).select(
        "file_name", "line_no", "line", "reason"
    )


def duplicate_batches(good: DataFrame) -> DataFrame:
    """Files whose set of sale ids equals that of a file with a smaller name.

    Each file's id set gets an order-free fingerprint (size plus two
    independent 64-bit hash sums of its distinct ids), computed with
    aggregations only, so no file's ids are ever collected into one row.
    Files sharing a fingerprint are then checked exactly against the smallest
    file of the group: sets are equal when both have n ids and share n of them.
    """
    ids = good.select("file_name", "transaction_id").distinct()
    prints = ids.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.xxhash64("transaction_id").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("transaction_id").cast("bigint")).alias("_h2"),
    )
    firsts = prints.groupBy("sales", "_h1", "_h2").agg(F.min("file_name").alias("first_file"))
    candidates = prints.join(firsts, ["sales", "_h1", "_h2"]).where(F.col("file_name") != F.col("first_file"))
    first_ids = ids.select(F.col("file_name").alias("first_file"), "transaction_id")
    shared = (
        candidates.select("file_name", "first_file", "sales")
        .join(ids, "file_name")
        .join(first_ids, ["first_file", "transaction_id"])
        .groupBy("file_name", "first_file", "sales")
        .agg(F.count(F.lit(1)).alias("_shared"))
    )
    return shared.where(F.col("_shared") == F.col("sales")).select("file_name", "first_file", "sales")
