"""Data-quality reports over the raw exports and a loaded star.

They make visible what the load rules silently decide: which sales are
rejected, which copies disagree, which sales point at unknown catalog ids and
which amounts do not match the catalog price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cents, cursor_value, parse_sale_time
from salesmart.operators.dedupe import first_per_key
from salesmart.operators.known_ids import unknown_id_pairs
from salesmart.operators.star import catalog_products, clean_sales, first_sales, parse_transactions

RAW_SALE_COLUMNS = ["transaction_id", "timestamp", "vendor_id", "product_id", "quantity", "amount"]


def rejected_sales(transactions: DataFrame) -> DataFrame:
    """Per reason (``null_time``, ``bad_time``): ids whose first row was rejected, and their rows."""
    first = first_sales(parse_transactions(transactions)).where(F.col("instant").isNull())
    reason = F.when(F.col("time_missing"), F.lit("null_time")).otherwise(F.lit("bad_time"))
    return first.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("ids"), F.sum("rows").cast("bigint").alias("rows")
    )


def normalize_timestamps(transactions: DataFrame) -> DataFrame:
    """Per distinct time text (null included): its parsed instant and row count."""
    return transactions.groupBy(F.col("timestamp").alias("text")).agg(F.count(F.lit(1)).alias("rows")).select(
        "text", parse_sale_time("text").alias("parsed"), "rows"
    )


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """One row per transaction id: its first row, the number of copies and whether copies differ."""
    return first_per_key(
        transactions, ["transaction_id"], RAW_SALE_COLUMNS[1:], copies="copies", differing="differing"
    )


def dedupe_catalog(stands: DataFrame, menu: DataFrame) -> DataFrame:
    """First row per vendor id and per product id, with copies and a conflict flag."""
    vendors = first_per_key(
        stands.withColumn("price", F.lit(None).cast("decimal(18,2)")),
        ["vendor_id"],
        ["vendor_name", "price"],
        copies="copies",
        differing="conflicting",
    ).select(
        F.lit("vendor").alias("kind"),
        F.col("vendor_id").alias("id"),
        F.col("vendor_name").alias("name"),
        "price",
        "copies",
        "conflicting",
    )
    products = first_per_key(
        menu.withColumn("price", cents("price")),
        ["product_id"],
        ["product_name", "price"],
        copies="copies",
        differing="conflicting",
    ).select(
        F.lit("product").alias("kind"),
        F.col("product_id").alias("id"),
        F.col("product_name").alias("name"),
        "price",
        "copies",
        "conflicting",
    )
    return vendors.unionByName(products)


def orphan_sales(transactions: DataFrame, stands: DataFrame, menu: DataFrame) -> DataFrame:
    """Clean sales whose vendor or product id is null or absent from the catalogs."""
    sales = clean_sales(first_sales(parse_transactions(transactions)))
    unknown = unknown_id_pairs(sales, stands.select("vendor_id").distinct(), menu.select("product_id").distinct())
    pair = unknown.select(
        F.col("vendor_id").alias("_vendor"), F.col("product_id").alias("_product"), "unknown_vendor", "unknown_product"
    )
    same = F.col("vendor_id").eqNullSafe(F.col("_vendor")) & F.col("product_id").eqNullSafe(F.col("_product"))
    return sales.join(pair, same).select(
        "transaction_id", "vendor_id", "product_id", "amount", "unknown_vendor", "unknown_product"
    )


def amount_mismatches(transactions: DataFrame, menu: DataFrame) -> DataFrame:
    """Clean sales whose amount (to the cent) differs from quantity x first catalog price."""
    sales = clean_sales(first_sales(parse_transactions(transactions))).where(
        F.col("quantity").isNotNull() & F.col("amount").isNotNull()
    )
    prices = catalog_products(menu).where(F.col("price").isNotNull()).select("product_id", "price")
    priced = sales.join(prices, "product_id").withColumn(
        "expected", (F.col("quantity") * F.col("price")).cast("decimal(18,2)")
    )
    return priced.where(F.col("amount") != F.col("expected")).select(
        "transaction_id",
        "product_id",
        "quantity",
        "amount",
        "price",
        "expected",
        (F.col("amount") - F.col("expected")).cast("decimal(18,2)").alias("difference"),
    )


def star_integrity(dim_vendor: DataFrame, dim_product: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """Seven integrity checks of a loaded star and their violation counts (0 means sound)."""

    def repeated(df: DataFrame, col: str, name: str) -> DataFrame:
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return counts.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")

    def missing(key: str, dim: DataFrame, name: str) -> DataFrame:
        # Counted per id first: the join sees one row per id, however many sales a busy one has.
        per_id = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        absent = per_id.join(dim.select(key), key, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
        return absent.select(F.lit(name).alias("check_name"), "violations")

    parts = [
        repeated(fact, "sale_id", "dup_sale_id"),
        repeated(fact, "transaction_id", "dup_transaction_id"),
        repeated(dim_time, "time_id", "dup_time_id"),
        repeated(dim_time, "timestamp", "dup_timestamp"),
        missing("time_id", dim_time, "unresolved_time"),
        missing("vendor_id", dim_vendor, "orphan_vendor"),
        missing("product_id", dim_product, "orphan_product"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cursor_history(extract_state: DataFrame) -> DataFrame:
    """Stored cursors as numbers (blank is 0), with ``reset`` where the cursor went backwards.

    The history holds one row per extract run, so ordering it globally is cheap.
    """
    from pyspark.sql import Window

    runs = extract_state.dropDuplicates(["run_id"]).select(
        "run_id", "run_at", cursor_value("cursor_text").alias("cursor")
    )
    prev = F.lag("cursor").over(Window.orderBy("run_id"))
    return runs.select(
        "run_id", "run_at", "cursor", F.coalesce(F.col("cursor") < prev, F.lit(False)).alias("reset")
    ).orderBy("run_id")


def latest_cursor(extract_state: DataFrame) -> DataFrame:
    """One row, ``cursor``: the stored cursor of the highest run id (0 when there is none)."""
    latest = extract_state.agg(F.max_by("cursor_text", "run_id").alias("_text"), F.count(F.lit(1)).alias("_runs"))
    return latest.select(
        F.when(F.col("_runs") == 0, F.lit(0).cast("bigint")).otherwise(cursor_value("_text")).alias("cursor")
    )
