"""Merging the sales of separate stores, which number them independently, into one star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.dedupe import without_stored
from salesmart.operators.keys import in_key_order
from salesmart.plans.load import load_dim_time
from salesmart.plans.summary import refresh_daily_summary
from salesmart.plans.warehouse import STAR, Warehouse
from salesmart.plans.writer import single_writer
from salesmart.sources.scratch import materialize, temporary_results


def merge_store(wh: Warehouse, store: str, sales: DataFrame) -> int:
    """Add the sales of ``store`` that the merged star does not hold yet; returns how many.

    ``sales`` are clean sales: one row per ``transaction_id``, with ``timestamp``,
    ``vendor_id``, ``product_id``, ``quantity`` and ``amount``.  Each gets a new
    ``sale_id``, which is also its ``transaction_id`` in the merged star.
    ``sale_sources`` keeps the store and the id that it had there.

    Ids are assigned and stored first, and then every sale whose id the fact lacks
    is added, so a merge that was interrupted is completed by another one.
    """
    with single_writer(wh), temporary_results(wh.spark):
        wh.create([*STAR, "sale_sources"])
        wh.finish_append("sale_sources", "sale_id")
        own = F.col("store") == store
        sales = materialize(sales.withColumnRenamed("transaction_id", "source_id"), "store-sales")
        known = wh.read("sale_sources").where(own).select("source_id")
        new = materialize(without_stored(sales.select("source_id"), known, "source_id"), "new-ids")
        if not new.isEmpty():
            placed = in_key_order(new, ["source_id"]).withColumn("store", F.lit(store))
            wh.append_numbered("sale_sources", placed, "sale_id", wh.max_key("sale_sources", "sale_id"))

        absent = without_stored(wh.read("sale_sources").where(own), wh.read("fact_sales").select("sale_id"), "sale_id")
        added = materialize(sales.join(absent.hint("merge"), "source_id"), "merged-sales")
        n = added.count()
        if n:
            load_dim_time(wh, added.select(F.col("timestamp").alias("instant")))
            keyed = added.join(wh.read("dim_time").select("time_id", "timestamp", "sale_date").hint("merge"), "timestamp")
            wh.append("fact_sales", keyed.withColumn("transaction_id", F.col("sale_id")))
    refresh_daily_summary(wh)
    return n


def merged_sales(wh: Warehouse) -> DataFrame:
    """The merged fact with the store of each sale and the id that it has there."""
    return wh.read("fact_sales").join(wh.read("sale_sources"), "sale_id").select(
        "sale_id", "store", "source_id", "timestamp", "vendor_id", "product_id", "quantity", "amount"
    )
