"""Taking an export file that was loaded by mistake back out of a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cents, parse_sale_time
from salesmart.operators.star import number_sales
from salesmart.plans.load import load_dim_time
from salesmart.plans.summary import refresh_daily_summary
from salesmart.plans.warehouse import STAR, Warehouse
from salesmart.plans.writer import single_writer
from salesmart.sources.scratch import materialize, temporary_results

_VALUES = ("timestamp", "vendor_id", "product_id", "quantity", "amount")


def _differ(one: DataFrame, other: DataFrame) -> bool:
    return not one.exceptAll(other).unionByName(other.exceptAll(one)).isEmpty()


def _next_versions(exports: DataFrame, export_no: int) -> DataFrame:
    """Sales that file ``export_no`` decided, each with its first row in a later file.

    ``new`` is null if no later file holds the sale.  ``reason`` tells why that row
    is no sale, and ``rows`` counts the sale's rows in its file.
    """
    file = F.col("export_no")
    earlier = exports.where(file < export_no).select("transaction_id")
    decided = exports.where(file == export_no).select("transaction_id").distinct().join(earlier, "transaction_id", "left_anti")
    time = parse_sale_time("timestamp")
    reason = F.when(F.col("timestamp").isNull(), "null_time").when(time.isNull(), "bad_time")
    version = F.struct(time.alias("timestamp"), "vendor_id", "product_id", "quantity", cents("amount").alias("amount"))
    per_file = (
        exports.where(file > export_no)
        .join(decided, "transaction_id", "left_semi")
        .groupBy("transaction_id", "export_no")
        .agg(F.min_by(F.struct(version.alias("new"), reason.alias("reason")), "row_no").alias("first"), F.count("*").alias("rows"))
    )
    later = per_file.groupBy("transaction_id").agg(F.min_by(F.struct("first.*", "rows"), "export_no").alias("next"))
    return decided.join(later, "transaction_id", "left").select("transaction_id", "next.*")


def withdraw_export(wh: Warehouse, exports: DataFrame, export_no: int) -> None:
    """Leave a star loaded from ``exports``, file after file, as if file ``export_no`` had never arrived.

    Only sales that this file decided change: each takes the values of its first
    row in a later file, is rejected if that row has no usable time, or goes if
    there is none.  Sales that were held keep their keys; sales that the file had
    kept rejected are numbered above them.  Instants and rejections that only the
    file brought go too.

    Every table is replaced in one step, and only if it differs, so a withdrawal
    that was interrupted is completed by another one and a repeated one writes nothing.
    """
    with single_writer(wh), temporary_results(wh.spark):
        wh.create([*STAR, "rejected_sales", "daily_summary"])
        wh.finish_append("fact_sales", "sale_id")
        decided = materialize(_next_versions(exports, export_no), "decided-sales")
        if decided.isEmpty():
            _drop_instants(wh, exports, export_no)
            return

        fact = wh.read("fact_sales")
        held = materialize(fact.join(decided, "transaction_id", "left_semi").select("sale_id", "transaction_id", *_VALUES), "held-sales")
        valid = decided.where("new is not null and reason is null").select("transaction_id", "new.*")
        kept = valid.join(held.select("transaction_id", "sale_id"), "transaction_id")
        added = valid.join(held, "transaction_id", "left_anti")
        added = number_sales(added, wh.max_key("fact_sales", "sale_id"))
        sales = materialize(kept.unionByName(added).select(*held.columns), "next-sales")
        if _differ(sales, held):
            load_dim_time(wh, sales.select(F.col("timestamp").alias("instant")))
            keyed = sales.join(wh.read("dim_time").select("time_id", "timestamp", "sale_date"), "timestamp")
            # Bitmaps of active vendors cannot lose one, so the summary starts anew.
            wh.clear("daily_summary")
            wh.replace("fact_sales", fact.join(decided, "transaction_id", "left_anti").unionByName(keyed))

        rejected = wh.read("rejected_sales")
        now = decided.where("reason is not null").select("transaction_id", "reason", "rows")
        if _differ(now, rejected.join(decided, "transaction_id", "left_semi")):
            wh.replace("rejected_sales", rejected.join(decided, "transaction_id", "left_anti").unionByName(now))
        _drop_instants(wh, exports, export_no)
    refresh_daily_summary(wh)


def _drop_instants(wh: Warehouse, exports: DataFrame, export_no: int) -> None:
    """Take the instants that only file ``export_no`` brought out of ``dim_time``, unless a sale has one."""
    times = exports.select("export_no", parse_sale_time("timestamp").alias("timestamp"))
    own, others = times.where(F.col("export_no") == export_no), times.where(F.col("export_no") != export_no)
    gone = own.select("timestamp").distinct().join(others, "timestamp", "left_anti").join(wh.read("fact_sales"), "timestamp", "left_anti")
    gone = materialize(gone, "gone-instants")
    stored = wh.read("dim_time")
    if not stored.join(gone, "timestamp", "left_semi").isEmpty():
        wh.replace("dim_time", stored.join(gone, "timestamp", "left_anti"))
