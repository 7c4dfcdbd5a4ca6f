"""Repairs of a store whose sales table was exported again and again.

The extract follows an id cursor, so a sale that arrives after the cursor has
passed its id is never staged; ``stage_skipped`` finds and stages such sales.
The star keeps the first version of a sale; ``apply_corrections`` brings it into
line with the newest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import cents, parse_sale_time
from salesmart.operators.star import number_sales
from salesmart.plans.extract import run_extract
from salesmart.plans.load import load_dim_time
from salesmart.plans.summary import refresh_daily_summary
from salesmart.plans.warehouse import STAR, Warehouse
from salesmart.plans.writer import single_writer
from salesmart.sources.scratch import materialize, temporary_results
from salesmart.sources.staging import read_csv_batches, write_csv_batch

_VALUES = ("timestamp", "vendor_id", "product_id", "quantity", "amount")


def _order() -> Column:
    return F.struct("export_no", "row_no")


def stage_exports(wh: Warehouse, exports: DataFrame) -> dict[int, int]:
    """Run one extract after each export file, in order; returns the cursor at which each run began."""
    files = exports.select("export_no").distinct().orderBy("export_no").collect()
    return {f.export_no: run_extract(wh, exports.where(F.col("export_no") == f.export_no)).cursor_before for f in files}


def stage_skipped(wh: Warehouse, exports: DataFrame) -> str | None:
    """Stage the first row of every exported sale that no batch holds; returns the batch, or None if there is none.

    The cursor stays where it is.  The batch is named by the last export file, so
    a retry takes its place, and once it is written its sales count as staged.
    """
    staged = read_csv_batches(wh.spark, wh.staging_root()).select("transaction_id")
    row = F.struct(*schemas.TRANSACTIONS.fieldNames())
    first = exports.join(staged, "transaction_id", "left_anti").groupBy("transaction_id").agg(F.min_by(row, _order()).alias("row"))
    skipped = materialize(first.select("row.*"), "skipped-sales")
    if skipped.isEmpty():
        return None
    path = f"{wh.staging_root()}/skipped_until={exports.agg(F.max('export_no')).first()[0]}"
    write_csv_batch(skipped, path)
    return path


def newest_versions(exports: DataFrame) -> DataFrame:
    """The last row with a usable time of every sale, in (``export_no``, ``row_no``) order; other sales are absent."""
    timed = exports.withColumns({"timestamp": parse_sale_time("timestamp"), "amount": cents("amount")}).where("timestamp is not null")
    return timed.groupBy("transaction_id").agg(F.max_by(F.struct(*_VALUES), _order()).alias("new"))


def apply_corrections(wh: Warehouse, exports: DataFrame) -> DataFrame:
    """Give every stored sale the values of its newest version, and add those that were rejected.

    Returns ``sale_id``, ``transaction_id`` and ``change`` (``added``, ``changed``
    or ``same``) of all sales in the fact.  Sales keep their keys; added ones are
    numbered above them.  Instants are added to ``dim_time`` first and the fact is
    replaced in one step, so a correction that was interrupted gives the same star
    when it is repeated.  Without a difference nothing is written.
    """
    with single_writer(wh), temporary_results(wh.spark):
        wh.create([*STAR, "rejected_sales", "daily_summary"])
        wh.finish_append("fact_sales", "sale_id")
        newest = materialize(newest_versions(exports), "newest-versions")
        held = wh.read("fact_sales").select("transaction_id", "sale_id", F.struct(*_VALUES).alias("old"))
        change = (
            F.when(F.col("sale_id").isNull(), "added")
            .when(F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old")), "changed")
            .otherwise("same")
        )
        both = held.join(newest, "transaction_id", "full_outer").withColumn("change", change)
        both = both.select("transaction_id", "sale_id", "change", F.inline(F.array(F.coalesce("new", "old"))))
        both = materialize(both, "compared-sales")
        added = number_sales(both.where("change = 'added'").drop("sale_id"), wh.max_key("fact_sales", "sale_id"))
        sales = materialize(both.where("change != 'added'").unionByName(added), "corrected-sales", lasting=True)
        if not sales.where("change != 'same'").isEmpty():
            load_dim_time(wh, sales.select(F.col("timestamp").alias("instant")))
            keyed = sales.join(wh.read("dim_time").select("time_id", "timestamp", "sale_date"), "timestamp")
            # Bitmaps of active vendors cannot lose one, so the summary starts anew.
            wh.clear("daily_summary")
            wh.replace("fact_sales", keyed)
        rejected = wh.read("rejected_sales")
        if not rejected.join(newest, "transaction_id", "left_semi").isEmpty():
            wh.replace("rejected_sales", rejected.join(newest, "transaction_id", "left_anti"))
    refresh_daily_summary(wh)
    return sales.select("sale_id", "transaction_id", "change")
