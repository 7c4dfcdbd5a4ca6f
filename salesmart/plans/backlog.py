"""Loads of sales that arrive in pieces: export files one after another, and till backlogs by season."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions import cents_to_double
from salesmart.operators.pricing import as_new_sales, price_lines
from salesmart.plans.extract import run_extract
from salesmart.plans.load import load_star
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import read_table, with_arrival


@dataclass(frozen=True)
class ExportResult:
    """What one export file brought to the star."""

    export_no: int
    rows: int
    new_sales: int
    new_rejected: int
    known_ids: int
    revenue: float


def load_exports(wh: Warehouse, exports: DataFrame, stands: DataFrame, menu: DataFrame) -> list[ExportResult]:
    """Load overlapping export files in ascending ``export_no``; the first row of a sale decides.

    Ids loaded or rejected with an earlier file are known, and no later copy
    changes them.  Loading a file again adds nothing.
    """
    sizes = exports.groupBy("export_no").agg(F.count(F.lit(1)), F.count_distinct("transaction_id")).orderBy("export_no")
    results = []
    for export_no, rows, ids in sizes.collect():
        wh.create(["fact_sales"])
        before = wh.max_key("fact_sales", "sale_id")
        own = with_arrival(exports.where(F.col("export_no") == export_no), F.col("row_no"))
        loaded = load_star(wh, stands, menu, own)
        added = wh.read("fact_sales").where(F.col("sale_id") > before)
        revenue = added.agg(cents_to_double(F.coalesce(F.sum("amount"), F.lit(0)))).first()[0]
        known = ids - loaded.fact_sales - loaded.rejected
        results.append(ExportResult(export_no, rows, loaded.fact_sales, loaded.rejected, known, revenue))
    return results


@dataclass(frozen=True)
class SeasonResult:
    """What one season of till lines added to the store and its star."""

    season: int
    lines: int
    appended: int
    cursor_after: int
    sales_loaded: int
    revenue: float
    fact_rows: int


def backfill_seasons(wh: Warehouse, pos_lines: DataFrame, stands: DataFrame, menu: DataFrame) -> list[SeasonResult]:
    """Append till lines to the stored sales, one calendar year after another, with a cycle after each.

    The store's sales are only appended to.  Each cycle stages and loads what
    lies above the stored cursor, so its cost follows the season, not the store.
    """
    seasons = pos_lines.groupBy(F.year("rung_at").alias("season")).agg(F.count_distinct("line_id")).orderBy("season")
    results = []
    for season, lines in seasons.collect():
        own = pos_lines.where(F.col("rung_at").between(_moment(f"{season}-01-01"), _moment(f"{season}-12-31 23:59:59.999999")))
        start = wh.max_key("transactions", "transaction_id", unique=False)
        new = materialize(as_new_sales(price_lines(own, menu), start), "season-sales")
        appended, revenue = new.agg(F.count(F.lit(1)), cents_to_double(F.coalesce(F.sum("amount"), F.lit(0)))).first()
        if appended:
            wh.append("transactions", new)
        stored = read_table(wh.spark, wh.path("transactions"), schemas.TRANSACTIONS)
        extracted = run_extract(wh, stored)
        loaded = load_star(wh, stands, menu, stored.where(F.col("transaction_id") > extracted.cursor_before))
        results.append(
            SeasonResult(season, lines, appended, start + appended, loaded.fact_sales, revenue, wh.count("fact_sales"))
        )
    return results


def _moment(text: str):
    return F.lit(text).cast("timestamp_ntz")
