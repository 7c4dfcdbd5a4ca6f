"""Runnable jobs over a folder of raw exports.

Each function takes a SparkSession and the folder holding the raw exports and
returns a DataFrame.  Jobs that write (loads, extracts, staging) do so into a
fresh warehouse under ``spark.checkpoint.dir`` and return what they read back
from it, so the result reflects what was actually stored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators import quality as Q
from salesmart.operators import reports as R
from salesmart.operators import staging as S
from salesmart.operators import versions as V
from salesmart.operators.filters import SliceFilter
from salesmart.operators.forecast import forecast_units, units_per_day
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.operators.pricing import as_new_sales, price_lines
from salesmart.operators.star import MemoryStar, parse_transactions
from salesmart.plans import corrections, elt, merging, summary, withdrawals
from salesmart.plans.backlog import backfill_seasons, load_exports
from salesmart.plans.dashboard import build_page, page_rows, page_summary
from salesmart.plans.extract import commit_cursor, rows_above, run_extract, stored_cursor
from salesmart.plans.load import load_dim_product as _load_dim_product
from salesmart.plans.load import load_dim_time as _load_dim_time
from salesmart.plans.load import load_dim_vendor as _load_dim_vendor
from salesmart.plans.load import load_star as _load_star
from salesmart.plans.reports import memory_star
from salesmart.plans.warehouse import OPERATIONAL, STAR, Warehouse, new_root
from salesmart.sources import read_raw
from salesmart.sources.scratch import materialize
from salesmart.sources.staging import read_csv_batches, write_csv_batch
from salesmart.sources.tables import with_arrival


def _warehouse(spark: SparkSession, label: str, source_dir: str | None = None, with_state: bool = False) -> Warehouse:
    wh = Warehouse(spark, new_root(spark, label))
    if with_state:
        wh.create(["extract_state"])
        wh.append("extract_state", read_raw(spark, source_dir).extract_state())
    return wh


# ---------------------------------------------------------------- scans and extract


def scan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored sales row with the declared schema, unchanged."""
    return read_raw(spark, source_dir).transactions(arrival=False)


def extract_incremental(spark: SparkSession, source_dir: str, cursor: int = 0) -> DataFrame:
    """Raw sales rows with an id above ``cursor``, in id order."""
    return rows_above(scan_transactions(spark, source_dir), cursor)


def extract_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """One extract step: stored cursor, rows above it, new cursor."""
    wh = _warehouse(spark, "extract", source_dir, with_state=True)
    r = run_extract(wh, scan_transactions(spark, source_dir))
    return spark.createDataFrame(
        [(r.cursor_before, r.rows_extracted, r.cursor_after)], "cursor_before bigint, rows_extracted bigint, cursor_after bigint"
    )


def stage_csv(spark: SparkSession, source_dir: str, cursor: int = 0) -> DataFrame:
    """Write the rows above ``cursor`` as one CSV batch and read the batch back."""
    wh = _warehouse(spark, "stage")
    rows = rows_above(scan_transactions(spark, source_dir), cursor)
    path = f"{wh.staging_root()}/batch_from={cursor}"
    if rows.isEmpty():
        return spark.createDataFrame([], schemas.TRANSACTIONS)
    write_csv_batch(rows, path)
    return read_csv_batches(spark, path)


def extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One extract run from the stored cursor history; returns the extracted rows."""
    wh = _warehouse(spark, "extract", source_dir, with_state=True)
    tx = scan_transactions(spark, source_dir)
    r = run_extract(wh, tx)
    if not r.rows_extracted:
        return spark.createDataFrame([], schemas.TRANSACTIONS)
    return rows_above(tx, r.cursor_before, r.cursor_after)


class _InterruptedRun(RuntimeError):
    """Raised on purpose to stop a run between two of its writes."""


def extract_after_crash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerun an extract that stopped after staging but before its cursor commit.

    Returns everything staged afterwards, read back: each row above the start
    cursor exactly as often as the source holds it.
    """
    wh = _warehouse(spark, "extract", source_dir, with_state=True)
    tx = scan_transactions(spark, source_dir)

    def stop(_):
        raise _InterruptedRun("stopped between staging and cursor commit")

    try:
        run_extract(wh, tx, after_staging=stop)
    except _InterruptedRun:
        pass
    run_extract(wh, tx)
    if not wh.exists("staging"):
        return spark.createDataFrame([], schemas.TRANSACTIONS)
    return read_csv_batches(spark, wh.staging_root())


def cursor_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract cursor history as numbers, with resets marked."""
    return Q.cursor_history(read_raw(spark, source_dir).extract_state())


# ---------------------------------------------------------------- star loads


def _sources(spark: SparkSession, source_dir: str):
    raw = read_raw(spark, source_dir)
    return raw.stands(), raw.menu(), raw.transactions()


def load_dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load vendors into an empty dim_vendor twice; returns dim_vendor."""
    wh = _warehouse(spark, "star")
    wh.create(STAR)
    stands = read_raw(spark, source_dir).stands()
    _load_dim_vendor(wh, stands)
    _load_dim_vendor(wh, stands)
    return wh.read("dim_vendor")


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load products into an empty dim_product twice; returns dim_product."""
    wh = _warehouse(spark, "star")
    wh.create(STAR)
    menu = read_raw(spark, source_dir).menu()
    _load_dim_product(wh, menu)
    _load_dim_product(wh, menu)
    return wh.read("dim_product")


def load_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load sale instants into an empty dim_time twice; returns dim_time."""
    wh = _warehouse(spark, "star")
    wh.create(STAR)
    parsed = parse_transactions(read_raw(spark, source_dir).transactions())
    _load_dim_time(wh, parsed)
    _load_dim_time(wh, parsed)
    return wh.star.dim_time


def assign_sale_keys(spark: SparkSession, source_dir: str, start_after: int = 0) -> DataFrame:
    """Consecutive keys above ``start_after`` for the distinct transaction ids, in id order."""
    ids = read_raw(spark, source_dir).transactions(arrival=False).select("transaction_id").distinct()
    return assign_surrogate_keys(ids, ["transaction_id"], "sale_id", start_after)


def _loaded(spark: SparkSession, source_dir: str, label: str = "star") -> Warehouse:
    wh = _warehouse(spark, label)
    stands, menu, tx = _sources(spark, source_dir)
    _load_star(wh, stands, menu, tx)
    return wh


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star from empty, then again; returns fact_sales."""
    wh = _warehouse(spark, "star")
    stands, menu, tx = _sources(spark, source_dir)
    _load_star(wh, stands, menu, tx)
    _load_star(wh, stands, menu, tx)
    return wh.star.fact_sales


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star from empty and again: rows each run added per table."""
    wh = _warehouse(spark, "star")
    stands, menu, tx = _sources(spark, source_dir)
    first = _load_star(wh, stands, menu, tx)
    second = _load_star(wh, stands, menu, tx)
    rows = [(t, getattr(first, t), getattr(second, t)) for t in STAR]
    return spark.createDataFrame(rows, "table_name string, first_run bigint, second_run bigint")


def load_star_incremental(spark: SparkSession, source_dir: str, split: int | None = None) -> DataFrame:
    """Load ids up to ``split`` (default: the lower median distinct id), then everything."""
    wh = _warehouse(spark, "star")
    stands, menu, tx = _sources(spark, source_dir)
    if split is None:
        ids = tx.select("transaction_id").distinct()
        numbered = assign_surrogate_keys(ids, ["transaction_id"], "_n")
        n = numbered.count()
        split = numbered.where(F.col("_n") == (n + 1) // 2).first()[0] if n else 0
    _load_star(wh, stands, menu, tx.where(F.col("transaction_id") <= F.lit(int(split))))
    _load_star(wh, stands, menu, tx)
    return wh.read("fact_sales").select(
        "sale_id", "transaction_id", "timestamp", "time_id", "vendor_id", "product_id", "quantity", "amount"
    )


def star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integrity checks of the star loaded from empty."""
    star = _loaded(spark, source_dir).star
    return Q.star_integrity(star.dim_vendor, star.dim_product, star.dim_time, star.fact_sales)


def elt_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One extract-and-load cycle from the stored cursor history."""
    wh = _warehouse(spark, "elt", source_dir, with_state=True)
    stands, menu, tx = _sources(spark, source_dir)
    r = elt.elt_cycle(wh, stands, menu, tx)
    row = (r.extract.rows_extracted, r.extract.cursor_before, r.extract.cursor_after, r.load.fact_sales, r.load.rejected)
    return spark.createDataFrame(
        [row], "rows_extracted bigint, cursor_before bigint, cursor_after bigint, sales_loaded bigint, rejected bigint"
    )


def catch_up_cycles(spark: SparkSession, source_dir: str, per_cycle: int = 100_000) -> DataFrame:
    """Bounded extract-and-load cycles until the cursor reaches the newest sale."""
    wh = _warehouse(spark, "elt", source_dir, with_state=True)
    stands, menu, tx = _sources(spark, source_dir)
    cycles = elt.catch_up(wh, stands, menu, tx, per_cycle)
    rows = [(i + 1, c.extract.rows_extracted, c.extract.cursor_after) for i, c in enumerate(cycles)]
    return spark.createDataFrame(rows, "cycle int, rows_extracted bigint, cursor_after bigint")


def rebuild_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a cycle, then rebuild star, staging and cursor in place from the sources."""
    wh = _warehouse(spark, "elt", source_dir, with_state=True)
    sources = _sources(spark, source_dir)
    elt.elt_cycle(wh, *sources)
    elt.rebuild(wh, *sources)
    return wh.star.fact_sales


def load_star_two_writers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two loads of the same tables that start together on an empty star; the star afterwards."""
    wh = _warehouse(spark, "star")
    sources = _sources(spark, source_dir)
    with ThreadPoolExecutor(2) as writers:
        for load in [writers.submit(_load_star, wh, *sources) for _ in range(2)]:
            load.result()
    return wh.star.fact_sales


def _store_sizes(wh: Warehouse) -> dict[str, int]:
    rows = {name: wh.count(name) for name in OPERATIONAL + STAR}
    return rows | {"staging": read_csv_batches(wh.spark, wh.staging_root()).count(), "cursor": stored_cursor(wh)}


def reset_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a store with all sales and run a cycle, then reset it; sizes before and after."""
    wh = _warehouse(spark, "store")
    stands, menu, tx = _sources(spark, source_dir)
    elt.setup_database(wh, stands, menu)
    wh.append("transactions", tx)
    elt.elt_cycle(wh, stands, menu, tx)
    before = _store_sizes(wh)
    elt.reset_store(wh, stands, menu)
    after = _store_sizes(wh)
    return spark.createDataFrame([(area, n, after[area]) for area, n in before.items()], "area string, before bigint, after bigint")


def _load_in_ranges(wh: Warehouse, sources: tuple[DataFrame, ...], loads: int, after_load: Callable[[], None] = lambda: None) -> None:
    """Load the star in several runs, each with the next higher range of sale ids."""
    stands, menu, tx = sources
    low, high = tx.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    step = -(-((high or 0) - (low or 0) + 1) // loads)
    for n in range(loads):
        first = F.lit((low or 0) + n * step)
        _load_star(wh, stands, menu, tx.where((F.col("transaction_id") >= first) & (F.col("transaction_id") < first + step)))
        after_load()


def compact_star(spark: SparkSession, source_dir: str, loads: int = 4) -> DataFrame:
    """Fill a star in several loads and merge its files; every sale with its stand and product afterwards."""
    wh = _warehouse(spark, "star")
    _load_in_ranges(wh, _sources(spark, source_dir), loads)
    elt.compact_star(wh)
    sales = wh.read("fact_sales").join(wh.star.dim_vendor, "vendor_id", "left").join(wh.star.dim_product, "product_id", "left")
    return sales.select(
        "sale_id", "transaction_id", "timestamp", "vendor_id", "vendor_name", "product_id", "product_name", "price", "quantity", "amount"
    )


def season_to_date(spark: SparkSession, source_dir: str, loads: int = 4) -> DataFrame:
    """Headline figures from 1 January to each day with sales, from the summary that every load keeps current."""
    wh = _warehouse(spark, "star")
    _load_in_ranges(wh, _sources(spark, source_dir), loads, lambda: summary.refresh_daily_summary(wh))
    return summary.season_to_date(wh)


def setup_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create and seed a store twice; table sizes after setup."""
    wh = _warehouse(spark, "store")
    raw = read_raw(spark, source_dir)
    elt.setup_database(wh, raw.stands(), raw.menu())
    counts = elt.setup_database(wh, raw.stands(), raw.menu())
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def seed_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the catalogs twice; the stored catalogs afterwards."""
    wh = _warehouse(spark, "store")
    raw = read_raw(spark, source_dir)
    elt.seed_catalog(wh, raw.stands(), raw.menu())
    elt.seed_catalog(wh, raw.stands(), raw.menu())
    vendors = wh.read("vendors").select(
        F.lit("vendor").alias("kind"),
        F.col("vendor_id").alias("id"),
        F.col("vendor_name").alias("name"),
        F.lit(None).cast("decimal(18,2)").alias("price"),
    )
    products = wh.read("products").select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("product_name").alias("name"), "price"
    )
    return vendors.unionByName(products)


# ---------------------------------------------------------------- quality


def rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.rejected_sales(read_raw(spark, source_dir).transactions())


def normalize_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.normalize_timestamps(read_raw(spark, source_dir).transactions(arrival=False))


def dedupe_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.dedupe_transactions(read_raw(spark, source_dir).transactions())


def dedupe_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir)
    return Q.dedupe_catalog(raw.stands(), raw.menu())


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir)
    return Q.orphan_sales(raw.transactions(), raw.stands(), raw.menu())


def amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir)
    return Q.amount_mismatches(raw.transactions(), raw.menu())


def missed_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales that a later export corrected, although the star keeps their first version."""
    return V.missed_corrections(read_raw(spark, source_dir).sale_exports())


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price periods of every product, recovered from its sales."""
    return V.price_history(memory_star(spark, source_dir).sales)


def forecast_demand(
    spark: SparkSession, source_dir: str, first_day: date = date(2026, 8, 27), last_day: date = date(2026, 9, 7)
) -> DataFrame:
    """Units of each product to expect per day of a fair, from the seasons of earlier years, beside those sold."""
    daily = materialize(units_per_day(memory_star(spark, source_dir).sales), "units-per-day")
    return forecast_units(daily, first_day, last_day)


# ---------------------------------------------------------------- staging lines


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.classify_lines(read_raw(spark, source_dir).staged_lines())


def read_staging_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good staged sale lines, typed; bad lines go to the quarantine side table."""
    wh = _warehouse(spark, "staging")
    wh.create(["quarantine"])
    classified = materialize(_classified(spark, source_dir))
    wh.append("quarantine", S.quarantined_lines(classified))
    return S.good_lines(classified)


def staging_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad staged lines with their reason, written to the quarantine table and read back."""
    wh = _warehouse(spark, "staging")
    wh.create(["quarantine"])
    wh.append("quarantine", S.quarantined_lines(_classified(spark, source_dir)))
    return wh.read("quarantine")


def duplicate_staged_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged files whose sales repeat another file's sales."""
    return S.duplicate_batches(S.good_lines(_classified(spark, source_dir)))


def _staged_sales(wh: Warehouse, source_dir: str) -> DataFrame:
    """The sales of the staged lines, after setting bad lines aside; the first line of an id by (file, line) wins."""
    from salesmart.operators.dedupe import first_per_key

    wh.create(["quarantine"])
    classified = materialize(_classified(wh.spark, source_dir))
    wh.append("quarantine", S.quarantined_lines(classified))
    good = S.good_lines(classified).withColumn(
        "_arrival", F.struct(F.col("file_name").alias("file"), F.col("line_no").cast("bigint").alias("row"))
    )
    return first_per_key(
        good.withColumn("instant", F.col("timestamp")),
        ["transaction_id"],
        ["timestamp", "instant", "vendor_id", "product_id", "quantity", "amount"],
        keep_arrival=True,
    )


def load_from_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star from staged lines; the first line of an id by (file, line) wins."""
    wh = _warehouse(spark, "staging")
    winners = _staged_sales(wh, source_dir).withColumn("timestamp", F.col("timestamp").cast("string"))
    raw = read_raw(spark, source_dir)
    _load_star(wh, raw.stands(), raw.menu(), winners)
    return wh.star.fact_sales


# ---------------------------------------------------------------- pricing


def price_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct till lines priced at the current menu price."""
    raw = read_raw(spark, source_dir)
    return price_lines(raw.pos_lines(), raw.menu()).drop("rung_at")


def _append_priced(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    """Store priced till lines as new sales with ids above those of the sales table, which stays as it is."""
    raw = read_raw(spark, source_dir)
    start = raw.transactions(arrival=False).agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0]
    wh = _warehouse(spark, "store")
    new = materialize(as_new_sales(price_lines(raw.pos_lines(), raw.menu()), start))
    wh.append("transactions", new.withColumn("amount", F.col("amount").cast("double")))
    return wh, new


def sale_generator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price till lines and append them as new sales; returns the appended rows."""
    _, new = _append_priced(spark, source_dir)
    return new


def append_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole sales table after appending priced till lines; the new rows lie beside the stored ones."""
    wh, _ = _append_priced(spark, source_dir)
    return read_raw(spark, source_dir).transactions(arrival=False).unionByName(wh.read("transactions"))


def load_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load overlapping export files into an empty star, one after another: what each brought."""
    raw = read_raw(spark, source_dir)
    results = load_exports(_warehouse(spark, "exports"), raw.sale_exports(), raw.stands(), raw.menu())
    return spark.createDataFrame(
        [astuple(r) for r in results],
        "export_no int, rows bigint, new_sales bigint, new_rejected bigint, known_ids bigint, revenue double",
    )


def stage_skipped_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage export files one after another, then the sales that the cursor had passed when they arrived: those sales."""
    wh = _warehouse(spark, "exports")
    exports = read_raw(spark, source_dir).sale_exports()
    cursors = corrections.stage_exports(wh, exports)
    path = corrections.stage_skipped(wh, exports)
    staged = read_csv_batches(spark, path or wh.path("none"))
    arrived = exports.groupBy("transaction_id").agg(F.min("export_no").alias("export_no"))
    passed = spark.createDataFrame(list(cursors.items()), "export_no int, passed_by bigint")
    return staged.join(arrived, "transaction_id").join(passed, "export_no").select(*staged.columns, "export_no", "passed_by")


def apply_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all export files, then take over the newest version of each sale: the corrected fact and what changed."""
    wh = _warehouse(spark, "exports")
    raw = read_raw(spark, source_dir)
    load_exports(wh, raw.sale_exports(), raw.stands(), raw.menu())
    changes = corrections.apply_corrections(wh, raw.sale_exports())
    fact = wh.read("fact_sales").join(changes.select("sale_id", "change"), "sale_id")
    return fact.select("sale_id", "transaction_id", "timestamp", "vendor_id", "product_id", "quantity", "amount", "change")


def withdraw_export(spark: SparkSession, source_dir: str, export_no: int = 3) -> DataFrame:
    """Load all export files, then take one back out: the fact afterwards.

    ``export_no`` is the file that decides the sale now, and ``replaced`` tells
    whether the withdrawn file decided it before.
    """
    wh = _warehouse(spark, "exports")
    raw = read_raw(spark, source_dir)
    exports = raw.sale_exports()
    load_exports(wh, exports, raw.stands(), raw.menu())
    withdrawals.withdraw_export(wh, exports, export_no)
    file = F.col("export_no")
    decided = exports.groupBy("transaction_id").agg(
        F.min(F.when(file != export_no, file)).alias("export_no"), (F.min(file) == export_no).alias("replaced")
    )
    return wh.read("fact_sales").join(decided, "transaction_id").select(
        "transaction_id", "export_no", "timestamp", "vendor_id", "product_id", "quantity", "amount", "replaced"
    )


def merge_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge a sales table, a staging folder and export files, which number their sales independently, into one star."""
    wh = _warehouse(spark, "merged")
    raw = read_raw(spark, source_dir)
    wh.create(STAR)
    _load_dim_vendor(wh, raw.stands())
    _load_dim_product(wh, raw.menu())
    exports = with_arrival(raw.sale_exports(), F.struct("export_no", "row_no"))
    merging.merge_store(wh, "table", memory_star(spark, source_dir).sales)
    merging.merge_store(wh, "staging", _staged_sales(wh, source_dir))
    merging.merge_store(wh, "exports", MemoryStar(raw.stands(), raw.menu(), exports).sales)
    return merging.merged_sales(wh)


def backfill_till_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append till backlogs by season to a store in use, with a cycle after each: what each season added."""
    raw = read_raw(spark, source_dir)
    wh = _warehouse(spark, "store")
    elt.setup_database(wh, raw.stands(), raw.menu())
    wh.create(["extract_state"])
    wh.append("transactions", raw.transactions(arrival=False))
    _load_star(wh, raw.stands(), raw.menu(), raw.transactions())
    commit_cursor(wh, wh.max_key("transactions", "transaction_id", unique=False))
    results = backfill_seasons(wh, raw.pos_lines(), raw.stands(), raw.menu())
    return spark.createDataFrame(
        [astuple(r) for r in results],
        "season int, lines bigint, appended bigint, cursor_after bigint, sales_loaded bigint, revenue double, fact_rows bigint",
    )


# ---------------------------------------------------------------- ad hoc SQL and dashboard


DEFAULT_SQL = (
    "SELECT v.vendor_name, SUM(f.amount) AS revenue FROM fact_sales f "
    "JOIN dim_time t ON f.time_id = t.time_id JOIN dim_vendor v ON f.vendor_id = v.vendor_id "
    "WHERE t.year >= ? GROUP BY v.vendor_id, v.vendor_name ORDER BY revenue DESC, v.vendor_id"
)


def run_sql(spark: SparkSession, source_dir: str, sql: str = DEFAULT_SQL, params: tuple = (0,)) -> DataFrame:
    """Run trusted SQL with positional ``?`` parameters over the star built from the sources."""
    from salesmart.plans.sql import run_star_sql

    return run_star_sql(spark, memory_star(spark, source_dir), sql, params)


def labelled_report(spark: SparkSession, source_dir: str, labels: Mapping[str, str] = MappingProxyType({})) -> DataFrame:
    """The recent-sales table of the page with display column names (``labels`` by column name)."""
    return R.labelled(R.recent_sales(memory_star(spark, source_dir)), labels)


def dashboard_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """One unfiltered sales page, summarised as panel name and number of rows."""
    return page_summary(build_page(memory_star(spark, source_dir)))


def filtered_page(
    spark: SparkSession, source_dir: str, date_start="2025-08-21", date_end="2025-09-01", vendor_ids=(), product_ids=()
) -> DataFrame:
    """The contents of the sales page for one filter, one row per line of its panels."""
    flt = SliceFilter(date_start, date_end, tuple(vendor_ids), tuple(product_ids))
    return page_rows(memory_star(spark, source_dir), flt)
