"""Edge cases of the load and report rules on small hand-built exports.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import export_folder
from salesmart.operators.keys import assign_surrogate_keys
from salesmart.operators.reports import recent_sales, top_vendors
from salesmart.operators.star import MemoryStar
from salesmart.plans import jobs, reports
from salesmart.plans.load import load_dim_vendor, load_star
from salesmart.plans.warehouse import Warehouse, new_root
from salesmart.sources import read_raw

STANDS = [(1, "Alpha"), (2, "Beta"), (2, "Beta renamed"), (3, None), (4, "Beta")]
MENU = [(10, "Corn", 4.0), (11, "Corn", 5.0), (12, "Pie", None), (10, "Corn", 9.0)]
TX = [
    (1, "2025-08-30T10:00:00", 1, 10, 2, 8.0),
    (2, "2025-08-30T10:00:00.000000", 2, 11, 1, 5.0),
    (3, None, 1, 10, 1, 4.0),
    (4, "NaT", 1, 10, 1, 4.0),
    (5, "2025-08-30T23:59:59.999999", 9, 10, 1, 4.0),
    (6, "2025-08-31T00:00:00.5", 2, 11, 1, None),
    (7, "2025-08-30T12:00:00", 1, 10, 1, 4.0),
    (7, "2025-08-30T13:00:00", 1, 10, 3, 12.0),
    (3, "2025-08-30T09:00:00", 1, 10, 1, 4.0),
    (8, " 2025-08-30T10:00:00", 1, 10, 1, 4.0),
    (9, "2025-02-30T10:00:00", 1, 10, 1, 4.0),
    (10, "2025-08-30T11:00:00", None, None, 1, 3.0),
    (11, "2024-08-20T08:00:00", 4, 12, 1, 4.0),
]


def folder(spark):
    return export_folder(spark, transactions=TX, stands=STANDS, menu=MENU)


def test_time_parsing_and_rejections(spark):
    f = folder(spark)
    times = {r.timestamp: r.time_id for r in jobs.load_dim_time(spark, f).collect()}
    assert dt.datetime(2025, 8, 30, 10, 0) in times
    assert dt.datetime(2025, 8, 31, 0, 0, 0, 500000) in times
    assert len(times) == 8  # both spellings of 10:00 are one instant; 09:00 (later copy of 3) counts too
    rejected = {r.reason: (r.ids, r.rows) for r in jobs.rejected_sales(spark, f).collect()}
    assert rejected == {"null_time": (1, 2), "bad_time": (3, 3)}


def test_first_row_wins_and_rerun_adds_nothing(spark):
    f = folder(spark)
    fact = {r.transaction_id: r for r in jobs.load_fact_sales(spark, f).collect()}
    assert set(fact) == {1, 2, 5, 6, 7, 10, 11}
    assert fact[7].quantity == 1 and float(fact[7].amount) == 4.0
    assert sorted(r.sale_id for r in fact.values()) == list(range(1, 8))
    assert [fact[i].sale_id for i in sorted(fact)] == list(range(1, 8))
    vendors = {r.vendor_id: r.vendor_name for r in jobs.load_dim_vendor(spark, f).collect()}
    assert vendors == {1: "Alpha", 2: "Beta", 3: None, 4: "Beta"}
    products = {r.product_id: r.price for r in jobs.load_dim_product(spark, f).collect()}
    assert float(products[10]) == 4.0 and products[12] is None


def test_slice_rules(spark):
    f = folder(spark)
    everything = reports.kpi_total_transactions(spark, f).first()[0]
    assert everything == 7
    one_day = reports.filter_date_range(spark, f, "2025-08-30", "2025-08-30").collect()
    assert {r.transaction_id for r in one_day} == {1, 2, 5, 7, 10}
    reversed_ = reports.filter_date_range(spark, f, "2025-08-31", "2025-08-30").collect()
    assert {r.transaction_id for r in reversed_} == {1, 2, 5, 6, 7, 10}
    assert {r.transaction_id for r in reports.filter_date_range(spark, f, date_end="2024-12-31").collect()} == {11}
    assert reports.filter_vendor_product(spark, f, vendor_ids=(99,)).count() == 0
    assert reports.filter_vendor_product(spark, f, vendor_ids=(), product_ids=()).count() == 7
    by_name = {r.transaction_id for r in reports.filter_by_name(spark, f, product_names=["Corn"]).collect()}
    assert by_name == {1, 2, 5, 6, 7}
    assert reports.filter_by_name(spark, f, vendor_names=["Beta"]).select("vendor_id").distinct().count() == 2
    assert reports.filter_by_name(spark, f, vendor_names=["beta"]).count() == 0


def test_null_amounts_unknown_ids_and_empty_slices(spark):
    f = folder(spark)
    day = reports.sales_snapshot(spark, f, "2025-08-31", "2025-08-31").first()
    assert (day.total_revenue, day.total_transactions, day.average_ticket) == (0.0, 1, 0.0)
    empty = reports.sales_snapshot(spark, f, "2030-01-01", "2030-01-02").first()
    assert (empty.total_revenue, empty.total_transactions, empty.average_ticket, empty.active_vendors) == (0.0, 0, 0.0, 0)
    assert reports.top_vendors(spark, f, "2030-01-01").count() == 0
    kpi = reports.kpi_active_vendors(spark, f).first()[0]
    assert kpi == 4  # vendors 1, 2, 9 (unknown) and 4; the null vendor is not counted
    ranked = [r.vendor_id for r in reports.top_vendors(spark, f).collect()]
    assert 9 not in ranked and None not in ranked
    revenue = {r.period: r.revenue for r in reports.revenue_by_day(spark, f).collect()}
    assert revenue["2025-08-31"] is None


def test_ties_break_by_id_and_recent_is_load_order(spark):
    f = export_folder(
        spark,
        stands=[(2, "B"), (1, "A")],
        menu=[(1, "X", 1.0)],
        transactions=[(5, "2025-08-30T10:00:00", 2, 1, 1, 3.0), (6, "2020-01-01T10:00:00", 1, 1, 1, 3.0)],
    )
    assert [r.vendor_id for r in reports.top_vendors(spark, f).collect()] == [1, 2]
    assert [r.transaction_id for r in reports.recent_sales(spark, f).collect()] == [6, 5]


def test_crash_between_tables_heals_on_rerun(spark):
    f = folder(spark)
    raw = read_raw(spark, f)
    wh = Warehouse(spark, new_root(spark, "heal"))
    wh.create(["dim_vendor", "dim_product", "dim_time", "fact_sales", "rejected_sales"])
    load_dim_vendor(wh, raw.stands())
    load_star(wh, raw.stands(), raw.menu(), raw.transactions())
    again = load_star(wh, raw.stands(), raw.menu(), raw.transactions())
    assert (again.dim_vendor, again.dim_product, again.dim_time, again.fact_sales, again.rejected) == (0, 0, 0, 0, 0)
    assert wh.count("dim_vendor") == 4 and wh.count("fact_sales") == 7


def test_two_loads_equal_one(spark):
    f = folder(spark)
    raw = read_raw(spark, f)
    wh = Warehouse(spark, new_root(spark, "split"))
    tx = raw.transactions()
    load_star(wh, raw.stands(), raw.menu(), tx.where(F.col("transaction_id") <= 5))
    load_star(wh, raw.stands(), raw.menu(), tx)
    split = {r.transaction_id: r.sale_id for r in wh.star.fact_sales.collect()}
    whole = {r.transaction_id: r.sale_id for r in jobs.load_fact_sales(spark, f).collect()}
    assert split == whole


def test_surrogate_keys_do_not_depend_on_partitioning(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k")).orderBy(F.rand(7))
    results = []
    for parts in (1, 3, 8):
        keyed = assign_surrogate_keys(ids, ["k"], "key", start_after=100, num_partitions=parts)
        results.append(sorted((r.k, r.key) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0][0] == (3, 101) and results[0][-1][1] == 5100


def test_memory_star_reports_on_given_frames(spark):
    stands = spark.createDataFrame([(1, "A")], "vendor_id bigint, vendor_name string").withColumn(
        "_arrival", F.struct(F.lit("f").alias("file"), F.lit(0).cast("bigint").alias("row"))
    )
    menu = spark.createDataFrame([(1, "X", 2.0)], "product_id bigint, product_name string, price double").withColumn(
        "_arrival", F.struct(F.lit("f").alias("file"), F.lit(0).cast("bigint").alias("row"))
    )
    tx = spark.createDataFrame(
        [(1, "2025-08-30T10:00:00", 1, 1, 1, 2.0)],
        "transaction_id bigint, timestamp string, vendor_id bigint, product_id bigint, quantity int, amount double",
    ).withColumn("_arrival", F.struct(F.lit("f").alias("file"), F.lit(0).cast("bigint").alias("row")))
    star = MemoryStar(stands, menu, tx)
    assert [tuple(r) for r in top_vendors(star).collect()] == [(1, "A", 2.0)]
    assert recent_sales(star).count() == 1


def test_file_order_across_files(spark):
    import os
    import tempfile

    from salesmart import schemas
    from salesmart.operators.dedupe import first_per_key
    from salesmart.sources import read_table

    folder = tempfile.mkdtemp(prefix="salesmart-multi-")
    parts = {
        "part-b": [(1, "second file"), (2, "second file")],
        "part-a": [(2, "first file"), (3, "first file")],
        "part-c": [(1, "third file"), (3, "third file"), (4, "third file")],
    }
    for name, rows in parts.items():
        spark.createDataFrame(rows, schemas.STANDS).coalesce(1).write.parquet(os.path.join(folder, name))
    stands = read_table(spark, os.path.join(folder, "part-*"), schemas.STANDS)
    first = {r.vendor_id: r.vendor_name for r in first_per_key(stands, ["vendor_id"], ["vendor_name"]).collect()}
    assert first == {1: "second file", 2: "first file", 3: "first file", 4: "third file"}


def test_max_key_sees_keys_left_above_the_row_count(spark):
    from salesmart import schemas

    wh = Warehouse(spark, new_root(spark, "keys"))
    wh.create(["fact_sales"])
    rows = [(k, k, 1, 1, 1, 1, None, dt.datetime(2025, 8, 30), dt.date(2025, 8, 30)) for k in (1, 2, 3, 7, 9)]
    wh.append("fact_sales", spark.createDataFrame(rows, schemas.FACT_SALES_STORED))
    assert wh.max_key("fact_sales", "sale_id") == 9
    empty = Warehouse(spark, new_root(spark, "keys"))
    empty.create(["fact_sales"])
    assert empty.max_key("fact_sales", "sale_id") == 0


def test_hot_key_holding_a_third_of_all_rows(spark):
    from salesmart.operators.dedupe import first_per_key

    n = 30_000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 10).alias("transaction_id"),
        F.col("id").cast("string").alias("timestamp"),
        F.col("id").alias("_arrival"),
    ).repartition(8)
    first = first_per_key(rows, ["transaction_id"], ["timestamp"], copies="copies", differing="differing")
    hot = first.where("transaction_id = 1").first()
    assert (hot.timestamp, hot.copies, hot.differing) == ("0", n // 3, True)
    assert first.count() == 1 + (n - n // 3)


def test_numbering_does_not_depend_on_partitions(spark):
    ids = spark.range(0, 3000).select((F.col("id") * 5 + 1).alias("k")).orderBy(F.rand(3))
    small = sorted((r.k, r.key) for r in assign_surrogate_keys(ids, ["k"], "key", 7).collect())
    large = sorted((r.k, r.key) for r in assign_surrogate_keys(ids, ["k"], "key", 7, num_partitions=5).collect())
    assert small == large and small[0] == (1, 8) and small[-1][1] == 3007


def test_sql_parameters_are_bound_as_values(spark):
    from salesmart.plans.sql import run_star_sql

    f = export_folder(
        spark,
        stands=[(1, "O'Brien's Grill"), (2, "Other")],
        menu=[(1, "X", 1.0)],
        transactions=[(1, "2025-08-30T10:00:00", 1, 1, 1, 2.0), (2, "2025-08-30T10:00:00", 2, 1, 1, 3.0)],
    )
    star = MemoryStar(read_raw(spark, f).stands(), read_raw(spark, f).menu(), read_raw(spark, f).transactions())
    sql = (
        "SELECT v.vendor_name, SUM(f.amount) AS revenue FROM fact_sales f "
        "JOIN dim_vendor v ON f.vendor_id = v.vendor_id WHERE v.vendor_name = ? GROUP BY v.vendor_name"
    )
    rows = run_star_sql(spark, star, sql, ["O'Brien's Grill"]).collect()
    assert [(r.vendor_name, float(r.revenue)) for r in rows] == [("O'Brien's Grill", 2.0)]


def test_long_id_lists_filter_like_short_ones(spark):
    f = folder(spark)
    short = {r.transaction_id for r in reports.filter_vendor_product(spark, f, vendor_ids=(1, 9)).collect()}
    long_ids = (1, 9) + tuple(range(1000, 3000))
    long = {r.transaction_id for r in reports.filter_vendor_product(spark, f, vendor_ids=long_ids).collect()}
    assert short == long == {1, 5, 7}
