"""Staged CSV lines, staging round trips, cursor text and duplicate batches.

Lines and cursor texts below are made up for the tests, including damaged ones.
"""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from helpers import export_folder
from salesmart.functions import cursor_value
from salesmart.operators.staging import classify_lines, duplicate_batches, good_lines
from salesmart.plans import jobs

HEADER = "transaction_id,timestamp,vendor_id,product_id,quantity,amount"
LINES = [
    ("a.csv", 1, HEADER + "\r"),
    ("a.csv", 2, "1,2025-08-30T10:00:00.5,3,4,2,10.0\r"),
    ("a.csv", 3, '"2","2025-08-30T11:00:00","3","4","1","5.005"'),
    ("a.csv", 4, "3,2025-08-30T12:00:00,,,,"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "x,2025-08-30T12:00:00,1,1,1,1.0"),
    ("a.csv", 7, "4,2025-08-30 12:00:00,1,1,1,1.0"),
    ("a.csv", 8, "5,2025-08-30T12:00:00,1,one,1,1.0"),
    ("a.csv", 9, "6,2025-08-30T12:00:00,1,1,1,1.0,extra"),
    ("a.csv", 10, "7,2025-08-30T1"),
    ("b.csv", 1, "1,2025-08-30T10:00:00.5,3,4,2,10.0"),
    ("b.csv", 2, HEADER),
    ("b.csv", 3, "99999999999999999999,2025-08-30T12:00:00,1,1,1,1.0"),
    ("b.csv", 4, "8,2025-08-30T12:00:00,1,1,3000000000,1.0"),
]


def test_line_classification(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): r.reason for r in classify_lines(lines).collect()}
    assert got == {
        ("a.csv", 1): "header",
        ("a.csv", 2): None,
        ("a.csv", 3): None,
        ("a.csv", 4): None,
        ("a.csv", 5): "fields",
        ("a.csv", 6): "id",
        ("a.csv", 7): "time",
        ("a.csv", 8): "number",
        ("a.csv", 9): "fields",
        ("a.csv", 10): "fields",
        ("b.csv", 1): None,
        ("b.csv", 2): "id",
        ("b.csv", 3): "id",
        ("b.csv", 4): "number",
    }
    good = {r.line_no: r for r in good_lines(classify_lines(lines)).where("file_name = 'a.csv'").collect()}
    assert good[2].timestamp.microsecond == 500000 and float(good[2].amount) == 10.0
    assert float(good[3].amount) == 5.01
    assert good[4].vendor_id is None and good[4].amount is None


def test_duplicate_batches_match_brute_force(spark, sf001):
    good = jobs.read_staging_csv(spark, sf001)
    got = {(r.file_name, r.first_file, r.sales) for r in duplicate_batches(good).collect()}
    sets = {}
    for r in good.select("file_name", "transaction_id").collect():
        sets.setdefault(r.file_name, set()).add(r.transaction_id)
    expected = set()
    for f, ids in sets.items():
        same = [g for g, other in sets.items() if other == ids and g < f]
        if same:
            expected.add((f, min(min(same), f), len(ids)))
    assert got == expected


def test_cursor_text(spark):
    texts = [(" 2117\n",), ("3311\r\n",), ("",), ("  ",), (None,), ("\t42\t",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(cursor_value("t")).collect()]
    assert got == [2117, 3311, 0, 0, 0, 42]


def test_extract_and_crash_rerun(spark):
    tx = [(i, f"2025-08-30T10:00:{i:02d}.{i:06d}", 1, 1, 1, float(i)) for i in range(1, 11)] + [
        (4, "2025-08-30T10:00:04.000004", 1, 1, 1, 4.0),
        (12, "", 1, 1, 1, 1.0),
    ]
    import datetime as dt

    state = [(1, dt.datetime(2026, 1, 1), "0"), (2, dt.datetime(2026, 1, 2), " 3\r\n"), (2, dt.datetime(2026, 1, 2), " 3\r\n")]
    f = export_folder(spark, transactions=tx, extract_state=state)
    mark = jobs.extract_watermark(spark, f).first()
    assert tuple(mark) == (3, 9, 12)
    staged = sorted(tuple(r) for r in jobs.extract_after_crash(spark, f).collect())
    ids = [r[0] for r in staged]
    assert ids == [4, 4, 5, 6, 7, 8, 9, 10, 12]
    assert staged[-1][1] is None
    history = [(r.run_id, r.cursor, r.reset) for r in jobs.cursor_history(spark, f).collect()]
    assert history == [(1, 0, False), (2, 3, False)]


def test_approximate_reports_within_bounds(spark, sf001):
    from salesmart.plans import reports

    exact = {r.year: r.active_vendors for r in reports.season_totals(spark, sf001).collect()}
    for r in reports.approx_active_vendors(spark, sf001).collect():
        assert abs(r.active_vendors_estimate - exact[r.year]) <= 0.05 * exact[r.year]
    amounts = {}
    rows = reports.memory_star(spark, sf001)
    known = rows.sales.join(rows.dim_vendor.select("vendor_id"), "vendor_id", "left_semi").where(F.col("amount").isNotNull())
    for r in known.select("vendor_id", F.col("amount").cast("double").alias("a")).collect():
        amounts.setdefault(r.vendor_id, []).append(r.a)
    for r in reports.ticket_percentiles(spark, sf001).collect():
        values = sorted(amounts[r.vendor_id])
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.median_ticket), (0.9, r.p90_ticket)):
            lo = values[max(1, math.ceil(round((p - 0.01) * n, 9))) - 1]
            hi = values[min(n, max(1, math.ceil(round((p + 0.01) * n, 9)))) - 1]
            assert lo <= got <= hi
