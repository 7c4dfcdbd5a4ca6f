"""Forecast units against what was sold afterwards, and on small histories made up for the test."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from salesmart.operators.forecast import forecast_units
from salesmart.plans import jobs
from salesmart.plans.reports import memory_star

SCHEMA = "product_id bigint, day date, units bigint"


def _fair(product, first, units, days=7):
    return [(product, first + timedelta(n), units) for n in range(days)]


def test_beats_an_even_spread_of_last_year(spark, sf001):
    found = jobs.forecast_demand(spark, sf001).toPandas()
    sales = memory_star(spark, sf001).sales.where("product_id is not null and quantity is not null")
    units = sales.groupBy("product_id", F.to_date("timestamp").alias("day")).agg(F.sum("quantity").alias("units")).toPandas()
    last_year = units[[d.year == 2025 for d in units.day]].groupby("product_id").units.sum()
    naive = found.product_id.map(last_year).fillna(0) / 12
    assert (found.forecast - found.actual).abs().sum() <= 0.9 * (naive - found.actual).abs().sum()

    earlier = set(units[[d.year < 2026 for d in units.day]].product_id)
    assert len(found) == 12 * len(earlier) and set(found.product_id) == earlier
    sold = {(p, d): n for p, d, n in units.itertuples(index=False)}
    assert all(sold.get((p, d), 0) == n for p, d, n in zip(found.product_id, found.day, found.actual))


def test_growth_new_products_and_weekdays(spark):
    rows = _fair(1, date(2024, 8, 19), 100) + _fair(1, date(2025, 8, 18), 100) + _fair(2, date(2025, 8, 18), 100)
    # Sales of the forecast year never matter, and a product without earlier ones does not appear.
    rows += _fair(1, date(2026, 1, 5), 5000) + _fair(3, date(2026, 8, 17), 9)
    found = forecast_units(spark.createDataFrame(rows, SCHEMA), date(2026, 8, 17), date(2026, 8, 23)).collect()
    # 700 units, then 1400, so 2800 are expected; shares are (1 + 1/2) / 2 and 1/2.
    assert {(r.product_id, round(r.forecast, 6), r.actual) for r in found} == {(1, 300.0, 0), (2, 200.0, 0)}
    assert len(found) == 14


@pytest.mark.parametrize("rows", [[], [(1, date(2025, 8, 20), 0)], [(1, date(2025, 8, 20), -3), (1, date(2024, 8, 20), 2)]])
def test_histories_without_units(spark, rows):
    found = forecast_units(spark.createDataFrame(rows, SCHEMA), date(2026, 8, 27), date(2026, 8, 28)).collect()
    assert len(found) == (2 if rows else 0) and all(r.forecast >= 0 and r.actual == 0 for r in found)
