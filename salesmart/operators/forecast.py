"""Units that stands should expect to sell of each product on each day of a coming fair."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def units_per_day(sales: DataFrame) -> DataFrame:
    """Units of each product per calendar day, from clean sales that have a product and a quantity."""
    used = sales.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    return used.groupBy("product_id", F.to_date("timestamp").alias("day")).agg(F.sum("quantity").alias("units"))


def _season_totals(history: DataFrame) -> dict[int, int]:
    """Units sold in each season that sold any, in order of the years."""
    totals = history.groupBy("season").agg(F.sum("units").alias("total")).where("total > 0").orderBy("season")
    return {r.season: r.total for r in totals.collect()}


def _weekday_weights(history: DataFrame, season_total: Column) -> list[float]:
    """Usual share of a season's units on a Monday, Tuesday and so on.

    A past day weighs as much as was sold on it, so a stray sale on a closed day
    hardly counts.  A weekday without history gets the average of the others.
    """
    share = F.greatest(F.col("units") / season_total, F.lit(0.0))
    shares = history.groupBy("season", "day").agg(F.sum("units").alias("units")).select(F.weekday("day").alias("weekday"), share.alias("s"))
    usual = shares.where("s > 0").groupBy("weekday").agg((F.sum(F.col("s") * F.col("s")) / F.sum("s")).alias("usual"))
    found = {r.weekday: r.usual for r in usual.collect()}
    average = sum(found.values()) / len(found) if found else 1.0
    return [found.get(weekday, average) for weekday in range(7)]


def forecast_units(daily: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Expected and actual units per product and day from ``first_day`` to ``last_day``, from ``units_per_day``.

    Only calendar years before ``first_day``'s count as history, and only products
    sold in them appear.  The forecast is the product of

    * the units expected in all: last season's, growing once more as they grew
      from the season before (the same again if there was none);
    * the product's share of a season's units, averaged over the seasons since its first sale;
    * the day's share, which depends on its weekday.

    Only one number per season and weekday reaches the driver.
    """
    history = daily.where(F.year("day") < first_day.year).withColumn("season", F.year("day"))
    totals = _season_totals(history)
    last, before = ([*totals.values()][::-1] + [0, 0])[:2]
    expected = last * last / before if before else float(last)

    known = [F.lit(x) for pair in totals.items() for x in pair]
    total = F.element_at(F.create_map(*known), F.col("season")) if totals else F.lit(None).cast("bigint")
    weights = _weekday_weights(history, total)
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]
    whole = sum(weights[day.weekday()] for day in days)
    day_share = F.get(F.array(*[F.lit(weight / whole) for weight in weights]), F.weekday("day")) if days else F.lit(0.0)

    products = history.groupBy("product_id").agg(F.sum(F.col("units") / total).alias("shares"), F.min("season").alias("first_season"))
    seasons_since = sum([(F.col("first_season") <= season).cast("int") for season in totals], F.lit(0))
    units = F.greatest(F.coalesce(F.lit(expected) * F.try_divide("shares", seasons_since) * day_share, F.lit(0.0)), F.lit(0.0))
    return (
        products.withColumn("day", F.explode(F.array(*map(F.lit, days)).cast("array<date>")))
        .join(daily, ["product_id", "day"], "left")
        .select("product_id", "day", units.alias("forecast"), F.coalesce("units", F.lit(0)).alias("actual"))
    )
