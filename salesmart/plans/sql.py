"""Trusted ad hoc SQL over a star.

The four star tables are registered as temporary views named ``dim_vendor``,
``dim_product``, ``dim_time`` and ``fact_sales`` and the statement runs with
positional ``?`` parameters bound as values (never spliced into the text).
Spark SQL is not a sandbox: only run statements from trusted authors, and rely
on storage permissions for read-only access.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def register_star_views(star) -> None:
    """Expose the star's tables as temporary views under their table names."""
    star.dim_vendor.createOrReplaceTempView("dim_vendor")
    star.dim_product.createOrReplaceTempView("dim_product")
    star.dim_time.createOrReplaceTempView("dim_time")
    star.fact_sales.createOrReplaceTempView("fact_sales")


def run_star_sql(spark: SparkSession, star, sql: str, params: Sequence = ()) -> DataFrame:
    """Run ``sql`` with positional parameters over the star's views."""
    register_star_views(star)
    return spark.sql(sql, args=list(params))
