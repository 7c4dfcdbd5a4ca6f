"""First-row-per-key reduction of key-less exports.

"First" means first in arrival (file) order, the ``_arrival`` column the
readers attach.  The reduction is one ``groupBy`` with ``min_by(.., _arrival)``: for numbered rows
one per column (arrival positions are unique, so every column comes from the
same row), and otherwise one for all columns together, so that a row does not
carry its file name once per column.  Spark computes it partially on each map partition before
the shuffle, so a key holding a third of all rows still sends one row per map
partition, never the whole group to one task; with a numeric arrival and
fixed-width columns the aggregation is hash-based, and columns a query does
not use are pruned from the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.tables import ARRIVAL


def without_stored(rows: DataFrame, stored: DataFrame, key: str | list[str]) -> DataFrame:
    """The rows whose ``key`` is not in ``stored``.

    Where nothing is stored, as in a first merge or a micro-batch above all earlier keys, no row is moved or sorted.
    """
    return rows if stored.isEmpty() else rows.join(stored.hint("merge"), key, "left_anti")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    *,
    copies: str | None = None,
    differing: str | None = None,
    keep_arrival: bool = False,
) -> DataFrame:
    """One row per key with ``columns`` taken from its first row in arrival order.

    ``copies`` names an optional count of the rows of the key.  ``differing``
    names an optional flag that is true when any row of the key differs from
    another in ``columns``, null equal to null: the minimum and maximum row
    of a group are equal exactly when all its rows are equal.
    """
    keys = list(keys)
    columns = [c for c in columns if c not in keys]
    together = len(columns) > 1 and isinstance(df.schema[ARRIVAL].dataType, StructType)
    if together:
        aggs = [F.min_by(F.struct(*columns), F.col(ARRIVAL)).alias("_first")]
    else:
        aggs = [F.min_by(F.col(c), F.col(ARRIVAL)).alias(c) for c in columns]
    if keep_arrival:
        aggs.append(F.min(ARRIVAL).alias(ARRIVAL))
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    if differing:
        row = F.struct(*[F.col(c) for c in keys + columns])
        aggs.append(F.min(row).alias("_lo"))
        aggs.append(F.max(row).alias("_hi"))
    if not aggs:
        return df.select(*keys).distinct()
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"_first.{c}" if together else c).alias(c) for c in columns]
    if keep_arrival:
        out.append(F.col(ARRIVAL))
    if copies:
        out.append(F.col(copies))
    if differing:
        out.append((~F.col("_lo").eqNullSafe(F.col("_hi"))).alias(differing))
    return grouped.select(*out)
