"""Surrogate keys: consecutive 64-bit numbers in a key order, independent of partitioning.

A global ``row_number()`` would pull every row into one task.  Instead the rows
are range-partitioned on the order columns (Spark samples the bounds), sorted
inside each partition and given their position there.  That layout is written
once to a table under ``spark.checkpoint.dir`` (``materialize``), so a lost
executor cannot re-sample different bounds half way.  The per-partition
row counts (one row per partition) are turned into offsets by a running sum and
broadcast back; the key is ``start + offset + position + 1``.

The number of partitions follows the data: adaptive execution merges small ranges,
so a few rows are numbered in one.

Input rows must be distinct on the order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.sources.scratch import materialize

POSITION = "_pos"
# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_POSITION_MASK = (1 << _PARTITION_SHIFT) - 1


def require_checkpoint_dir(df: DataFrame) -> None:
    """Fail early with a clear message when no shared checkpoint folder is set."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before assigning surrogate keys")


def assign_surrogate_keys(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = ``start_after`` + 1 + rank of the row in ``order_by`` order."""
    return numbered_with_count(df, order_by, key, start_after, num_partitions)[0]


def numbered_with_count(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> tuple[DataFrame, int]:
    """``assign_surrogate_keys`` plus the number of rows numbered."""
    require_checkpoint_dir(df)
    placed = materialize(in_key_order(df, order_by, num_partitions), "keys")
    return number_placed(placed, key, start_after), placed.count()


def in_key_order(df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Rows sorted over all partitions, with their place in column ``_pos``.

    Each computation may draw other bounds, so the rows must be stored before they are numbered.
    """
    ranges = df.repartitionByRange(num_partitions, *order_by) if num_partitions else df.repartitionByRange(*order_by)
    return ranges.sortWithinPartitions(*order_by).withColumn(POSITION, F.monotonically_increasing_id())


def number_placed(placed: DataFrame, key: str, start_after: int = 0) -> DataFrame:
    """Number stored rows of ``in_key_order``; the same rows always get the same keys."""
    placed = placed.withColumn("_part", F.shiftright(POSITION, _PARTITION_SHIFT)).withColumn(
        "_local", F.col(POSITION).bitwiseAND(F.lit(_POSITION_MASK))
    )
    # One row per partition: a bounded table, safe to order globally and broadcast.
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_part").withColumn(
        key, F.lit(int(start_after)) + F.col("_offset") + F.col("_local") + 1
    )
    return numbered.drop(POSITION, "_part", "_local", "_offset")
