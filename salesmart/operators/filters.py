"""The report slice: an inclusive date range plus optional vendor and product id lists.

An empty id list means "no filter" (not "match nothing"); a reversed range is
swapped; a missing bound adds no predicate.  The date test is written as a
half-open range on the sale instant, which Spark pushes into the Parquet scan,
and, for a stored star, also as a range on its ``sale_date`` partition column
so whole dates are pruned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class SliceFilter:
    """Date range and id lists that define the slice of the fact a report reads."""

    date_start: dt.date | str | None = None
    date_end: dt.date | str | None = None
    vendor_ids: tuple[int, ...] = ()
    product_ids: tuple[int, ...] = ()

    def bounds(self) -> tuple[dt.date | None, dt.date | None]:
        """The (start, end) dates, swapped when both are given and reversed."""
        start, end = _as_date(self.date_start), _as_date(self.date_end)
        if start is not None and end is not None and start > end:
            start, end = end, start
        return start, end

    def predicate(self, columns: Sequence[str]) -> Column | None:
        """The slice test over a sales DataFrame with the given columns, or None."""
        start, end = self.bounds()
        tests: list[Column] = []
        ts = F.col("timestamp")
        if start is not None:
            tests.append(ts >= F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz"))
            if "sale_date" in columns:
                tests.append(F.col("sale_date") >= F.lit(start))
        if end is not None:
            after = end + dt.timedelta(days=1)
            tests.append(ts < F.lit(f"{after.isoformat()} 00:00:00").cast("timestamp_ntz"))
            if "sale_date" in columns:
                tests.append(F.col("sale_date") <= F.lit(end))
        if self.vendor_ids:
            tests.append(F.col("vendor_id").isin(list(self.vendor_ids)))
        if self.product_ids:
            tests.append(F.col("product_id").isin(list(self.product_ids)))
        if not tests:
            return None
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out

    def apply(self, sales: DataFrame) -> DataFrame:
        """Keep the sales of the slice."""
        p = self.predicate(sales.columns)
        return sales if p is None else sales.where(p)


def ids_by_name(dim: DataFrame, id_col: str, name_col: str, names: Iterable[str]) -> DataFrame:
    """Every id of ``dim`` whose name equals one of ``names`` exactly (no trimming or folding)."""
    wanted = list(names)
    return dim.where(F.col(name_col).isin(wanted)).select(id_col).distinct()


def filter_by_names(
    sales: DataFrame,
    dim_vendor: DataFrame,
    dim_product: DataFrame,
    vendor_names: Iterable[str] = (),
    product_names: Iterable[str] = (),
) -> DataFrame:
    """Keep sales whose vendor (product) carries one of the chosen names.

    An empty name list adds no filter; a name selects every id carrying it.
    The selected ids stay distributed: the test is a left-semi join.
    """
    vendor_names, product_names = list(vendor_names), list(product_names)
    if vendor_names:
        sales = sales.join(ids_by_name(dim_vendor, "vendor_id", "vendor_name", vendor_names), "vendor_id", "left_semi")
    if product_names:
        sales = sales.join(
            ids_by_name(dim_product, "product_id", "product_name", product_names), "product_id", "left_semi"
        )
    return sales
