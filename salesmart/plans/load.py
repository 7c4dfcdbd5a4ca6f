"""Incremental, idempotent star loads into a warehouse.

``load_star`` runs the four table loads in order: vendors, products, times,
sales.  Each one selects the rows whose key is not stored yet (a left-anti
join), numbers them above the stored maximum key and appends them.  A rerun
finds nothing new and adds nothing.  New rows are stored in key order before they are
appended, so a rerun after a crash first completes the last append with the same keys.  Lookups into the (fact-sized) stored ``dim_time`` and ``fact_sales``
are bounded by the key range of the incoming batch, so Parquet statistics and
date partitions skip everything the batch cannot touch.  These lookups are merge joins: compressed keys look
small enough to broadcast long after they have become a burden for the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import in_key_order, require_checkpoint_dir
from salesmart.operators.star import (
    catalog_products,
    catalog_vendors,
    clean_sales,
    first_sales,
    parse_transactions,
    rejected_sales_rows,
    sale_instants,
    with_time_flag,
    with_time_parts,
)
from salesmart.plans.warehouse import STAR, Warehouse
from salesmart.plans.writer import single_writer
from salesmart.sources.scratch import materialize, temporary_results


@dataclass(frozen=True)
class LoadResult:
    """Rows each table of the star gained in one load, and newly rejected sales."""

    dim_vendor: int
    dim_product: int
    dim_time: int
    fact_sales: int
    rejected: int


def _ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal of a naive datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _append_new(wh: Warehouse, name: str, rows: DataFrame) -> int:
    n = rows.count()
    if n:
        wh.append(name, rows)
    return n


def load_dim_vendor(wh: Warehouse, stands: DataFrame) -> int:
    """Append vendors with an unseen id (first stands row of the id wins); never update."""
    new = catalog_vendors(stands).join(wh.read("dim_vendor").select("vendor_id"), "vendor_id", "left_anti")
    return _append_new(wh, "dim_vendor", new)


def load_dim_product(wh: Warehouse, menu: DataFrame) -> int:
    """Append products with an unseen id; the first price seen stays."""
    new = catalog_products(menu).join(wh.read("dim_product").select("product_id"), "product_id", "left_anti")
    return _append_new(wh, "dim_product", new)


def load_dim_time(wh: Warehouse, parsed: DataFrame) -> int:
    """Append unseen parsed instants with ``time_id``s above the stored maximum, in time order."""
    wh.finish_append("dim_time", "time_id")
    lo, hi = parsed.agg(F.min("instant"), F.max("instant")).first()
    if lo is None:
        return 0
    stored = wh.read("dim_time").where(
        F.col("sale_date").between(F.lit(lo.date()), F.lit(hi.date()))
        & F.col("timestamp").between(_ntz(lo), _ntz(hi))
    )
    new = materialize(sale_instants(parsed).join(stored.select("timestamp").hint("merge"), "timestamp", "left_anti"), "new-instants")
    if new.isEmpty():
        return 0
    placed = with_time_parts(in_key_order(new, ["timestamp"])).withColumn("sale_date", F.to_date("timestamp"))
    return wh.append_numbered("dim_time", placed, "time_id", wh.max_key("dim_time", "time_id"))


def load_fact_sales(wh: Warehouse, parsed: DataFrame) -> tuple[int, int]:
    """Append clean sales not loaded yet; record newly rejected ones.  Returns (loaded, rejected).

    Ids already loaded or rejected are left out before anything else happens,
    so a load costs what is new.  Of the others only the first row in arrival
    order counts.  ``dim_time`` must already hold every parseable instant of ``parsed``.
    """
    wh.finish_append("fact_sales", "sale_id")
    lo, hi = parsed.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    if lo is None:
        return 0, 0
    in_range = F.col("transaction_id").between(lo, hi)
    seen = (
        wh.read("fact_sales").where(in_range).select("transaction_id")
        .unionByName(wh.read("rejected_sales").where(in_range).select("transaction_id"))
    )
    fresh = materialize(first_sales(with_time_flag(parsed).join(seen.hint("merge"), "transaction_id", "left_anti")), "fresh-sales")
    clean_n, rejected_n, t_lo, t_hi = fresh.agg(
        F.count("instant"),
        F.count(F.when(F.col("instant").isNull(), F.lit(1))),
        F.min("instant"),
        F.max("instant"),
    ).first()
    if rejected_n:
        wh.append("rejected_sales", rejected_sales_rows(fresh))
    if not clean_n:
        return 0, int(rejected_n)
    times = wh.read("dim_time").where(
        F.col("sale_date").between(F.lit(t_lo.date()), F.lit(t_hi.date()))
        & F.col("timestamp").between(_ntz(t_lo), _ntz(t_hi))
    ).select("time_id", F.col("timestamp").alias("instant"))
    keyed = clean_sales(fresh).join(times.hint("merge"), "instant").select(
        "transaction_id", "vendor_id", "product_id", "time_id", "quantity", "amount", F.col("instant").alias("timestamp")
    )
    placed = in_key_order(keyed, ["transaction_id"]).withColumn("sale_date", F.to_date("timestamp"))
    wh.append_numbered("fact_sales", placed, "sale_id", wh.max_key("fact_sales", "sale_id"))
    return int(clean_n), int(rejected_n)


def load_star(wh: Warehouse, stands: DataFrame | None, menu: DataFrame | None, transactions: DataFrame) -> LoadResult:
    """Create missing star tables, then load vendors, products, times and sales in that order.

    ``transactions`` carries the raw sale columns and ``_arrival`` (or an
    already parsed ``instant``).  A catalog given as None has not changed since
    the last load.  A load that finds another one at work waits for it.
    """
    require_checkpoint_dir(transactions)
    parsed = transactions if "instant" in transactions.columns else parse_transactions(transactions)
    with single_writer(wh), temporary_results(wh.spark):
        wh.create(STAR + ["rejected_sales"])
        v = load_dim_vendor(wh, stands) if stands is not None else 0
        p = load_dim_product(wh, menu) if menu is not None else 0
        t = load_dim_time(wh, parsed)
        f, r = load_fact_sales(wh, parsed)
    return LoadResult(v, p, t, f, r)
