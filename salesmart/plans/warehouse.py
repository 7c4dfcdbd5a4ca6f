"""A warehouse of Parquet tables: operational catalogs, the star, staging and extract state.

Layout under one root folder::

    vendors/ products/ transactions/        operational tables (seeded, appended)
    dim_vendor/ dim_product/                 catalog dimensions
    dim_time/sale_date=.../                  time dimension, partitioned by date
    fact_sales/sale_date=.../                sales fact (+ its instant), partitioned by date
    rejected_sales/                          ids whose first row has no usable time
    sale_sources/store=.../                  store and former id of merged sales, see ``merging``
    daily_summary/                           headline figures per day, see ``summary``
    extract_state/                           cursor history, one row per extract run
    staging/<batch>/                         staged CSV batches
    pending/<table>/after=<key>/             rows of a load in key order, until they are appended
    new/<table>/                             a rewritten table, until it takes the old one's place

Parquet has no multi-table transaction and no MERGE, so every load is an
anti-join on the table key followed by an append, dimensions first and the
fact last.  A crash therefore leaves at worst dimension rows without facts or
part of the fact, and rerunning the load completes it without duplicates.  One
load writes at a time (see ``writer``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart import schemas
from salesmart.operators.keys import POSITION, number_placed
from salesmart.sources.scratch import COMPRESSION, materialize
from salesmart.sources.folders import hadoop_path, move, path_exists, set_aside, subfolders

TABLES: dict[str, StructType] = {
    "vendors": schemas.VENDORS,
    "products": schemas.PRODUCTS,
    "transactions": schemas.TRANSACTIONS,
    "dim_vendor": schemas.DIM_VENDOR,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_time": schemas.DIM_TIME_STORED,
    "fact_sales": schemas.FACT_SALES_STORED,
    "rejected_sales": schemas.REJECTED_SALES,
    "extract_state": schemas.EXTRACT_STATE,
    "quarantine": schemas.QUARANTINE,
    "daily_summary": schemas.DAILY_SUMMARY,
    "sale_sources": schemas.SALE_SOURCES,
}
PARTITIONS: dict[str, list[str]] = {"dim_time": ["sale_date"], "fact_sales": ["sale_date"], "sale_sources": ["store"]}
OPERATIONAL = ["vendors", "products", "transactions"]
STAR = ["dim_vendor", "dim_product", "dim_time", "fact_sales"]


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs keep their tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for warehouse tables")
    return root.rstrip("/")


def new_root(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the work root for one job run."""
    return f"{work_root(spark)}/salesmart/{label}-{uuid.uuid4().hex[:12]}"


@dataclass
class Warehouse:
    """Parquet tables under ``root``; every table has a declared schema."""

    spark: SparkSession
    root: str
    _fs: object = field(default=None, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def staging_root(self) -> str:
        return self.path("staging")

    def exists(self, name: str) -> bool:
        """Whether there is such a folder; completes a replacement that stopped half way."""
        if path_exists(self.spark, self.path(name)):
            return True
        new = f"new/{name}"
        if not path_exists(self.spark, self.path(f"{new}/_SUCCESS")):
            return False
        return move(self.spark, self.path(new), self.path(name)) or path_exists(self.spark, self.path(name))

    def clear(self, name: str) -> None:
        """Start a table or folder anew; what it held is set aside."""
        set_aside(self.spark, self.path(f"new/{name}"))
        set_aside(self.spark, self.path(name))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in a table's place.  A complete table can be read at any moment."""
        set_aside(self.spark, self.path(f"new/{name}"))
        self._write(rows, name, f"new/{name}")
        set_aside(self.spark, self.path(name))
        self.exists(name)

    def create(self, names: list[str]) -> list[str]:
        """Create each missing table empty; existing tables keep their rows.  Returns the created names."""
        created = []
        for name in names:
            if self.exists(name):
                continue
            # An empty folder is an empty table: every read declares the schema.
            p, fs = hadoop_path(self.spark, self.path(name))
            fs.mkdirs(p)
            created.append(name)
        return created

    def read(self, name: str) -> DataFrame:
        schema = TABLES[name]
        self.exists(name)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def append(self, name: str, rows: DataFrame) -> None:
        self._write(rows, name, name)

    def _write(self, rows: DataFrame, name: str, folder: str) -> None:
        """Append ``rows`` to ``folder`` in the layout of table ``name``."""
        schema = TABLES[name]
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        writer = out.write.mode("append")
        if name in PARTITIONS:
            out = out.sortWithinPartitions(*PARTITIONS[name], schema.fieldNames()[0])
            writer = out.write.mode("append").partitionBy(*PARTITIONS[name])
        writer.option("compression", COMPRESSION).parquet(self.path(folder))

    def append_numbered(self, name: str, rows: DataFrame, key: str, start: int) -> int:
        """Append rows of ``in_key_order`` with keys that follow ``start`` without a gap; returns how many.

        The rows are stored in their order under ``pending`` until they are appended,
        so a crash cannot renumber them; ``finish_append`` completes an append that
        was interrupted.
        """
        folder = self.path(f"pending/{name}/after={start}")
        set_aside(self.spark, folder)
        schema = self._pending_schema(name, key)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.option("compression", COMPRESSION).parquet(folder)
        placed = self.spark.read.schema(schema).parquet(folder)
        n = placed.count()
        if n:
            self.append(name, number_placed(placed, key, start))
        # Written by this call, and appended by now.
        path, fs = hadoop_path(self.spark, folder)
        fs.delete(path, True)
        return n

    @staticmethod
    def _pending_schema(name: str, key: str) -> StructType:
        return StructType([f for f in TABLES[name].fields if f.name != key] + [StructField(POSITION, LongType())])

    def finish_append(self, name: str, key: str) -> None:
        """Append what an interrupted ``append_numbered`` left out."""
        for folder in subfolders(self.spark, self.path(f"pending/{name}")):
            start = int(folder.rsplit("=", 1)[1])
            placed = self.spark.read.schema(self._pending_schema(name, key)).parquet(folder)
            stored = self.read(name).where(F.col(key).between(start + 1, start + placed.count())).select(key)
            pending = number_placed(placed, key, start).join(stored, key, "left_anti")
            self.append(name, materialize(pending, "unfinished"))
            set_aside(self.spark, folder)

    def max_key(self, name: str, key: str, unique: bool = True) -> int:
        """The largest stored key (0 for an empty table).

        For a table whose keys are unique and positive (the star's surrogate
        keys) it is read from Parquet metadata in the normal case: the largest
        key is at least the row count (taken from file footers) and equals it
        unless a crashed load left higher keys behind, and only row groups whose
        statistics allow a key above the count are read.  Tables that may repeat
        keys are scanned.
        """
        table = self.read(name)
        if not unique:
            return int(table.agg(F.max(key)).first()[0] or 0)
        rows = table.count()
        above = table.where(F.col(key) > F.lit(rows)).agg(F.max(key)).first()[0]
        return int(max(rows, above or 0))

    def count(self, name: str) -> int:
        return self.read(name).count()

    @cached_property
    def star(self) -> "StoredStar":
        return StoredStar(self)


class StoredStar:
    """The star stored in a warehouse, with the views the reports read."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def dim_vendor(self) -> DataFrame:
        return self.warehouse.read("dim_vendor")

    @property
    def dim_product(self) -> DataFrame:
        return self.warehouse.read("dim_product")

    @property
    def dim_time(self) -> DataFrame:
        return self.warehouse.read("dim_time").select(*schemas.DIM_TIME.fieldNames())

    @property
    def instants(self) -> DataFrame:
        return self.warehouse.read("dim_time").select("timestamp")

    @property
    def fact_sales(self) -> DataFrame:
        return self.warehouse.read("fact_sales").select(*schemas.FACT_SALES.fieldNames())

    @property
    def sales(self) -> DataFrame:
        """Fact rows with their instant and date; ``sale_id`` is the load order."""
        return self.warehouse.read("fact_sales").select(
            F.col("sale_id").alias("sale_order"),
            "transaction_id",
            "timestamp",
            "vendor_id",
            "product_id",
            "quantity",
            "amount",
            "sale_date",
        )

