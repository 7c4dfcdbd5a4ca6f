"""Declared-schema readers of the raw operational exports.

Exports enforce no key, so several rules pick "the first row in file order" of
a key.  Every reader therefore attaches an ``_arrival`` column: the row's
position in the source (file rank, then row index inside the file, taken from
Spark's hidden ``_metadata`` column of the Parquet scan).  Ordering by it is
deterministic, independent of how Spark splits the files, and costs no
shuffle.  Unused, it is pruned from the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart import schemas

ARRIVAL = "_arrival"


def attach_arrival(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Select ``columns`` of a Parquet-backed DataFrame plus ``_arrival``, its position in the source.

    Rows are ordered by file path and then by their index inside the file.  A
    table of one file needs only the index, a number that Spark can aggregate fastest.
    """
    columns = list(columns or df.columns)
    row = F.col("_metadata.row_index")
    if len(df.inputFiles()) > 1:
        row = F.struct(F.col("_metadata.file_path").alias("file"), row.alias("row"))
    return df.select(*columns, row.alias(ARRIVAL))


def read_table(spark: SparkSession, path: str, schema: StructType, arrival: bool = True) -> DataFrame:
    """Read a Parquet table or folder with a declared schema, optionally with ``_arrival``."""
    df = spark.read.schema(schema).parquet(path)
    if arrival:
        return attach_arrival(df, schema.fieldNames())
    return df


def with_arrival(df: DataFrame, order: Column) -> DataFrame:
    """Attach an explicit arrival order to a DataFrame that was not read from Parquet.

    Any orderable column works (a number, or a struct such as file name and line
    number); numbers let Spark use hash aggregation when picking first rows.
    """
    return df.withColumn(ARRIVAL, order)


@dataclass(frozen=True)
class RawSources:
    """The raw exports of one source folder, each with its ``_arrival`` order."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType, arrival: bool = True) -> DataFrame:
        return read_table(self.spark, f"{self.folder.rstrip('/')}/{name}.parquet", schema, arrival)

    def stands(self) -> DataFrame:
        return self._read("stands", schemas.STANDS)

    def menu(self) -> DataFrame:
        return self._read("menu", schemas.MENU)

    def transactions(self, arrival: bool = True) -> DataFrame:
        return self._read("transactions", schemas.TRANSACTIONS, arrival)

    def pos_lines(self) -> DataFrame:
        return self._read("pos_lines", schemas.POS_LINES)

    def staged_lines(self) -> DataFrame:
        return self._read("staged_csv", schemas.STAGED_LINES, arrival=False)

    def sale_exports(self) -> DataFrame:
        """Several exports of one sales table; ``export_no`` and ``row_no`` give their order."""
        return self._read("sale_exports", schemas.SALE_EXPORTS, arrival=False)

    def extract_state(self) -> DataFrame:
        return self._read("extract_state", schemas.EXTRACT_STATE, arrival=False)


def read_raw(spark: SparkSession, folder: str) -> RawSources:
    """Open the raw exports (stands, menu, transactions, ...) of ``folder``."""
    return RawSources(spark, folder)
