"""Durable intermediate results.

Some steps must see one fixed version of an intermediate result (a sampled
range partitioning, a batch of first rows) even if executors are lost and
tasks rerun.  ``materialize`` writes the rows once as a Parquet table in a new
folder under the shared ``spark.checkpoint.dir`` and returns a DataFrame
reading it back: lineage is cut, the data survives executor loss, and unlike
``DataFrame.checkpoint`` the input is computed only once.

A job with many such steps runs inside ``temporary_results``: when its result
is stored, the tables of its earlier steps are removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Codec of stored tables: ids and times in order take far less room than with Spark's default.
COMPRESSION = "zstd"
#: Setting by which Spark removes the shuffle files of a query at its end, not when the driver happens to collect garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders written in each open ``temporary_results`` block, outermost first.
_WRITTEN: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def scratch_root(df: DataFrame) -> str:
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate results")
    return root.rstrip("/")


def materialize(df: DataFrame, label: str = "step", lasting: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it read back with the same schema.

    ``lasting`` results outlive the ``temporary_results`` block that they are written in.
    """
    path = f"{scratch_root(df)}/salesmart-scratch/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(path)
    blocks = _WRITTEN.get()[:-1] if lasting else _WRITTEN.get()
    if blocks:
        blocks[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the folders that ``materialize`` wrote inside it.

    Whatever is used afterwards must be a ``lasting`` result.
    """
    written: list[str] = []
    token = _WRITTEN.set((*_WRITTEN.get(), written))
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for folder in written:
            _remove(spark, folder)


def keep_latest(spark: SparkSession, label: str) -> None:
    """Remove what ``materialize`` wrote as ``label`` in the open ``temporary_results`` block, except the last table."""
    written = _WRITTEN.get()[-1] if _WRITTEN.get() else []
    for folder in [f for f in written if f.rsplit("/", 1)[1].rsplit("-", 1)[0] == label][:-1]:
        _remove(spark, folder)
        written.remove(folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query in the block as soon as it has ended.

    For jobs of many steps that each store their result, so that no step reads an earlier one's shuffle.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
