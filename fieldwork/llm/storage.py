"""Folders for intermediate tables, and ranks in a total order without a single-task window."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.session import shared_dir

T = TypeVar("T")

BATCH_BYTES = 8 << 20

_KEPT: dict[str, object] = {}
_SCRATCH: list[str] = []


def in_small_batches(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` itself, after its session is told to hand rows to Python a few MB at a time.

    Texts differ in length by orders of magnitude, so a limit on rows does not bound memory. But Spark
    applies the limit on bytes to whole-table functions only; column functions need one on ``rows``.
    """
    if rows:
        df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def kept(key: str, make: Callable[[], T]) -> T:
    """An object that a Python worker keeps from task to task, until it calls :func:`free_memory`."""
    if key not in _KEPT:
        free_memory()
        _KEPT[key] = make()
    return _KEPT[key]


def free_memory() -> None:
    """Drop what earlier tasks left in this Python worker, which Spark uses again for other stages."""
    _KEPT.clear()
    return_memory()


def return_memory() -> None:
    """Give memory that is free but still held by the allocators back to the system."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # only the GNU C library has it
        ctypes.CDLL(None).malloc_trim(0)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's shared folder; no two calls share one."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside the block when it ends.

    Whatever is to outlast it has to be written inside, since lazy results may still read those tables.
    """
    before = len(_SCRATCH)
    try:
        yield
    finally:
        for path in _SCRATCH[before:]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        del _SCRATCH[before:]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Cuts the lineage so that a lost executor costs no earlier stage, and fixes the rows where
    several branches of a plan must see the same ones.
    """
    path = fresh_path(df.sparkSession, name)
    _SCRATCH.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Add ``position``: the row's rank from 0 within ``group`` by ``order``. ``group`` has no nulls.

    Rows are range-partitioned by group and order, ranked inside their partition, and shifted by
    the counts of the partitions before, so a group of any size is spread over many tasks.
    """
    keys = [f"_key{i}" for i in range(len(order))]
    cut = (
        df.withColumns(dict(zip(keys, order, strict=True)))
        .repartitionByRange(F.col(group), *keys)
        .withColumn("_piece", F.spark_partition_id())
    )
    cut = stored(cut, "ranked")
    local = cut.withColumn("_at", F.row_number().over(Window.partitionBy("_piece", group).orderBy(*keys)) - 1)
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut.groupBy(group, "_piece").agg(F.count("*").alias("_rows"))
    pieces = pieces.select(group, "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (
        local.join(pieces, [group, "_piece"])
        .withColumn("position", F.col("_at") + F.col("_before"))
        .drop("_at", "_before", "_piece", *keys)
    )
