"""Streaming readers for the input tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from fieldwork.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


BATCH_BYTES = 256 << 20  # of the Parquet files that one micro-batch takes


def read_table_stream(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Table ``name`` read as a stream of arriving Parquet files, with its declared schema.

    A micro-batch takes waiting files up to a total size, at least one. Each batch has a fixed cost, and state
    to look through, so many small files that wait together must not be a batch each.

    A table stored as a folder of part files is watched as that folder: each new part file
    is new input. A table stored as one file is read from its folder with a filter on its
    exact name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = posixpath.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
