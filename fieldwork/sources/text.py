"""Text sources and sinks: CSV with a header, LIBSVM training files, and rating and item files."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldwork.operators import ingest


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, null_value: str | None = None
) -> DataFrame:
    """Comma-separated files with a header line.

    With ``schema`` no inference pass runs and every column has its declared type; without it
    the types are inferred from the data. ``null_value`` (for example ``"NA"``) reads as null,
    so a numeric column holding it stays numeric.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


#: Spark trims values on writing unless told otherwise.
KEPT_SPACE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write ``df`` as headed CSV part files under ``path`` (replaced when it exists).

    Doubles are written in Spark's shortest round-trip form, so they read back exactly.
    """
    df.write.mode("overwrite").option("header", True).option("nullValue", null_value).options(**KEPT_SPACE).csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM text files as ``label double, features vector``.

    Giving ``num_features`` skips the pass that finds the largest feature index.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write ``label`` and a vector ``features`` column as LIBSVM text under ``path``."""
    df.select(F.col(label).cast("double").alias("label"), F.col(features).alias("features")).write.mode(
        "overwrite"
    ).format("libsvm").save(path)


def libsvm_as_arrays(df: DataFrame) -> DataFrame:
    """``label`` and the features as ``array<double>``, for tables that hold no vector type."""
    return df.select("label", vector_to_array("features").alias("features"))


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rating text files as parsed lines: ``file_name, valid, user_id, item_id, rating, line``.

    Fields after the third are ignored. Lines that do not parse stay, flagged, for the caller to
    reject or to put aside. ``line_no`` is null, as a line's number is not known without reading its
    file in one task.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )
    return ingest.parse_rating_lines(lines)


def read_item_lines(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated item files as parsed lines: ``line_no, valid, item_id, title, line``.

    ``line`` has the bytes as they are in the file, whatever their encoding. ``line_no`` is a position
    that sorts as the lines do (by file, then place in the file), not a number.
    """
    lines = spark.read.text(path).select(ingest.scan_position().alias("line_no"), F.col("value").cast("binary").alias("line"))
    return ingest.parse_catalog_lines(lines)
