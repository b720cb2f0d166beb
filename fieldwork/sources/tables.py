"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference and fails early when a file does not match.
Parquet readers prune columns and push filters to the scan on their own, so callers select
only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldwork.session import in_small_batches

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

SCHEMAS: dict[str, T.StructType] = {
    "user_ratings": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("item_id", T.LongType()),
            T.StructField("rating", T.DoubleType()),
            T.StructField("rated_at", T.TimestampType()),
            T.StructField("loaded_at", T.TimestampType()),
            T.StructField("source", T.StringType()),
        ]
    ),
    "rating_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "catalog_lines": T.StructType(
        [T.StructField("line_no", T.LongType()), T.StructField("line", T.BinaryType())]
    ),
    "land_obs": T.StructType(
        [
            T.StructField("obs_id", T.LongType()),
            T.StructField("county", T.StringType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("land_cover", T.IntegerType()),
            T.StructField("slope", T.DoubleType()),
            T.StructField("roads_dist", T.DoubleType()),
            T.StructField("developped_dist", T.DoubleType()),
            T.StructField("change", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
        ]
    ),
    "raster_scenes": T.StructType(
        [
            T.StructField("scene_id", T.LongType()),
            T.StructField("layer_name", T.StringType()),
            T.StructField("crs", T.StringType()),
            T.StructField("origin_x", T.DoubleType()),
            T.StructField("origin_y", T.DoubleType()),
            T.StructField("cell_width", T.DoubleType()),
            T.StructField("cell_height", T.DoubleType()),
            T.StructField("cols", T.IntegerType()),
            T.StructField("rows", T.IntegerType()),
            T.StructField("nodata", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
        ]
    ),
    "raster_blocks": T.StructType(
        [
            T.StructField("scene_id", T.LongType()),
            T.StructField("block_col", T.IntegerType()),
            T.StructField("block_row", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("cells", T.ArrayType(T.IntegerType())),
        ]
    ),
    "cover_grids": T.StructType(
        [
            T.StructField("grid_id", T.LongType()),
            T.StructField("layer_name", T.StringType()),
            T.StructField("crs", T.StringType()),
            T.StructField("origin_x", T.DoubleType()),
            T.StructField("origin_y", T.DoubleType()),
            T.StructField("cell_width", T.DoubleType()),
            T.StructField("cell_height", T.DoubleType()),
            T.StructField("cols", T.IntegerType()),
            T.StructField("rows", T.IntegerType()),
            T.StructField("nodata", T.IntegerType()),
            T.StructField("start_year", T.IntegerType()),
            T.StructField("end_year", T.IntegerType()),
        ]
    ),
    "cover_blocks": T.StructType(
        [
            T.StructField("grid_id", T.LongType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("block_col", T.IntegerType()),
            T.StructField("block_row", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("cells", T.ArrayType(T.IntegerType())),
        ]
    ),
    "aoi_shapes": T.StructType(
        [
            T.StructField("aoi_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("crs", T.StringType()),
            T.StructField("ring", T.ArrayType(POINT)),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return in_small_batches(table) if "cells" in table.columns else table
