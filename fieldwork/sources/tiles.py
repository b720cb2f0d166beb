"""Tile store: Parquet partitioned by layer and zoom, read back with partition pruning."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators.tiles import packed, unpacked
from fieldwork.session import few_rows_to_python, in_small_batches

TILES = "scene_id long, tile_x long, tile_y long, cells array<double>, layer_name string, zoom int"


def write_tiles(tiles: DataFrame, path: str, layers: DataFrame, zooms: Iterable[int]) -> None:
    """Store tiles under ``path/layer_name=<layer>/zoom=<z>/``, replacing ``layers(layer_name)`` at all ``zooms``.

    Dynamic partition overwrite replaces the ``(layer, zoom)`` partitions that are written, so rerunning a
    layer after a stop replaces its tiles instead of duplicating them, and other layers stay as they are.
    Every level also gets a row without a tile, so that one which has lost all its tiles is replaced too.
    The tiles keep the partitioning of the job that built them (hashed by tile), so no single task writes
    a whole zoom level; within each task rows are sorted by partition and tile key. Cells are compressed while
    they are sorted, since whole arrays would fill the memory of every task.
    """
    levels = layers.select("layer_name", F.explode(F.array(*map(F.lit, zooms))).alias("zoom"))
    rows = tiles.withColumn("cells", packed("cells")).unionByName(levels, allowMissingColumns=True)
    rows = rows.sortWithinPartitions("layer_name", "zoom", "tile_y", "tile_x").withColumn("cells", unpacked("cells"))
    with few_rows_to_python(tiles.sparkSession):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("layer_name", "zoom")
            .parquet(path)
        )


def read_tiles(spark: SparkSession, path: str, layer: str | None = None, zoom: int | None = None) -> DataFrame:
    """Read stored tiles; ``layer`` and ``zoom`` become partition filters that skip other folders."""
    df = in_small_batches(spark.read.schema(TILES).parquet(path)).where("tile_x IS NOT NULL")  # a schema, else a layer 007 would be 7
    if layer is not None:
        df = df.where(F.col("layer_name") == layer)
    if zoom is not None:
        df = df.where(F.col("zoom") == zoom)
    return df
