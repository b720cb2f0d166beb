"""Raster queries and the tile-pyramid job over ``raster_scenes``, ``raster_blocks`` and ``aoi_shapes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import raster as rs
from fieldwork.operators import tiles as ts
from fieldwork.session import job_dir
from fieldwork.sources.geotiff import raster_files, read_rasters
from fieldwork.sources.tables import read_table
from fieldwork.sources.tiles import read_tiles, write_tiles

ZOOM = rs.BASE_ZOOM
KEY = ["scene_id"]
LAYER_OF_FILE = r"([^/]*)\.[^./]*$"  # a file's name without its ending


def _scene_blocks(spark: SparkSession, root: str) -> DataFrame:
    return rs.scene_blocks(read_table(spark, root, "raster_blocks"), read_table(spark, root, "raster_scenes"))


def _aois(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "aoi_shapes")


def raster_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per present source cell with its scene, column, row and class value."""
    return rs.source_cells(_scene_blocks(spark, root))


def scene_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Present cells of each class in each raster."""
    return rs.class_counts(raster_cells(spark, root))


def scene_footprints(spark: SparkSession, root: str) -> DataFrame:
    """Longitude and latitude bounds of each raster."""
    return rs.scene_footprints(read_table(spark, root, "raster_scenes"))


def aoi_rings_web_mercator(spark: SparkSession, root: str) -> DataFrame:
    """Area outlines projected from degrees to Web Mercator metres, vertex by vertex."""
    return rs.rings_web_mercator(_aois(spark, root))


def _placed_blocks(spark: SparkSession, root: str) -> DataFrame:
    return ts.place(read_table(spark, root, "raster_blocks"), read_table(spark, root, "raster_scenes"))


def _blocks_in_areas(spark: SparkSession, root: str) -> DataFrame:
    placed = _placed_blocks(spark, root)
    return ts.within(placed, KEY, ts.blocks_in_areas(placed, KEY, rs.aoi_bounds(_aois(spark, root))))


def _warped_tiles(spark: SparkSession, root: str) -> DataFrame:
    return ts.assemble(ts.warp(_placed_blocks(spark, root), KEY, ZOOM), KEY)


def _masked_tiles(spark: SparkSession, root: str) -> DataFrame:
    return ts.assemble(ts.warp(_blocks_in_areas(spark, root), KEY, ZOOM), KEY)


def aoi_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Present source cells per area, raster and class whose centres fall inside the area."""
    return ts.area_classes(_blocks_in_areas(spark, root), KEY)


def reproject_web_mercator(spark: SparkSession, root: str) -> DataFrame:
    """Every raster warped to Web Mercator cells at zoom 13, nearest neighbour."""
    return ts.tiles_to_cells(_warped_tiles(spark, root), KEY)


def mask_to_areas(spark: SparkSession, root: str) -> DataFrame:
    """Warped zoom-13 cells whose centres fall inside any area of interest."""
    return ts.tiles_to_cells(_masked_tiles(spark, root), KEY)


def tile_layout(spark: SparkSession, root: str) -> DataFrame:
    """The masked zoom-13 layer cut into 256 × 256 tiles on the global grid."""
    return _masked_tiles(spark, root).select("scene_id", F.lit(ZOOM).alias("zoom"), "tile_x", "tile_y", "cells")


def tiles_to_cells(spark: SparkSession, root: str) -> DataFrame:
    """Zoom-13 tiles of the warped rasters expanded back into cell rows."""
    return ts.tiles_to_cells(_warped_tiles(spark, root), KEY)


def _pyramid(spark: SparkSession, root: str, resample: str) -> DataFrame:
    return ts.pyramid(_masked_tiles(spark, root), KEY, ZOOM, 0, resample)


def pyramid_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Zoom levels 13..0 of the masked layer, each parent taking its first present child."""
    return ts.tiles_to_cells(_pyramid(spark, root, "nearest"), [*KEY, "zoom"])


def pyramid_mode(spark: SparkSession, root: str) -> DataFrame:
    """Zoom levels 13..0 of the masked layer, each parent taking its most common child value."""
    return ts.tiles_to_cells(_pyramid(spark, root, "mode"), [*KEY, "zoom"])


def pyramid_mean(spark: SparkSession, root: str) -> DataFrame:
    """Zoom levels 13..0 of the masked layer, each parent taking the mean of its children."""
    return ts.tiles_to_cells(_pyramid(spark, root, "mean"), [*KEY, "zoom"])


def raster_pyramid_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Warp, mask, build zoom levels 13..0 and store 256-cell tiles per layer and zoom.

    Tiles are written under ``out_dir/tiles`` partitioned by ``layer_name`` and ``zoom``. A rerun replaces
    every level of the layers it writes and leaves other layers alone. Returns the stored tiles.
    """
    path = f"{out_dir or job_dir(spark, 'raster_pyramid', root)}/tiles"
    names = read_table(spark, root, "raster_scenes").select("scene_id", "layer_name")
    layers = names.select("layer_name").distinct()
    write_tiles(_pyramid(spark, root, "nearest").join(names, "scene_id"), path, layers, range(ZOOM + 1))
    stored = read_tiles(spark, path).join(layers, "layer_name", "left_semi")
    return stored.select("scene_id", "layer_name", "zoom", "tile_x", "tile_y", "cells")


def tiles_for_layer_zoom(spark: SparkSession, root: str, layer: str | None = None, zoom: int = 12) -> DataFrame:
    """One layer and zoom level of the stored pyramid, as a tile server reads it.

    Only the folder of that layer and zoom is read. Without ``layer`` it is the first by name that
    has a tile at the zoom level.
    """
    out = job_dir(spark, "layer_tiles", root)
    raster_pyramid_job(spark, root, out)
    if layer is None:
        layer = read_tiles(spark, f"{out}/tiles", zoom=zoom).agg(F.min("layer_name")).first()[0]
    stored = read_tiles(spark, f"{out}/tiles", layer or "", zoom)
    return stored.select("scene_id", "layer_name", "zoom", "tile_x", "tile_y", "cells")


def raster_files_pyramid_job(
    spark: SparkSession, path: str, box: tuple[float, float, float, float], out_dir: str | None = None, zoom: int = ZOOM
) -> DataFrame:
    """Read GeoTIFF files, warp them, mask them to a box, build all zoom levels and store tiles per file.

    ``path`` is a file or a folder. ``box`` is west, south, east, north in degrees; only the parts of the
    files around it are read. The tiles are stored under ``out_dir/tiles`` with the file's name, without
    its ending, as ``layer_name``. Returns them.
    """
    west, south, east, north = box
    out = f"{out_dir or job_dir(spark, 'raster_files', path)}/tiles"
    corners = [(west, south), (east, south), (east, north), (west, north)]
    ring = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in corners])
    placed = read_rasters(spark, path, box).withColumn("areas", F.array(F.struct(ring.alias("ring"))))
    placed = placed.withColumn("layer_name", F.regexp_extract("path", LAYER_OF_FILE, 1))
    levels = ts.pyramid(ts.assemble(ts.warp(placed, ["layer_name"], zoom), ["layer_name"]), ["layer_name"], zoom)
    layers = spark.createDataFrame([(p,) for p in raster_files(path)], "path string")
    layers = layers.select(F.regexp_extract("path", LAYER_OF_FILE, 1).alias("layer_name"))
    write_tiles(levels.withColumn("scene_id", F.lit(None).cast("long")), out, layers, range(zoom + 1))
    return read_tiles(spark, out).join(layers, "layer_name", "left_semi").select("layer_name", "zoom", "tile_x", "tile_y", "cells")
