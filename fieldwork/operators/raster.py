"""Raster operators on cells and outlines: decode blocks, count classes, find what lies near an area.

``blocks`` holds 256 × 256 (smaller at the right and bottom edges) row-major arrays of class codes per
``(scene_id, block_col, block_row)``. A repeated block is used once, and the scene's ``nodata`` code means
absent. Warping, masking, zoom levels and tiles work on whole arrays and are in
:mod:`fieldwork.operators.tiles`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions import geo
from fieldwork.session import in_small_batches, stored

BLOCK = 256
BASE_ZOOM = 13
GRID_DEGREES = 0.25  # cell size of the grid that pairs blocks with areas of interest


# Blocks and source cells -----------------------------------------------------------------


def scene_blocks(blocks: DataFrame, scenes: DataFrame) -> DataFrame:
    """Blocks with a repeated block used once, joined to their scene's grid description.

    Repeated blocks are found from the blocks' places alone, and only their cells are sorted. Sorting those of
    all blocks would fill the memory of every task. Blocks are then dealt out evenly, however few files hold them.
    """
    block = ["scene_id", "block_col", "block_row"]
    repeated = stored(in_small_batches(blocks).groupBy(*block).count().where("count > 1").select(*block), "repeated-blocks")
    once = blocks.join(repeated, block, "left_semi").dropDuplicates(block)
    uniq = blocks.join(repeated, block, "left_anti").unionByName(once)
    grid = scenes.select(
        "scene_id", "crs", "origin_x", "origin_y", "cell_width", "cell_height", "cols", "rows", "nodata"
    )
    return uniq.repartition(*block).join(grid, "scene_id")


def _present(value: Column) -> Column:
    return value.isNotNull() & (value != F.col("nodata"))


def source_cells(sb: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per present source cell: ``scene_id, px, py, value`` (double)."""
    e = sb.select(
        "scene_id", "block_col", "block_row", "width", "cols", "rows", "nodata", F.posexplode("cells").alias("i", "v")
    )
    px = F.lit(block) * F.col("block_col") + F.pmod(F.col("i"), F.col("width"))
    py = F.lit(block) * F.col("block_row") + F.floor(F.col("i") / F.col("width"))
    out = e.select(
        "scene_id",
        px.cast("bigint").alias("px"),
        py.cast("bigint").alias("py"),
        "v",
        "nodata",
        "cols",
        "rows",
    ).where(_present(F.col("v")) & (F.col("px") < F.col("cols")) & (F.col("py") < F.col("rows")))
    return out.select("scene_id", "px", "py", F.col("v").cast("double").alias("value"))


def class_counts(cells: DataFrame) -> DataFrame:
    """Present cells per scene and class value."""
    return cells.groupBy("scene_id", F.col("value").cast("int").alias("value")).agg(F.count(F.lit(1)).alias("cells"))


def scene_footprints(scenes: DataFrame) -> DataFrame:
    """Longitude and latitude bounds of each scene."""
    x0 = F.col("origin_x")
    x1 = F.col("origin_x") + F.col("cols") * F.col("cell_width")
    y0 = F.col("origin_y") - F.col("rows") * F.col("cell_height")
    y1 = F.col("origin_y")
    crs = F.col("crs")
    lons = [geo.from_crs_lon(x0, crs), geo.from_crs_lon(x1, crs)]
    lats = [geo.from_crs_lat(y0, crs), geo.from_crs_lat(y1, crs)]
    return scenes.select(
        "scene_id",
        F.least(*lons).alias("min_lon"),
        F.least(*lats).alias("min_lat"),
        F.greatest(*lons).alias("max_lon"),
        F.greatest(*lats).alias("max_lat"),
    )


# Areas of interest -----------------------------------------------------------------------


def aoi_bounds(aois: DataFrame) -> DataFrame:
    """``aoi_id, ring`` and the ring's longitude and latitude bounds; rings given in degrees."""
    bad = F.when(F.col("crs") != geo.WGS84, F.raise_error(F.concat(F.lit("areas must be in EPSG:4326, got "), F.col("crs"))))
    return aois.select(
        "aoi_id", F.coalesce(bad.cast("array<struct<x:double,y:double>>"), F.col("ring")).alias("ring"), *geo.ring_bounds(F.col("ring"))
    )


def rings_web_mercator(aois: DataFrame) -> DataFrame:
    """Each ring vertex as stored, projected to Web Mercator metres."""
    e = aois.select("aoi_id", F.posexplode("ring").alias("vertex", "p"))
    return e.select(
        "aoi_id",
        F.col("vertex").cast("int").alias("vertex"),
        geo.mercator_x(F.col("p.x")).alias("x"),
        geo.mercator_y(F.col("p.y")).alias("y"),
    )


def _grid_cells(prefix: str, cell: float) -> Column:
    """Grid cells ``(gx, gy)`` covered by the bounds ``min_x .. max_y`` of the row."""
    gx = F.sequence(F.floor(F.col("min_x") / cell), F.floor(F.col("max_x") / cell))
    gy = F.sequence(F.floor(F.col("min_y") / cell), F.floor(F.col("max_y") / cell))
    return F.flatten(F.transform(gx, lambda x: F.transform(gy, lambda y: F.struct(x.alias("gx"), y.alias("gy")))))


def bbox_pairs(left: DataFrame, right: DataFrame, cell: float = GRID_DEGREES) -> DataFrame:
    """Pairs of rows whose bounds ``min_x, min_y, max_x, max_y`` overlap (boundaries touching count).

    Both sides are spread over the grid cells their bounds cover and equi-joined on the cell.
    A pair is kept only in the cell that holds the lower-left corner of the overlap, so it
    appears once without a distinct. Right columns other than the bounds keep their names;
    the left bounds are renamed ``l_min_x`` and so on.
    """
    lcols = [c for c in left.columns if c not in ("min_x", "min_y", "max_x", "max_y")]
    rcols = [c for c in right.columns if c not in ("min_x", "min_y", "max_x", "max_y")]
    lg = left.select(
        *lcols,
        *[F.col(c).alias(f"l_{c}") for c in ("min_x", "min_y", "max_x", "max_y")],
        F.explode(_grid_cells("l", cell)).alias("g"),
    ).select("*", "g.gx", "g.gy").drop("g")
    rg = right.select(
        *rcols,
        *[F.col(c).alias(f"r_{c}") for c in ("min_x", "min_y", "max_x", "max_y")],
        F.explode(_grid_cells("r", cell)).alias("g"),
    ).select("*", "g.gx", "g.gy").drop("g")
    j = lg.join(rg, ["gx", "gy"])
    lo_x = F.greatest("l_min_x", "r_min_x")
    lo_y = F.greatest("l_min_y", "r_min_y")
    overlap = (lo_x <= F.least("l_max_x", "r_max_x")) & (lo_y <= F.least("l_max_y", "r_max_y"))
    home = (F.floor(lo_x / cell) == F.col("gx")) & (F.floor(lo_y / cell) == F.col("gy"))
    return j.where(overlap & home).drop("gx", "gy", "r_min_x", "r_min_y", "r_max_x", "r_max_y")


def default_zoom(scenes: DataFrame, tile_size: int = geo.TILE_SIZE) -> int:
    """Smallest zoom whose cells are no wider than the finest source cell, in Web Mercator metres."""
    width_m = F.when(F.col("crs") == geo.WEB_MERCATOR, F.col("cell_width")).otherwise(
        geo.mercator_x(F.col("cell_width"))
    )
    finest = scenes.agg(F.min(width_m)).first()[0]
    world = 2 * math.pi * geo.EARTH_RADIUS
    return max(0, math.ceil(math.log2(world / (tile_size * finest)) - 1e-9))
