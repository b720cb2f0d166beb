"""Land-cover maps of two dates: transitions, distance to developed land, and Albers reprojection.

``grids`` has one row per mapped region; ``blocks`` holds its cells as row-major arrays of up to
256 × 256 class codes per ``(grid_id, year, block_col, block_row)``. A repeated block counts once,
and a cell with the grid's ``nodata`` code is absent.

The nearest developed cell may be many blocks away. Distances are exact and found in two passes, as
squared distance separates into a vertical and a horizontal part: first down each column of blocks,
then along each band of rows. A task holds one column of blocks or one band of rows, never a map.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions import geo

BLOCK = 256
BAND = 16  # rows of cells that one task of the horizontal pass takes; divides BLOCK
DEVELOPED = (21, 22, 23, 24)  # land-cover codes of developed land
BLOCK_KEY = ["grid_id", "block_col", "block_row"]


def paired_blocks(blocks: DataFrame, grids: DataFrame) -> DataFrame:
    """One row per block position with both dates: ``before`` and ``after``, null where a map lacks the block."""
    dated = blocks.join(grids.select("grid_id", "start_year", "end_year", "nodata"), "grid_id")
    before = F.when(F.col("year") == F.col("start_year"), F.col("cells"))
    after = F.when(F.col("year") == F.col("end_year"), F.col("cells"))
    return dated.groupBy(*BLOCK_KEY).agg(
        F.first("width").alias("width"),
        F.first("height").alias("height"),
        F.first("nodata").alias("nodata"),
        F.first(before, ignorenulls=True).alias("before"),
        F.first(after, ignorenulls=True).alias("after"),
    )


def transitions(blocks: DataFrame, grids: DataFrame) -> DataFrame:
    """Cells, area and share per grid, earlier class and later class, over cells present in both maps."""
    pairs = paired_blocks(blocks, grids).where("before IS NOT NULL AND after IS NOT NULL")
    cells = pairs.select("grid_id", "nodata", F.inline(F.arrays_zip("before", "after")))
    counts = cells.where("before <> nodata AND after <> nodata").groupBy("grid_id", "before", "after").agg(F.count("*").alias("cells"))
    totals = counts.groupBy("grid_id", "before").agg(F.sum("cells").alias("total"))
    area = grids.select("grid_id", (F.col("cell_width") * F.col("cell_height") / 10000).alias("area"))
    return (
        counts.join(totals, ["grid_id", "before"])
        .join(area, "grid_id")
        .select(
            "grid_id",
            F.col("before").alias("from_class"),
            F.col("after").alias("to_class"),
            "cells",
            (F.col("cells") * F.col("area")).alias("hectares"),
            (F.col("cells") / F.col("total")).alias("from_share"),
        )
    )


# Distance to developed land ----------------------------------------------------------------


def _column_gaps(blocks: pd.DataFrame) -> pd.DataFrame:
    """Rows between each cell of a column of blocks and the nearest developed cell above or below it.

    Returns bands of rows as ``int32`` bytes, -1 in columns without a developed cell.
    """
    width, rows = int(blocks["width"].max()), int(blocks["rows"].iloc[0])
    developed = np.zeros((rows, width), bool)
    for top, w, found in zip(blocks["block_row"] * BLOCK, blocks["width"], blocks["developed"], strict=True):
        found = np.asarray(found, bool).reshape(-1, w)[: max(rows - top, 0)]
        developed[top : top + len(found), :w] |= found
    at = np.arange(rows, dtype=np.int32)[:, None]
    far = np.int32(2**30)
    above = np.maximum.accumulate(np.where(developed, at, -far), axis=0)
    below = np.minimum.accumulate(np.where(developed, at, far)[::-1], axis=0)[::-1]
    gaps = np.minimum(at - above, below - at).astype(np.int32)
    gaps[:, ~developed.any(axis=0)] = -1
    tops = range(0, rows, BAND)
    return pd.DataFrame(
        {
            "grid_id": blocks["grid_id"].iloc[0],
            "band": [top // BAND for top in tops],
            "block_col": blocks["block_col"].iloc[0],
            "width": width,
            "gaps": [gaps[top : top + BAND].tobytes() for top in tops],
        }
    )


def nearest_squared(columns: np.ndarray, rises: np.ndarray, n: int, cell_width: float) -> np.ndarray:
    """For each of ``n`` positions in each row, the least of ``(distance to a column)² + its rise``.

    ``columns`` are ascending positions and ``rises`` their squared vertical distances, one line per
    row. The best column never moves left as the position moves right, so each position only has to
    look between the best columns of two positions already solved.
    """
    lines, m = rises.shape
    span = 1 << int(n).bit_length()
    best = np.full((lines, span + 1), m - 1)
    best[:, 0] = 0
    out = np.empty((lines, n))
    step = span // 2
    while step:
        at = np.arange(step, n + 1, 2 * step)
        if len(at):
            low, high = best[:, at - step].ravel(), best[:, at + step].ravel()
            sizes = high - low + 1
            starts = np.cumsum(sizes) - sizes
            which = np.arange(sizes.sum()) + np.repeat(low - starts, sizes)
            line = np.repeat(np.repeat(np.arange(lines), len(at)), sizes)
            away = (np.repeat(np.tile(at - 1, lines), sizes) - columns[which]) * cell_width
            cost = away * away + rises[line, which]
            least = np.minimum.reduceat(cost, starts)
            hits = np.flatnonzero(cost == np.repeat(least, sizes))
            best[:, at] = which[hits[np.searchsorted(hits, starts)]].reshape(lines, -1)
            out[:, at - 1] = least.reshape(lines, -1)
        step //= 2
    return out


def codes(cells, n: int, nodata: int) -> np.ndarray:
    """Class codes of a piece, with ``nodata`` for a missing piece or entry."""
    if cells is None:
        return np.full(n, nodata)
    return np.nan_to_num(np.asarray(cells, dtype=float), nan=nodata).astype(np.int64)


_OPEN_LAND = "grid_id long, px long, py long, value int, later int, distance double"


def _band_distances(pieces: pd.DataFrame, gaps: pd.DataFrame) -> pd.DataFrame:
    """The undeveloped cells of one band of rows with their distance to developed land."""
    if pieces.empty:
        return pd.DataFrame({c.split()[0]: [] for c in _OPEN_LAND.split(", ")})
    first = pieces.iloc[0]
    n = int((pieces["block_col"] * BLOCK + pieces["width"]).max())
    squared = None
    if len(gaps):
        gaps = gaps.sort_values("block_col")
        rises = np.hstack([np.frombuffer(g, np.int32).reshape(-1, w) for g, w in zip(gaps["gaps"], gaps["width"], strict=True)])
        columns = np.concatenate([c * BLOCK + np.arange(w) for c, w in zip(gaps["block_col"], gaps["width"], strict=True)])
        known = rises[0] >= 0
        squared = nearest_squared(columns[known], (rises[:, known] * first["cell_height"]) ** 2, n, first["cell_width"])
    out = []
    for piece in pieces.itertuples():
        value = codes(piece.cells, 0, piece.nodata)
        later = codes(piece.later, len(value), piece.nodata)
        i = np.flatnonzero((value != piece.nodata) & ~np.isin(value, DEVELOPED))
        line, px = i // piece.width, piece.block_col * BLOCK + i % piece.width
        distance = np.full(len(i), np.nan) if squared is None else np.sqrt(squared[line, px])
        seen = pd.array(later[i], dtype="Int32")
        seen[later[i] == piece.nodata] = pd.NA
        out.append(
            pd.DataFrame(
                {"grid_id": piece.grid_id, "px": px, "py": piece.band * BAND + line, "value": value[i], "later": seen, "distance": distance}
            )
        )
    return pd.concat(out)


def open_land(maps: DataFrame, grids: DataFrame) -> DataFrame:
    """Every undeveloped cell of a map with its distance to the nearest developed cell of that map.

    ``maps`` has ``grid_id, block_col, block_row, width, height, cells`` and ``later``, the same
    block of a later map or null. Returns ``grid_id, px, py, value, later, distance``: ``later`` is
    null where that map lacks the cell, and ``distance`` (metres between centres) where the grid has
    no developed cell.
    """
    maps = maps.where("cells IS NOT NULL").join(grids.select("grid_id", "rows", "nodata", "cell_width", "cell_height"), "grid_id")
    # A grid whose nodata code is a developed class has no cell of that class.
    is_developed = F.transform("cells", lambda c: F.coalesce(c.isin(*DEVELOPED) & (c != F.col("nodata")), F.lit(False)))
    found = maps.select(*BLOCK_KEY, "width", "rows", is_developed.alias("developed")).where(F.array_contains("developed", True))
    gaps = found.groupBy("grid_id", "block_col").applyInPandas(
        _column_gaps, "grid_id long, band int, block_col int, width int, gaps binary"
    )

    def piece(cells: str) -> Column:
        return F.slice(cells, F.col("k") * BAND * F.col("width") + 1, BAND * F.col("width"))

    bands = maps.withColumn("k", F.explode(F.sequence(F.lit(0), F.floor((F.col("height") - 1) / BAND).cast("int"))))
    pieces = bands.select(
        "grid_id",
        (F.col("block_row") * (BLOCK // BAND) + F.col("k")).cast("int").alias("band"),
        "block_col",
        "width",
        "nodata",
        "cell_width",
        "cell_height",
        piece("cells").alias("cells"),
        piece("later").alias("later"),
    )
    distances = pieces.groupBy("grid_id", "band").cogroup(gaps.groupBy("grid_id", "band")).applyInPandas(_band_distances, _OPEN_LAND)
    return distances.withColumn("distance", F.when(~F.isnan("distance"), F.col("distance")))


def is_developed(value: Column) -> Column:
    return value.isin(*DEVELOPED)


def change_observations(blocks: DataFrame, grids: DataFrame) -> DataFrame:
    """Undeveloped cells of the earlier map that the later one has too, labelled by whether they got developed."""
    maps = paired_blocks(blocks, grids).drop("nodata").withColumnsRenamed({"before": "cells", "after": "later"})
    place = grids.select("grid_id", "origin_x", "origin_y", "cell_width", "cell_height")
    return (
        open_land(maps, grids)
        .where("later IS NOT NULL")
        .join(place, "grid_id")
        .select(
            "grid_id",
            "px",
            "py",
            (F.col("origin_x") + (F.col("px") + 0.5) * F.col("cell_width")).alias("x"),
            (F.col("origin_y") - (F.col("py") + 0.5) * F.col("cell_height")).alias("y"),
            F.col("value").alias("land_cover"),
            F.col("distance").alias("developped_dist"),
            is_developed(F.col("later")).cast("int").alias("change"),
        )
    )


# Reprojection --------------------------------------------------------------------------------


def reproject_albers(blocks: DataFrame, grids: DataFrame, zoom: int) -> DataFrame:
    """Nearest-neighbour warp of EPSG:5070 maps to Web Mercator cells: ``grid_id, year, px, py, value``.

    Each block looks up the target cells between its bounds in its own array, so no cell is shuffled.
    Other reference systems are rejected.
    """
    w = geo.world_cells(zoom)
    wrong = F.when(F.col("crs") != geo.CONUS_ALBERS, F.raise_error(F.concat(F.lit("unsupported CRS: "), F.col("crs"))))
    grids = grids.withColumn("origin_x", F.coalesce(wrong.cast("double"), F.col("origin_x")))
    df = blocks.dropDuplicates([*BLOCK_KEY, "year"]).join(
        grids.select("grid_id", "origin_x", "origin_y", "cell_width", "cell_height", "nodata"), "grid_id"
    )
    x0 = F.col("origin_x") + F.col("block_col") * BLOCK * F.col("cell_width")
    y1 = F.col("origin_y") - F.col("block_row") * BLOCK * F.col("cell_height")
    west, south, east, north = geo.albers_bounds(
        x0, y1 - F.col("height") * F.col("cell_height"), x0 + F.col("width") * F.col("cell_width"), y1
    )
    rows = F.sequence(geo.lat_row(north, w) - 1, geo.lat_row(south, w) + 1)
    columns = F.sequence(geo.lon_column(west, w) - 1, geo.lon_column(east, w) + 1)
    targets = df.withColumn("columns", columns).withColumn("py", F.explode(rows))
    targets = targets.withColumn("radius", geo.albers_radius(geo.cell_lat(F.col("py"), w))).withColumn("px", F.explode("columns"))
    angle = geo.albers_angle(geo.cell_lon(F.col("px"), w))
    x, y = F.col("radius") * F.sin(angle), F.lit(geo.ALBERS_RADIUS_0) - F.col("radius") * F.cos(angle)
    i = F.floor((x - F.col("origin_x")) / F.col("cell_width")) - F.col("block_col") * BLOCK
    j = F.floor((F.col("origin_y") - y) / F.col("cell_height")) - F.col("block_row") * BLOCK
    inside = (i >= 0) & (i < F.col("width")) & (j >= 0) & (j < F.col("height"))
    value = F.when(inside, F.get("cells", (j * F.col("width") + i).cast("int")))
    found = targets.select("grid_id", "year", "px", "py", "nodata", value.alias("value")).where("value <> nodata")
    return found.select("grid_id", "year", "px", "py", F.col("value").cast("double").alias("value"))
