"""Web Mercator tiles made from raster blocks as whole arrays.

Data model:

- placed blocks: up to 256 × 256 source cells in a row-major array ``cells`` with ``block_col,
  block_row, width, height``, and on each row the grid they lie on: ``crs, origin_x, origin_y,
  cell_width, cell_height, cols, rows, nodata``.
- pieces: the part of a tile that comes from one place, ``tile_x, tile_y, x, y, width, cells``. Their cells
  are compressed, since a shuffle holds many of them in memory; plain arrays are taken too.
- tiles: ``tile_x, tile_y, cells`` with 65536 row-major doubles, null where absent.

Each of them also carries key columns of the caller's choice, such as a scene, or a map and a year.

Scale notes:

- Arrays are the unit of work and of every shuffle. A block is warped where it is read and cut at
  tile borders; a tile gathers a few pieces, one for each block it touches.
- Cells of the next eight zoom levels never reach beyond their tile, so one pass makes a tile's part
  of all eight, and 13 levels take two passes.
- A repeated block makes the same pieces again, which fill the same places, so blocks need no
  de-duplication (which would shuffle them).
- Masking finds the areas of each block from bounds alone. Blocks outside all areas drop out before
  their cells move.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from fieldwork.functions import projections as proj
from fieldwork.functions.geo import TILE_SIZE
from fieldwork.operators.raster import BLOCK, bbox_pairs
from fieldwork.session import in_small_batches, stored

GRID = ["crs", "origin_x", "origin_y", "cell_width", "cell_height", "cols", "rows", "nodata"]
PLACE = ["block_col", "block_row", "width", "height"]
RESAMPLING = ("nearest", "mode", "mean")
#: Zoom levels above a tile that one pass builds: its 256 cells a side halve eight times.
LEVELS_AT_ONCE = 8

_PIECE = "tile_x long, tile_y long, x int, y int, width int, cells binary"
_TILE = "tile_x long, tile_y long, cells array<double>"
_DOUBLES = pa.list_(pa.float64())

Piece = tuple[int, int, int, int, np.ndarray]


# Arrays in and out of Arrow ----------------------------------------------------------------


def _arrays(column: pa.Array) -> list[np.ndarray]:
    """The arrays of a list column, or of one made by :func:`_packed`, as doubles with NaN for null."""
    if pa.types.is_binary(column.type):
        return [np.frombuffer(zlib.decompress(column[i].as_buffer())) for i in range(len(column))]
    return [np.asarray(column[i].values.cast(pa.float64()).to_numpy(zero_copy_only=False)) for i in range(len(column))]


def _list_column(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *(a.size for a in arrays)]).astype(np.int32)
    flat = np.concatenate([np.empty(0), *(a.ravel() for a in arrays)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, from_pandas=True)).cast(_DOUBLES)


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    """Doubles as compressed bytes: a map's few classes take a small part of the room."""
    return pa.array([zlib.compress(np.ascontiguousarray(a, np.float64), 1) for a in arrays], pa.binary())


@F.arrow_udf(BinaryType())
def packed(cells: pa.Array) -> pa.Array:
    """A column of tiles' cells as compressed bytes, for steps that hold many tiles in memory at once."""
    some = iter(_packed(_arrays(cells.drop_null())).to_pylist())
    return pa.array([next(some) if there else None for there in cells.is_valid().to_pylist()], pa.binary())


@F.arrow_udf(ArrayType(DoubleType()))
def unpacked(cells: pa.Array) -> pa.Array:
    """The cells that :func:`packed` made bytes of."""
    there = cells.is_valid()
    at = pc.if_else(there, pc.subtract(pc.cumulative_sum(there.cast(pa.int64())), 1), None)
    return _list_column(_arrays(cells.drop_null())).take(at)


def _schema(df: DataFrame, keys: Sequence[str], more: str) -> StructType:
    return StructType([*df.select(*keys).schema.fields, *StructType.fromDDL(more).fields])


def _piece_batch(batch: pa.RecordBatch, keys: Sequence[str], row: int, pieces: list[Piece], **more: list) -> pa.RecordBatch:
    """``pieces`` with the keys of ``row``."""
    columns = {k: batch.column(k).take(pa.array([row] * len(pieces), pa.int64())) for k in keys}
    columns |= more
    for name, kind, values in zip(("tile_x", "tile_y", "x", "y"), (pa.int64(), pa.int64(), pa.int32(), pa.int32()), zip(*(p[:4] for p in pieces), strict=True), strict=True):
        columns[name] = pa.array(values, kind)
    columns["width"] = pa.array([p[4].shape[1] for p in pieces], pa.int32())
    columns["cells"] = _packed([p[4] for p in pieces])
    return pa.RecordBatch.from_pydict(columns)


# Warping -----------------------------------------------------------------------------------


def place(blocks: DataFrame, grids: DataFrame, key: str = "scene_id") -> DataFrame:
    """Blocks with the description of the grid they lie on."""
    return blocks.join(grids.select(key, *GRID), key)


def _block_bounds(b: dict) -> tuple[float, float, float, float]:
    x0 = b["origin_x"] + BLOCK * b["block_col"] * b["cell_width"]
    y1 = b["origin_y"] - BLOCK * b["block_row"] * b["cell_height"]
    return proj.bounds(b["crs"], x0, y1 - b["height"] * b["cell_height"], x0 + b["width"] * b["cell_width"], y1)


def _present(b: dict, cells: np.ndarray) -> np.ndarray:
    """The cells of a block as rows, NaN where absent."""
    cells = cells.reshape(b["height"], b["width"]).copy()
    cells[cells == b["nodata"]] = np.nan
    cells[max(b["rows"] - BLOCK * b["block_row"], 0) :] = np.nan
    cells[:, max(b["cols"] - BLOCK * b["block_col"], 0) :] = np.nan
    return cells


def warped(b: dict, cells: np.ndarray, zoom: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns, rows and values of the Web Mercator cells whose centres a block holds, NaN where absent.

    Every target cell looks up its source cell, so no hole appears. Where a projection's axes are
    independent the lookup takes one row and one column of coordinates, else one pair per cell.
    """
    px, py = proj.cell_range(*_block_bounds(b), zoom)
    lon, lat = proj.cell_centres(px, py, zoom)
    x, y = proj.projection(b["crs"]).forward(lon[None, :], lat[:, None])
    i = np.floor((x - b["origin_x"]) / b["cell_width"]).astype(np.int64) - BLOCK * b["block_col"]
    j = np.floor((b["origin_y"] - y) / b["cell_height"]).astype(np.int64) - BLOCK * b["block_row"]
    i, j = np.where((i >= 0) & (i < b["width"]), i, -1), np.where((j >= 0) & (j < b["height"]), j, -1)
    framed = np.pad(_present(b, cells), ((0, 1), (0, 1)), constant_values=np.nan)  # -1 meets the frame
    return px, py, framed[j, i]


def _cut(px: np.ndarray, py: np.ndarray, values: np.ndarray) -> list[Piece]:
    """The tiles' shares of a rectangle of cells, without those that hold no value."""
    pieces = []
    for ty in range(py[0] // TILE_SIZE, py[-1] // TILE_SIZE + 1) if values.size else ():
        for tx in range(px[0] // TILE_SIZE, px[-1] // TILE_SIZE + 1):
            x0, y0 = max(px[0], tx * TILE_SIZE), max(py[0], ty * TILE_SIZE)
            part = values[y0 - py[0] : (ty + 1) * TILE_SIZE - py[0], x0 - px[0] : (tx + 1) * TILE_SIZE - px[0]]
            if not np.isnan(part).all():
                pieces.append((tx, ty, x0 - tx * TILE_SIZE, y0 - ty * TILE_SIZE, part))
    return pieces


def _ring_array(ring: list[dict]) -> np.ndarray:
    return np.array([(p["x"], p["y"]) for p in ring], float).reshape(-1, 2)


def _keep_areas(px: np.ndarray, py: np.ndarray, values: np.ndarray, areas: list[dict], zoom: int) -> None:
    lon, lat = proj.cell_centres(px, py, zoom)
    inside = np.zeros(values.shape, bool)
    for area in areas:
        inside |= proj.in_ring(lon, lat, _ring_array(area["ring"]))
    values[~inside] = np.nan


def warp(placed: DataFrame, keys: Sequence[str], zoom: int) -> DataFrame:
    """Pieces at ``zoom`` of placed blocks, each target cell taking the value of the source cell at its centre.

    Blocks with a column ``areas`` (see :func:`within`) give only the cells whose centre is inside or on
    one of their rings.
    """
    masked = ["areas"] if "areas" in placed.columns else []
    fields = [*PLACE, *GRID, *masked]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            about = batch.select(fields).to_pylist()
            for row, b in enumerate(about):
                px, py, values = warped(b, _arrays(batch.column("cells").slice(row, 1))[0], zoom)
                if masked:
                    _keep_areas(px, py, values, b["areas"], zoom)
                if pieces := _cut(px, py, values):
                    yield _piece_batch(batch, keys, row, pieces)

    rows = in_small_batches(placed.select(*keys, *fields, "cells"))
    return rows.mapInArrow(make, _schema(placed, keys, _PIECE))


# Areas of interest -------------------------------------------------------------------------


def blocks_in_areas(placed: DataFrame, keys: Sequence[str], areas: DataFrame) -> DataFrame:
    """``keys, block_col, block_row, aoi_id, ring`` for each block and area whose bounds overlap.

    ``areas`` come from :func:`fieldwork.operators.raster.aoi_bounds`. Only the blocks' places are read.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = np.array([_block_bounds(b) for b in batch.select([*PLACE, *GRID]).to_pylist()]).reshape(-1, 4)
            columns = {k: batch.column(k) for k in (*keys, "block_col", "block_row")}
            yield pa.RecordBatch.from_pydict(columns | {n: pa.array(sides[:, i]) for i, n in enumerate(("min_x", "min_y", "max_x", "max_y"))})

    block = [*keys, "block_col", "block_row"]
    blocks = placed.select(*keys, *PLACE, *GRID).dropDuplicates(block)
    bounded = blocks.mapInArrow(bound, _schema(placed, block, "min_x double, min_y double, max_x double, max_y double"))
    return bbox_pairs(bounded, areas).select(*block, "aoi_id", "ring")


def within(placed: DataFrame, keys: Sequence[str], found: DataFrame) -> DataFrame:
    """The blocks that :func:`blocks_in_areas` found, with their ``areas(aoi_id, ring)``.

    What was found is written first, so that Spark knows its size: if small it goes to where the blocks
    are, and no other block's cells are moved.
    """
    block = [*keys, "block_col", "block_row"]
    grouped = found.groupBy(*block).agg(F.collect_list(F.struct("aoi_id", "ring")).alias("areas"))
    return placed.join(stored(grouped, "blocks-in-areas"), block)


def area_classes(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``aoi_id``, keys, ``value, cells``: source cells of each class whose centre is inside or on an area.

    ``blocks`` come from :func:`within`, on grids whose axes are longitude and latitude or Web Mercator.
    """
    fields = [*PLACE, *GRID, "areas"]
    block = [*keys, "block_col", "block_row"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, b in enumerate(batch.select(fields).to_pylist()):
                projection = proj.projection(b["crs"])
                if not projection.separable:
                    raise ValueError(f"cells in areas need a grid along meridians and parallels, not {b['crs']}")
                cells = _present(b, _arrays(batch.column("cells").slice(row, 1))[0])
                x = b["origin_x"] + (BLOCK * b["block_col"] + np.arange(b["width"]) + 0.5) * b["cell_width"]
                y = b["origin_y"] - (BLOCK * b["block_row"] + np.arange(b["height"]) + 0.5) * b["cell_height"]
                lon, lat = projection.inverse(x, y)
                for area in b["areas"]:
                    inside = cells[proj.in_ring(lon, lat, _ring_array(area["ring"]))]
                    values, n = np.unique(inside[~np.isnan(inside)], return_counts=True)
                    columns = {k: batch.column(k).take(pa.array([row] * len(values), pa.int64())) for k in block}
                    columns |= {"aoi_id": pa.array([area["aoi_id"]] * len(values), pa.int64())}
                    yield pa.RecordBatch.from_pydict(columns | {"value": pa.array(values.astype(np.int32)), "cells": pa.array(n)})

    rows = in_small_batches(blocks.select(*keys, *fields, "cells"))
    counts = rows.mapInArrow(count, _schema(blocks, block, "aoi_id long, value int, cells long"))
    once = counts.groupBy("aoi_id", *block, "value").agg(F.max("cells").alias("cells"))  # a repeated block counts once
    return once.groupBy("aoi_id", *keys, "value").agg(F.sum("cells").alias("cells"))


# Tiles and zoom levels ---------------------------------------------------------------------


def assemble(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One tile for each place that has a piece. Where pieces overlap they agree."""
    tile = [*keys, "tile_x", "tile_y"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                parts = batch.column("pieces")[row].values
                canvas = np.full((TILE_SIZE, TILE_SIZE), np.nan)
                corners = [parts.field(c).to_pylist() for c in ("x", "y", "width")]
                for x, y, width, cells in zip(*corners, _arrays(parts.field("cells")), strict=True):
                    part = cells.reshape(-1, width)
                    np.copyto(canvas[y : y + len(part), x : x + width], part, where=~np.isnan(part))
                columns = {k: batch.column(k).slice(row, 1) for k in tile}
                yield pa.RecordBatch.from_pydict(columns | {"cells": _list_column([canvas])})

    grouped = pieces.groupBy(*tile).agg(F.collect_list(F.struct("x", "y", "width", "cells")).alias("pieces"))
    return in_small_batches(grouped).mapInArrow(join, _schema(pieces, keys, _TILE))


def halved(cells: np.ndarray, resample: str = "nearest") -> np.ndarray:
    """The next coarser level of a square of cells.

    ``nearest`` takes the first present of four cells by row and column, ``mode`` the most common value
    (the smallest on a tie) and ``mean`` the mean; absent cells do not count.
    """
    four = np.stack([cells[::2, ::2], cells[::2, 1::2], cells[1::2, ::2], cells[1::2, 1::2]])
    if resample == "nearest":
        first = np.argmax(~np.isnan(four), axis=0)
        return np.take_along_axis(four, first[None], axis=0)[0]
    if resample == "mode":
        times = (four[:, None] == four[None, :]).sum(axis=1)
        return np.fmin.reduce(np.where(times == times.max(axis=0), four, np.nan), axis=0)
    if resample == "mean":
        present = (~np.isnan(four)).sum(axis=0)
        return np.where(present > 0, np.nansum(four, axis=0) / np.maximum(present, 1), np.nan)
    raise ValueError(f"unknown resampling {resample!r}; use one of {RESAMPLING}")


def coarser_levels(tiles: DataFrame, keys: Sequence[str], levels: int, resample: str = "nearest") -> DataFrame:
    """Tiles of the next ``levels`` zoom levels (at most 8) of ``tiles``, which have a column ``zoom``."""

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            zooms, tx, ty = (batch.column(c).to_pylist() for c in ("zoom", "tile_x", "tile_y"))
            for row in range(len(batch)):
                cells, pieces = _arrays(batch.column("cells").slice(row, 1))[0].reshape(TILE_SIZE, TILE_SIZE), []
                for k in range(1, levels + 1):
                    cells = halved(cells, resample)
                    x, y = ((t % 2**k) * (TILE_SIZE >> k) for t in (tx[row], ty[row]))
                    pieces.append((tx[row] >> k, ty[row] >> k, x, y, cells))
                up = pa.array([zooms[row] - k for k in range(1, levels + 1)], pa.int32())
                yield _piece_batch(batch, keys, row, pieces, zoom=up)

    rows = in_small_batches(tiles.select(*keys, "zoom", "tile_x", "tile_y", "cells"))
    pieces = rows.mapInArrow(shrink, _schema(tiles, keys, f"zoom int, {_PIECE}"))
    return assemble(pieces, [*keys, "zoom"])


def pyramid(base: DataFrame, keys: Sequence[str], zoom: int, min_zoom: int = 0, resample: str = "nearest") -> DataFrame:
    """``base`` tiles at ``zoom`` and all coarser levels down to ``min_zoom``: keys, ``zoom, tile_x, tile_y, cells``.

    A level is made from the one below it, not from the base cells.
    """
    if resample not in RESAMPLING:
        raise ValueError(f"unknown resampling {resample!r}; use one of {RESAMPLING}")
    columns = [*keys, "zoom", "tile_x", "tile_y", "cells"]
    lowest = levels = stored(base.withColumn("zoom", F.lit(zoom)).select(*columns), "base-tiles")
    while zoom > min_zoom:
        step = min(LEVELS_AT_ONCE, zoom - min_zoom)
        above = coarser_levels(lowest, keys, step, resample)
        zoom -= step
        if zoom > min_zoom:
            above = stored(above, "coarser-tiles")
            lowest = above.where(F.col("zoom") == zoom)
        levels = levels.unionByName(above)
    return levels


def tiles_to_cells(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand tiles into one row per present cell: keys, ``px, py, value``."""
    e = tiles.select(*keys, "tile_x", "tile_y", F.posexplode("cells").alias("i", "value")).where("value IS NOT NULL")
    return e.select(
        *keys,
        (F.col("tile_x") * TILE_SIZE + F.col("i") % TILE_SIZE).alias("px"),
        (F.col("tile_y") * TILE_SIZE + F.floor(F.col("i") / TILE_SIZE)).alias("py"),
        "value",
    )
