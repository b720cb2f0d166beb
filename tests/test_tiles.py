"""Array tiles and raster files against versions that look at one cell at a time."""

from __future__ import annotations

import itertools
import math
import random
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.functions import projections as proj
from fieldwork.operators import cover
from fieldwork.operators import tiles as ts
from fieldwork.plans import raster as plans
from fieldwork.sources import geotiff
from fieldwork.sources.tables import read_table

ALASKA = "+proj=aea +lat_1=55.0 +lat_2=65.0 +lat_0=50.0 +lon_0=-154.0 +x_0=1000.0 +y_0=-500.0 +a=6378137.0 +rf=298.257222101"
PLACED = (
    "id long, crs string, origin_x double, origin_y double, cell_width double, cell_height double, cols int, rows int, "
    "nodata int, block_col int, block_row int, width int, height int, cells array<int>"
)


def made_up_map(spark, crs: str, origin: tuple[float, float], size: float, cols: int, rows: int, seed: int = 1):
    """Random classes on a grid, in blocks of 256, one of them missing and one repeated."""
    cells = np.random.default_rng(seed).choice([11, 21, 41, 82, 255], (rows, cols))
    out = []
    for r, c in itertools.product(range(0, rows, 256), range(0, cols, 256)):
        part = cells[r : r + 256, c : c + 256]
        out.append((1, crs, *origin, size, size, cols, rows, 255, c // 256, r // 256, part.shape[1], part.shape[0], part.ravel().tolist()))
    if len(out) > 2:
        cells[: out[1][12], 256 : 256 + out[1][11]] = 255
        out[1] = out[0]
    return cells, spark.createDataFrame(out, PLACED)


def albers(lon: float, lat: float, p1: float, p2: float, lat0: float, lon0: float) -> tuple[float, float]:
    """Textbook formulas for one point on the GRS 80 ellipsoid."""
    a, f = 6378137.0, 1 / 298.257222101
    e = math.sqrt(2 * f - f * f)

    def q(phi):
        s = math.sin(phi)
        return (1 - e * e) * (s / (1 - (e * s) ** 2) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    p1, p2, lat0, lat = map(math.radians, (p1, p2, lat0, lat))
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho, rho0 = (a * math.sqrt(c - n * q(x)) / n for x in (lat, lat0))
    angle = n * math.radians(lon - lon0)
    return rho * math.sin(angle), rho0 - rho * math.cos(angle)


def cells_by_point(cells: np.ndarray, origin, size: float, zoom: int, project, around) -> dict:
    """The value of each Web Mercator cell, looked up at its centre, between two corners in degrees."""
    w = 256 * 2**zoom
    (west, south), (east, north) = around
    rows = [int((1 - math.asinh(math.tan(math.radians(v))) / math.pi) / 2 * w) for v in (north, south)]
    out = {}
    for py in range(rows[0] - 1, rows[1] + 2):
        lat = math.degrees(2 * math.atan(math.exp(math.pi * (1 - 2 * (py + 0.5) / w))) - math.pi / 2)
        for px in range(int((west + 180) / 360 * w) - 1, int((east + 180) / 360 * w) + 2):
            x, y = project(360 * (px + 0.5) / w - 180, lat)
            i, j = math.floor((x - origin[0]) / size), math.floor((origin[1] - y) / size)
            if 0 <= i < cells.shape[1] and 0 <= j < cells.shape[0] and cells[j, i] != 255:
                out[px, py] = float(cells[j, i])
    return out


def test_known_albers_point_and_inverse():
    p = proj.projection("EPSG:5070")
    assert [round(float(v), 3) for v in p.forward(np.array(-95.0), np.array(30.0))] == [96380.983, 769881.823]
    for crs in ("EPSG:4326", "EPSG:3857", "EPSG:5070", ALASKA):
        lon, lat = np.array([-150.0, -100.5, -70.0]), np.array([25.0, 49.5, 66.0])
        back = proj.projection(crs).inverse(*proj.projection(crs).forward(lon, lat))
        assert np.allclose(back, (lon, lat), atol=1e-8)
    with pytest.raises(ValueError, match="unsupported CRS"):
        proj.projection("EPSG:2154")


def test_albers_scene_warps_like_single_points(spark):
    origin, size = (21000.0, 1301500.0), 900.0
    cells, placed = made_up_map(spark, ALASKA, origin, size, 300, 290)
    tiles = ts.assemble(ts.warp(placed.repartition(3), ["id"], 8), ["id"])
    got = {(r.px, r.py): r.value for r in ts.tiles_to_cells(tiles, ["id"]).collect()}

    def project(lon, lat):
        x, y = albers(lon, lat, 55, 65, 50, -154)
        return x + 1000, y - 500

    corners = ((-153.9, 58.9), (-148.0, 61.8))
    assert got == cells_by_point(cells, origin, size, 8, project, corners) and len(got) > 20000


def test_tiles_equal_the_cellwise_warp_of_albers_maps(spark, small):
    blocks, grids = read_table(spark, small, "cover_blocks"), read_table(spark, small, "cover_grids")
    keys = ["grid_id", "year"]
    got = ts.tiles_to_cells(ts.assemble(ts.warp(ts.place(blocks, grids, "grid_id"), keys, 13), keys), keys)
    want = cover.reproject_albers(blocks, grids, 13)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def inside_or_on(x: float, y: float, ring: list) -> bool:
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
        if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
        odd ^= (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax
    return odd


@pytest.mark.parametrize("corners", [1, 2, 3, 5, 9, 3000])
def test_rings_cover_the_same_cells_as_single_points(corners):
    rng = random.Random(corners)
    lon, lat = np.arange(0, 12, 0.5), np.arange(9, -1, -0.5)
    for _ in range(30 if corners < 10 else 1):
        ring = [(float(rng.randrange(0, 12)), float(rng.randrange(0, 9))) for _ in range(corners)]
        want = [[inside_or_on(x, y, ring) for x in lon] for y in lat]
        assert proj.in_ring(lon, lat, np.array(ring)).tolist() == want


@pytest.mark.parametrize("resample,pick", [
    ("nearest", lambda v: v[0]),
    ("mode", lambda v: min(v, key=lambda x: (-v.count(x), x))),
    ("mean", lambda v: sum(v) / len(v)),
])
def test_levels_match_cells_taken_four_by_four(spark, resample, pick):
    """Scattered cells over several tiles, up to the one tile of the whole world."""
    rng = random.Random(7)
    cells = {(rng.randrange(900, 1400), rng.randrange(200, 700)): float(rng.choice([1, 2, 3])) for _ in range(60000)}
    canvas = {}
    for (x, y), v in cells.items():
        canvas.setdefault((x // 256, y // 256), np.full((256, 256), np.nan))[y % 256, x % 256] = v
    rows = [(5, x, y, [None if math.isnan(v) else v for v in c.ravel().tolist()]) for (x, y), c in canvas.items()]
    base = spark.createDataFrame(rows, "id long, tile_x long, tile_y long, cells array<double>")
    levels = ts.pyramid(base, ["id"], 10, 0, resample)
    got = {}
    for r in ts.tiles_to_cells(levels, ["id", "zoom"]).collect():
        got.setdefault(r.zoom, {})[r.px, r.py] = r.value
    for zoom in range(10, -1, -1):
        assert got[zoom] == pytest.approx(cells)
        four = {}
        for x, y in sorted(cells, key=lambda p: (p[1], p[0])):
            four.setdefault((x // 2, y // 2), []).append(cells[x, y])
        cells = {p: pick(v) for p, v in four.items()}


def test_files_hold_the_blocks_they_were_written_from(spark, scratch):
    cells, placed = made_up_map(spark, ALASKA, (0.0, 1e6), 30.0, 600, 520)
    paths = geotiff.write_rasters(placed.repartition(4), scratch, "id")
    back = geotiff.read_rasters(spark, scratch, partition_bytes=1)
    assert paths == [f"{scratch}/1.tif"] and back.rdd.getNumPartitions() == 3
    got = back.collect()
    assert {r.path for r in got} == set(paths) and len(got) == 9
    assert {tuple(r)[1:9] for r in got} == {(ALASKA, 0.0, 1e6, 30.0, 30.0, 600, 520, 255)}
    for r in got:
        part = cells[r.block_row * 256 : r.block_row * 256 + 256, r.block_col * 256 : r.block_col * 256 + 256]
        assert (r.height, r.width) == part.shape and r.cells == part.ravel().tolist()


def strip_file(path: str, cells: np.ndarray, order: str, deflate: bool) -> None:
    """A classic TIFF in strips of 100 rows in Web Mercator, written field by field for the test."""
    kind, strips = f"{order}u2", []
    for r in range(0, len(cells), 100):
        part = cells[r : r + 100].astype(kind)
        if deflate:
            part = np.diff(part, axis=1, prepend=0).astype(kind)
        strips.append(zlib.compress(part.tobytes()) if deflate else part.tobytes())
    body, offsets = b"", []
    for s in strips:
        offsets.append(8 + len(body))
        body += s
    keys = [1, 1, 0, 2, 1024, 0, 1, 1, 3072, 0, 1, 3857]
    tags = [(256, 3, [cells.shape[1]]), (257, 3, [len(cells)]), (258, 3, [16]), (259, 3, [8 if deflate else 1]), (273, 4, offsets),
            (278, 3, [100]), (279, 4, [len(s) for s in strips]), (317, 3, [2 if deflate else 1]), (33550, 12, [30.0, 30.0, 0.0]),
            (33922, 12, [0.0, 0.0, 0.0, -1e7, 3e6, 0.0]), (34735, 3, keys), (42113, 2, list(b"0\0"))]
    entries, more, start = b"", b"", 8 + len(body) + 2 + 12 * len(tags) + 4
    for tag, code, values in tags:
        data = struct.pack(f"{order}{len(values)}{ {2: 'B', 3: 'H', 4: 'I', 12: 'd'}[code] }", *values)
        place = data.ljust(4, b"\0") if len(data) <= 4 else struct.pack(f"{order}I", start + len(more))
        more += data if len(data) > 4 else b""
        entries += struct.pack(f"{order}HHI", tag, code, len(values)) + place
    head = (b"II" if order == "<" else b"MM") + struct.pack(f"{order}HI", 42, 8 + len(body))
    with open(path, "wb") as f:
        f.write(head + body + struct.pack(f"{order}H", len(tags)) + entries + bytes(4) + more)


@pytest.mark.parametrize("order,deflate", [("<", False), (">", False), ("<", True), (">", True)])
def test_strips_of_either_byte_order(spark, scratch, order, deflate):
    cells = np.random.default_rng(3).integers(0, 60000, (270, 300))
    strip_file(f"{scratch}/a.tif", cells, order, deflate)
    got = {(r.block_col, r.block_row): r for r in geotiff.read_rasters(spark, f"{scratch}/a.tif").collect()}
    assert sorted(got) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert got[1, 1].cells == cells[256:, 256:].ravel().tolist() and got[0, 0].cells == cells[:256, :256].ravel().tolist()
    assert (got[0, 0].crs, got[0, 0].nodata, got[0, 0].origin_x) == ("EPSG:3857", 0, -1e7)


def test_files_become_stored_tiles_within_a_box(spark, scratch):
    origin, size = (0.0, 805000.0), 300.0
    cells, placed = made_up_map(spark, "EPSG:5070", origin, size, 700, 600)
    geotiff.write_rasters(placed, f"{scratch}/maps", "id")
    box = (-95.6, 29.5, -95.1, 29.9)
    read = geotiff.read_rasters(spark, f"{scratch}/maps", box)
    assert 0 < read.count() < 9
    tiles = plans.raster_files_pyramid_job(spark, f"{scratch}/maps", box, scratch, zoom=10)
    base = ts.tiles_to_cells(tiles.where("zoom = 10"), ["layer_name"]).collect()
    want = cells_by_point(cells, origin, size, 10, lambda lon, lat: albers(lon, lat, 29.5, 45.5, 23, -96), (box[:2], box[2:]))
    w = 256 * 2**10
    lat = {py: math.degrees(2 * math.atan(math.exp(math.pi * (1 - 2 * (py + 0.5) / w))) - math.pi / 2) for _, py in want}
    want = {p: v for p, v in want.items() if box[0] <= 360 * (p[0] + 0.5) / w - 180 <= box[2] and box[1] <= lat[p[1]] <= box[3]}
    assert {(r.px, r.py): r.value for r in base} == want and {r.layer_name for r in base} == {"1"}
    assert {r.zoom for r in tiles.select("zoom").distinct().collect()} == set(range(11))
    # Without any cell left in the box, a rerun leaves no tile of the earlier one.
    assert plans.raster_files_pyramid_job(spark, f"{scratch}/maps", (10.0, 10.0, 11.0, 11.0), scratch, zoom=10).count() == 0


def test_blocks_outside_all_areas_do_not_move(spark, small):
    """The cells of blocks are only joined to what is known to be near an area, and never shuffled before."""
    plan = plans._blocks_in_areas(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    counted = plans.aoi_class_counts(spark, small)
    assert counted.agg(F.sum("cells")).first()[0] > 0


READS_BLOCKS = [
    "aoi_class_counts",
    "mask_to_areas",
    "pyramid_mode",
    "pyramid_nearest",
    "raster_cells",
    "raster_pyramid_job",
    "reproject_web_mercator",
    "scene_class_counts",
    "tile_layout",
    "tiles_for_layer_zoom",
    "tiles_to_cells",
]


def _store_made_up_map(spark, scratch):
    """A made-up map and an area on it, as the tables that the queries read."""
    placed = made_up_map(spark, "EPSG:4326", (-95.5, 30.0), 0.001, 300, 300)[1].withColumnRenamed("id", "scene_id")
    placed.select("scene_id", *ts.PLACE, "cells").write.parquet(f"{scratch}/raster_blocks.parquet")
    scene = placed.select("scene_id", F.lit("made up").alias("layer_name"), *ts.GRID, F.lit(2019).alias("year"))
    scene.distinct().write.parquet(f"{scratch}/raster_scenes.parquet")
    ring = "array(struct(-95.45D AS x, 29.9D AS y), struct(-95.4D AS x, 29.9D AS y), struct(-95.4D AS x, 29.95D AS y))"
    area = spark.range(1).selectExpr("id AS aoi_id", "'a' AS name", "'EPSG:4326' AS crs", f"{ring} AS ring")
    area.write.parquet(f"{scratch}/aoi_shapes.parquet")


@pytest.mark.parametrize("query", READS_BLOCKS)
def test_parquet_blocks_are_decoded_a_few_at_a_time(spark, scratch, query):
    _store_made_up_map(spark, scratch)
    rows_at_once = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.unset(rows_at_once)
    assert getattr(plans, query)(spark, scratch).count() > 0
    assert int(spark.conf.get(rows_at_once)) * 256 * 256 * 8 <= 32 << 20


SHUFFLES_PIECES = ["pyramid_mode", "raster_pyramid_job", "reproject_web_mercator", "tiles_for_layer_zoom", "tiles_to_cells"]


@pytest.mark.parametrize("query", SHUFFLES_PIECES)
def test_pieces_of_tiles_are_small_in_a_shuffle(spark, scratch, query, monkeypatch):
    """The largest piece of a tile takes less than a quarter of its cells as doubles."""
    _store_made_up_map(spark, scratch)
    seen, assemble = [], ts.assemble
    monkeypatch.setattr(ts, "assemble", lambda pieces, keys: seen.append(pieces) or assemble(pieces, keys))
    assert getattr(plans, query)(spark, scratch).count() > 0
    assert seen and all(0 < p.agg(F.max(F.length("cells"))).first()[0] < 256 * 256 * 8 / 4 for p in seen)


def test_tiles_take_little_room_while_they_are_sorted(spark):
    cells = [None, *[float(i // 4096) for i in range(65535)]]
    tiles = spark.createDataFrame([(1, cells), (2, None), (3, cells[::-1]), (4, [None] * 65536)], "k int, cells array<double>")
    small = tiles.withColumn("cells", ts.packed("cells"))
    assert small.selectExpr("max(length(cells))").first()[0] < 8 * 65536 / 50
    assert small.withColumn("cells", ts.unpacked("cells")).orderBy("k").collect() == tiles.orderBy("k").collect()
