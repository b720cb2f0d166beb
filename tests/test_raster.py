"""Raster operators: projections, rings, warping, masking, pyramids and tiles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldwork.functions import geo
from fieldwork.operators import raster as rs
from fieldwork.operators import tiles as ts
from fieldwork.plans import raster as plans
from fieldwork.sources.tables import read_table
from fieldwork.sources.tiles import read_tiles, write_tiles


def test_web_mercator_corner(spark):
    r = spark.range(1).select(geo.mercator_x(F.lit(180.0)).alias("x"), geo.mercator_y(F.lit(0.0)).alias("y")).first()
    assert r.x == pytest.approx(20037508.342789, abs=1e-6) and r.y == pytest.approx(0.0, abs=1e-9)


def test_pixel_centres_invert(spark):
    w = geo.world_cells(13)
    df = spark.createDataFrame([(123456, 865432)], "px long, py long")
    r = df.select(
        geo.lon_column(geo.cell_lon(F.col("px"), w), w).alias("x"), geo.lat_row(geo.cell_lat(F.col("py"), w), w).alias("y")
    ).first()
    assert (r.x, r.y) == (123456, 865432)


def test_point_in_ring_inside_boundary_and_unclosed(spark):
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    closed = square + [square[0]]
    repeated = [square[0], square[1], square[1], square[2], square[3]]
    pts = [(1.0, 1.0, True), (2.0, 1.0, True), (0.0, 0.0, True), (1.0, 2.0, True), (3.0, 1.0, False), (1.0, -0.1, False)]
    for ring in (square, closed, repeated):
        df = spark.createDataFrame(
            [(x, y, [{"x": a, "y": b} for a, b in ring]) for x, y, _ in pts],
            "x double, y double, ring array<struct<x:double,y:double>>",
        )
        got = [r.inside for r in df.select(geo.point_in_ring(F.col("x"), F.col("y"), F.col("ring")).alias("inside")).collect()]
        assert got == [p[2] for p in pts]


def test_point_in_star_polygon(spark):
    star = [(0.0, 3.0), (1.0, 1.0), (3.0, 0.0), (1.0, -1.0), (0.0, -3.0), (-1.0, -1.0), (-3.0, 0.0), (-1.0, 1.0)]
    pts = [(0.0, 0.0, True), (2.0, 2.0, False), (0.5, 1.5, True), (2.95, 0.05, False), (2.9, 0.05, True), (-1.5, 0.5, True)]
    df = spark.createDataFrame(
        [(x, y, [{"x": a, "y": b} for a, b in star]) for x, y, _ in pts], "x double, y double, ring array<struct<x:double,y:double>>"
    )
    got = [r[0] for r in df.select(geo.point_in_ring(F.col("x"), F.col("y"), F.col("ring"))).collect()]
    assert got == [p[2] for p in pts]


@pytest.mark.parametrize("resample,want", [("nearest", 41.0), ("mode", 81.0), ("mean", 67.666667)])
def test_pyramid_parent(resample, want):
    # Children: top row 41, 81; bottom row 81 and an absent cell.
    assert ts.halved(np.array([[41.0, 81.0], [81.0, np.nan]]), resample) == pytest.approx(np.array([[want]]))


def test_tiles_round_trip(spark):
    def piece(scene, tile_x, tile_y, x, y, value):
        return (scene, 13, tile_x, tile_y, x, y, 1, [value])

    pieces = [piece(1, 0, 0, 0, 0, 1.0), piece(1, 0, 0, 255, 255, 2.0), piece(1, 1, 0, 0, 3, 3.0), piece(2, 0, 2, 5, 88, 4.0)]
    schema = "scene_id long, zoom int, tile_x long, tile_y long, x int, y int, width int, cells array<double>"
    keys = ["scene_id", "zoom"]
    tiles = ts.assemble(spark.createDataFrame(pieces + pieces[:1], schema), keys)
    found = tiles.collect()
    assert len(found) == 3 and all(len(t.cells) == 65536 for t in found)
    t0 = next(t for t in found if t.scene_id == 1 and t.tile_x == 0)
    assert t0.cells[0] == 1.0 and t0.cells[65535] == 2.0 and sum(v is not None for v in t0.cells) == 2
    back = sorted(tuple(r) for r in ts.tiles_to_cells(tiles, keys).collect())
    assert back == [(1, 13, 0, 0, 1.0), (1, 13, 255, 255, 2.0), (1, 13, 256, 3, 3.0), (2, 13, 5, 600, 4.0)]


def test_cells_laws(spark, small):
    scenes = {r.scene_id: r for r in read_table(spark, small, "raster_scenes").collect()}
    cells = plans.raster_cells(spark, small)
    assert cells.groupBy("scene_id", "px", "py").count().where("count > 1").count() == 0
    for r in cells.groupBy("scene_id").agg(F.max("px").alias("x"), F.max("py").alias("y")).collect():
        assert r.x < scenes[r.scene_id].cols and r.y < scenes[r.scene_id].rows


def test_repeated_blocks_do_not_change_cells(spark, small):
    blocks = read_table(spark, small, "raster_blocks")
    scenes = read_table(spark, small, "raster_scenes")
    once = rs.source_cells(rs.scene_blocks(blocks, scenes))
    twice = rs.source_cells(rs.scene_blocks(blocks.union(blocks), scenes))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_only_cells_of_repeated_blocks_are_sorted(spark, small):
    """The one sort of cells is below the join that keeps repeated blocks."""
    cells = rs.source_cells(rs.scene_blocks(read_table(spark, small, "raster_blocks"), read_table(spark, small, "raster_scenes")))
    plan = cells._jdf.queryExecution().sparkPlan().toString()
    assert "LeftAnti" in plan
    rest = plan[plan.index("LeftAnti") :]
    kept = rest[: rest.index("SortAggregate")] if "SortAggregate" in rest else rest
    assert plan.index("LeftAnti") < plan.index("SortAggregate") < plan.index("LeftSemi") and "Sort" not in kept


def test_warp_values_occur_in_source_and_masked_cells_lie_in_areas(spark, small):
    warped = plans.reproject_web_mercator(spark, small)
    src = plans.raster_cells(spark, small)
    assert warped.select("scene_id", "value").distinct().exceptAll(src.select("scene_id", "value").distinct()).count() == 0
    masked = plans.mask_to_areas(spark, small)
    assert masked.exceptAll(warped).count() == 0
    inside = masked.select(geo.cell_lon(F.col("px"), geo.world_cells(13)).alias("lon"), geo.cell_lat(F.col("py"), geo.world_cells(13)).alias("lat"))
    rings = read_table(spark, small, "aoi_shapes").select("ring")
    in_any = inside.join(F.broadcast(rings), geo.point_in_ring(F.col("lon"), F.col("lat"), F.col("ring")), "left_semi")
    assert in_any.count() == masked.count() > 0


def test_default_zoom_is_13_for_30_metre_cells(spark, small):
    assert rs.default_zoom(read_table(spark, small, "raster_scenes")) == 13


def test_bbox_pairs_are_found_once(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0), (2, 5.0, 5.0, 6.0, 6.0)], "id long, min_x double, min_y double, max_x double, max_y double")
    right = spark.createDataFrame([(7, 0.5, 0.5, 5.5, 5.5), (8, 10.0, 10.0, 11.0, 11.0)], "rid long, min_x double, min_y double, max_x double, max_y double")
    got = sorted((r.id, r.rid) for r in rs.bbox_pairs(left, right, cell=0.3).collect())
    assert got == [(1, 7), (2, 7)]


def test_pyramid_job_reruns_replace_tiles(spark, small, scratch):
    a = plans.raster_pyramid_job(spark, small, out_dir=scratch).count()
    b = plans.raster_pyramid_job(spark, small, out_dir=scratch).count()
    assert a == b > 0
    z0 = read_tiles(spark, f"{scratch}/tiles", zoom=0)
    assert z0.select("layer_name").distinct().count() == z0.count()


def test_only_pieces_of_tiles_are_shuffled(spark, small):
    for q in (plans.mask_to_areas, plans.tile_layout, plans.reproject_web_mercator):
        plan = q(spark, small)._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert len(shuffles) == 1 and "tile_x" in shuffles[0] and "px" not in shuffles[0]
        assert "CartesianProduct" not in plan and "ArrowEvalPython" not in plan


def test_stored_layers_keep_their_names_and_inputs_apart(spark, scratch):
    """A layer named 007 comes back as text, and reading one layer and zoom skips other folders."""
    rows = [(1, 0, 0, [1.0], "007", 3), (1, 1, 0, [2.0], "007", 4), (2, 0, 0, [3.0], "land", 3)]
    tiles = spark.createDataFrame(rows, "scene_id long, tile_x long, tile_y long, cells array<double>, layer_name string, zoom int")
    layers = tiles.select("layer_name").distinct()
    write_tiles(tiles, scratch, layers, [3, 4])
    got = read_tiles(spark, scratch, "007", 3)
    assert [tuple(r) for r in got.collect()] == [rows[0]]
    write_tiles(tiles.where("zoom = 3"), scratch, layers.where("layer_name = '007'"), [3, 4])  # its level 4 is now empty
    left = read_tiles(spark, scratch).select("layer_name", "zoom").collect()
    assert sorted(tuple(r) for r in left) == [("007", 3), ("land", 3)]
    assert "PartitionFilters: [isnotnull(layer_name" in got._jdf.queryExecution().toString()
