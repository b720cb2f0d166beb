"""Land-cover maps of two dates: distances, reprojection and edge cases against plain NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fieldwork.operators import cover
from fieldwork.operators.patches import growth_patches
from fieldwork.sources.tables import SCHEMAS

GRID = (1, "map", "EPSG:5070", 96000.0, 770700.0, 30.0, 25.0, 300, 40, 255, 2001, 2011)


def _tables(spark, maps, grid=GRID):
    """Blocks and grid of ``{year: array}``; each block comes twice."""
    blocks = []
    for year, cells in maps.items():
        for left in range(0, cells.shape[1], 256):
            part = cells[:, left : left + 256]
            blocks += [(1, year, left // 256, 0, part.shape[1], part.shape[0], [int(v) for v in part.ravel()])] * 2
    return spark.createDataFrame(blocks, SCHEMAS["cover_blocks"]), spark.createDataFrame([grid], SCHEMAS["cover_grids"])


@pytest.fixture(scope="module")
def maps():
    rng = np.random.default_rng(7)
    before = rng.choice([41, 52, 255], (40, 300), p=[0.6, 0.3, 0.1])
    before[[3, 30, 31], [20, 260, 5]] = [21, 24, 22]
    after = np.where(rng.random(before.shape) < 0.2, 23, before)
    return {2001: before, 2011: after}


def test_distance_is_that_of_the_nearest_developed_cell(spark, maps):
    got = {(r.px, r.py): (r.developped_dist, r.change, r.land_cover) for r in cover.change_observations(*_tables(spark, maps)).collect()}
    ys, xs = np.nonzero(np.isin(maps[2001], cover.DEVELOPED))
    want = {}
    for (y, x), v in np.ndenumerate(maps[2001]):
        later = maps[2011][y, x]
        if v not in (255, *cover.DEVELOPED) and later != 255:
            want[x, y] = (np.hypot((xs - x) * 30.0, (ys - y) * 25.0).min(), int(later == 23), v)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_distance_is_null_without_developed_land(spark):
    blocks, grids = _tables(spark, {2001: np.full((2, 3), 41), 2011: np.array([[41, 21, 255], [41, 41, 41]])})
    rows = cover.change_observations(blocks, grids).collect()
    assert len(rows) == 5 and {r.developped_dist for r in rows} == {None} and sum(r.change for r in rows) == 1


def test_no_blocks_give_no_rows(spark, maps):
    blocks, grids = _tables(spark, maps)
    none = blocks.where("false")
    assert cover.change_observations(none, grids).count() == 0
    assert cover.transitions(none, grids).count() == 0
    assert cover.reproject_albers(none, grids, 13).count() == 0


def _albers(lon, lat):
    """EPSG:5070 by the published formulas, in plain Python."""
    f = 1 / 298.257222101
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(p):
        s = math.sin(p)
        return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))

    def m(p):
        return math.cos(p) / math.sqrt(1 - e2 * math.sin(p) ** 2)

    p0, p1, p2 = (math.radians(d) for d in (23, 29.5, 45.5))
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho, rho0 = (6378137.0 * math.sqrt(c - n * q(p)) / n for p in (math.radians(lat), p0))
    theta = n * math.radians(lon + 96)
    return rho * math.sin(theta), rho0 - rho * math.cos(theta)


def test_reprojection_looks_up_every_target_cell(spark, maps):
    assert _albers(-95, 30) == pytest.approx((96380.983, 769881.823), abs=1e-3)
    got = {(r.px, r.py): r.value for r in cover.reproject_albers(*_tables(spark, maps), 13).where("year = 2001").collect()}
    w = 256 * 2**13
    want = {}
    for px in range(int((180 - 95.02) / 360 * w), int((180 - 94.88) / 360 * w)):
        lon = 360 * (px + 0.5) / w - 180
        for py in range(*(int((1 - math.asinh(math.tan(math.radians(d))) / math.pi) / 2 * w) for d in (30.02, 29.98))):
            lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (py + 0.5) / w))))
            x, y = _albers(lon, lat)
            i, j = math.floor((x - 96000) / 30), math.floor((770700 - y) / 25)
            if 0 <= i < 300 and 0 <= j < 40 and maps[2001][j, i] != 255:
                want[px, py] = float(maps[2001][j, i])
    assert len(want) > 5000 and got == want


def test_other_reference_systems_are_rejected(spark, maps):
    blocks, grids = _tables(spark, maps, (*GRID[:2], "EPSG:3035", *GRID[3:]))
    with pytest.raises(Exception, match="unsupported CRS"):
        cover.reproject_albers(blocks, grids, 13).count()


def test_growth_patches_match_a_flood_fill(spark, maps):
    """Maps of two blocks, the later one with many new cells, so that patches cross from block to block."""
    before = maps[2001]
    after = np.where(np.random.default_rng(3).random(before.shape) < 0.55, 22, before)
    after[:, 250:262][before[:, 250:262] == 41] = 24
    after[5, 5:9] = 255
    built = np.isin(before, cover.DEVELOPED)
    new = {(int(x), int(y)) for y, x in np.argwhere(np.isin(after, cover.DEVELOPED) & ~built & (before != 255))}
    want, seen = {}, set()
    for first in sorted(new, key=lambda c: (c[1], c[0])):
        if first in seen:
            continue
        patch, edges, old, todo = 0, 0, 0, [first]
        seen.add(first)
        while todo:
            x, y = todo.pop()
            patch += 1
            for side in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if side not in new:
                    edges += 1
                    old += 0 <= side[0] < 300 and 0 <= side[1] < 40 and bool(built[side[1], side[0]])
                elif side not in seen:
                    seen.add(side)
                    todo.append(side)
        want[first] = (patch, edges, old)
    blocks, grids = _tables(spark, {2001: before, 2011: after})
    got = growth_patches(blocks, grids).collect()
    assert {(r.px, r.py): (r.cells, r.edges, r.old_edges) for r in got} == want and len(got) == len(want)
    assert all(r.hectares == pytest.approx(r.cells * 0.075) for r in got)
    assert growth_patches(blocks.where("false"), grids).count() == 0
