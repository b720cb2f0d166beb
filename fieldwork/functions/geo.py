"""Map-projection and geometry expressions: Web Mercator, global tile grids, point in polygon.

Everything is column arithmetic or a higher-order function over a ring array, so it runs in
whole-stage codegen with no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS = 6378137.0  # sphere radius of Web Mercator (EPSG:3857), metres
TILE_SIZE = 256
WGS84 = "EPSG:4326"
WEB_MERCATOR = "EPSG:3857"
SUPPORTED_CRS = (WGS84, WEB_MERCATOR)


def world_cells(zoom: int, tile_size: int = TILE_SIZE) -> int:
    """Cells across the world at ``zoom``: ``tile_size · 2^zoom``."""
    return tile_size * 2**zoom


def mercator_x(lon: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(lon)


def mercator_y(lat: Column) -> Column:
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def mercator_lon(x: Column) -> Column:
    return F.degrees(x / F.lit(EARTH_RADIUS))


def mercator_lat(y: Column) -> Column:
    return F.degrees(2 * F.atan(F.exp(y / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def cell_lon(px: Column, w: int) -> Column:
    """Longitude of the centre of global column ``px`` when the world is ``w`` cells wide."""
    return F.lit(360.0) * (px + F.lit(0.5)) / F.lit(float(w)) - F.lit(180.0)


def cell_lat(py: Column, w: int) -> Column:
    """Latitude of the centre of global row ``py`` (rows run south from the top)."""
    t = F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * (py + F.lit(0.5)) / F.lit(float(w)))
    return F.degrees(F.lit(2.0) * F.atan(F.exp(t)) - F.lit(math.pi / 2))


def lon_column(lon: Column, w: int) -> Column:
    """Global column whose span holds longitude ``lon``."""
    return F.floor((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(float(w)))


def lat_row(lat: Column, w: int) -> Column:
    """Global row whose span holds latitude ``lat``."""
    merc = F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
    return F.floor((F.lit(1.0) - merc / F.lit(math.pi)) / F.lit(2.0) * F.lit(float(w)))


def _check_crs(crs: Column) -> Column:
    return F.when(~crs.isin(*SUPPORTED_CRS), F.raise_error(F.concat(F.lit("unsupported CRS: "), crs)))


def to_crs_x(lon: Column, crs: Column) -> Column:
    """Longitude in the x unit of ``crs`` (degrees for EPSG:4326, metres for EPSG:3857)."""
    return F.coalesce(_check_crs(crs), F.when(crs == WEB_MERCATOR, mercator_x(lon)).otherwise(lon))


def to_crs_y(lat: Column, crs: Column) -> Column:
    return F.coalesce(_check_crs(crs), F.when(crs == WEB_MERCATOR, mercator_y(lat)).otherwise(lat))


def from_crs_lon(x: Column, crs: Column) -> Column:
    """Longitude of an x coordinate in ``crs``."""
    return F.coalesce(_check_crs(crs), F.when(crs == WEB_MERCATOR, mercator_lon(x)).otherwise(x))


def from_crs_lat(y: Column, crs: Column) -> Column:
    return F.coalesce(_check_crs(crs), F.when(crs == WEB_MERCATOR, mercator_lat(y)).otherwise(y))


# Albers equal-area conic of EPSG:5070 on the GRS 80 ellipsoid: standard parallels 29.5 and 45.5
# degrees, origin at 23 degrees north and 96 degrees west.
CONUS_ALBERS = "EPSG:5070"
_FLATTENING = 1 / 298.257222101
_E2 = _FLATTENING * (2 - _FLATTENING)
_E = math.sqrt(_E2)
_ORIGIN_LON = -96.0


def _authalic(sin_lat: float) -> float:
    s = _E * sin_lat
    return (1 - _E2) * (sin_lat / (1 - s * s) + math.atanh(s) / _E)


def _parallel(lat: float) -> tuple[float, float]:
    """Squared relative radius of a parallel, and its authalic value."""
    s = math.sin(math.radians(lat))
    return math.cos(math.radians(lat)) ** 2 / (1 - _E2 * s * s), _authalic(s)


(_M1, _Q1), (_M2, _Q2) = _parallel(29.5), _parallel(45.5)
_CONE = (_M1 - _M2) / (_Q2 - _Q1)
_C = _M1 + _CONE * _Q1
ALBERS_RADIUS_0 = EARTH_RADIUS * math.sqrt(_C - _CONE * _parallel(23.0)[1]) / _CONE


def albers_radius(lat: Column) -> Column:
    """Distance of a parallel from the centre of the cone, metres; y is measured from ``ALBERS_RADIUS_0``."""
    sin_lat = F.sin(F.radians(lat))
    s = F.lit(_E) * sin_lat
    q = F.lit(1 - _E2) * (sin_lat / (1 - s * s) + F.atanh(s) / F.lit(_E))
    return F.lit(EARTH_RADIUS / _CONE) * F.sqrt(F.lit(_C) - F.lit(_CONE) * q)


def albers_angle(lon: Column) -> Column:
    """Angle of a meridian at the centre of the cone, radians from the central meridian."""
    return F.lit(_CONE) * F.radians(lon - F.lit(_ORIGIN_LON))


def _albers_lat(radius: Column) -> Column:
    """Latitude of a parallel, by the series for the latitude of equal area (good to 1e-9 degrees)."""
    q = (F.lit(_C) - F.pow(radius * F.lit(_CONE / EARTH_RADIUS), F.lit(2.0))) / F.lit(_CONE)
    b = F.asin(q / F.lit(_authalic(1.0)))
    e4, e6 = _E2**2, _E2**3
    return F.degrees(
        b
        + F.lit(_E2 / 3 + 31 * e4 / 180 + 517 * e6 / 5040) * F.sin(2 * b)
        + F.lit(23 * e4 / 360 + 251 * e6 / 3780) * F.sin(4 * b)
        + F.lit(761 * e6 / 45360) * F.sin(6 * b)
    )


def albers_bounds(x0: Column, y0: Column, x1: Column, y1: Column) -> list[Column]:
    """West, south, east and north bounds in degrees of a rectangle in Albers metres.

    Parallels are circles around the centre of the cone and meridians lines through it, so the
    extremes lie at corners or straight above or below that centre.
    """
    near = F.when((x0 <= 0) & (x1 >= 0), F.lit(0.0)).otherwise(F.least(F.abs(x0), F.abs(x1)))
    far = F.greatest(F.abs(x0), F.abs(x1))
    top, bottom = F.lit(ALBERS_RADIUS_0) - y1, F.lit(ALBERS_RADIUS_0) - y0
    angles = [F.atan2(x, d) for x in (x0, x1) for d in (top, bottom)]
    west, east = (F.lit(_ORIGIN_LON) + F.degrees(f(*angles)) / F.lit(_CONE) for f in (F.least, F.greatest))
    return [west, _albers_lat(F.hypot(far, bottom)), east, _albers_lat(F.hypot(near, top))]


def point_in_ring(x: Column, y: Column, ring: Column) -> Column:
    """True when ``(x, y)`` lies inside or on the polygon ``ring`` (``array<struct<x, y>>``).

    The ring is closed implicitly: the last vertex joins the first. Repeated vertices and an
    explicit closing vertex make zero-length edges, which neither cross nor change the
    answer. Crossing-number test plus an exact on-segment test for the boundary.
    """
    n = F.size(ring)
    edges = F.sequence(F.lit(0), n - 1)

    def vertex(i: Column) -> Column:
        return F.element_at(ring, i + 1)

    def nxt(i: Column) -> Column:
        return F.element_at(ring, F.pmod(i + 1, n) + 1)

    def crosses(i: Column) -> Column:
        ax, ay = vertex(i)["x"], vertex(i)["y"]
        bx, by = nxt(i)["x"], nxt(i)["y"]
        straddles = (ay > y) != (by > y)
        return straddles & (x < (bx - ax) * (y - ay) / (by - ay) + ax)

    def on_edge(i: Column) -> Column:
        ax, ay = vertex(i)["x"], vertex(i)["y"]
        bx, by = nxt(i)["x"], nxt(i)["y"]
        collinear = (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0
        within = (
            (x >= F.least(ax, bx)) & (x <= F.greatest(ax, bx)) & (y >= F.least(ay, by)) & (y <= F.greatest(ay, by))
        )
        return collinear & within

    inside = F.pmod(F.size(F.filter(edges, crosses)), F.lit(2)) == 1
    return F.when(n < 3, F.exists(edges, on_edge)).otherwise(F.exists(edges, on_edge) | inside)


def ring_bounds(ring: Column) -> list[Column]:
    """``min_x, min_y, max_x, max_y`` of a ring's vertices."""
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return [
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    ]
