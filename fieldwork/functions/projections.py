"""Map projections and ring tests on NumPy arrays, for code that works on whole blocks of cells.

A reference system is given as text: ``EPSG:4326``, ``EPSG:3857``, ``EPSG:5070``, or any Albers
equal-area conic in PROJ's notation, such as
``+proj=aea +lat_1=55 +lat_2=65 +lat_0=50 +lon_0=-154 +a=6378137 +rf=298.257222101``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

import numpy as np

from fieldwork.functions.geo import EARTH_RADIUS, TILE_SIZE

GRS80_FLATTENING = 298.257222101
_EDGES_AT_ONCE = 1024
_SAMPLES = 257


class Geographic:
    """Longitude and latitude in degrees."""

    separable = True

    def forward(self, lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return lon, lat

    def inverse(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x, y


class WebMercator:
    """Metres on the sphere of web maps."""

    separable = True

    def forward(self, lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return EARTH_RADIUS * np.radians(lon), EARTH_RADIUS * np.log(np.tan(math.pi / 4 + np.radians(lat) / 2))

    def inverse(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.degrees(x / EARTH_RADIUS), np.degrees(2 * np.arctan(np.exp(y / EARTH_RADIUS)) - math.pi / 2)


@dataclass(frozen=True)
class Albers:
    """Albers equal-area conic: parallels are circles around the cone's centre, meridians lines through it."""

    lat_1: float
    lat_2: float
    lat_0: float
    lon_0: float
    x_0: float = 0.0
    y_0: float = 0.0
    a: float = EARTH_RADIUS
    rf: float = GRS80_FLATTENING  # reciprocal of the flattening; 0 is a sphere
    separable = False

    @property
    def _e2(self) -> float:
        f = 1 / self.rf if self.rf else 0.0
        return f * (2 - f)

    def _authalic(self, sin_lat):
        e = math.sqrt(self._e2)
        if not e:
            return 2 * sin_lat
        return (1 - e * e) * (sin_lat / (1 - (e * sin_lat) ** 2) + np.arctanh(e * sin_lat) / e)

    def _cone(self) -> tuple[float, float]:
        """The cone's constant ``n`` and ``C``, by which ``radius = a · sqrt(C - n · q) / n``."""
        (m1, q1), (m2, q2) = (
            (math.cos(math.radians(p)) ** 2 / (1 - self._e2 * math.sin(math.radians(p)) ** 2), self._authalic(math.sin(math.radians(p))))
            for p in (self.lat_1, self.lat_2)
        )
        n = math.sin(math.radians(self.lat_1)) if self.lat_1 == self.lat_2 else (m1 - m2) / (q2 - q1)
        return n, m1 + n * q1

    def _radius(self, lat):
        n, c = self._cone()
        return self.a * np.sqrt(np.maximum(c - n * self._authalic(np.sin(np.radians(lat))), 0)) / n

    def forward(self, lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        east = lon - self.lon_0
        angle = self._cone()[0] * np.radians(np.where(np.abs(east) > 180, east - np.copysign(360.0, east), east))
        radius = self._radius(lat)
        return self.x_0 + radius * np.sin(angle), self.y_0 + self._radius(self.lat_0) - radius * np.cos(angle)

    def inverse(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, c = self._cone()
        across, down = np.sign(n) * (x - self.x_0), np.sign(n) * (self._radius(self.lat_0) - (y - self.y_0))
        q = (c - (np.hypot(across, down) * n / self.a) ** 2) / n
        b = np.arcsin(np.clip(q / self._authalic(1.0), -1, 1))
        e2 = self._e2
        lat = b + (
            (e2 / 3 + 31 * e2**2 / 180 + 517 * e2**3 / 5040) * np.sin(2 * b)
            + (23 * e2**2 / 360 + 251 * e2**3 / 3780) * np.sin(4 * b)
            + 761 * e2**3 / 45360 * np.sin(6 * b)
        )
        return self.lon_0 + np.degrees(np.arctan2(across, down)) / n, np.degrees(lat)


@cache
def projection(crs: str) -> Geographic | WebMercator | Albers:
    """The projection named by ``crs``; raises ``ValueError`` for others than those above."""
    known = {"EPSG:4326": Geographic(), "EPSG:3857": WebMercator(), "EPSG:5070": Albers(29.5, 45.5, 23.0, -96.0)}
    if crs in known:
        return known[crs]
    given = dict(part.lstrip("+").partition("=")[::2] for part in crs.split())
    if given.get("proj") != "aea":
        raise ValueError(f"unsupported CRS: {crs}")
    fields = ("lat_1", "lat_2", "lat_0", "lon_0", "x_0", "y_0", "a", "rf")
    return Albers(**{"lat_0": 0.0, "lon_0": 0.0} | {k: float(given[k]) for k in fields if k in given})


def bounds(crs: str, x0: float, y0: float, x1: float, y1: float) -> tuple[float, float, float, float]:
    """West, south, east and north of a rectangle, in degrees, from points along its sides."""
    xs, ys = np.linspace(x0, x1, _SAMPLES), np.linspace(y0, y1, _SAMPLES)
    x = np.concatenate([xs, xs, np.full(_SAMPLES, x0), np.full(_SAMPLES, x1)])
    y = np.concatenate([np.full(_SAMPLES, y0), np.full(_SAMPLES, y1), ys, ys])
    lon, lat = projection(crs).inverse(x, y)
    return float(lon.min()), float(lat.min()), float(lon.max()), float(lat.max())


def cell_centres(px: np.ndarray, py: np.ndarray, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """Longitudes of the columns and latitudes of the rows of Web Mercator cells at ``zoom``."""
    w = float(TILE_SIZE * 2**zoom)
    return 360.0 * (px + 0.5) / w - 180.0, np.degrees(2 * np.arctan(np.exp(math.pi * (1 - 2 * (py + 0.5) / w))) - math.pi / 2)


def cell_range(west: float, south: float, east: float, north: float, zoom: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and rows of the Web Mercator cells at ``zoom`` around bounds in degrees, one more on each side."""
    w = TILE_SIZE * 2**zoom
    columns = [math.floor((lon + 180) / 360 * w) for lon in (west, east)]
    flat = [math.asinh(math.tan(math.radians(min(max(lat, -85.06), 85.06)))) for lat in (north, south)]
    rows = [math.floor((1 - t / math.pi) / 2 * w) for t in flat]
    return tuple(np.arange(max(lo - 1, 0), min(hi + 1, w - 1) + 1) for lo, hi in (columns, rows))


def in_ring(lon: np.ndarray, lat: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Which cells of a grid, with a longitude per column and a latitude per row, lie inside or on a ring.

    ``lon`` increases. ``ring`` holds a vertex per row and closes itself. Every edge crosses a row of
    cells at one place and turns over all cells west of it, so each row of cells is crossed once per
    edge and no cell looks at an edge. Cells next to a crossing are tested for lying exactly on it.
    """
    turns = np.zeros((len(lat), len(lon) + 1), np.int32)
    on = np.zeros((len(lat), len(lon)), bool)
    y, ends = lat[:, None], np.roll(ring, -1, axis=0)
    for k in range(0, len(ring), _EDGES_AT_ONCE):
        a, b = ring[k : k + _EDGES_AT_ONCE], ends[k : k + _EDGES_AT_ONCE]
        met = (np.minimum(a[:, 1], b[:, 1]) <= lat.max(initial=-math.inf)) & (np.maximum(a[:, 1], b[:, 1]) >= lat.min(initial=math.inf))
        (ax, ay), (bx, by) = a[met].T, b[met].T
        with np.errstate(divide="ignore", invalid="ignore"):
            crossing = (bx - ax) * (y - ay) / (by - ay) + ax
        if len(ring) > 2:
            row, edge = np.nonzero((ay > y) != (by > y))
            np.add.at(turns, (row, np.searchsorted(lon, crossing[row, edge])), 1)
        touched = (np.minimum(ay, by) <= y) & (y <= np.maximum(ay, by))
        row, edge = np.nonzero(touched & (ay != by))
        at = np.searchsorted(lon, crossing[row, edge])
        for step in (-1, 0, 1):
            i = np.clip(at + step, 0, max(len(lon) - 1, 0))
            ex, ey, fx, fy = ax[edge], ay[edge], bx[edge], by[edge]
            level = (fx - ex) * (lat[row] - ey) - (fy - ey) * (lon[i] - ex) == 0
            hit = level & (lon[i] >= np.minimum(ex, fx)) & (lon[i] <= np.maximum(ex, fx))
            on[row[hit], i[hit]] = True
        for row, edge in np.argwhere(touched & (ay == by)):
            on[row] |= (lon >= min(ax[edge], bx[edge])) & (lon <= max(ax[edge], bx[edge]))
    crossings_east = turns[:, :0:-1].cumsum(axis=1)[:, ::-1]
    return on | (crossings_east % 2 == 1)
