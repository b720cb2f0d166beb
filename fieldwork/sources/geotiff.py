"""GeoTIFF files as a Spark data source and sink.

A file is read as placed blocks: rows of up to 256 × 256 cells with the grid they lie on (see
:mod:`fieldwork.operators.tiles`). One partition is a group of block rows, read as byte ranges of the
strips or tiles that hold them, so a national raster is read by many tasks and never as a whole. With
``bounds`` only the parts around a box are read.

Supported are single-band files, classic and BigTIFF, in strips or tiles, uncompressed or deflated, on
the reference systems of :mod:`fieldwork.functions.projections`. Paths may be anything that PyArrow opens:
local, ``hdfs://``, ``s3://``, ``gs://``.
"""

from __future__ import annotations

import json
import math
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from fieldwork.functions import projections as proj
from fieldwork.session import in_small_batches

BLOCK = 256
PARTITION_BYTES = 32 << 20
PLACED = (
    "path string, crs string, origin_x double, origin_y double, cell_width double, cell_height double, cols int, rows int, "
    "nodata int, block_col int, block_row int, width int, height int, cells array<int>"
)

#: TIFF tags and the field types that occur in them, as numbered by the format.
WIDTH, HEIGHT, BITS, COMPRESSION, PHOTOMETRIC, BANDS = 256, 257, 258, 259, 262, 277
STRIP_OFFSETS, ROWS_PER_STRIP, STRIP_SIZES, PREDICTOR = 273, 278, 279, 317
TILE_WIDTH, TILE_HEIGHT, TILE_OFFSETS, TILE_SIZES, SAMPLE_FORMAT = 322, 323, 324, 325, 339
CELL_SIZE, TIE_POINT, GEO_KEYS, GEO_DOUBLES, NODATA = 33550, 33922, 34735, 34736, 42113
FIELD_TYPES = {1: "B", 2: "s", 3: "H", 4: "I", 6: "b", 8: "h", 9: "i", 11: "f", 12: "d", 16: "Q", 17: "q", 18: "Q"}

#: GeoTIFF keys of a conic projection that the file defines itself.
ALBERS_KEYS = {3078: "lat_1", 3079: "lat_2", 3081: "lat_0", 3080: "lon_0", 3082: "x_0", 3083: "y_0", 2057: "a", 2059: "rf"}
MODEL, GEOGRAPHIC, PROJECTED, METHOD = 1024, 2048, 3072, 3075
USER_DEFINED, ALBERS = 32767, 11


def _open(path: str) -> BinaryIO:
    files, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    return files.open_input_file(inner)


@dataclass
class Raster:
    """What a file's header says about its grid, and where its strips or tiles lie."""

    crs: str
    origin_x: float
    origin_y: float
    cell_width: float
    cell_height: float
    cols: int
    rows: int
    nodata: int | None
    kind: str  # of a cell, as a NumPy type
    compression: int
    predictor: int
    part_width: int
    part_height: int
    offsets: np.ndarray = field(repr=False)
    sizes: np.ndarray = field(repr=False)

    def part(self, f: BinaryIO, row: int, col: int) -> np.ndarray:
        """One strip or tile; a missing one has no data."""
        k = row * math.ceil(self.cols / self.part_width) + col
        if not self.sizes[k]:
            return np.full((self.part_height, self.part_width), self.nodata or 0, self.kind)
        f.seek(int(self.offsets[k]))
        data = f.read(int(self.sizes[k]))
        if self.compression != 1:
            data = zlib.decompress(data)
        cells = np.frombuffer(data, self.kind).reshape(-1, self.part_width)
        return np.cumsum(cells, axis=1, dtype=self.kind) if self.predictor == 2 else cells

    def window(self, f: BinaryIO, row0: int, row1: int, col0: int, col1: int) -> np.ndarray:
        """Cells of some rows and columns, read from the strips or tiles they lie in."""
        out = np.empty((row1 - row0, col1 - col0), self.kind)
        for i in range(row0 // self.part_height, (row1 - 1) // self.part_height + 1):
            for j in range(col0 // self.part_width, (col1 - 1) // self.part_width + 1):
                part, y, x = self.part(f, i, j), i * self.part_height, j * self.part_width
                a, b, c, d = max(row0, y), min(row1, y + self.part_height), max(col0, x), min(col1, x + self.part_width)
                out[a - row0 : b - row0, c - col0 : d - col0] = part[a - y : b - y, c - x : d - x]
        return out


def _tags(f: BinaryIO) -> tuple[str, dict[int, tuple]]:
    """Byte order of a TIFF file and the values of the tags of its first image."""
    head = f.read(16)
    order = {b"II": "<", b"MM": ">"}.get(head[:2])
    version = struct.unpack(f"{order}H", head[2:4])[0] if order else 0
    if version not in (42, 43):
        raise ValueError("not a TIFF file")
    big = version == 43
    count, entry, inline, number = ("Q", 20, 8, "Q") if big else ("H", 12, 4, "I")
    f.seek(struct.unpack(f"{order}{number}", head[8:16] if big else head[4:8])[0])
    n = struct.unpack(f"{order}{count}", f.read(struct.calcsize(count)))[0]
    entries, tags = f.read(n * entry), {}
    for k in range(n):
        tag, kind, length = struct.unpack_from(f"{order}HH{number}", entries, k * entry)
        if kind not in FIELD_TYPES:
            continue
        layout = f"{order}{length}{FIELD_TYPES[kind]}"
        value = entries[(k + 1) * entry - inline : (k + 1) * entry]
        if struct.calcsize(layout) > inline:
            f.seek(struct.unpack(f"{order}{number}", value)[0])
            value = f.read(struct.calcsize(layout))
        tags[tag] = struct.unpack_from(layout, value)
    return order, tags


def _crs(tags: dict[int, tuple]) -> str:
    keys, doubles = tags.get(GEO_KEYS, ()), tags.get(GEO_DOUBLES, ())
    found = {}
    for k in range(4, len(keys) - 3, 4):
        key, place, _, value = keys[k : k + 4]
        found[key] = doubles[value] if place == GEO_DOUBLES else value
    code = found.get(PROJECTED) if found.get(MODEL) != 2 else found.get(GEOGRAPHIC)
    if code not in (None, USER_DEFINED):
        return f"EPSG:{code}"
    if found.get(METHOD) == ALBERS:
        return " ".join(["+proj=aea", *(f"+{name}={found[key]!r}" for key, name in ALBERS_KEYS.items() if key in found)])
    raise ValueError(f"unsupported reference system: GeoTIFF keys {found}")


def read_header(path: str) -> Raster:
    """Header of a GeoTIFF file; raises ``ValueError`` where the file needs more than this module reads."""
    with _open(path) as f:
        order, tags = _tags(f)

    def one(tag: int, default: int) -> int:
        return tags.get(tag, (default,))[0]

    kind, compression, predictor = one(SAMPLE_FORMAT, 1), one(COMPRESSION, 1), one(PREDICTOR, 1)
    if one(BANDS, 1) != 1 or kind not in (1, 2) or compression not in (1, 8, 32946) or predictor not in (1, 2):
        raise ValueError(f"{path}: only single-band integer rasters, uncompressed or deflated, can be read")
    if TIE_POINT not in tags or CELL_SIZE not in tags:
        raise ValueError(f"{path}: no cell size or no position")
    (i, j, _, x, y, _), (width, height, *_) = tags[TIE_POINT][:6], tags[CELL_SIZE]
    tiled = TILE_OFFSETS in tags
    nodata = tags[NODATA][0].split(b"\0")[0].strip() if NODATA in tags else b""
    return Raster(
        crs=_crs(tags),
        origin_x=x - i * width,
        origin_y=y + j * height,
        cell_width=width,
        cell_height=height,
        cols=one(WIDTH, 0),
        rows=one(HEIGHT, 0),
        nodata=int(float(nodata)) if nodata else None,
        kind=f"{order}{'ui'[kind - 1]}{one(BITS, 1) // 8}",
        compression=compression,
        predictor=predictor,
        part_width=one(TILE_WIDTH, 0) if tiled else one(WIDTH, 0),
        part_height=one(TILE_HEIGHT, 0) if tiled else min(one(ROWS_PER_STRIP, 2**32 - 1), one(HEIGHT, 0)),
        offsets=np.array(tags[TILE_OFFSETS if tiled else STRIP_OFFSETS], np.int64),
        sizes=np.array(tags[TILE_SIZES if tiled else STRIP_SIZES], np.int64),
    )


def raster_files(path: str) -> list[str]:
    """The file itself, or the GeoTIFF files in a folder."""
    remote = "://" in path or path.startswith("file:")
    files, inner = fs.FileSystem.from_uri(path) if remote else (fs.LocalFileSystem(), path)
    if files.get_file_info(inner).type != fs.FileType.Directory:
        return [path]
    found = [i.path for i in files.get_file_info(fs.FileSelector(inner, recursive=True)) if i.path.lower().endswith((".tif", ".tiff"))]
    return sorted(path.rstrip("/") + p[len(inner.rstrip("/")) :] for p in found)


@dataclass
class BlockRows(InputPartition):
    """Some rows of blocks of a file, from one column of blocks to another."""

    path: str
    rows: list[tuple[int, int, int]]  # block row, first and last block column


class _Reader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path = options["path"]
        self.box = json.loads(options["bounds"]) if "bounds" in options else None
        self.partition_bytes = int(options.get("partitionBytes", PARTITION_BYTES))

    def _meets_box(self, raster: Raster, row: int, first: int, last: int) -> bool:
        x, y, n = raster.origin_x, raster.origin_y, BLOCK
        left, right = x + first * n * raster.cell_width, x + min((last + 1) * n, raster.cols) * raster.cell_width
        top, bottom = y - row * n * raster.cell_height, y - min((row + 1) * n, raster.rows) * raster.cell_height
        w, s, e, n = proj.bounds(raster.crs, left, bottom, right, top)
        west, south, east, north = self.box
        return w <= east and e >= west and s <= north and n >= south

    def _near(self, raster: Raster, row: int) -> tuple[int, int, int] | None:
        """A row of blocks, cut to the blocks around the box."""
        last = (raster.cols - 1) // BLOCK
        if not self.box:
            return row, 0, last
        found = [c for c in range(last + 1) if self._meets_box(raster, row, c, c)] if self._meets_box(raster, row, 0, last) else []
        return (row, found[0], found[-1]) if found else None

    def partitions(self) -> list[BlockRows]:
        out = []
        for path in raster_files(self.path):
            raster = read_header(path)
            size = np.dtype(raster.kind).itemsize * BLOCK
            group, held = [], 0
            for found in filter(None, (self._near(raster, r) for r in range(math.ceil(raster.rows / BLOCK)))):
                group.append(found)
                held += size * BLOCK * (found[2] - found[1] + 1)
                if held >= self.partition_bytes:
                    out.append(BlockRows(path, group))
                    group, held = [], 0
            if group:
                out.append(BlockRows(path, group))
        return out or [BlockRows(self.path, [])]

    def read(self, partition: BlockRows) -> Iterator[pa.RecordBatch]:
        if not partition.rows:
            return
        raster = read_header(partition.path)
        grid = [partition.path, raster.crs, raster.origin_x, raster.origin_y, raster.cell_width, raster.cell_height, raster.cols, raster.rows, raster.nodata]
        names = [c.split()[0] for c in PLACED.split(", ")]
        kinds = [pa.string(), pa.string(), *[pa.float64()] * 4, *[pa.int32()] * 7, pa.list_(pa.int32())]
        with _open(partition.path) as f:
            for row, first, last in partition.rows:
                top, bottom = row * BLOCK, min((row + 1) * BLOCK, raster.rows)
                band = raster.window(f, top, bottom, first * BLOCK, min((last + 1) * BLOCK, raster.cols))
                for col in range(first, last + 1):
                    cells = band[:, (col - first) * BLOCK : (col - first + 1) * BLOCK].astype(np.int32)
                    values = [*grid, col, row, cells.shape[1], cells.shape[0]]
                    columns = [pa.array([v], k) for v, k in zip(values, kinds, strict=False)]
                    columns.append(pa.ListArray.from_arrays(pa.array([0, cells.size], pa.int32()), pa.array(cells.ravel())))
                    yield pa.RecordBatch.from_arrays(columns, names=names)


class GeoTiff(DataSource):
    """``spark.read.format("geotiff")`` over a file or a folder of files."""

    @classmethod
    def name(cls) -> str:
        return "geotiff"

    def schema(self) -> str:
        return PLACED

    def reader(self, schema) -> _Reader:
        return _Reader(self.options)


def read_rasters(
    spark: SparkSession, path: str, bounds: tuple[float, float, float, float] | None = None, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Placed blocks of a GeoTIFF file, or of all in a folder, with the ``path`` of the file.

    ``bounds`` (west, south, east, north in degrees) leaves out what lies clear of them before reading.
    Each task reads about ``partition_bytes`` of cells, at least one row of blocks.
    """
    spark.dataSource.register(GeoTiff)
    reader = spark.read.format("geotiff").option("partitionBytes", partition_bytes)
    return (reader.option("bounds", json.dumps(bounds)) if bounds else reader).load(path)


# Writing -----------------------------------------------------------------------------------


def _geo_keys(crs: str) -> tuple[list[int], list[float]]:
    if crs == "EPSG:4326":
        keys, doubles = [(MODEL, 0, 1, 2), (GEOGRAPHIC, 0, 1, 4326)], []
    elif crs.startswith("EPSG:"):
        keys, doubles = [(MODEL, 0, 1, 1), (PROJECTED, 0, 1, int(crs[5:]))], []
    else:
        albers = proj.projection(crs)
        keys = [(MODEL, 0, 1, 1), (PROJECTED, 0, 1, USER_DEFINED), (METHOD, 0, 1, ALBERS)]
        doubles = [float(getattr(albers, name)) for name in ALBERS_KEYS.values()]
        keys += [(key, GEO_DOUBLES, 1, i) for i, key in enumerate(ALBERS_KEYS)]
    return [1, 1, 0, len(keys), *(v for key in sorted(keys) for v in key)], doubles


def _header(grid: dict, kind: str) -> tuple[bytes, int]:
    """BigTIFF header of an uncompressed file whose 256 × 256 tiles follow it in order, and their number."""
    size = np.dtype(kind).itemsize * BLOCK * BLOCK
    n = math.ceil(grid["cols"] / BLOCK) * math.ceil(grid["rows"] / BLOCK)
    keys, doubles = _geo_keys(grid["crs"])
    tags = {
        WIDTH: ("I", [grid["cols"]]),
        HEIGHT: ("I", [grid["rows"]]),
        BITS: ("H", [8 * np.dtype(kind).itemsize]),
        COMPRESSION: ("H", [1]),
        PHOTOMETRIC: ("H", [1]),
        BANDS: ("H", [1]),
        TILE_WIDTH: ("H", [BLOCK]),
        TILE_HEIGHT: ("H", [BLOCK]),
        TILE_OFFSETS: ("Q", [0] * n),
        TILE_SIZES: ("Q", [size] * n),
        SAMPLE_FORMAT: ("H", [1 if np.dtype(kind).kind == "u" else 2]),
        CELL_SIZE: ("d", [grid["cell_width"], grid["cell_height"], 0.0]),
        TIE_POINT: ("d", [0.0, 0.0, 0.0, grid["origin_x"], grid["origin_y"], 0.0]),
        GEO_KEYS: ("H", keys),
        NODATA: ("B", list(f"{grid['nodata']}\0".encode())),
    }
    if doubles:
        tags[GEO_DOUBLES] = ("d", doubles)
    numbers = {"B": 2, "H": 3, "I": 4, "d": 12, "Q": 16}
    after = 16 + 8 + 20 * len(tags) + 8
    start = after + sum(struct.calcsize(f"{len(v)}{c}") for c, v in tags.values() if struct.calcsize(f"{len(v)}{c}") > 8)
    tags[TILE_OFFSETS] = ("Q", [start + size * i for i in range(n)])
    entries, more = b"", b""
    for tag, (code, values) in sorted(tags.items()):
        data = struct.pack(f"<{len(values)}{code}", *values)
        entries += struct.pack("<HHQ", tag, numbers[code], len(values))
        if len(data) > 8:
            entries += struct.pack("<Q", after + len(more))
            more += data
        else:
            entries += data.ljust(8, b"\0")
    return struct.pack("<2sHHHQQ", b"II", 43, 8, 0, 16, len(tags)) + entries + bytes(8) + more, n


def write_rasters(placed: DataFrame, folder: str, name: str, kind: str = "u1") -> list[str]:
    """Write placed blocks as GeoTIFF files ``folder/<name>.tif``, one for each value of the column ``name``.

    The blocks of a file stream through one task in order, a few at a time. Missing blocks are filled
    with the grid's nodata code, and a repeated block is written once. Returns the paths.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = current = None
        done = total = 0

        def fill(upto: int) -> None:
            for _ in range(done, upto):
                out.write(np.full(BLOCK * BLOCK, current["nodata"], kind).tobytes())

        for batch in batches:
            about = batch.drop_columns(["cells"]).to_pylist()
            for row, b in enumerate(about):
                if current is None or b["file"] != current["file"]:
                    if out:
                        fill(total)
                        out.close()
                    target = f"{folder}/{b['file']}.tif"
                    remote = "://" in target or target.startswith("file:")
                    files, inner = fs.FileSystem.from_uri(target) if remote else (fs.LocalFileSystem(), target)
                    files.create_dir(inner.rsplit("/", 1)[0])
                    out, current, done = files.open_output_stream(inner), b, 0
                    header, total = _header(b, kind)
                    out.write(header)
                    yield pa.RecordBatch.from_pydict({"path": [target]})
                at = b["block_row"] * math.ceil(b["cols"] / BLOCK) + b["block_col"]
                if at < done:
                    continue
                fill(at)
                tile = np.full((BLOCK, BLOCK), b["nodata"], kind)
                cells = batch.column("cells")[row].values.fill_null(b["nodata"]).to_numpy(zero_copy_only=False)
                tile[: b["height"], : b["width"]] = cells.reshape(b["height"], b["width"])
                out.write(tile.tobytes())
                done = at + 1
        if out:
            fill(total)
            out.close()

    rows = placed.withColumn("file", F.col(name).cast("string")).drop(name)
    ordered = rows.repartition("file").sortWithinPartitions("file", "block_row", "block_col")
    return sorted(r.path for r in in_small_batches(ordered).mapInArrow(write, "path string").collect())
