"""Connected patches of newly developed land on two-date maps, and how far they adjoin older development.

Every block finds the patches inside it. What crosses its border is told by the sides of its outer
cells alone: two new cells at one side link their patches, and any other side is an edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.cover import BLOCK, DEVELOPED, codes, paired_blocks
from fieldwork.operators.graph import components
from fieldwork.session import in_small_batches, stored

#: Patches of a block, named by their first cell, and (without ``cells``) developed cells at one of its
#: outer sides: an upright side at column ``line`` and row ``at``, or a level one at row ``line``.
PIECES = "grid_id long, py long, px long, cells long, edges long, old_edges long, upright boolean, line long, at long, old boolean"


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the least one it is linked with through pairs ``a, b``, itself included."""
    root = np.arange(n)
    while len(a):
        least = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, root[end], least)
        while (higher := root[root] < root).any():
            root[higher] = root[root[higher]]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _block_pieces(block) -> Iterator[pd.DataFrame]:
    w, h = block.width, block.height
    before, after = (codes(c, w * h, block.nodata) for c in (block.before, block.after))
    built, later = (np.isin(c, DEVELOPED) & (c != block.nodata) for c in (before, after))
    new = later & ~built & (before != block.nodata)
    cell = np.arange(w * h).reshape(h, w)
    a = np.concatenate([cell[:, :-1].ravel(), cell[:-1].ravel()])
    b = np.concatenate([cell[:, 1:].ravel(), cell[1:].ravel()])
    both = new[a] & new[b]
    patch = least_linked(w * h, a[both], b[both])
    one = new[a] != new[b]
    inner, outer = np.where(new[a], a, b)[one], np.where(new[a], b, a)[one]
    left, top = block.block_col * BLOCK, block.block_row * BLOCK
    first = np.flatnonzero(new & (patch == cell.ravel()))
    counts = [np.bincount(patch[x], minlength=w * h)[first] for x in (np.flatnonzero(new), inner, inner[built[outer]])]
    yield pd.DataFrame({"py": top + first // w, "px": left + first % w, "cells": counts[0], "edges": counts[1], "old_edges": counts[2]})
    for upright, line, at, side in (
        (False, top, left, cell[0]),
        (False, top + h, left, cell[-1]),
        (True, left, top, cell[:, 0]),
        (True, left + w, top, cell[:, -1]),
    ):
        kept = np.flatnonzero(new[side] | built[side])
        own = patch[side[kept]]
        yield pd.DataFrame({"py": top + own // w, "px": left + own % w, "upright": upright, "line": line, "at": at + kept, "old": built[side[kept]]})


def growth_patches(blocks: DataFrame, grids: DataFrame) -> DataFrame:
    """``grid_id, px, py, cells, hectares, edges, old_edges``: one row per patch of newly developed cells.

    A cell is new if both maps have it and only the later one shows it developed. New cells that share a
    side belong together, across any number of blocks. ``px, py`` is the patch's first cell by row, then
    column. ``edges`` counts the sides towards anything else, the map's border included, and ``old_edges``
    those towards land that was developed before.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in PIECES.split(", ")]
        for batch in batches:
            for block in batch.itertuples():
                for rows in _block_pieces(block):
                    yield rows.assign(grid_id=block.grid_id).reindex(columns=names).astype({c: "Int64" for c in ("cells", "edges", "old_edges", "line", "at")})

    grids = grids.dropDuplicates(["grid_id"])
    found = stored(in_small_batches(paired_blocks(blocks, grids)).mapInPandas(find, PIECES), "patches")
    found = found.withColumn("patch", F.struct("grid_id", "py", "px"))
    new = F.when(~F.col("old"), F.col("patch"))
    sides = found.where("cells IS NULL").groupBy("grid_id", "upright", "line", "at")
    sides = sides.agg(F.min(new).alias("a"), F.max(new).alias("b"), F.count(new).alias("n"), F.max("old").cast("long").alias("old"))
    whole = components(sides.where("n = 2"))
    parts = found.where("cells IS NOT NULL").select("patch", "cells", "edges", "old_edges")
    parts = parts.union(sides.where("n = 1").select("a", F.lit(0), F.lit(1), "old"))
    named = parts.join(whole, parts["patch"] == whole["node"], "left").groupBy(F.coalesce("component", "patch").alias("patch"))
    summed = named.agg(*(F.sum(c).alias(c) for c in ("cells", "edges", "old_edges"))).select("patch.*", "cells", "edges", "old_edges")
    area = grids.select("grid_id", (F.col("cell_width") * F.col("cell_height") / 10000).alias("area"))
    return summed.join(area, "grid_id").select("grid_id", "px", "py", "cells", (F.col("cells") * F.col("area")).alias("hectares"), "edges", "old_edges")
