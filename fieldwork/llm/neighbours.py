"""Nearest neighbours by inner product, exactly, along shifted space-filling curves.

One more component makes all vectors equally long, so that the largest inner product becomes the
smallest angle. Several Hilbert curves through random projections put vectors of similar direction next
to each other, and each query meets its neighbours on every curve. The worst of its best neighbours so
far is a bound: along the first curve, the vectors lie in ranges with a centre and a radius, and a query
goes on only to slices with a range that may hold something better. Where vectors form clusters those
are few; where they lie about evenly in many dimensions, nearly all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.storage import in_small_batches, stored

#: Most vectors in a slice and most queries in a block, about.
BLOCK = 65_536
#: Slices of the vectors at least, so that small tables are shared among tasks too.
LEAST_SLICES = 16
#: Scores that a task holds at once.
SCORES = 1 << 23
CURVES = 3
#: Rows of a window on a curve; a query meets its own window and the ones beside it.
WINDOW = 1024
#: Random directions that a curve runs through, and bits of a place along each.
DIRECTIONS, BITS = 10, 6
#: Vectors of a range on average at least, and most ranges in all, since every task gets all of their centres.
RANGE, RANGES = 32, 1 << 16


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``places``, whole numbers below ``2 ** bits``.

    Turns coordinates into the curve's transposed index by exclusive or, then interleaves their bits.
    """
    x = places.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            high = x[i] >> bit & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[i] ^= swap
            x[0] ^= np.where(high, below, swap)
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for line in x:
            key = key << 1 | line >> bit & 1
    return key


def _curve_keys(vectors: np.ndarray, longest: float, as_query: np.ndarray, curve: int) -> np.ndarray:
    """Keys of vectors on a curve, once they are as long as the longest: queries stretched, others by one more component."""
    lengths = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.where(as_query, lengths, longest)[:, None]
    more = np.where(as_query, 0.0, np.sqrt(np.maximum(1 - (lengths / longest) ** 2, 0)))
    rng = np.random.default_rng(curve)
    projected = np.column_stack([unit, more]) @ rng.standard_normal((unit.shape[1] + 1, DIRECTIONS)) + rng.random(DIRECTIONS)
    return hilbert_keys(np.clip((projected + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest scores of each row; of equal ones the first columns."""
    least = np.partition(scores, -count, axis=1)[:, -count] if count < scores.shape[1] else np.full(len(scores), -np.inf)
    rows, columns = np.nonzero(scores >= least[:, None])
    order = np.lexsort((columns, -scores[rows, columns], rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
    return rows[order], columns[order]


def _usable(v: Column) -> Column:
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & whole & F.exists(v, lambda x: x != 0)


def _best_scores(own: pd.DataFrame, asking: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best ``query, point, score`` of each row of ``asking(query, asked)`` among ``own(point, v)``.

    Where ``asking`` has a column ``least``, lower scores are left out.
    """
    found = [pd.DataFrame({"query": np.empty(0, np.int64), "point": np.empty(0, np.int64), "score": np.empty(0)})]
    if len(own) and len(asking):
        own = own.sort_values("point")
        names, vectors = own["point"].to_numpy(), np.stack(own["v"].to_numpy())
        step = max(1, SCORES // len(own))
        for at in range(0, len(asking), step):
            some = asking.iloc[at : at + step]
            scores = np.stack(some["asked"].to_numpy()) @ vectors.T
            rows, columns = _best(scores, count)
            if "least" in some:
                good = ~(scores[rows, columns] < some["least"].to_numpy(float)[rows])
                rows, columns = rows[good], columns[good]
            found.append(pd.DataFrame({"query": some["query"].to_numpy()[rows], "point": names[columns], "score": scores[rows, columns]}))
    return pd.concat(found, ignore_index=True)


def _along_curves(points: DataFrame, asked: DataFrame, longest: float) -> DataFrame:
    """``curve, key, asked, point, v``: every vector, and every query once more, on each curve."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["v"].to_numpy())
                for curve in range(CURVES):
                    yield batch.assign(curve=curve, key=_curve_keys(vectors, longest, batch["asked"].to_numpy(bool), curve))

    both = points.select(F.lit(False).alias("asked"), "point", "v").union(asked.select(F.lit(True), "point", "v"))
    return in_small_batches(both, WINDOW).mapInPandas(place, "asked boolean, point long, v array<double>, curve int, key long")


def _least_scores(ordered: DataFrame, count: int) -> DataFrame:
    """``point, least``: the score of each query's ``count``-th best among its neighbours on all curves."""

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            near = batch if before is None else pd.concat([before, batch])
            asking = near[near["asked"]].drop(columns="asked").rename(columns={"point": "query", "v": "asked"})
            yield _best_scores(near[~near["asked"]], asking, count)
            before = batch

    rows = ordered.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key")
    near = in_small_batches(rows.select("asked", "point", "v"), WINDOW).mapInPandas(meet, "query long, point long, score double")
    near = near.groupBy("query", "point").agg(F.min("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    return near.withColumn("place", place).where(F.col("place") == count).select(F.col("query").alias("point"), F.col("score").alias("least"))


def _slices_to_visit(held: DataFrame, asked: DataFrame, size: int, slices: int) -> DataFrame:
    """``point, slice``: for each query the slices with a range that may hold a score of ``least`` or more."""
    ranges = max(1, min(size // slices // RANGE, RANGES // slices))

    def surround(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows.sort_values("key")["v"].to_numpy())
        jumps = np.linalg.norm(np.diff(vectors, axis=0), axis=1)
        parts = np.split(vectors, np.sort(np.argsort(-jumps, kind="stable")[: ranges - 1]) + 1)  # clusters end at the largest jumps
        centres = [p.mean(axis=0) for p in parts]
        radii = [np.linalg.norm(p - c, axis=1).max() for p, c in zip(parts, centres, strict=True)]
        return pd.DataFrame({"slice": rows["slice"].iloc[0], "centre": centres, "radius": radii})

    found = held.groupBy("slice").applyInPandas(surround, "slice int, centre array<double>, radius double").toPandas().sort_values("slice")
    if not len(found):
        return asked.select("point", F.lit(0).alias("slice"))
    names, first = np.unique(found["slice"], return_index=True)
    centres, radii = np.stack(found["centre"].to_numpy()), found["radius"].to_numpy()

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, SCORES // len(radii))
        for batch in batches:
            for at in range(0, len(batch), step):
                some = batch.iloc[at : at + step]
                vectors = np.stack(some["v"].to_numpy())
                most = vectors @ centres.T + np.linalg.norm(vectors, axis=1)[:, None] * radii
                better = ~(most < some["least"].to_numpy(float)[:, None])  # without a bound yet, all
                rows, at_slice = np.nonzero(np.logical_or.reduceat(better, first, axis=1))
                yield pd.DataFrame({"point": some["point"].to_numpy()[rows], "slice": names[at_slice]})

    return asked.select("point", "v", "least").mapInPandas(visit, "point long, slice int")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, embedding)`` with the largest inner product, for each query.

    Returns ``query_id, rank, vec_id, score``. Every row but the query's own is a candidate; ties go
    to the smaller id. Vectors that are null, zero or hold null or non-finite components take no
    part. Equal vectors are compared once, so large groups of them do not crowd out other neighbours:
    only their ``k + 1`` smallest ids can ever be returned. All vectors have the same length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where(_usable(F.col("v"))).withColumns({"query": is_query, "v": F.transform("v", lambda x: x + F.lit(0.0))})
    rows = stored(rows.withColumn("code", F.xxhash64("v")), "vectors")
    ids = rows.withColumn("place", F.row_number().over(Window.partitionBy("code", "v").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    points = stored(
        ids.groupBy("code", "v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("point", F.expr("ids[0]")), "points"
    )
    asked = rows.where("query").select("code", F.col("v").alias("_v")).distinct()
    asked = points.join(asked, (points["code"] == asked["code"]) & (points["v"] == asked["_v"])).select("point", "v")
    asked = stored(asked, "queries")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    size, longest = points.agg(F.count("*"), F.max(length)).first()
    ordered = _along_curves(points, asked, longest or 1.0)
    slices = max(LEAST_SLICES, -(-size // BLOCK))
    blocks = max(1, -(-asked.count() // BLOCK))
    held = ordered.where("curve = 0 AND NOT asked").repartitionByRange(slices, "key", "point").withColumn("slice", F.spark_partition_id())
    held = stored(held.select("slice", "key", "point", "v"), "slices")
    least = F.col("least") - 1e-9 * (longest or 0.0) * length  # room for rounding
    asked = stored(asked.join(_least_scores(ordered, k + 1), "point", "left").withColumn("least", least), "bounds")
    to_visit = _slices_to_visit(held, asked, size, slices)

    block = F.pmod(F.xxhash64("point"), F.lit(blocks)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = held.select("point", "v", "slice", each.alias("block")).groupBy("slice", "block")
    queries = asked.join(to_visit, "point").select(F.col("point").alias("query"), F.col("v").alias("asked"), "least", F.col("slice").alias("to"), block.alias("of"))
    queries = queries.groupBy("to", "of")

    def best(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return _best_scores(own, asking, k + 1)

    met = held.cogroup(queries).applyInPandas(best, "query long, point long, score double")
    met = met.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "point"))).where(F.col("place") <= k + 1)
    named = met.join(points.select("point", "ids", F.col("v").alias("_other")), "point")
    named = named.join(points.select(F.col("point").alias("query"), "code", "v"), "query")
    exact = F.aggregate(F.zip_with("v", "_other", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    named = named.select("code", "v", exact.alias("score"), F.explode("ids").alias("vec_id"))
    near = F.row_number().over(Window.partitionBy("code", "v").orderBy(F.desc("score"), "vec_id"))
    named = named.withColumn("place", near).where(F.col("place") <= k + 1)
    queries = rows.where("query").select(F.col("vec_id").alias("query_id"), "code", F.col("v").alias("_v"))
    found = queries.join(named, (queries["code"] == named["code"]) & (queries["_v"] == named["v"])).where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
