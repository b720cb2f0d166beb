"""Logistic models that each leave out one group of rows, all fitted in the same passes.

A pass sums, for every model at once, the likelihood, its gradient and its curvature at that model's
coefficients; the next coefficients follow by Newton's method. So the number of passes is that of one
fit, about ten, for any number of groups. What tasks hold and send grows with the number of groups
times the square of the number of features, never with the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
TOLERANCE = 1e-12  # of the likelihood, relative, below which a fit ends
_CELLS = 1 << 21  # rows times groups that are worked on at once


@dataclass
class HeldOutModels:
    """One model for each group, fitted without its rows. Arrays have a row for each group."""

    group: str
    category: str
    numbers: Sequence[str]
    label: str
    groups: pa.Array
    categories: pa.Array
    rows: np.ndarray  # training rows by category
    positives: np.ndarray
    centre: np.ndarray  # of the numbers
    scale: np.ndarray
    coefficients: np.ndarray  # of the categories, then of the scaled numbers

    @property
    def mixed(self) -> np.ndarray:
        """Categories with both outcomes; the others have no finite coefficient and take no part in a fit."""
        return (self.positives > 0) & (self.positives < self.rows)

    def columns(self) -> list[str]:
        return [self.group, self.category, self.label, *self.numbers]

    def arrays(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Group, category, label and features of the rows of :meth:`columns`, some at a time."""
        step = max(_CELLS // len(self.groups), 1)
        for a in range(0, len(batch), step):
            part = batch.slice(a, step)
            group = pc.index_in(part.column(0), self.groups).to_numpy(zero_copy_only=False)
            category = pc.index_in(part.column(1), self.categories).to_numpy(zero_copy_only=False)
            features = np.zeros((len(part), self.coefficients.shape[1]))
            features[np.arange(len(part)), category] = 1
            for k in range(len(self.numbers)):
                features[:, len(self.categories) + k] = (part.column(3 + k).to_numpy(zero_copy_only=False) - self.centre[k]) / self.scale[k]
            yield group, category, part.column(2).to_numpy(zero_copy_only=False).astype(float), features

    def score(self, rows: DataFrame) -> DataFrame:
        """``group, label, score, taught`` of each row by the model that has not seen its group.

        ``score`` is the log-odds. A category with one outcome only scores minus or plus infinity, the limit
        of the fit, and rows of a category without training rows are left out. ``taught`` is false, and
        the score 0, where the training rows lack an outcome.
        """

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            taught = (self.positives.sum(axis=1) > 0) & (self.positives.sum(axis=1) < self.rows.sum(axis=1))
            ends = np.where(self.mixed, 0.0, np.where(self.positives > 0, np.inf, -np.inf))
            for batch in batches:
                for group, category, label, features in self.arrays(batch):
                    score = np.einsum("ij,ij->i", features, self.coefficients[group]) + ends[group, category]
                    known = self.rows[group, category] > 0
                    columns = [self.groups.take(pa.array(group)), pa.array(label.astype(np.int32)), pa.array(np.where(taught[group], score, 0.0)), pa.array(taught[group])]
                    yield pa.RecordBatch.from_arrays(columns, names=["group", "label", "score", "taught"]).filter(pa.array(known))

        kind = rows.schema[self.group].dataType.simpleString()
        return rows.select(*self.columns()).mapInArrow(apply, f"group {kind}, label int, score double, taught boolean")


def _sums(rows: DataFrame, models: HeldOutModels) -> np.ndarray:
    """Likelihood, gradient and curvature of each model at its coefficients: one pass over the rows."""
    width = models.coefficients.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models.groups), 1 + width + width * width))
        for batch in batches:
            for group, category, label, x in models.arrays(batch):
                used = models.mixed.T[category] & (group[:, None] != np.arange(len(total)))
                odds = x @ models.coefficients.T
                total[:, 0] += np.where(used, label[:, None] * odds - np.logaddexp(0, odds), 0).sum(axis=0)
                chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                total[:, 1 : 1 + width] += np.where(used, label[:, None] - chance, 0).T @ x
                weight = np.where(used, chance * (1 - chance), 0)
                for g in range(len(total)):
                    total[g, 1 + width :] += (x.T @ (weight[:, g, None] * x)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], names=["model", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for model, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[model] = total.get(model, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["model", "sums"])

    kind = "model int, sums array<double>"
    found = rows.select(*models.columns()).mapInArrow(add, kind).repartition("model").mapInArrow(merge, kind)
    return np.array([r.sums for r in found.orderBy("model").collect()])


def fit_without_each_group(rows: DataFrame, group: str, category: str, numbers: Sequence[str], label: str) -> HeldOutModels | None:
    """Maximum-likelihood models of a 0/1 ``label`` on a category and ``numbers``, one for each group without it.

    ``rows`` have no nulls in these columns and are read once a pass, so store or cache them. None if there
    are no rows.
    """
    counts = rows.groupBy(group, category).agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("positives")).toPandas()
    if not len(counts):
        return None
    groups, categories = (np.sort(counts[c].unique()) for c in (group, category))
    own = np.zeros((2, len(groups), len(categories)))
    at = np.searchsorted(groups, counts[group]), np.searchsorted(categories, counts[category])
    own[0][at], own[1][at] = counts["n"], counts["positives"]
    n, positives = own.sum(axis=1, keepdims=True) - own
    spread = rows.agg(*[f(c) for f in (F.mean, F.stddev_pop) for c in numbers]).first()
    centre, scale = np.array(spread[: len(numbers)], float), np.array(spread[len(numbers) :], float)
    models = HeldOutModels(
        group, category, numbers, label, pa.array(groups), pa.array(categories), n, positives,
        centre, np.where(scale > 0, scale, 1.0), np.zeros((len(groups), len(categories) + len(numbers))),
    )
    width = models.coefficients.shape[1]
    best, step = np.full(len(groups), -np.inf), np.zeros_like(models.coefficients)
    open_fits = models.mixed.any(axis=1)
    for _ in range(MAX_PASSES):
        sums = _sums(rows, models)
        likelihood = sums[:, 0]
        worse = likelihood < best - 1e-9 * np.abs(best)
        open_fits &= worse | (likelihood - best > TOLERANCE * np.abs(likelihood))
        if not open_fits.any():
            break
        for g in np.flatnonzero(open_fits):
            if worse[g]:  # went too far: back by half of the last step
                step[g] /= 2
                models.coefficients[g] -= step[g]
                continue
            best[g] = likelihood[g]
            step[g] = np.linalg.lstsq(sums[g, 1 + width :].reshape(width, width), sums[g, 1 : 1 + width], rcond=1e-12)[0]
            models.coefficients[g] += step[g]
    return models
