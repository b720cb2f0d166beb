"""Choose documents that resemble a target collection, by importance resampling.

Two generative models over hashed words and word pairs are counted: one of the target, one of all
text. The log of their ratio is the importance of a document, and the documents with the largest
importance plus Gumbel noise are a sample without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.storage import in_small_batches, with_position
from fieldwork.llm.textcodes import gram_codes, text_slices, words_of

FEATURES = 1 << 16
#: Most target documents that the target model is learnt from.
TARGET_TEXTS = 20_000
#: Features that the importance of a text stands for, whatever its length.
EVIDENCE = 500


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words and word pairs of each text in a row, and how many each text has."""
    words = words_of(column)
    n = np.diff(words.first)
    pairs = gram_codes(words.codes, 2)
    text = np.repeat(np.arange(len(n)), n)
    inside = text[1:] == text[:-1]
    features = np.concatenate([words.codes, pairs[inside]]) % np.uint64(FEATURES)
    order = np.argsort(np.concatenate([text, text[1:][inside]]), kind="stable")
    return features[order].astype(np.int64), n + np.maximum(n - 1, 0)


def log_ratios(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of each feature's share in the target to its share in all of ``docs(doc_id, text)``.

    ``target(doc_id)`` names the target documents; the ``TARGET_TEXTS`` with the smallest hash are
    learnt from, so their ids can be sent to all tasks.
    """
    chosen = target.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("wanted", F.lit(True))), "doc_id", "left").select("text", "wanted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, FEATURES), np.int64)
        for batch in text_slices(batches):
            features, n = hashed_features(batch.column(0))
            wanted = np.repeat(np.asarray(batch.column(1).is_valid()), n)
            totals += np.bincount(features, minlength=FEATURES), np.bincount(features[wanted], minlength=FEATURES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), *map(pa.array, totals)], names=["feature", "raw", "target"])

    counts = marked.mapInArrow(count, "feature long, raw long, target long").groupBy("feature").agg(F.sum("raw"), F.sum("target"))
    table = np.zeros((FEATURES, 2))
    rows = counts.toPandas().to_numpy()
    if len(rows):
        table[rows[:, 0]] = rows[:, 1:]
    shares = (table + 0.5) / (table.sum(axis=0) + 0.5 * FEATURES)
    return np.log(shares[:, 1] / shares[:, 0])


def importance_sample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """``doc_id, importance, sampled`` for every row of ``docs(doc_id, text)``.

    ``sampled`` marks the ``share`` of rows with the largest importance plus noise. The importance is
    the mean log ratio of a text's features times ``EVIDENCE``, so that long texts do not win by
    length alone. A null or blank text has importance 0. Equal seeds give equal samples; ties go to
    the smaller id.
    """
    ratios = log_ratios(in_small_batches(docs), target).astype(np.float32)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, n = hashed_features(batch.column(1))
            sums = np.zeros(len(n))
            if len(features):
                sums[n > 0] = np.add.reduceat(ratios[features], (np.cumsum(n) - n)[n > 0], dtype=np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(EVIDENCE * sums / np.maximum(n, 1))], names=["doc_id", "importance"])

    weighed = docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, importance double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    noisy = weighed.withColumn("_all", F.lit(0))
    placed = with_position(noisy, "_all", [-(F.col("importance") - F.log(-F.log(uniform))), F.col("doc_id")])
    return placed.select("doc_id", "importance", (F.col("position") < F.lit(round(share * docs.count()))).alias("sampled"))
