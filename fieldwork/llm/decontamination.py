"""Find documents that hold benchmark items, also reworded ones, by latent semantic retrieval.

Passages are weighted by TF-IDF and projected on the leading singular vectors of all of them,
found by a randomised decomposition whose product Spark sums over partitions. Every passage of
every document is compared with all items there, long items piece by piece. What is close is aligned
with the whole item word by word: the longest common subsequence has to cover most of the item and of its last sentence, which holds the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.storage import in_small_batches
from fieldwork.llm.textcodes import text_slices, words_of

#: Words between the starts of passages; a passage has twice as many.
STEP = 16
DIMENSIONS = 128
#: The singular vectors are fitted on all documents and items; more documents than this weigh as much as this many.
WEIGHT_OF_TEXTS = 2000
#: Most words of a piece that a longer item is searched by.
PIECE = 64
#: Items, and characters of them, searched in one pass over the documents.
ITEMS = 5000
CHARACTERS = 4 << 20

LEAST_COSINE = 0.3
LEAST_COMMON = 0.7
LEAST_ANSWER = 0.5

MATCH = "doc_id long, item_id long, common double, answer double"

_SENTENCE_END = re.compile(r"(?<=[.?!])\s+|\n+")


def answer_length(text: str) -> int:
    """Words of the last sentence."""
    sentences = [s for s in _SENTENCE_END.split(text) if s.strip()]
    return len(sentences[-1].split()) if sentences else 0


def common_subsequence(item: dict[int, int], length: int, words: list[int]) -> int:
    """The item's words in the longest common subsequence with ``words``, as bits.

    ``item`` maps each word to the bits of its places. Row by row of the usual table, all columns at once.
    """
    full = (1 << length) - 1
    row = full
    for w in words:
        if places := item.get(w):
            held = row & places
            row = ((row + held) | (row - held)) & full
    return full & ~row


@dataclass
class LatentSpace:
    """Terms of the items with their weights, and the directions they are projected on."""

    terms: np.ndarray  # sorted codes
    weights: np.ndarray  # one more for all other words
    axes: np.ndarray | None = None

    def passages(self, column: pa.Array):
        """Words of a column, and the sum of squares and latent vector of each ``STEP`` words of a text."""
        words = words_of(column, lower=True)
        at = np.minimum(np.searchsorted(self.terms, words.codes), len(self.terms) - 1)
        term = np.where(self.terms[at] == words.codes, at, len(self.terms))
        n = np.diff(words.first)
        blocks = -(-n // STEP)
        text = np.repeat(np.arange(len(n)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        starts = words.first[text] + STEP * number
        return words, term, text, number, starts


def _known_sums(table: np.ndarray, term: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``table`` over the known terms of each block, a few blocks at a time."""
    known = np.flatnonzero(term < len(table))
    edges = np.searchsorted(known, np.append(starts, len(term)))
    rows, out = term[known], np.zeros((len(starts), table.shape[1]), np.float32)
    for i in range(0, len(starts), 256):
        part = edges[i : i + 257]
        filled = np.flatnonzero(np.diff(part))
        if len(filled):
            out[i + filled] = np.add.reduceat(table[rows[part[0] : part[-1]]], part[filled] - part[0], axis=0)
    return out


def _fit(docs: DataFrame, items: list[str]) -> LatentSpace:
    """Weights and axes from all documents and the items."""
    column = pa.array(items)
    terms = np.unique(words_of(column, lower=True).codes)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms) + 1, np.int64)
        space = LatentSpace(terms, counts)
        for batch in text_slices(batches):
            counts += np.bincount(space.passages(batch.column(0))[1], minlength=len(counts))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["term", "n"])

    texts = docs.select("text")
    counted = texts.mapInArrow(occurrences, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(terms) + 1)
    counts[counted["term"]] = counted["n"]
    total = counts.sum() + 1
    weights = np.log1p(total / STEP / (1 + counts)).astype(np.float32)
    weights[-1] = np.log1p(total / STEP / 2)
    space = LatentSpace(terms, weights)

    def product(column: pa.Array, directions: np.ndarray) -> np.ndarray:
        """This column's share of A'A times directions, A being passages by terms."""
        _, term, _, _, starts = space.passages(column)
        sums = _known_sums(directions * weights[:-1, None], term, starts)
        block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(term))))
        order = np.argsort(term, kind="stable")[: int((term < len(terms)).sum())]
        present, first = np.unique(term[order], return_index=True)
        out = np.zeros((len(terms), directions.shape[1]))
        for t, a, b in zip(present, first, np.append(first, len(order))[1:], strict=True):  # none, if no term is known
            out[t] = sums[block[order[a:b]]].sum(axis=0) * weights[t]
        return out

    axes = np.linalg.qr(np.random.default_rng(5).standard_normal((len(terms), min(DIMENSIONS + 16, len(terms)))))[0]
    for _ in range(2):  # the items' own directions, from which one pass over the documents is enough
        axes = np.linalg.qr(product(column, axes.astype(np.float32)))[0]
    now = axes.astype(np.float32)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((product(batch.column(0), now) for batch in text_slices(batches)), np.zeros(now.shape))
        for a in range(0, len(total), 1000):
            part = total[a : a + 1000]
            rows = pa.ListArray.from_arrays(pa.array(np.arange(0, part.size + 1, part.shape[1], dtype=np.int32)), pa.array(part.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(a, a + len(part))), rows], names=["term", "v"])

    summed = texts.mapInArrow(partial, "term long, v array<double>").groupBy("term").agg(Summarizer.sum(array_to_vector("v")).alias("v"))
    whole = len(items) * product(column, now)  # items weigh as much as the documents or more
    rows = summed.select("term", vector_to_array("v").alias("v")).toPandas()
    if len(rows):
        whole[rows["term"]] += min(1.0, WEIGHT_OF_TEXTS / max(docs.count(), 1)) * np.stack(rows["v"])
    axes, inner = np.linalg.qr(whole)[0], axes.T @ whole
    # A'A is about whole inner^-1 whole'; its leading eigenvectors are the right singular vectors of A
    small = axes.T @ whole
    _, turn = np.linalg.eigh(small @ np.linalg.pinv((inner + inner.T) / 2) @ small.T)
    space.axes = (axes @ turn[:, ::-1][:, :DIMENSIONS]).astype(np.float32)
    return space


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, common, answer``: the items that each document holds, and how much of them.

    ``common`` is the share of the item's words that stand in the document in order, near each other,
    ``answer`` that of its last sentence. Upper and lower case count as equal. Items are searched some
    thousand at a time, each time in the whole of all documents. Null or blank texts and items match
    nothing.
    """
    found = docs.sparkSession.createDataFrame([], MATCH)
    for ids, items in _portions(benchmark):
        found = found.union(_search(docs, ids, items))
    return found.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"), F.max("answer").alias("answer"))


def _portions(benchmark: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of the items that have words, as many as one search takes; the driver holds no more of them."""
    ids, items, size = [], [], 0
    for row in benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        if items and (len(items) == ITEMS or size + len(row.text) > CHARACTERS):
            yield ids, items
            ids, items, size = [], [], 0
        ids.append(row.item_id)
        items.append(row.text)
        size += len(row.text)
    if items:
        yield ids, items


def _pieces(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and item of each piece, given the first word of each item and the end; pieces of an item are about equal."""
    lengths = np.diff(first)
    count = -(-lengths // PIECE)
    item = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    return first[item] + number * lengths[item] // count[item], item


def _search(docs: DataFrame, ids: list[int], items: list[str]) -> DataFrame:
    space = _fit(in_small_batches(docs), items)
    table = space.axes * space.weights[:-1, None]
    words = words_of(pa.array(items), lower=True)
    at = np.searchsorted(space.terms, words.codes)
    piece, item_of = _pieces(words.first)
    latent = np.add.reduceat(table[at], piece, axis=0)
    held = np.linalg.norm(latent, axis=1)
    latent /= held[:, None] + 1e-9
    whole = np.sqrt(np.add.reduceat(space.weights[at] ** 2, piece))
    least = (LEAST_COSINE * np.maximum(held / whole, 0.1)).astype(np.float32)  # a piece keeps this much of its length
    lengths, answers = np.diff(words.first).tolist(), [answer_length(t) for t in items]
    places: list[dict[int, int]] = [{} for _ in items]
    for i, (x, y) in enumerate(zip(words.first, words.first[1:], strict=False)):
        for k, w in enumerate(words.codes[x:y].tolist()):
            places[i][w] = places[i].get(w, 0) | 1 << k

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = space.weights**2
        for batch in text_slices(batches):
            own, term, text, number, starts = space.passages(batch.column(1))
            if not len(starts):
                continue
            sums = _known_sums(table, term, starts)
            norms = np.add.reduceat(squares[term], starts)
            joined = np.flatnonzero(text[1:] == text[:-1])
            sums[joined] += sums[joined + 1].copy()
            norms[joined] += norms[joined + 1].copy()
            cosine = sums @ latent.T / np.sqrt(norms)[:, None]
            codes, rows = own.codes, []
            done, tried = set(), {}
            passages, pieces = np.nonzero(cosine >= least)
            for p, i in zip(passages.tolist(), item_of[pieces].tolist(), strict=True):
                t, n = int(text[p]), lengths[i]
                # around a long item's first passage there is room for what the next quarter would find
                room = n // 4 if n > PIECE else 0
                if (t, i) in done or starts[p] < tried.get((t, i), 0):
                    continue
                tried[t, i] = starts[p] + max(room, 1)
                near = codes[max(starts[p] - n, own.first[t]) : min(starts[p] + 2 * STEP + n + room, own.first[t + 1])].tolist()
                if sum(places[i][w].bit_count() for w in places[i].keys() & near) < LEAST_COMMON * n:
                    continue  # too few of the item's words are there, in whatever order
                bits = common_subsequence(places[i], n, near)
                answer = (bits >> (n - answers[i])).bit_count() / answers[i]
                if bits.bit_count() >= LEAST_COMMON * n and answer >= LEAST_ANSWER:
                    done.add((t, i))
                    rows.append((t, ids[i], bits.bit_count() / n, answer))
            if rows:
                t, item, common, answer = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(t)), pa.array(item, pa.int64()), pa.array(common), pa.array(answer)],
                    names=["doc_id", "item_id", "common", "answer"],
                )

    return docs.select("doc_id", "text").mapInArrow(search, MATCH)

