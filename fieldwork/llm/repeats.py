"""Remove word windows that occur more than once, by super-k-mers.

Every window of ``k`` words is assigned to its minimiser, the run of a few words inside it with the
least hash. Windows in a row that share one travel to the minimiser's bucket as one packed string,
and sorting the windows of a bucket counts them. Minimisers that occur once cannot belong to a
repeated window, so only the others send text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.storage import in_small_batches, stored
from fieldwork.llm.textcodes import gram_codes, text_slices, words_of

WINDOW = 35
#: Words of a minimiser.
MINIMISER = 6
#: Packed strings in a bucket, about; a more frequent minimiser has several buckets.
BUCKET_ROWS = 2000

#: Columns that name a text, whatever ids are null or repeat.
TEXT_KEY = ["own_id", "own_text"]

_PLACE = np.uint64((1 << 24) - 1)


def _least_in_window(codes: np.ndarray, width: int) -> np.ndarray:
    """Where the least of each ``width`` consecutive codes is (the first of equal ones)."""
    at = np.arange(len(codes), dtype=np.uint64)
    least, span = (codes & ~_PLACE) | (at & _PLACE), 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(codes) - width + 1], least[width - span :])
    at = at[: len(least)]
    return (at + ((least - at) & _PLACE)).astype(np.int64)


def super_kmers(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word, number of windows and minimiser code of each run of windows."""
    words = words_of(column)
    width = k - MINIMISER + 1
    grams = gram_codes(words.codes, MINIMISER)
    if len(words.codes) < k:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    place = _least_in_window(grams, width)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))[: len(place)]
    inside = np.arange(len(place)) + k <= words.first[text + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
    return text[starts], starts - words.first[text[starts]], ends - starts, grams[place[starts]]


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``TEXT_KEY``: rows share it only if both their ids and their texts are equal."""
    return docs.withColumns({"own_id": F.coalesce("doc_id", F.lit(0)).cast("long"), "own_text": F.xxhash64("text", F.col("doc_id").isNull())})


def repeated_windows(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """``own_id, own_text, start, n``: runs of ``n`` windows from word ``start`` on that each also start elsewhere.

    ``docs`` has the columns of :func:`with_text_key`.

    A bucket shared by very many strings is split by document. What repeats inside a part is found
    there. Windows that are alone in their part meet again one by one, with one row for each window
    that repeats in another part.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, start, n, code = super_kmers(batch.column("text"), k)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(text)) for c in TEXT_KEY), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(code.view(np.int64))],
                names=[*TEXT_KEY, "start", "n", "minimiser"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(batch.column("runs").is_valid())
            words = words_of(batch.column("text"))
            runs = batch.column("runs")
            rows = np.repeat(np.arange(len(batch)), np.diff(np.asarray(runs.offsets)))
            flat = runs.flatten()
            first = words.first[rows] + np.asarray(flat.field("start"))
            last = first + np.asarray(flat.field("n")) + k - 2
            data = words.data.tobytes()
            packed = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [flat.field("minimiser"), flat.field("part"), flat.field("parts"), *(batch.column(c).take(pa.array(rows)) for c in TEXT_KEY), flat.field("start"), pa.array(packed, pa.binary()).cast(pa.string())],
                names=["minimiser", "part", "parts", *TEXT_KEY, "start", "packed"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _whole_buckets(batches):
            words = words_of(bucket.column("packed"))
            codes = gram_codes(words.codes, k)
            row = np.repeat(np.arange(len(bucket)), np.diff(words.first))[: len(codes)]
            at = np.flatnonzero(np.arange(len(codes)) + k <= words.first[row + 1])
            codes, row = codes[at], row[at]
            order = np.argsort(codes)
            ranked = codes[order]
            same = ranked[1:] == ranked[:-1]
            repeated = np.zeros(len(codes), dtype=bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            word = at - words.first[row] + np.asarray(bucket.column("start"))[row]
            new = repeated.copy()
            new[1:] &= ~repeated[:-1] | (row[1:] != row[:-1])
            starts = np.flatnonzero(new)
            ends = np.flatnonzero(repeated & np.append(new[1:] | ~repeated[1:], True)) + 1
            split = np.asarray(bucket.column("parts"))[row] > 1
            alone = np.flatnonzero(~repeated & split)
            first = order[np.append(same, False) & ~np.append(False, same)] if len(order) else order
            first = first[split[first]]  # stands for all copies of its window here
            here = np.concatenate([starts, alone, first])
            yield pa.RecordBatch.from_arrays(
                [
                    *(bucket.column(c).take(pa.array(row[here])) for c in TEXT_KEY),
                    pa.array(word[here].astype(np.int32)),
                    pa.array(np.concatenate([ends - starts, np.ones(len(alone), np.int64), np.zeros(len(first), np.int64)]).astype(np.int32)),
                    pa.array(codes[here].view(np.int64), mask=np.arange(len(here)) < len(starts)),
                ],
                names=[*TEXT_KEY, "start", "n", "alone"],
            )

    runs = docs.select(*TEXT_KEY, "text").mapInArrow(describe, "own_id long, own_text long, start int, n int, minimiser long")
    often = runs.groupBy("minimiser").agg(F.count("*").alias("_n")).where("_n > 1")
    often = often.select("minimiser", F.ceil(F.col("_n") / BUCKET_ROWS).cast("int").alias("parts"))
    often = stored(often, "minimisers")  # not partitioned by minimiser, so that Spark can split the join where one is very frequent
    part = F.pmod(F.xxhash64(*TEXT_KEY, "start"), F.col("parts")).cast("int").alias("part")
    runs = runs.join(often, "minimiser").groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "n", "minimiser", part, "parts")).alias("runs"))
    sent = docs.join(runs.hint("shuffle_hash"), TEXT_KEY, "left")  # as in without_repeats, so that texts move once
    sent = sent.mapInArrow(cut, "minimiser long, part int, parts int, own_id long, own_text long, start int, packed string")
    sent = sent.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
    found = sent.mapInArrow(count, "own_id long, own_text long, start int, n int, alone long")
    again = found.where("alone IS NOT NULL").groupBy("alone").agg(F.collect_list(F.struct(*TEXT_KEY, "start", "n")).alias("same"))
    again = again.where(F.size("same") > 1).select(F.inline("same")).where("n > 0")  # one for each part of a bucket at most
    return found.where("alone IS NULL").drop("alone").union(again)


def _whole_buckets(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """The sorted rows in batches that never end inside a bucket."""
    waiting: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]

    for batch in batches:
        if not len(batch):
            continue
        waiting.append(batch)
        if sum(map(len, waiting)) >= rows:
            whole = joined()
            keys, parts = np.asarray(whole.column("minimiser")), np.asarray(whole.column("part"))
            last = np.flatnonzero((keys != keys[-1]) | (parts != parts[-1]))
            if len(last):
                yield whole.slice(0, int(last[-1]) + 1)
                waiting = [whole.slice(int(last[-1]) + 1)]
            else:
                waiting = [whole]
    if waiting:
        yield joined()


def without_repeats(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words of repeated windows.

    A word goes if any window of ``k`` words over it has the same words as one that starts elsewhere,
    in this document or another; all are judged on the input. ``kept`` joins what stays by single
    spaces. A null or blank text has no words, and one shorter than a window keeps all. Ids may be null
    or repeat: each row is a document of its own.
    """
    docs = in_small_batches(with_text_key(docs.select("doc_id", "text")))
    runs = repeated_windows(docs, k).groupBy(*TEXT_KEY).agg(F.collect_set(F.struct("start", "n")).alias("runs"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True):
                words = text.encode().split()
                n_words.append(len(words))
                if runs:
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, [r["start"] for r in runs], 1)
                    np.add.at(edges, [r["start"] + r["n"] + k - 1 for r in runs], -1)
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    joined = docs.join(runs.hint("shuffle_hash"), TEXT_KEY, "left")
    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")
