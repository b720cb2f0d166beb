"""Near-duplicate classes by SimHash fingerprints, found through keys of a Golay code.

The binary Golay code has 4096 codewords of 23 bits, and every 23-bit word lies within 3 bits of
exactly one. A word's keys are the codewords within 3 bits of it and, if the nearest is 3 bits away,
the five that are 4 away. Two words that differ in at most 2 bits always share a key.

A fingerprint of 64 bits is cut into three segments. If two fingerprints differ in at most 2 bits, some
segment is equal, and the next one differs in at most 2. So they meet on the first as it is together
with a key of the second, which is 33 bits for each of about 16 keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import components
from fieldwork.llm.storage import in_small_batches, stored
from fieldwork.llm.textcodes import text_slices

SEED = 42
MOST_BITS = 2  # what the keys can bridge
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
#: Fingerprints that share a key are compared in pairs up to this many, and by their neighbours beyond.
FEW = 16
_GENERATOR = 0b101011100011  # polynomial of the Golay code
_HASH_AT_ONCE = 1 << 18

_FOLD = bytes(32 if c in b" \t\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: bytes, n: int = 3) -> int:
    """SimHash of the ``n``-word shingles of a UTF-8 text, A-Z lower-cased; 0 without words.

    Shingles are joined by blanks and count as often as they occur; a shorter text is one shingle.
    """
    data = np.frombuffer(text.translate(_FOLD), np.uint8)
    filled = data != 32
    keep = filled.copy()
    keep[1:] |= filled[:-1]  # one blank after each word
    data = data[keep]
    data = data[:-1] if len(data) and data[-1] == 32 else data
    if not len(data):
        return 0
    blanks = np.flatnonzero(data == 32)
    n = min(n, len(blanks) + 1)
    starts, ends = np.append(0, blanks + 1)[: len(blanks) + 2 - n], np.append(blanks, len(data))[n - 1 :]
    words, ones = data.tobytes(), np.zeros(64, np.int64)
    for k in range(0, len(starts), _HASH_AT_ONCE):
        some = zip(starts[k : k + _HASH_AT_ONCE].tolist(), ends[k : k + _HASH_AT_ONCE].tolist(), strict=True)
        codes = np.fromiter((xxhash.xxh64_intdigest(words[a:b], SEED) for a, b in some), "<u8")
        ones += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a long) of each row of ``docs(doc_id, text)``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            prints = np.array([fingerprint(t.as_buffer().to_pybytes(), n) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return in_small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(describe, "doc_id long, fingerprint long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator: 0 for codewords, equal for words with equal errors."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (_GENERATOR << (bit - 11)), words)
    return words


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """All errors of up to 4 bits, sorted by syndrome, and where those of each syndrome start.

    A syndrome has one error of up to 2 bits, or one of 3 and five of 4 bits.
    """
    errors = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(23), k)])
    syndromes = _syndrome(errors)
    return errors[np.argsort(syndromes)], np.searchsorted(np.sort(syndromes), np.arange(2**11 + 1))


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 23-bit words: the row of each key in ``words``, and the number of its codeword."""
    errors, first = _errors()
    syndromes = _syndrome(words)
    start, count = first[syndromes], first[syndromes + 1] - first[syndromes]
    row = np.repeat(np.arange(len(words)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    return row, (words[row] ^ errors[start[row] + nth]) >> 11


def _keys(prints: DataFrame) -> DataFrame:
    """``key, fingerprint`` for each of the keys under which a fingerprint meets its neighbours."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            parts = [values >> at & ((1 << width) - 1) for at, width in SEGMENTS]
            for k, equal in enumerate(parts):
                row, word = codewords(parts[(k + 1) % len(parts)])
                key = equal[row] << 14 | word << 2 | k
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], names=["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(expand, "key long, fingerprint long")


def close_fingerprints(prints: DataFrame, few: int = FEW) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``prints(fingerprint)`` within 2 bits of each other.

    Where many meet under one key, each goes to itself and all values one bit away instead. Whatever
    meets there is within 2 bits of the rest, so links to the least suffice and no pairs are made.
    """
    met = stored(_keys(prints), "fingerprint-keys")
    sizes = stored(met.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "fingerprint-key-sizes")
    paired = met.join(sizes.where(F.col("n") <= few).select("key"), "key")
    a, b = paired.alias("a"), paired.alias("b")
    near = F.expr(f"a.key = b.key AND a.fingerprint < b.fingerprint AND bit_count(a.fingerprint ^ b.fingerprint) <= {MOST_BITS}")
    pairs = a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))

    crowded = met.join(sizes.where(F.col("n") > few).select("key"), "key").select("fingerprint").distinct()
    around = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    spread = crowded.select("fingerprint", F.explode(around).alias("middle"))
    least = spread.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("most")).where("a < most")
    stars = spread.join(least, "middle").where("a < fingerprint").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, n: int = 3, few: int = FEW) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most 2 bits. ``component_id`` is the smallest id
    that can be reached by links. Null and blank texts have fingerprint 0 and link like any other. Rows
    without an id take part; a class of such rows only has no ``component_id``.
    """
    prints = stored(fingerprints(docs, n), "fingerprints")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    label = components(close_fingerprints(firsts, few)).select(F.col("node").alias("fingerprint"), "component")
    classes = stored(firsts.join(label, "fingerprint", "left").withColumn("class", F.coalesce("component", "fingerprint")), "fingerprint-classes")
    names = classes.groupBy("class").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "class").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
