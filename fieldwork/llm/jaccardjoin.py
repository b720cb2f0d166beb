"""Near-duplicate classes by an exact Jaccard join of word shingles, grouped by prefix.

Two sets that are similar enough share one of their first elements in any order fixed for all
documents. The order used goes from rare to common shingles, so that a passage which many documents
share seldom brings them together. Documents with equal sets are
joined as one, and those with the same size and first elements (prefix) form a group. Groups meet
on single prefix elements; a pair of groups that shares too few of them cannot hold similar
documents. Nor can one whose sets differ in too many bits of a sketch that notes, for each of 512
places, whether an odd number of elements falls there: every element that only one of two sets has
changes one bit. The members of what is left are compared in full.

Groups of many near copies would meet in all pairs. So each element first links its documents to
one of a few only, and only documents that this leaves in different classes are paired afterwards:
no link between classes is lost, and none within a class is computed twice. Groups are paired
unless all members of both are in one class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.components import components
from fieldwork.llm.storage import in_small_batches, stored
from fieldwork.llm.textcodes import gram_codes, mix, text_slices, words_of

#: Shingles are counted in this many places by their first bits. A place takes one byte in every worker.
PLACES = 1 << 22
_CHUNKS = 64
#: Documents that each document of a large group is first compared with, about.
CENTRES = 4
#: 64-bit words of a set's sketch.
SKETCH_WORDS = 8


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``n`` words of each text; shorter texts are one shingle."""
    words = words_of(column, lower=True)
    grams = gram_codes(words.codes, n)
    sets = []
    for a, b in zip(words.first, words.first[1:], strict=False):
        if b - a >= n:
            sets.append(np.unique(grams[a : b - n + 1]))
        elif b > a:
            sets.append(mix(gram_codes(words.codes[a:b], int(b - a)) + np.uint64(b - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - PLACES.bit_length() + 1)).astype(np.int64)


def _commonness(docs: DataFrame, n: int) -> np.ndarray:
    """How common the shingles of each place are over all documents, in steps of an eighth of a power of two.

    Tasks count into tables of fixed size, which are added up part by part as they stream in.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(PLACES, np.int32)
        for batch in text_slices(batches):
            for s in shingle_sets(batch.column(0), n):
                table[_places(s)] += 1
        for k, part in enumerate(np.split(table, _CHUNKS)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([zlib.compress(part.tobytes(), 1)])], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums.setdefault(k, np.zeros(PLACES // _CHUNKS, np.int64))
                sums[k] += np.frombuffer(zlib.decompress(counts), np.int32)
        levels = [np.minimum(8 * np.log2(np.maximum(s, 1)), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], names=["chunk", "levels"])

    counted = docs.select("text").mapInArrow(count, "chunk int, counts binary")
    found = counted.repartition("chunk").mapInArrow(add, "chunk int, levels binary").orderBy("chunk").collect()
    return np.frombuffer(b"".join(r.levels for r in found), np.uint8) if found else np.zeros(PLACES, np.uint8)


def _prefix(shingles: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first elements of a set: enough that any similar set has one of them among its own."""
    order = np.argsort(common[_places(shingles)], kind="stable")
    return shingles[order[: len(shingles) - (percent * len(shingles) + 99) // 100 + 1]]


def _head(size: int, prefix: np.ndarray) -> np.uint64:
    """A code for the group of sets with this size and prefix."""
    return mix(np.array([prefix.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(mix(prefix))]) + np.uint64(size))[0]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of the sketch's places: 1 if an odd number of elements falls there."""
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _differing(a: str, b: str) -> str:
    """SQL for the number of bits in which two sketches differ."""
    return "(" + " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(SKETCH_WORDS)) + ")"


def _described(docs: DataFrame, common: np.ndarray, n: int, percent: int) -> DataFrame:
    """``doc_id, size, code, head, sketch`` of each document: its set's size, hash and sketch, and the code of its group."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, codes, heads, sketches = [], [], [], []
            for s in shingle_sets(batch.column(1), n):
                sizes.append(len(s))
                codes.append(s.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(mix(s)) if len(s) else np.uint64(0))
                heads.append(_head(len(s), _prefix(s, common, percent)) if len(s) else np.uint64(0))
                sketches.append(_sketch(s))
            codes, heads = (pa.array(np.array(x, np.uint64).view(np.int64)) for x in (codes, heads))
            columns = [batch.column(0), pa.array(sizes, pa.int32()), codes, heads, pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "code", "head", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, size int, code long, head long, sketch array<long>")


def _elements(docs: DataFrame, common: np.ndarray, n: int, percent: int) -> DataFrame:
    """``element, head``: the prefix of each group, once for each task that has a member."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches):
            prefixes, heads = [np.empty(0, np.uint64)], []
            for s in shingle_sets(batch.column(0), n):
                if len(s):
                    prefix = _prefix(s, common, percent)
                    head = int(_head(len(s), prefix))
                    if head not in seen:
                        seen.add(head)
                        prefixes.append(prefix)
                        heads.append(head)
            heads = np.repeat(np.array(heads, np.uint64), [len(p) for p in prefixes[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (np.concatenate(prefixes), heads)], names=["element", "head"])

    return docs.select("text").mapInArrow(expand, "element long, head long")


def _similar(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets are similar."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(iter([whole]), "text_a"):
                ours, theirs = shingle_sets(batch.column("text_a"), n), shingle_sets(batch.column("text_b").fill_null(""), n)
                shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(ours, theirs, strict=True)])
                sizes = np.array([len(x) + len(y) for x, y in zip(ours, theirs, strict=True)])
                same = pa.array(100 * shared >= percent * (sizes - shared))
                yield pa.RecordBatch.from_arrays([batch.column("a").filter(same), batch.column("b").filter(same)], names=["a", "b"])

    found = left.join(pairs.hint("shuffle_hash"), "a")
    found = right.join(found.hint("shuffle_hash"), "b").select("a", "b", "text_a", "text_b")
    return stored(found.mapInArrow(compare, "a long, b long"), "similar")


def _enough_shared(size_a: Column, size_b: Column, percent: int) -> Column:
    """Least number of common prefix elements of two similar sets of these sizes; null if none can be."""
    common = F.ceil((size_a + size_b) * percent / F.lit(100.0 + percent) - 1e-9)
    beyond = [F.ceil(s * percent / F.lit(100.0) - 1e-9) - 1 for s in (size_a, size_b)]
    return F.when(common <= F.least(size_a, size_b), F.greatest(common - F.greatest(*beyond), F.lit(1)))


def _may_be_similar(size_a: str, size_b: str, differing: str, percent: int) -> str:
    """SQL that is false only for sets of these sizes that cannot be similar, as this many elements or more are in just one."""
    sizes = f"100 * least({size_a}, {size_b}) >= {percent} * greatest({size_a}, {size_b})"
    return f"{sizes} AND {100 + percent} * ({differing}) <= {100 - percent} * ({size_a} + {size_b})"


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs(doc_id, text)``.

    Documents link when their sets of ``n``-word shingles (A-Z lower-cased) have a Jaccard similarity
    of ``percent`` or more. ``component_id`` is the smallest id that can be reached by links. Texts
    shorter than a shingle are one shingle; a null or blank text has none and links with nothing.
    Ids are expected to be unique: rows that share one are compared as if each had the text of any.
    """
    docs = in_small_batches(docs.select("doc_id", "text"))
    common = _commonness(docs, n)
    described = stored(_described(docs, common, n, percent), "described")
    filled = described.where("size > 0")
    same = [F.min(c).alias(c) for c in ("head", "sketch")]
    equal = stored(filled.groupBy("size", "code").agg(F.min("doc_id").alias("doc"), *same), "equal")
    groups = equal.groupBy("head").agg(F.min("doc").alias("group"), F.min_by("sketch", "doc").alias("first"))
    grouped = equal.select("doc", "size", "head", "sketch").join(groups, "head")
    grouped = stored(grouped.withColumn("off", F.expr(_differing("sketch", "first"))).drop("first"), "grouped")
    # Sketches of any two members differ in no fewer bits than those of their groups' first, less what both stray from these.
    leaders = grouped.groupBy("head", "group", "size").agg(F.max("off").alias("off"), F.min_by("sketch", "doc").alias("sketch"))

    met = _elements(docs, common, n, percent).repartition("element")
    shared = met.groupBy("element").agg(F.min("head").alias("low"), F.max("head").alias("high")).where("low <> high").select("element")
    met = stored(met.join(shared, "element"), "met").distinct()
    elements = stored(met.join(leaders, "head").drop("head"), "elements")
    wanted = elements.select("group").union(grouped.where("doc <> group").select("group")).distinct()
    wanted = grouped.join(wanted, "group").select(F.col("doc").alias("doc_id"))
    docs = stored(docs.join(wanted.hint("shuffle_hash"), "doc_id", "left_semi"), "compared")

    own = grouped.where("doc <> group").select(F.col("group").alias("a"), F.col("doc").alias("b"))
    centre = elements.groupBy("element").agg(F.min_by(F.struct("group", "size"), F.xxhash64("group", F.pmod("element", F.lit(CENTRES)))).alias("c"))
    met = elements.join(centre, "element").where("group <> c.group")
    met = met.groupBy(F.col("c.group").alias("a"), F.col("group").alias("b"), F.col("c.size").alias("size_a"), F.col("size").alias("size_b"))
    pairs = met.agg(F.count("*").alias("n")).where(CENTRES * F.col("n") >= _enough_shared(F.col("size_a"), F.col("size_b"), percent)).select("a", "b")
    links = _similar(pairs.union(own), docs, n, percent)
    labels = stored(components(links), "labels")

    kinds = _labelled(grouped, "doc", labels).groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    kinds = kinds.select("group", F.expr("CASE WHEN low = high THEN low END").alias("label"))  # null: members of several classes
    placed = stored(elements.join(kinds, "group"), "placed")
    spread = placed.groupBy("element").agg(F.mode("label").alias("main"))
    rest = placed.join(spread, "element").where("NOT label <=> main OR label IS NULL")
    rest = rest.select("element", "main", *[F.col(c).alias(f"{c}_a") for c in ("group", "size", "off", "sketch", "label")])
    alike = _may_be_similar("size_a", "size", f"{_differing('sketch_a', 'sketch')} - off_a - off", percent)
    apart = "coalesce(label <> label_a, true) AND (coalesce(label = main, false) OR group_a < group)"
    met = rest.join(placed, "element").where(f"group <> group_a AND {alike} AND {apart}")
    ordered = [F.least("group_a", "group").alias("a"), F.greatest("group_a", "group").alias("b")]
    met = met.groupBy(*ordered).agg(F.count("*").alias("n"), F.min(F.struct("size_a", "size")).alias("s"))
    pairs = met.where(F.col("n") >= _enough_shared(F.col("s.size_a"), F.col("s.size"), percent)).select("a", "b")
    found = _similar(_members_apart(pairs, grouped, labels, percent), docs, n, percent)
    label = components(links.union(found))

    whole = _labelled(equal, "doc", label).select("size", "code", F.col("label").alias("component_id"))
    named = described.join(whole, ["size", "code"], "left")
    return named.select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _labelled(rows: DataFrame, node: str, labels: DataFrame) -> DataFrame:
    """Add ``label``, the component of ``node``, which is the node itself where it has no links."""
    labels = labels.select(F.col("node").alias(node), "component")
    return rows.join(labels, node, "left").withColumn("label", F.coalesce("component", node)).drop("component")


def _members_apart(pairs: DataFrame, grouped: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different components that may be similar: across paired groups, and within each group.

    Within a group every component has to be compared with every other; a component is left out
    where it is the only one.
    """
    members = stored(_labelled(grouped, "doc", labels), "members")
    split = members.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.mode("label").alias("main"))
    split = members.join(split.where("low <> high").select("group", "main"), "group")
    alike = _may_be_similar("size_a", "size_b", _differing("sketch_a", "sketch_b"), percent)
    kept = ("doc", "size", "sketch", "label")
    other = split.where("label <> main").select("group", *[F.col(c).alias(f"{c}_a") for c in kept])
    within = other.join(split.select("group", "main", *[F.col(c).alias(f"{c}_b") for c in kept]), "group")
    within = within.where(f"label_a <> label_b AND (label_b = main OR doc_a < doc_b) AND {alike}")
    left = members.select(F.col("group").alias("a"), *[F.col(c).alias(f"{c}_a") for c in kept])
    right = members.select(F.col("group").alias("b"), *[F.col(c).alias(f"{c}_b") for c in kept])
    across = pairs.join(left, "a").join(right, "b").where(f"label_a <> label_b AND {alike}")
    return within.select("doc_a", "doc_b").union(across.select("doc_a", "doc_b")).select(
        F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")
    ).distinct()
