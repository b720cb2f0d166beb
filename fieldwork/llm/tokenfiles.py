"""Token ids of documents as ORC files: written in document order, read back by stripes.

ORC stores the id lists run-length encoded in independent stripes, with a row index every few
thousand rows and Bloom filters on the document id. A reader of some documents skips the stripes
that cannot hold them, and one of all documents takes stripes in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.llm.storage import in_small_batches, kept, return_memory

#: Words that a task's tokeniser remembers; it starts anew when they are reached.
REMEMBERED_WORDS = 300_000

#: Texts with these are encoded whole: special tokens are found before white space is split off,
#: and Python splits at four control characters that the tokeniser keeps.
WHOLE = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "5000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

#: Words encoded in one call, which takes some hundred bytes for each of their letters.
LEARNT_AT_ONCE = 5000


class WordEncoder:
    """Ids of whole texts, encoding each distinct word once.

    For tokenisers that ignore case, drop white space and never join pieces across it, the ids of a
    text are those of its words in a row. Words of the letters a to z need no normalising and go
    straight to the merges.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks run side by side already; threads only take memory
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str], tokenizer=None) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.int32) for e in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Words of letters only end in one closing piece, so many of them can be encoded as one text."""
        for plain, tokenizer in (
            ([w for w in words if w.isalpha() and w.isascii()], self.plain),
            ([w for w in words if w.isalpha() and not w.isascii()], self.tokenizer),
        ):
            if not plain:
                continue
            text = " ".join(plain)
            ids = self._ids([text.lower() if tokenizer is self.plain else text], tokenizer)[0]
            ends = np.flatnonzero(self.closes[np.minimum(ids, len(self.closes) - 1)]) + 1
            if len(ends) == len(plain) and ends[-1] == len(ids):
                raw, at = ids.tobytes(), [0, *(4 * ends).tolist()]
                self.known.update((w, raw[a:b]) for w, a, b in zip(plain, at, at[1:], strict=False))
            else:
                self.known.update((w, i.tobytes()) for w, i in zip(plain, self._ids(plain), strict=True))
        rest = [w for w in words if not w.isalpha()]
        cut = [w[:-1] if len(w) > 1 and w[-1] in ".," and w[:-1].lower().isalpha() else None for w in rest]
        if new := list({c for c in cut if c and c not in self.known}):
            self._learn(new)
        marks = dict(zip(".,", (i.tobytes() for i in self._ids([".", ","])), strict=True))
        self.known.update((w, self.known[c] + marks[w[-1]]) for w, c in zip(rest, cut, strict=True) if c)
        odd = [w for w, c in zip(rest, cut, strict=True) if not c]
        self.known.update((w, i.tobytes()) for w, i in zip(odd, self._ids(odd), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [None if any(x in t for x in WHOLE) else (t.lower() if t.isascii() else t).split() for t in texts]
        words = set(chain.from_iterable(filter(None, split)))
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = words
        new = list(new)
        for a in range(0, len(new), LEARNT_AT_ONCE):
            self._learn(new[a : a + LEARNT_AT_ONCE])
        return [self._ids([t])[0].tobytes() if w is None else b"".join(map(self.known.__getitem__, w)) for t, w in zip(texts, split, strict=True)]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode ``docs(doc_id, text)`` and write ``path`` in ascending document order.

    Each text is followed by ``end_id``; a null text has that id only. Documents with the same id
    stay next to each other, each with its own ids; null ids come first. Files hold ``doc_id``,
    the ``block`` of the task that wrote it, ``start`` of the ids in that block, ``n_tokens`` and
    ``tokens``. ``tokenizer_file`` must be readable on every executor.
    """
    end = np.array([end_id], dtype=np.int32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(tokenizer_file, lambda: WordEncoder(tokenizer_file))
        block, start = TaskContext.get().partitionId(), 0
        for whole in batches:
            for a in range(0, len(whole), 500):
                batch = whole.slice(a, 500)
                ids = [i + end for i in encoder.encode([t or "" for t in batch.column(1).to_pylist()])]
                counts = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                offsets = np.append(0, np.cumsum(counts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(np.full(len(ids), block, np.int32)),
                        pa.array(start + offsets[:-1]),
                        pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                    ],
                    names=["doc_id", "block", "start", "n_tokens", "tokens"],
                )
                start += int(offsets[-1])
        return_memory()

    (
        in_small_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, block int, start long, n_tokens long, tokens array<int>")
        .write.options(**ORC_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files`` with ``start`` counted over all files.

    Only one row a block is summed up in order, and sent to where the ids are; filters on ``doc_id`` reach the ORC reader.
    """
    rows = spark.read.schema("doc_id long, block int, start long, n_tokens long, tokens array<int>").orc(path)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("n_tokens").alias("_n"))
    blocks = blocks.select("block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(blocks), "block").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "tokens")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            at = np.asarray(lists.offsets)
            ids = np.ascontiguousarray(np.asarray(lists.values), dtype="<i4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
