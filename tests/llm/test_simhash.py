"""SimHash fingerprints and their classes against versions that try every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fieldwork.llm import simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    codes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def slow_classes(prints: list[int]) -> list[int]:
    """The first position that each one reaches over steps of at most 2 bits."""
    reach = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            least = min(reach[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= least < reach[i]
            reach[i] = least
    return reach


def test_words_two_bits_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**23, 3000)
    near = words ^ (1 << rng.integers(0, 23, 3000)) ^ (1 << rng.integers(0, 23, 3000))
    keys = []
    for side in (words, near):
        row, word = simhash.codewords(side)
        assert set(np.bincount(row)) == {1, 6}
        keys.append([set(word[row == i]) for i in range(3000)])
    assert all(a & b for a, b in zip(*keys, strict=True))


def test_documents_link_by_close_fingerprints(spark):
    """Made-up texts: null, blank, short, odd white space, copies, and long ones with few changes."""
    rng = random.Random(3)
    base = [rng.choice("abcdef") * 3 + str(rng.randrange(500)) for _ in range(900)]
    texts = [None, "", " \t\r\n", "One", "one", "Two\vwords ", "É é x y\x1fz w", " ".join(base), "\n".join(base)]
    for _ in range(60):
        near = list(base)
        near[rng.randrange(900)] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join(rng.sample(base, 50)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [slow_fingerprint(t) for t in texts]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (p, c) for i, (p, c) in enumerate(zip(prints, slow_classes(prints), strict=True))}
    assert got[1][1] == got[2][1] == 0 and len({c for _, c in got.values()}) < len(set(prints))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_links_connect_what_pairs_connect(spark, few):
    """Made-up fingerprints around a few centres, many of them within reach of each other."""
    rng = random.Random(few)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(80)})
    frame = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.close_fingerprints(frame, few).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        root[find(a)] = find(b)
    want = slow_classes(prints)
    assert len({find(p) for p in prints}) == len(set(want))
    assert len({(find(p), w) for p, w in zip(prints, want, strict=True)}) == len(set(want))


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "alone in a class")], "doc_id long, text string")
    got = simhash.near_duplicates(docs).select("doc_id", "component_id").orderBy(F.col("doc_id").desc_nulls_last(), "component_id")
    assert [tuple(r) for r in got.collect()] == [(5, 5), (5, 5), (None, None), (None, 5)]
