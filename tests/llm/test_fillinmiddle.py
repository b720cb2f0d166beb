"""Fill-in-middle texts against a version that cuts with plain string slices."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from fieldwork.llm import fillinmiddle

#: Made-up texts: null, empty, markers, line ends, letters outside the basic plane, and a long one.
TEXTS = [None, "", "a", "\n", "ab\r\ncd e", "\U0001f600\U0001f601x́", "has <S> inside", "<", "<P", "S>a<M", "$1 \\1 $", "word " * 5000]


def expected(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_and_order_match_slices(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 12)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = fillinmiddle.fill_in_middle(docs).withColumn("back", fillinmiddle.restored(F.col("output"), F.col("form")))
    got = sorted(map(tuple, made.collect()), key=str)
    want = [(i, *expected(i, t or ""), t or "") for i, t, _ in rows]
    assert got == sorted(want, key=str)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert fillinmiddle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [4095, 4096, 4097, 8192])
def test_units_are_counted_whole(spark, length):
    text = spark.createDataFrame([("é" * length, "ab " * length)], "chars string, words string")
    got = text.select(fillinmiddle.count_units(F.col("chars")), fillinmiddle.count_units(F.col("words"), r"(?:\S+\s*)")).first()
    assert tuple(got) == (length, length)


def test_cuts_between_words(spark):
    docs = spark.createDataFrame([(i, "one two three four five") for i in range(40)], "doc_id long, text string")
    made = fillinmiddle.fill_in_middle(docs, unit=r"(?:\S+\s*)", plain_percent=0, spm_percent=0)
    for r in made.collect():
        words = ["one ", "two ", "three ", "four ", "five"]
        a, b = r.prefix_units, r.prefix_units + r.middle_units
        assert r.output == f"<P>{''.join(words[:a])}<S>{''.join(words[b:])}<M>{''.join(words[a:b])}"
