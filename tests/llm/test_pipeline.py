"""The corpus pipeline from documents to token files, on rows made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK = "item_id long, text string"
WORDS = {
    "en": "the river runs under old stone bridges while children watch from green banks and throw small white stones".split(),
    "de": "der fluss strömt unter alten brücken während kinder vom grünen ufer aus zusehen und kleine weiße steine werfen".split(),
}


def made_up(labelled: bool) -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choices(WORDS[lang], k=80))
        rows.append((i, text, lang if labelled else None, "web", len(text)))
    rows += [(100, rows[0][1], "en" if labelled else None, "web", 1), (101, None, None, None, None), (102, "", None, "web", 0)]
    return rows


@pytest.mark.parametrize("kind", ["labelled", "unlabelled", "empty"])
def test_pipeline_keeps_clean_documents(spark, scratch, kind):
    rows = [] if kind == "empty" else made_up(kind == "labelled")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "what is the capital of the invented country of Zorvania answer Quill")], BENCHMARK).write.parquet(f"{scratch}/benchmark.parquet")
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    ids = {r.doc_id for r in found.collect()}
    assert ids >= (set() if kind == "empty" else set(range(60))) and 100 not in ids
    assert not [f for f in set(os.listdir(folder)) - before if f.startswith(("described-", "elements-", "labels-"))]
