"""Streaming jobs: restarts write nothing twice and the final state equals the batch result."""

from __future__ import annotations

import glob
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from fieldwork.plans import streaming as plans
from fieldwork.sources.tables import SCHEMAS, read_table
from fieldwork.streaming import ingest as sti


def _landing(spark, df, folder, parts):
    """Split ``df`` into ``parts`` Parquet files that arrive one per trigger."""
    os.makedirs(folder, exist_ok=True)
    with_part = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def _stream(spark, name, folder):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_dedup_passes_each_distinct_row_once(spark, small, scratch):
    events = read_table(spark, small, "user_ratings")
    landing = f"{scratch}/landing"
    _landing(spark, events.union(events.limit(50)), landing, 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for _ in range(2):
        q = sti.start_dedup(_stream(spark, "user_ratings", landing), out, ckpt)
        q.processAllAvailable()
        q.stop()
    got = sti.deduped_events(spark, out)
    want = events.distinct()
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def _waiting_files(spark, folder, files=5):
    """Ratings made up for the test, one small file each time they landed."""
    row = "id % 7 AS user_id, id % 11 AS item_id, double(id % 5) AS rating, timestamp_seconds(id) AS rated_at, timestamp_seconds(id) AS loaded_at, 'made up' AS source"
    spark.range(0, 100, 1, files).selectExpr(*row.split(", ")).write.parquet(f"{folder}/user_ratings.parquet")


def test_dedup_takes_small_waiting_files_in_one_batch(spark, scratch):
    _waiting_files(spark, scratch)
    assert plans.stream_dedup_ratings(spark, scratch, f"{scratch}/out").count() == 100
    assert [f for f in os.listdir(f"{scratch}/out/_checkpoint/commits") if f.isdigit()] == ["0"]


def test_similarity_takes_small_waiting_files_in_one_batch(spark, scratch):
    _waiting_files(spark, scratch)
    assert plans.stream_item_similarity(spark, scratch, f"{scratch}/out").count() == 55
    assert os.listdir(f"{scratch}/out/pair_sums") == ["0-0"]
