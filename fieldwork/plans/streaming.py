"""Streaming queries: rating-line ingest, rating de-duplication and incremental similarity.

Each function runs its stream over the input table until all available input is processed,
stops it, and returns the stored result. Output and checkpoint folders are keyed by the input
folder, so running again over the same input resumes from the checkpoint and writes nothing
twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fieldwork.session import job_dir
from fieldwork.sources.streams import read_table_stream
from fieldwork.streaming import ingest as sti
from fieldwork.streaming import similarity as sts


def _dirs(spark: SparkSession, job: str, root: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or f"{job_dir(spark, job)}/{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    return out, f"{out}/_checkpoint"


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def ratings_stream_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw rating lines: typed ratings appended once each, bad lines quarantined."""
    out, ckpt = _dirs(spark, "ratings_stream_ingest", root, out_dir)
    _run(sti.start_rating_lines_ingest(read_table_stream(spark, root, "rating_lines"), out, ckpt))
    return sti.ingested_ratings(spark, out).select("file_name", "line_no", "user_id", "item_id", "rating")


def stream_dedup_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the rating events and pass each distinct row once."""
    out, ckpt = _dirs(spark, "stream_dedup_ratings", root, out_dir)
    _run(sti.start_dedup(read_table_stream(spark, root, "user_ratings"), out, ckpt))
    return sti.deduped_events(spark, out)


def stream_item_similarity(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ratings and keep the item-pair similarity table current."""
    out, ckpt = _dirs(spark, "stream_item_similarity", root, out_dir)
    src = read_table_stream(spark, root, "user_ratings").select("user_id", "item_id", "rating")
    _run(sts.start_similarity_stream(src, out, ckpt))
    return sts.current_pairs(spark, out)
