"""Batch ingest of the raw text drops: rating lines and the item catalogue.

Each job writes a typed table and a quarantine table of the lines it could not use, both
replaced as a whole on a rerun (Spark's commit protocol publishes a job's files only when the
job finishes), so a stopped run never leaves a line twice. Jobs return the stored typed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import ingest
from fieldwork.session import job_dir
from fieldwork.sources.tables import read_table


def parse_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every raw rating line with a token, flagged ``valid``, with typed user, item and rating."""
    p = ingest.parse_rating_lines(read_table(spark, root, "rating_lines"))
    return p.select("file_name", "line_no", "valid", "user_id", "item_id", "rating")


def rating_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rating lines that fail to parse, with file and line number, exactly as stored."""
    return ingest.rating_quarantine(ingest.parse_rating_lines(read_table(spark, root, "rating_lines")))


def rating_lines_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse rating lines into ``out_dir/ratings`` and quarantine the rest in ``out_dir/quarantine``.

    The parse runs once: the parsed lines are persisted for the two writes and released after.
    """
    out = out_dir or job_dir(spark, "rating_lines_ingest", root)
    parsed = ingest.parse_rating_lines(read_table(spark, root, "rating_lines")).persist()
    try:
        ingest.valid_ratings(parsed).write.mode("overwrite").parquet(f"{out}/ratings")
        ingest.rating_quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/ratings")


def parse_catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty catalogue line decoded as ASCII, flagged ``valid``, with id and title."""
    p = ingest.parse_catalog_lines(read_table(spark, root, "catalog_lines"))
    return p.select("line_no", "valid", "item_id", "title")


def catalog_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue lines that give no item id and title, with line number and the stored bytes."""
    return ingest.catalog_quarantine(ingest.parse_catalog_lines(read_table(spark, root, "catalog_lines")))


def catalog_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One current title per item into ``out_dir/titles``; invalid lines into ``out_dir/quarantine``."""
    out = out_dir or job_dir(spark, "catalog_ingest", root)
    parsed = ingest.parse_catalog_lines(read_table(spark, root, "catalog_lines")).persist()
    try:
        ingest.current_titles(parsed).write.mode("overwrite").parquet(f"{out}/titles")
        ingest.catalog_quarantine(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/titles").select("item_id", "title", "line_no")
