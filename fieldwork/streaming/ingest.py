"""Structured Streaming ingest of raw rating lines and de-duplication of rating events.

Both jobs survive restarts without double counting:

- the line ingest writes each micro-batch into its own ``batch=<id>`` folders with overwrite,
  so a batch replayed after a stop (Spark replays the same offsets) replaces its own output;
- the de-duplication uses Spark's file sink, whose metadata log commits each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldwork.operators import ingest

DEDUP_COLUMNS = ["user_id", "item_id", "rating", "rated_at", "loaded_at", "source"]


def start_rating_lines_ingest(lines: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Parse a stream of ``file_name, line_no, line`` rows as they arrive.

    Valid lines go to ``out_dir/ratings`` and invalid ones to ``out_dir/quarantine``, one
    ``batch=<id>`` folder per micro-batch. Each batch is parsed once and written twice.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_rating_lines(batch).persist()
        try:
            ingest.valid_ratings(parsed).write.mode("overwrite").parquet(f"{out_dir}/ratings/batch={batch_id}")
            ingest.rating_quarantine(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).start()


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed ratings appended so far by :func:`start_rating_lines_ingest`."""
    return spark.read.parquet(f"{out_dir}/ratings").drop("batch")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch")


def start_dedup(events: DataFrame, out_dir: str, checkpoint: str, watermark: str | None = None) -> StreamingQuery:
    """Pass each distinct rating row once, in arrival order, to a Parquet folder.

    Rows are copies when all six columns are equal (null equal to null). Without
    ``watermark`` the de-duplication state keeps every distinct row, which is exact whatever
    the lateness; set the session's state store to RocksDB for large streams. With a
    ``watermark`` on ``loaded_at`` (for example ``"2 days"``) state older than the watermark is
    dropped, which is exact only when re-sent copies arrive within that delay.
    """
    src = events.withWatermark("loaded_at", watermark) if watermark else events
    deduped = src.dropDuplicates(DEDUP_COLUMNS)
    return (
        deduped.writeStream.format("parquet")
        .option("path", f"{out_dir}/events")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def deduped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/events").select(*DEDUP_COLUMNS)
