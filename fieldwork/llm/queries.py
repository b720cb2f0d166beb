"""Each operator over its whole table: functions of ``(spark, tables_dir)`` with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import (
    decontamination,
    fillinmiddle,
    jaccardjoin,
    langid,
    mixing,
    neighbours,
    personal,
    repeats,
    sampling,
    simhash,
    tokenfiles,
)
from fieldwork.llm.storage import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind, a digest of the spans of the first four kinds, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal.with_personal_data(docs).drop("text")
    counted = personal.KINDS[:4]
    base = F.filter("personal", lambda s: s["kind"].isin(*counted))
    return found.select(
        "doc_id",
        *[personal.spans_of("personal", k).alias(f"n_{k}") for k in counted],
        F.sha2(personal.spans_text(base), 256).alias("base_sha256"),
        personal.spans_text(F.col("personal")).alias("spans"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return where each one's ids are, with a checksum."""
    path = fresh_path(spark, "tokens")
    tokenfiles.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return tokenfiles.with_checksum(tokenfiles.read_token_files(spark, path))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes of each document, in words."""
    taken = mixing.copies_to_take(_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models learnt from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = langid.held_out(F.col("doc_id"))
    model = langid.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.language_of(model, F.col("text")).alias("language"))
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score", "language.rejected")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: shingles of four words, similarity 0.85."""
    return jaccardjoin.near_duplicates(_table(spark, tables_dir, "documents"), n=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur twice or more."""
    kept = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to good ones, and a sample by it as large as their share among the labelled.

    Good documents are those labelled as of quality and not toxic.
    """
    labels = _table(spark, tables_dir, "labels")
    good = labels.where("quality = 1 AND toxic = 0")
    share = good.count() / max(labels.count(), 1)
    return sampling.importance_sample(_table(spark, tables_dir, "documents"), good, share)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle training text: its cuts, and digests of the text and of what it restores to."""
    made = fillinmiddle.fill_in_middle(_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fillinmiddle.restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document in hexadecimal, and its class of close fingerprints."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
