"""From raw documents to a tokenised training corpus, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` that works on all documents the stage
before it kept. ``run`` writes what a stage returns as Parquet to the shared folder and hands it to
the next, so a lost executor never costs more than the stage it was busy with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.llm import decontamination, jaccardjoin, langid, mixing, tokenfiles
from fieldwork.llm.queries import tokenizer_file
from fieldwork.llm.storage import fresh_path, scratch_tables


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that fit none of the languages that the labelled documents teach; without labels keep all."""
    model = langid.train(docs)
    if model is None:
        return docs
    return docs.where(~langid.language_of(model, F.col("text"))["rejected"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    classes = jaccardjoin.near_duplicates(docs)
    return _without(docs, classes.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also reworded."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, decontamination.benchmark_matches(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return where each document's ids are in them, with a checksum."""
    path = fresh_path(spark, "corpus-tokens")
    tokenfiles.write_token_files(docs, path, tokenizer_file())
    return tokenfiles.with_checksum(tokenfiles.read_token_files(spark, path))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the last one's result.

    What a stage stores on its way is deleted once its result is written.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_tables(spark):
            found, path = stage(spark, docs, tables_dir), fresh_path(spark, name)
            found.write.parquet(path)
        docs = spark.read.schema(found.schema).parquet(path)
    return docs
