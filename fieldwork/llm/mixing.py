"""Mix sources to target weights by systematic sampling.

Every source gets a target size. The documents of a source are laid end to end, each as long as
its expected number of copies, and a copy is taken at each whole number after a random offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.llm.storage import with_position

#: Weights of the sources in code point order of their names, repeating; null comes last.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2

N_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """Targets for ``sizes(source, source_size)``, one row a source.

    Sources share ``share`` of the total size by weight. A target stops at ``most`` times its
    source's size, and what is over goes to the others by weight, until none is above. This is the
    level at which all sources are filled together, found from running sums over the sources in
    the order in which they fill up. Adds ``source_no``, a number from 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn("_weight", weight.cast("double"))
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), "source_no")
    full_before = F.coalesce(F.sum("_cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(share) - full_before) / left
    return (
        numbered.withColumn("_cap", F.col("source_size") * F.lit(most))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_cap") > F.col("_level") * F.col("_weight"), F.col("_level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("_cap"), F.col("_level") * F.col("_weight")), F.col("_cap")).cast("double"))
        .select("source", "source_no", "source_size", "target")
    )


def copies_to_take(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    Returns ``doc_id, source, size, source_size, target, copies``, one row for each input row. The
    size is the number of words, 0 for a null or empty text. Documents of a source lie in order of
    size, so that those taken have the sizes of all, and a document gets the whole number of
    copies just below or above its expected one. Equal seeds give equal mixes, however the rows
    are partitioned. An empty table gives an empty mix.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(N_WORDS)), F.lit(0)).cast("long").alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **plan)
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    shuffled = [F.col("size"), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id")]
    placed = with_position(rows, "source_no", shuffled)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / F.lit(1 << 20)
    end = F.floor(expected * (F.col("position") + 1) + offset)
    start = F.floor(expected * F.col("position") + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target", (end - start).alias("copies"))


def mix(docs: DataFrame, seed: int = 0, **plan) -> DataFrame:
    """The documents of the mix, all columns kept, each as often as it is taken.

    ``doc_id`` may repeat; equal ids of one source then all get the copies of the first.
    """
    copies = copies_to_take(docs, seed, **plan).where("copies > 0")
    copies = copies.groupBy("doc_id", "source").agg(F.max("copies").alias("_copies"))
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "_copies")
    same = docs["doc_id"].eqNullSafe(copies["_id"]) & docs["source"].eqNullSafe(copies["_source"])
    taken = docs.join(copies.hint("shuffle_hash"), same)
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")).drop("_copy")
