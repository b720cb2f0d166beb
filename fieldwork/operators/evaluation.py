"""Exact ROC curves and AUC, binned approximate AUC and score histograms.

The exact curve needs, for every distinct score, the positives and negatives scoring at or
above it: a running sum in score order. A global ordered window would run in one task, so the
running sums are distributed instead:

1. rows are counted per ``(group, score)`` (partial aggregation absorbs ties map-side);
2. the distinct scores are range-partitioned on ``(group, score desc)`` into ``buckets``
   ranges, and running sums are taken within each range;
3. per-range totals (at most ``buckets + groups`` rows) give each range's offset, which a
   join adds back. The range bounds come from a sample, so the running sums are
   checkpointed once and both the totals and the join read that copy.

AUC with ties counting half is then a plain sum: Σ_t neg_t · (pos_above_t + pos_t / 2) / (P·N),
which equals the trapezoid area under the ROC points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import cut_lineage


def score_counts(df: DataFrame, score: Column, label: Column, by: Sequence[str] = ()) -> DataFrame:
    """Positives (label 1) and negatives (label 0) per group and distinct score."""
    return (
        df.select(*by, score.cast("double").alias("score"), label.cast("double").alias("_y"))
        .groupBy(*by, "score")
        .agg(
            F.count_if(F.col("_y") == 1.0).alias("pos"),
            F.count_if(F.col("_y") == 0.0).alias("neg"),
        )
    )


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, buckets)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def cumulative_counts(counts: DataFrame, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Add ``pos_above`` and ``neg_above``: counts of the same group with a strictly larger score.

    ``counts`` holds ``by`` columns, ``score``, ``pos`` and ``neg`` with one row per group and
    score.
    """
    keys = list(by)
    n = _buckets(counts, buckets)
    ranged = counts.repartitionByRange(n, *[F.col(k) for k in keys], F.col("score").desc()).withColumn(
        "_range", F.spark_partition_id()
    )
    part = Window.partitionBy("_range", *keys)
    within = part.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = (
        ranged.withColumn("_lp", F.coalesce(F.sum("pos").over(within), F.lit(0)))
        .withColumn("_ln", F.coalesce(F.sum("neg").over(within), F.lit(0)))
        .withColumn("_tp", F.sum("pos").over(part))
        .withColumn("_tn", F.sum("neg").over(part))
    )
    # The range bounds come from sampling, so both uses below must read one materialised copy.
    local = cut_lineage(local)
    totals = local.groupBy("_range", *keys).agg(F.first("_tp").alias("_tp"), F.first("_tn").alias("_tn"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *keys,
        F.coalesce(F.sum("_tp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_tn").over(before), F.lit(0)).alias("_on"),
    )
    joined = local.join(offsets, ["_range", *keys])
    return joined.select(
        *keys,
        "score",
        "pos",
        "neg",
        (F.col("_op") + F.col("_lp")).alias("pos_above"),
        (F.col("_on") + F.col("_ln")).alias("neg_above"),
    )


def class_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Positives ``P`` and negatives ``N`` per group."""
    return counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_points(cum: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ROC point per distinct score plus ``(0, 0)`` with a null threshold, per group.

    ``fpr`` and ``tpr`` are the shares of negatives and positives scoring at or above the
    threshold.
    """
    keys = list(by)
    tot = class_totals(cum, keys)
    pts = cum.join(tot, keys)
    curve = pts.select(
        *keys,
        F.col("score").alias("threshold"),
        F.try_divide(F.col("neg_above") + F.col("neg"), F.col("N")).cast("double").alias("fpr"),
        F.try_divide(F.col("pos_above") + F.col("pos"), F.col("P")).cast("double").alias("tpr"),
    )
    origin = tot.select(
        *keys, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(curve)


def auc_table(cum: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``rows``, ``positives`` and ``auc`` (ties count half; null if a class is missing).

    Without ``by`` there is always one row, also for an empty table.
    """
    keys = list(by)
    g = cum.groupBy(*keys).agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("pos_above") + 0.5 * F.col("pos"))).alias("_area"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P") * F.col("N")))
    return g.select(
        *keys,
        F.coalesce(F.col("P") + F.col("N"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("P", F.lit(0)).cast("bigint").alias("positives"),
        auc.cast("double").alias("auc"),
    )


def _cumulative(df: DataFrame, score: Column, label: Column, by: Sequence[str], buckets: int | None) -> DataFrame:
    return cumulative_counts(score_counts(df, score, label, by), by, buckets)


def auc(df: DataFrame, score: Column, label: Column, by: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """Exact AUC per group of ``(score, label)`` rows, ties counting half."""
    return auc_table(_cumulative(df, score, label, by, buckets), by)


def roc_curve(
    df: DataFrame, score: Column, label: Column, by: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Exact ROC points per group of ``(score, label)`` rows.

    Without ``by`` the point ``(0, 0)`` is there for an empty table too.
    """
    if by:
        return roc_points(_cumulative(df, score, label, by, buckets), by)
    cum = _cumulative(df.withColumn("_group", F.lit(0)), score, label, ["_group"], buckets)
    curve = roc_points(cum, ["_group"]).drop("_group").where(F.col("threshold").isNotNull())
    no_threshold = F.first(F.lit(None).cast("double")).alias("threshold")
    return cum.agg(no_threshold).select("threshold", F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")).unionByName(curve)


def approx_auc(df: DataFrame, score: Column, label: Column, bins: int = 1000, accuracy: int = 100000) -> DataFrame:
    """AUC from scores grouped into at most ``bins`` quantile bins, rows of one bin counting as tied.

    ``percentile_approx`` gives the bin edges in one pass, ``Bucketizer`` assigns bins by
    binary search, and the exact AUC of the bin index over at most ``bins`` distinct values
    follows. One row: ``auc_approx``.
    """
    scored = df.select(score.cast("double").alias("score"), label.cast("double").alias("label"))
    qs = [i / bins for i in range(1, bins)]
    row = scored.agg(F.percentile_approx("score", qs, accuracy).alias("q")).first()
    edges = sorted({float(v) for v in (row["q"] or [])})
    splits = [float("-inf"), *(edges or [0.0]), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin", handleInvalid="keep").transform(scored)
    out = auc(binned, F.col("bin"), F.col("label"), buckets=1)
    return out.select(F.col("auc").alias("auc_approx"))


def score_histogram(df: DataFrame, score: Column, split: Column, splits: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width histogram of scores in [0, 1] per split, zero bins included.

    Bin ``b`` covers ``[b/bins, (b+1)/bins)``; the last bin also holds a score of exactly 1.
    One pass of conditional counts gives every ``(split, bin)`` cell, so empty bins are present
    without a grid join. ``density = rows / (split rows × bin width)``.
    """
    b = F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int")
    aggs = []
    for i, s in enumerate(splits):
        aggs.append(F.count_if(split == s).alias(f"n{i}"))
        aggs += [F.count_if((split == s) & (b == k)).alias(f"c{i}_{k}") for k in range(bins)]
    one = df.agg(*aggs)
    width = 1.0 / bins
    entries = [
        F.struct(
            F.lit(s).alias("split"),
            F.lit(k).alias("bin"),
            F.lit(k * width).alias("lower"),
            F.lit((k + 1) * width).alias("upper"),
            F.col(f"c{i}_{k}").cast("bigint").alias("rows"),
            F.try_divide(F.col(f"c{i}_{k}"), F.col(f"n{i}") * F.lit(width)).cast("double").alias("density"),
        )
        for i, s in enumerate(splits)
        for k in range(bins)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
