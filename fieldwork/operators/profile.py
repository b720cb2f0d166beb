"""Table profiling: shape, per-column statistics, group counts and means, value frequencies.

Every profile is one aggregation pass (partial aggregates before the shuffle) whose one or few
result rows are unpivoted with ``explode``; no join and no per-column job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def table_summary(df: DataFrame) -> DataFrame:
    """One row per column in schema order: ``position`` (1-based), ``column_name``, ``data_type``
    (Spark's simple type name) and the table's ``row_count`` on every row."""
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_n").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    return counted.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: non-null ``count`` and, over those values, ``mean``, sample ``stddev``
    (null below two values), ``min`` and ``max``, all as doubles.

    One aggregation computes all statistics of all columns.
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def group_count(df: DataFrame, by: str, name: str = "rows") -> DataFrame:
    """Rows per value of ``by``; null is its own group."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, by: str, col: str, name: str | None = None) -> DataFrame:
    """Mean of the non-null values of ``col`` per value of ``by``; null when a group has none."""
    return df.groupBy(by).agg(F.avg(col).alias(name or f"mean_{col}"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each value of each column: ``column_name``, ``value`` as text, ``rows``."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])).alias("e")
    )
    return long.groupBy(F.col("e.k").alias("column_name"), F.col("e.v").alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def rate_by(df: DataFrame, by: str, label: str) -> DataFrame:
    """Per value of ``by``: ``rows``, ``positives`` (label = 1) and ``rate`` = positives / rows."""
    g = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
    )
    return g.withColumn("rate", F.col("positives") / F.col("rows"))


def class_balance(df: DataFrame, label: str, split: Column, scopes: Sequence[str] = ("train", "test")) -> DataFrame:
    """Share of positive labels overall (``all``) and per split scope, always one row per scope.

    One pass of conditional counts; ``share`` is null for an empty scope.
    """
    pos = F.col(label) == 1
    aggs = [F.count(F.lit(1)).alias("r_all"), F.count_if(pos).alias("p_all")]
    for i, s in enumerate(scopes):
        aggs += [F.count_if(split == s).alias(f"r{i}"), F.count_if((split == s) & pos).alias(f"p{i}")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit("all").alias("scope"), F.col("r_all").alias("rows"), F.col("p_all").alias("positives"))]
    entries += [
        F.struct(F.lit(s).alias("scope"), F.col(f"r{i}").alias("rows"), F.col(f"p{i}").alias("positives"))
        for i, s in enumerate(scopes)
    ]
    out = one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return out.select(
        "scope",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("positives").cast("bigint").alias("positives"),
        F.try_divide(F.col("positives"), F.col("rows")).cast("double").alias("share"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, ordered first when ``order_by`` is given (a top-k, not a sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def arrival_lag(df: DataFrame, by: str, event_time: str, arrival_time: str, late_after_seconds: int = 86400) -> DataFrame:
    """How late rows land, per value of ``by``: ``rows``, ``late_rows`` (arriving more than
    ``late_after_seconds`` after the event), ``late_share``, approximate median and 90th
    percentile lag and the largest lag, in seconds. One partial aggregation."""
    lag = F.unix_timestamp(F.col(arrival_time)) - F.unix_timestamp(F.col(event_time))
    g = df.select(by, lag.alias("_lag")).groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > late_after_seconds).alias("late_rows"),
        F.percentile_approx("_lag", [0.5, 0.9], 10000).alias("_q"),
        F.max("_lag").alias("max_lag_seconds"),
    )
    return g.select(
        by,
        "rows",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        F.col("_q")[0].cast("bigint").alias("median_lag_seconds"),
        F.col("_q")[1].cast("bigint").alias("p90_lag_seconds"),
        F.col("max_lag_seconds").cast("bigint").alias("max_lag_seconds"),
    )
