"""How strongly each covariate raises or lowers the odds of an outcome, with confidence limits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard errors on either side of a coefficient that hold 95% of a normal distribution.
Z_95 = 1.96
#: A larger standard error means that the likelihood has no finite maximum, or more than one.
MOST_ERROR = 1e4

RATIOS = "feature string, odds_ratio double, low double, high double"


def odds_ratios(rows: DataFrame, category: str, numbers: Sequence[str], label: str) -> DataFrame:
    """``feature, odds_ratio, low, high`` of an unpenalised logistic model of the 0/1 ``label``.

    ``numbers`` count in sample standard deviations. Each value of ``category`` is compared with the rarest
    one (of equally rare ones the last as text), which has no row. Values with one outcome only have no
    finite odds, so their rows take no part. Where no single finite model fits best, there are no rows.
    ``rows`` have no nulls in these columns.
    """
    spark = rows.sparkSession
    mixed = rows.groupBy(category).agg(F.count("*").alias("n"), F.sum(F.col(label).cast("long")).alias("positives")).where("0 < positives AND positives < n")
    values = [r[0] for r in mixed.orderBy(F.desc("n"), F.col(category).cast("string")).select(category).collect()]
    nothing = spark.createDataFrame([], RATIOS)
    if not values:
        return nothing
    rows = rows.where(F.col(category).isin(values))
    scales = rows.agg(*map(F.stddev_samp, numbers)).first()
    if not all(scales):
        return nothing
    features = [(F.col(category) == v).cast("double") for v in values[:-1]]
    features += [F.col(c) / F.lit(s) for c, s in zip(numbers, scales, strict=True)]
    data = rows.select(array_to_vector(F.array(*features)).alias("features"), F.col(label).cast("double").alias("label")).persist()
    try:
        model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=50, tol=1e-9).fit(data)
        errors = model.summary.coefficientStandardErrors
    except UnsupportedOperationException:  # the curvature has no inverse
        return nothing
    finally:
        data.unpersist()
    if not max(errors) < MOST_ERROR:
        return nothing
    names = [f"{category}_{v}" for v in values[:-1]] + list(numbers)
    limits = [(n, *(math.exp(b + z * s) for z in (0, -Z_95, Z_95))) for n, b, s in zip(names, model.coefficients, errors, strict=False)]
    return spark.createDataFrame(limits, RATIOS)
