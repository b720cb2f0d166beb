"""Linear and logistic models on an assembled ``features`` vector, with named coefficients.

Fitting is Spark ML: executors aggregate gradients over the partitions, the driver holds only
the coefficient vector. Iteration limits are high and tolerances tight, so results are the
optimum of the stated objective rather than a capped iterate.

With ``standardization=True`` Spark penalises coefficients on the standardised scale, which in
the original units is ``λ·(α·Σ s_j|w_j| + (1 − α)/2·Σ s_j² w_j²)`` for the logistic model and,
since the label is standardised too, the same with ``(1 − α)/(2σ_y)`` for the linear model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REG_PARAM = 0.3  # penalty strength of the elastic-net fits
ELASTIC_NET = 0.8  # share of the L1 term in the penalty
MAX_ITER = 1000
TOL = 1e-12


def fit_logistic(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> LogisticRegressionModel:
    """Binomial logistic regression with an intercept; unpenalised by default (maximum likelihood).

    Iterations stop once the likelihood stands still, which also ends the fit where a category has
    one label only and its coefficient has no finite optimum. Each is a pass over the rows, which
    Spark's estimator keeps in memory for the fit.
    """
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
        standardization=True,
        fitIntercept=True,
    )
    return lr.fit(train)


def fit_linear(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> LinearRegressionModel:
    """Elastic-net least squares with an unpenalised intercept.

    The ``normal`` solver aggregates the Gram matrix in one pass and solves the small
    penalised problem on the driver to full precision, where L-BFGS on the rows may stop
    early on a nearly flat objective.
    """
    lr = LinearRegression(
        featuresCol=features,
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
        solver="normal",
    )
    return lr.fit(train)


def coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """``feature, coefficient`` per named feature in order, then ``intercept``."""
    coef = [float(v) for v in model.coefficients.toArray()]
    if len(coef) != len(names):
        raise ValueError(f"{len(coef)} coefficients but {len(names)} names")
    rows = list(zip(names, coef)) + [("intercept", float(model.intercept))]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def predict_probability(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` of class 1 for every row of ``df``."""
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*keep, p.alias("probability"))


@dataclass
class CategoryModel:
    """A logistic model with one category column, fitted by :func:`fit_by_category`.

    ``fixed`` holds the categories that have one outcome only in the training rows.
    """

    category: str
    numbers: Sequence[str]
    mixed: list
    fixed: dict
    model: LogisticRegressionModel | None

    def features(self) -> Column:
        indicators = [(F.col(self.category) == c).cast("double") for c in self.mixed[1:]]
        return array_to_vector(F.array(*indicators, *[F.col(n).cast("double") for n in self.numbers]))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds``; rows of a category without training rows are left out.

        A category with one outcome only scores minus or plus infinity, the limit of the fit. There
        are no rows at all where the training rows lack an outcome.
        """
        if len({*self.fixed.values()}) < 2 and self.model is None:
            return df.withColumn("log_odds", F.lit(None).cast("double")).where(F.lit(False))
        known = df.where(F.col(self.category).isin(*self.mixed, *self.fixed))
        log_odds = F.lit(None).cast("double")
        if self.model is not None:
            known = known.withColumn("_features", self.features())
            known = self.model.transform(known)
            log_odds = vector_to_array(F.col("rawPrediction"))[1]
        ends = {0: float("-inf"), 1: float("inf")}
        for outcome, end in ends.items():
            only = [c for c, o in self.fixed.items() if o == outcome]
            if only:
                log_odds = F.when(F.col(self.category).isin(*only), F.lit(end)).otherwise(log_odds)
        return known.select(*df.columns, log_odds.alias("log_odds"))


def fit_by_category(rows: DataFrame, category: str, numbers: Sequence[str], label: str) -> CategoryModel:
    """Maximum-likelihood logistic model of a 0/1 ``label`` on a category and ``numbers``, without nulls.

    A category with one outcome only has no finite coefficient. Its rows do not bear on the other
    coefficients in the limit, so the fit goes without them and ends after few passes.
    """
    seen = rows.groupBy(category).agg(F.min(label).alias("low"), F.max(label).alias("high")).collect()
    mixed = sorted(r[category] for r in seen if r["low"] != r["high"])
    fitted = CategoryModel(category, numbers, mixed, {r[category]: int(r["low"]) for r in seen if r["low"] == r["high"]}, None)
    if mixed:
        train = rows.where(F.col(category).isin(*mixed)).select(fitted.features().alias("_features"), F.col(label).cast("double").alias("label"))
        fitted.model = fit_logistic(train, features="_features")
    return fitted
