"""Land-change modelling queries and the end-to-end model job over the ``land_obs`` table.

Model rows are the distinct observations whose covariates and target are all present. The
keyed split puts an observation in the test set by a seeded hash of its id, so the split never
depends on partitioning. Every encoder and scaler is fitted on the training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import evaluation as ev
from fieldwork.operators import features as fx
from fieldwork.operators import models as md
from fieldwork.operators import profile as pf
from fieldwork.operators.effects import odds_ratios
from fieldwork.operators.holdout import fit_without_each_group
from fieldwork.session import job_dir
from fieldwork.sources.tables import read_table

SPEC = fx.ModelSpec()
SPLITS = ("train", "test")


def _obs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "land_obs")


def split_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct complete observations with their keyed ``split``."""
    return fx.keyed_split(fx.model_rows(_obs(spark, root), SPEC), SPEC.key)


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


# Profiling -------------------------------------------------------------------------------


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and each column's position, name and type."""
    return pf.table_summary(_obs(spark, root))


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric column."""
    return pf.describe(_obs(spark, root))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of the change label, null being its own group."""
    return pf.group_count(_obs(spark, root), SPEC.target)


def class_mean_slope(spark: SparkSession, root: str) -> DataFrame:
    """Mean slope per value of the change label."""
    return pf.group_mean(_obs(spark, root), SPEC.target, "slope", "mean_slope")


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each value of the categorical covariate."""
    return pf.value_counts(_obs(spark, root), list(SPEC.categorical))


def change_rate_by_land_cover(spark: SparkSession, root: str) -> DataFrame:
    """Observed rate of change per land-cover class, over rows with a known label."""
    obs = _obs(spark, root).where(F.col(SPEC.target).isNotNull())
    return pf.rate_by(obs, "land_cover", SPEC.target)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Share of positives overall and in the keyed train and test sets (rows with a label)."""
    obs = _obs(spark, root).where(F.col(SPEC.target).isNotNull())
    return pf.class_balance(obs, SPEC.target, fx.keyed_split_column(F.col(SPEC.key)), SPLITS)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The five observations that come first by id."""
    return pf.preview(_obs(spark, root), 5, [SPEC.key])


def describe_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the ratings table's numeric columns."""
    return pf.describe(read_table(spark, root, "user_ratings"))


def ratings_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per rating source: how many rows land more than a day after the rating, and lag quantiles."""
    return pf.arrival_lag(read_table(spark, root, "user_ratings"), "source", "rated_at", "loaded_at")


# Splits and features ---------------------------------------------------------------------


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The model's columns: categorical covariate, continuous covariates, target."""
    return fx.select_features(_obs(spark, root), SPEC)


def keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Keyed 70/30 assignment of every distinct observation id."""
    ids = _obs(spark, root).select(SPEC.key).distinct()
    return fx.keyed_split(ids, SPEC.key).select(SPEC.key, "split")


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random 70/30 split of the observation rows, repeated rows kept."""
    return fx.random_split(_obs(spark, root)).select(SPEC.key, "split")


def _category_model(rows: DataFrame) -> PipelineModel:
    from pyspark.ml import Pipeline

    return Pipeline(stages=fx.category_stages(SPEC)).fit(_train(rows))


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered index of each land-cover class fitted on the training rows."""
    rows = split_model_rows(spark, root)
    model = _category_model(rows)
    out = fx.category_index(model, _train(rows), SPEC)
    return out.select("land_cover", F.col("land_cover_index").alias("land_cover_index"), "rows")


def one_hot_encode(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vector of each training land-cover class, last index dropped."""
    rows = split_model_rows(spark, root)
    model = _category_model(rows)
    cats = fx.category_index(model, _train(rows), SPEC).select("land_cover", "land_cover_index")
    return fx.one_hot_table(model, cats, SPEC)


def index_label(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered label index of the change values on the training rows."""
    return fx.label_index(_train(split_model_rows(spark, root)), SPEC.target)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled features: one-hot class followed by the continuous covariates as given."""
    rows = split_model_rows(spark, root)
    model = fx.feature_pipeline(SPEC, scaler=None).fit(_train(rows))
    out = model.transform(rows)
    return out.select(SPEC.key, "split", vector_to_array("features").alias("features"))


def _scaled(spark: SparkSession, root: str, scaler: str) -> DataFrame:
    rows = split_model_rows(spark, root)
    model = fx.scaler_pipeline(SPEC, scaler).fit(_train(rows))
    return model.transform(rows).select(SPEC.key, "split", *fx.scaled_columns(SPEC))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Continuous covariates divided by their training sample standard deviation."""
    return _scaled(spark, root, "standard")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Continuous covariates rescaled to 0..1 by the training minimum and maximum."""
    return _scaled(spark, root, "minmax")


def feature_prep(spark: SparkSession, root: str) -> DataFrame:
    """All feature stages fitted on train and applied to both sets, with the 0/1 label."""
    rows = split_model_rows(spark, root)
    model = fx.feature_pipeline(SPEC, scaler="standard").fit(_train(rows))
    out = model.transform(rows)
    return out.select(
        SPEC.key,
        "split",
        vector_to_array("features").alias("features"),
        F.col(SPEC.target).cast("double").alias("label"),
    )


# Models ----------------------------------------------------------------------------------


@dataclass
class FittedChangeModel:
    """The fitted feature stages, the logistic model and the encoded model rows."""

    features: PipelineModel
    model: LogisticRegressionModel
    encoded: DataFrame

    def names(self) -> list[str]:
        return fx.feature_names(self.features, SPEC)

    def probabilities(self) -> DataFrame:
        """``obs_id, split, label, probability`` for every encoded model row."""
        return md.predict_probability(self.model, self.encoded, [SPEC.key, "split", "label"])


def fit_change_model(spark: SparkSession, root: str) -> FittedChangeModel:
    """Unpenalised logistic model of change on one-hot land cover and standard-scaled covariates."""
    rows = split_model_rows(spark, root).withColumn("label", F.col(SPEC.target).cast("double"))
    feats = fx.feature_pipeline(SPEC, scaler="standard").fit(_train(rows))
    encoded = feats.transform(rows).select(SPEC.key, "split", "label", "features")
    model = md.fit_logistic(_train(encoded))
    return FittedChangeModel(feats, model, encoded)


def _continuous_rows(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    rows = split_model_rows(spark, root).withColumn("label", F.col(SPEC.target).cast("double"))
    return VectorAssembler(inputCols=list(SPEC.continuous), outputCol="features").transform(_train(rows))


def fit_linear_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net least squares of change on the continuous covariates (penalty 0.3, mix 0.8)."""
    model = md.fit_linear(_continuous_rows(spark, root), reg_param=md.REG_PARAM, elastic_net=md.ELASTIC_NET)
    return md.coefficients(spark, model, list(SPEC.continuous))


def fit_logistic_elastic_net(spark: SparkSession, root: str) -> DataFrame:
    """Elastic-net logistic regression of change on the continuous covariates (penalty 0.3, mix 0.8)."""
    model = md.fit_logistic(_continuous_rows(spark, root), reg_param=md.REG_PARAM, elastic_net=md.ELASTIC_NET)
    return md.coefficients(spark, model, list(SPEC.continuous))


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Named coefficients of the unpenalised logistic model on the scaled features."""
    fitted = fit_change_model(spark, root)
    return md.coefficients(spark, fitted.model, fitted.names())


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability of change for every train and test model row."""
    return fit_change_model(spark, root).probabilities()


def auc_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of the unpenalised model on the training and on the test rows."""
    p = fit_change_model(spark, root).probabilities()
    return ev.auc(p, F.col("probability"), F.col("label"), ["split"]).select("split", "rows", "positives", "auc")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC points of the unpenalised model on the test rows."""
    p = fit_change_model(spark, root).probabilities().where(F.col("split") == "test")
    return ev.roc_curve(p, F.col("probability"), F.col("label"))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """20-bin histogram of predicted probabilities on train and on test."""
    p = fit_change_model(spark, root).probabilities()
    return ev.score_histogram(p, F.col("probability"), F.col("split"), SPLITS, bins=20)


# Evaluation of single covariates -------------------------------------------------------


def covariate_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of each continuous covariate alone, lower values scoring higher."""
    rows = fx.model_rows(_obs(spark, root), SPEC)
    long = rows.select(
        F.col(SPEC.target).alias("label"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("covariate"), (-F.col(c)).alias("score")) for c in SPEC.continuous])
        ).alias("e"),
    ).select("e.covariate", "e.score", "label")
    return ev.auc(long, F.col("score"), F.col("label"), ["covariate"]).select("covariate", "rows", "positives", "auc")


def covariate_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC points of the negated road distance used as a score for change."""
    rows = fx.model_rows(_obs(spark, root), SPEC)
    return ev.roc_curve(rows, -F.col("roads_dist"), F.col(SPEC.target))


def approx_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the negated road distance from at most 1000 quantile bins of the score."""
    rows = fx.model_rows(_obs(spark, root), SPEC)
    return ev.approx_auc(rows, -F.col("roads_dist"), F.col(SPEC.target), bins=1000)


# End-to-end job ------------------------------------------------------------------------


def land_change_model_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Profile, split, encode, fit on train, and report AUC on train and test.

    Writes under ``out_dir`` (each folder replaced on a rerun): ``profile/summary`` (row count
    and column types), ``profile/columns`` (numeric statistics), ``profile/class_counts``,
    ``profile/class_mean_slope``, ``coefficients`` (named), ``roc_test`` (test ROC points) and
    ``probabilities`` (every model row). Returns the AUC table.
    """
    out = out_dir or job_dir(spark, "land_change_model", root)
    obs = _obs(spark, root)
    pf.table_summary(obs).write.mode("overwrite").parquet(f"{out}/profile/summary")
    pf.describe(obs).write.mode("overwrite").parquet(f"{out}/profile/columns")
    pf.group_count(obs, SPEC.target).write.mode("overwrite").parquet(f"{out}/profile/class_counts")
    pf.group_mean(obs, SPEC.target, "slope", "mean_slope").write.mode("overwrite").parquet(
        f"{out}/profile/class_mean_slope"
    )
    fitted = fit_change_model(spark, root)
    md.coefficients(spark, fitted.model, fitted.names()).write.mode("overwrite").parquet(f"{out}/coefficients")
    fitted.probabilities().write.mode("overwrite").parquet(f"{out}/probabilities")
    probs = spark.read.parquet(f"{out}/probabilities")
    test = probs.where(F.col("split") == "test")
    ev.roc_curve(test, F.col("probability"), F.col("label")).write.mode("overwrite").parquet(f"{out}/roc_test")
    return ev.auc(probs, F.col("probability"), F.col("label"), ["split"]).select("split", "rows", "positives", "auc")


def _complete(obs: DataFrame) -> DataFrame:
    """Distinct observations, all columns kept, whose covariates and target are present."""
    present = [F.col(c).isNotNull() for c in (*SPEC.categorical, *SPEC.continuous, SPEC.target)]
    return obs.where(reduce(and_, present)).distinct()


def land_change_drivers_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """What raises or lowers the odds of land change, with 95% confidence limits, learnt from the training rows.

    A ratio whose limits lie on either side of 1 may be due to chance. Stores the table under
    ``out_dir/odds_ratios`` (replaced on a rerun) and returns the stored one.
    """
    path = f"{out_dir or job_dir(spark, 'land_change_drivers', root)}/odds_ratios"
    training = _train(fx.keyed_split(_complete(_obs(spark, root)), SPEC.key))
    odds_ratios(training, SPEC.categorical[0], SPEC.continuous, SPEC.target).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def county_holdout_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How well the change model carries over to a county it has not seen, leaving out one at a time.

    Fits one model per county on all others, all in the same passes over the rows, and returns ``county, rows, positives, auc`` of the
    county's own rows. Rows of a land-cover class that the other counties lack are left out; ``auc``
    is null where either side lacks an outcome. Model rows and scores are stored under ``out_dir``.
    """
    out = out_dir or job_dir(spark, "county_holdout", root)
    distinct = _complete(_obs(spark, root))
    distinct.select("county", *SPEC.categorical, *SPEC.continuous, SPEC.target).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    scores = f"{out}/scores"
    models = fit_without_each_group(rows, "county", SPEC.categorical[0], SPEC.continuous, SPEC.target)
    if models is None:
        scored = spark.createDataFrame([], "group string, label int, score double, taught boolean")
    else:
        scored = models.score(rows)
    scored.withColumnRenamed("group", "county").write.mode("overwrite").parquet(scores)
    scored = spark.read.parquet(scores)
    auc = ev.auc(scored, F.col("score"), F.col("label"), ["county"])
    taught = scored.groupBy("county").agg(F.first("taught").alias("taught"))
    return auc.join(taught, "county").select("county", "rows", "positives", F.when(F.col("taught"), F.col("auc")).alias("auc"))
