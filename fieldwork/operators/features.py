"""Model rows, train/test splits and feature encoding for the land-change model.

Encoders are Spark ML stages fitted on the training rows only and applied to both sets: a
frequency-ordered ``StringIndexer`` (ties broken on the value's text, so 11 precedes 9), a
``OneHotEncoder`` that drops the last index, a ``VectorAssembler`` and a standard or min-max
scaler. Fitting collects only per-category counts and per-column moments to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "obs_id"
CATEGORICAL = ("land_cover",)
COVARIATES = ("land_cover", "slope", "roads_dist", "developped_dist")
TARGET = "change"
SEED = 100
TEST_FRACTION = 0.3


@dataclass(frozen=True)
class ModelSpec:
    """Names of the model's columns: id, categorical and continuous covariates, target."""

    key: str = KEY
    categorical: tuple[str, ...] = CATEGORICAL
    covariates: tuple[str, ...] = COVARIATES
    target: str = TARGET

    @property
    def continuous(self) -> tuple[str, ...]:
        """Covariates that are not categorical, in the caller's order."""
        return tuple(c for c in self.covariates if c not in self.categorical)


def select_features(df: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Project onto the categorical covariates, the continuous covariates and the target."""
    return df.select(*spec.categorical, *spec.continuous, spec.target)


def model_rows(df: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Distinct rows whose covariates and target are all non-null, values as given."""
    cols = [spec.key, *spec.categorical, *spec.continuous, spec.target]
    cond = F.lit(True)
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.select(*cols).where(cond).distinct()


def keyed_split_column(key: Column, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> Column:
    """``'test'`` when the first 32 bits of ``md5('<seed>:<key>')`` fall below ``test_fraction · 2³²``.

    The assignment depends only on the key, never on partitioning, order or repeated rows.
    """
    head = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10).cast("bigint")
    return F.when(head < F.lit(test_fraction * 2**32), F.lit("test")).otherwise(F.lit("train"))


def keyed_split(df: DataFrame, key: str = KEY, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``df`` with a ``split`` column from :func:`keyed_split_column`."""
    return df.withColumn("split", keyed_split_column(F.col(key), seed, test_fraction))


def random_split(df: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Seeded ``randomSplit`` into train and test, labelled in a ``split`` column.

    Every row lands in exactly one set. The assignment is repeatable for the same input,
    seed and partition layout.
    """
    train, test = df.randomSplit([1.0 - test_fraction, test_fraction], seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def _index_col(c: str) -> str:
    return f"{c}_index"


def _vec_col(c: str) -> str:
    return f"{c}_vec"


def category_stages(spec: ModelSpec = ModelSpec(), handle_invalid: str = "skip") -> list:
    """Indexer and one-hot encoder per categorical column.

    ``handle_invalid='skip'`` leaves out rows whose category was not seen when fitting;
    ``'error'`` raises instead and ``'keep'`` adds an extra index.
    """
    stages: list = []
    for c in spec.categorical:
        stages.append(
            StringIndexer(
                inputCol=c, outputCol=_index_col(c), stringOrderType="frequencyDesc", handleInvalid=handle_invalid
            )
        )
    stages.append(
        OneHotEncoder(
            inputCols=[_index_col(c) for c in spec.categorical],
            outputCols=[_vec_col(c) for c in spec.categorical],
            dropLast=True,
        )
    )
    return stages


def feature_pipeline(spec: ModelSpec = ModelSpec(), scaler: str | None = "standard") -> Pipeline:
    """Stages that build ``features``: one-hot categories, then the continuous covariates.

    ``scaler`` is ``'standard'`` (divide by the training sample standard deviation, no
    centring; a constant column becomes 0), ``'minmax'`` (0..1 from the training range; a
    constant column becomes 0.5) or ``None`` for the values as given.
    """
    stages = category_stages(spec)
    cont = list(spec.continuous)
    if scaler is None:
        stages.append(VectorAssembler(inputCols=[_vec_col(c) for c in spec.categorical] + cont, outputCol="features"))
        return Pipeline(stages=stages)
    stages.append(VectorAssembler(inputCols=cont, outputCol="_continuous"))
    if scaler == "standard":
        stages.append(StandardScaler(inputCol="_continuous", outputCol="_scaled", withMean=False, withStd=True))
    elif scaler == "minmax":
        stages.append(MinMaxScaler(inputCol="_continuous", outputCol="_scaled", min=0.0, max=1.0))
    else:
        raise ValueError(f"unknown scaler {scaler!r}; use 'standard', 'minmax' or None")
    stages.append(VectorAssembler(inputCols=[_vec_col(c) for c in spec.categorical] + ["_scaled"], outputCol="features"))
    return Pipeline(stages=stages)


def scaler_pipeline(spec: ModelSpec = ModelSpec(), scaler: str = "standard") -> Pipeline:
    """Assemble and scale only the continuous covariates into ``_scaled``."""
    cont = list(spec.continuous)
    if scaler == "standard":
        s = StandardScaler(inputCol="_continuous", outputCol="_scaled", withMean=False, withStd=True)
    else:
        s = MinMaxScaler(inputCol="_continuous", outputCol="_scaled", min=0.0, max=1.0)
    return Pipeline(stages=[VectorAssembler(inputCols=cont, outputCol="_continuous"), s])


def scaled_columns(spec: ModelSpec = ModelSpec()) -> list[Column]:
    """The scaled vector split back into one ``<name>_scaled`` column per continuous covariate."""
    arr = vector_to_array(F.col("_scaled"))
    return [arr[i].alias(f"{c}_scaled") for i, c in enumerate(spec.continuous)]


def feature_names(model: PipelineModel, spec: ModelSpec = ModelSpec()) -> list[str]:
    """Names of the entries of ``features``: ``<column>_<value>`` per kept one-hot index, then the
    continuous covariates."""
    names: list[str] = []
    indexers = [s for s in model.stages if hasattr(s, "labels") and hasattr(s, "getInputCol")]
    for c, ix in zip(spec.categorical, indexers):
        names += [f"{c}_{v}" for v in ix.labels[:-1]]
    return names + list(spec.continuous)


def category_index(model: PipelineModel, train: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Per category of the first categorical column: its value, index (double) and train rows."""
    c = spec.categorical[0]
    indexed = model.stages[0].transform(train)
    return indexed.groupBy(c, _index_col(c)).agg(F.count(F.lit(1)).alias("rows"))


def one_hot_table(model: PipelineModel, categories: DataFrame, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Per category: its one-hot vector as ``array<double>`` (the last index is all zeros)."""
    c = spec.categorical[0]
    enc = model.stages[len(spec.categorical)]
    out = enc.transform(categories)
    return out.select(c, vector_to_array(F.col(_vec_col(c))).alias(_vec_col(c)))


def label_index(train: DataFrame, target: str = TARGET) -> DataFrame:
    """Label values ordered by count desc, ties by text asc; ``label`` = position as double.

    This is what indexing a 0/1 target does: the majority class gets 0, so when 1 is the
    majority the classes swap. The models take a 0/1 target as it is instead.
    """
    ix = StringIndexer(inputCol=target, outputCol="label", stringOrderType="frequencyDesc").fit(train)
    return ix.transform(train).groupBy(target, "label").agg(F.count(F.lit(1)).alias("rows"))
