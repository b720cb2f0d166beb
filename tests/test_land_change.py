"""Feature encoding, model fits and evaluation: hand-computed cases and closed forms."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fieldwork.operators import evaluation as ev
from fieldwork.operators import features as fx
from fieldwork.operators import holdout
from fieldwork.operators import models as md
from fieldwork.operators import profile as pf
from fieldwork.operators.effects import odds_ratios
from fieldwork.plans import land_change
from fieldwork.sources.tables import read_table


def test_category_index_orders_by_count_then_text(spark):
    train = spark.createDataFrame([(9,), (9,), (11,), (11,), (5,)], "land_cover int")
    spec = fx.ModelSpec(covariates=("land_cover",))
    model = Pipeline(stages=fx.category_stages(spec)).fit(train)
    idx = {r.land_cover: r.land_cover_index for r in fx.category_index(model, train, spec).collect()}
    assert idx == {11: 0.0, 9: 1.0, 5: 2.0}
    cats = fx.category_index(model, train, spec).select("land_cover", "land_cover_index")
    vec = {r.land_cover: r.land_cover_vec for r in fx.one_hot_table(model, cats, spec).collect()}
    assert vec == {11: [1.0, 0.0], 9: [0.0, 1.0], 5: [0.0, 0.0]}


def test_label_index_swaps_a_majority_of_ones(spark):
    train = spark.createDataFrame([(1,), (1,), (1,), (0,), (1,)], "change int")
    got = {r.change: r.label for r in fx.label_index(train).collect()}
    assert got == {1: 0.0, 0: 1.0}


@pytest.mark.parametrize("scaler,want", [("standard", [1.0, 2.0, 3.0, 0.0]), ("minmax", [0.0, 0.5, 1.0, 0.5])])
def test_scalers(spark, scaler, want):
    spec = fx.ModelSpec(categorical=(), covariates=("a", "b"))
    df = spark.createDataFrame([(1, 2.0, 7.0), (2, 4.0, 7.0), (3, 6.0, 7.0)], "id int, a double, b double")
    out = fx.scaler_pipeline(spec, scaler).fit(df).transform(df).select("id", *fx.scaled_columns(spec))
    rows = sorted(out.collect())
    assert [round(r.a_scaled, 9) for r in rows] == want[:3]
    assert {round(r.b_scaled, 9) for r in rows} == {want[3]}


def test_keyed_split_is_stable_and_near_the_fraction(spark):
    ids = spark.range(20000).withColumnRenamed("id", "obs_id")
    a = fx.keyed_split(ids).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in a}
    assert abs(counts["test"] / 20000 - 0.3) < 0.02
    b = fx.keyed_split(ids.repartition(5)).where("split = 'test'").select("obs_id")
    c = fx.keyed_split(ids.union(ids)).where("split = 'test'").select("obs_id").distinct()
    assert b.exceptAll(c).count() == 0 and c.exceptAll(b).count() == 0


def test_random_split_covers_every_row_once(spark):
    df = spark.range(5000).withColumnRenamed("id", "obs_id")
    s = fx.random_split(df)
    assert s.count() == 5000 and s.select("obs_id").distinct().count() == 5000
    n = s.where("split = 'test'").count()
    assert abs(n - 1500) <= 4 * math.sqrt(0.21 * 5000)


def _toy(spark, seed=1, n=3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.gauss(0, 1), rnd.gauss(2, 3)
        cat = rnd.choice([10, 20, 30])
        z = -1.0 + 0.8 * x1 - 0.3 * x2 + {10: 0.0, 20: 0.7, 30: -0.5}[cat]
        rows.append((i, cat, x1, x2, 1 if rnd.random() < 1 / (1 + math.exp(-z)) else 0))
    return spark.createDataFrame(rows, "obs_id long, cat int, x1 double, x2 double, change int")


def newton_logistic(X, y, iters=50):
    X1 = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(X1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X1 @ w))
        step = np.linalg.solve((X1 * (p * (1 - p))[:, None]).T @ X1, X1.T @ (y - p))
        w += step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_unpenalised_logistic_is_the_maximum_likelihood_fit(spark):
    df = _toy(spark)
    spec = fx.ModelSpec(key="obs_id", categorical=("cat",), covariates=("cat", "x1", "x2"))
    model = fx.feature_pipeline(spec, "standard").fit(df)
    enc = model.transform(df).withColumn("label", F.col("change").cast("double"))
    lr = md.fit_logistic(enc)
    from pyspark.ml.functions import vector_to_array

    pdf = enc.select(vector_to_array("features").alias("f"), "label").toPandas()
    w = newton_logistic(np.vstack(pdf.f.values), pdf.label.values)
    got = np.append(lr.coefficients.toArray(), lr.intercept)
    assert np.allclose(got, w, atol=1e-6)
    names = fx.feature_names(model, spec)
    assert names[-2:] == ["x1", "x2"] and all(n.startswith("cat_") for n in names[:-2])


def test_strong_elastic_net_gives_the_base_rate(spark):
    df = _toy(spark).withColumn("label", F.col("change").cast("double"))
    enc = VectorAssembler(inputCols=["x2"], outputCol="features").transform(df)
    lr = md.fit_logistic(enc, reg_param=5.0, elastic_net=0.8)
    p = df.agg(F.avg("label")).first()[0]
    assert list(lr.coefficients.toArray()) == [0.0]
    assert lr.intercept == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_elastic_net_linear_closed_form(spark):
    rnd = random.Random(4)
    rows = [(x, 0.5 * x + rnd.gauss(0, 2)) for x in (rnd.uniform(0, 100) for _ in range(2000))]
    df = spark.createDataFrame(rows, "x double, label double")
    enc = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    lam, alpha = 0.3, 0.8
    m = md.fit_linear(enc, reg_param=lam, elastic_net=alpha)
    xs, ys = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    sx, sy = xs.std(), ys.std()
    c = np.cov(xs, ys, ddof=0)[0, 1] / sx
    w = math.copysign(max(abs(c) - lam * alpha, 0), c) / ((1 + lam * (1 - alpha) / sy) * sx)
    assert m.coefficients[0] == pytest.approx(w, rel=1e-9)
    assert m.intercept == pytest.approx(ys.mean() - w * xs.mean(), rel=1e-9)


ROC_CASE = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 0), (0.3, 1), (0.1, 0)]


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_roc_and_auc_with_ties(spark, buckets):
    df = spark.createDataFrame(ROC_CASE, "score double, label int")
    pts = ev.roc_curve(df, F.col("score"), F.col("label"), buckets=buckets).collect()
    got = sorted((round(r.fpr, 6), round(r.tpr, 6)) for r in pts)
    third = round(1 / 3, 6)
    assert got == sorted([(0, 0), (0, third), (third, round(2 / 3, 6)), (round(2 / 3, 6), round(2 / 3, 6)), (round(2 / 3, 6), 1), (1, 1)])
    auc = ev.auc(df, F.col("score"), F.col("label"), buckets=buckets).first()
    assert auc.auc == pytest.approx(6.5 / 9) and auc.rows == 6 and auc.positives == 3


def test_auc_matches_brute_force_and_roc_is_monotone(spark):
    rnd = random.Random(9)
    rows = [(float(rnd.randint(0, 40)), rnd.randint(0, 1), rnd.choice(["a", "b"])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "score double, label int, g string")
    got = {r.g: r.auc for r in ev.auc(df, F.col("score"), F.col("label"), ["g"], buckets=5).collect()}
    for g in "ab":
        pos = [s for s, y, gg in rows if gg == g and y == 1]
        neg = [s for s, y, gg in rows if gg == g and y == 0]
        want = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
        assert got[g] == pytest.approx(want)
    pts = sorted(
        ((r.threshold is None, -(r.threshold or 0), r.fpr, r.tpr) for r in ev.roc_curve(df, F.col("score"), F.col("label"), buckets=4).collect()),
        key=lambda t: (not t[0], t[1]),
    )
    fprs, tprs = [p[2] for p in pts], [p[3] for p in pts]
    assert fprs == sorted(fprs) and tprs == sorted(tprs) and (fprs[-1], tprs[-1]) == (1.0, 1.0)


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "score double, label int")
    assert ev.auc(df, F.col("score"), F.col("label")).first().auc is None


def test_approx_auc_is_close(spark):
    rnd = random.Random(2)
    rows = [(rnd.gauss(0, 1) + y, y) for y in (rnd.randint(0, 1) for _ in range(20000))]
    df = spark.createDataFrame(rows, "score double, label int")
    exact = ev.auc(df, F.col("score"), F.col("label")).first().auc
    approx = ev.approx_auc(df, F.col("score"), F.col("label"), bins=1000).first().auc_approx
    assert abs(exact - approx) <= 0.01


def test_histogram_has_every_bin_and_puts_one_in_the_last(spark):
    df = spark.createDataFrame([(0.0, "train"), (1.0, "train"), (0.5, "test")], "p double, split string")
    h = {(r.split, r.bin): r.rows for r in ev.score_histogram(df, F.col("p"), F.col("split"), ["train", "test"]).collect()}
    assert len(h) == 40 and h[("train", 0)] == 1 and h[("train", 19)] == 1 and h[("test", 10)] == 1


def test_profile_shapes(spark):
    df = spark.createDataFrame([(1, 2.0, None), (1, 2.0, "x"), (2, None, "y")], "a int, b double, c string")
    s = pf.table_summary(df).collect()
    assert [(r.position, r.column_name, r.data_type, r.row_count) for r in s] == [
        (1, "a", "int", 3), (2, "b", "double", 3), (3, "c", "string", 3)
    ]
    d = {r.column_name: r for r in pf.describe(df).collect()}
    assert set(d) == {"a", "b"} and d["b"]["count"] == 2 and d["b"].stddev == 0.0 and d["a"].mean == pytest.approx(4 / 3)


def test_land_change_job_writes_its_outputs(spark, small, scratch):
    auc = {r.split: r for r in land_change.land_change_model_job(spark, small, out_dir=scratch).collect()}
    assert set(auc) == {"train", "test"}
    for part in ["profile/summary", "profile/columns", "profile/class_counts", "profile/class_mean_slope", "coefficients", "roc_test", "probabilities"]:
        assert spark.read.parquet(f"{scratch}/{part}").count() > 0
    probs = spark.read.parquet(f"{scratch}/probabilities")
    again = ev.auc(probs, F.col("probability"), F.col("label"), ["split"]).collect()
    assert {r.split: r.auc for r in again} == {k: v.auc for k, v in auc.items()}


def test_arrival_lag_counts(spark):
    import datetime as dt

    base = dt.datetime(2021, 1, 1)
    # Made-up rating events: (source, rated_at, loaded_at).
    rows = [("app", base, base + dt.timedelta(seconds=s)) for s in (10, 20, 30, 90000)]
    rows += [("import", base, base + dt.timedelta(days=3))]
    df = spark.createDataFrame(rows, "source string, rated_at timestamp, loaded_at timestamp")
    got = {r.source: r for r in pf.arrival_lag(df, "source", "rated_at", "loaded_at").collect()}
    assert (got["app"].rows, got["app"].late_rows, got["app"].max_lag_seconds) == (4, 1, 90000)
    assert got["app"].late_share == 0.25 and got["app"].median_lag_seconds in (20, 30)
    assert (got["import"].rows, got["import"].late_rows, got["import"].median_lag_seconds) == (1, 1, 3 * 86400)


def test_roc_and_auc_of_an_empty_table(spark):
    none = spark.createDataFrame([], "score double, label int")
    assert [tuple(r) for r in ev.roc_curve(none, F.col("score"), F.col("label")).collect()] == [(None, 0.0, 0.0)]
    assert [tuple(r) for r in ev.approx_auc(none, F.col("score"), F.col("label")).collect()] == [(None,)]
    assert [tuple(r) for r in ev.auc(none, F.col("score"), F.col("label")).collect()] == [(0, 0, None)]


def test_category_with_one_outcome_scores_at_the_limit(spark):
    rows = [(c, float(x), int(c == 3 or (c == 1 and x % 3 == 0))) for c in (1, 2, 3) for x in range(12)]
    df = spark.createDataFrame(rows, "cover int, x double, change int")
    model = md.fit_by_category(df, "cover", ["x"], "change")
    asked = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 0.0), (4, 0.0)], "cover int, x double")
    got = {r.cover: r.log_odds for r in model.score(asked).collect()}
    assert got.keys() == {1, 2, 3} and got[2] == -math.inf and got[3] == math.inf and math.isfinite(got[1])
    one_outcome = md.fit_by_category(df.where("cover = 2"), "cover", ["x"], "change")
    assert one_outcome.score(asked).count() == 0


def test_county_holdout_leaves_out_unseen_classes_and_missing_outcomes(spark, scratch):
    rows = []
    for i in range(40):
        rows.append((i, "north", 41, float(i % 7), 30.0 * i, 60.0 * (i % 5), int(i % 3 == 0)))
        rows.append((100 + i, "south", 41 if i else 95, float(i % 5), 30.0 * i, 90.0, 0))
    table = spark.createDataFrame(rows, "obs_id long, county string, land_cover int, slope double, roads_dist double, developped_dist double, change int")
    table = table.selectExpr("obs_id", "county", "0D x", "0D y", "land_cover", "slope", "roads_dist", "developped_dist", "change", "2011 year")
    table.union(table).write.parquet(f"{scratch}/land_obs.parquet")
    got = {r.county: (r.rows, r.positives, r.auc) for r in land_change.county_holdout_job(spark, scratch, f"{scratch}/out").collect()}
    assert got == {"north": (40, 14, None), "south": (39, 0, None)}


def test_models_without_each_group_equal_one_fit_after_the_other(spark, small):
    numbers, label = ["slope", "roads_dist", "developped_dist"], "change"
    rows = read_table(spark, small, "land_obs").dropna().select("county", "land_cover", *numbers, label).repartition(5).cache()
    fitted = holdout.fit_without_each_group(rows, "county", "land_cover", numbers, label)
    scored = {}
    for r in fitted.score(rows).collect():
        scored.setdefault(r.group, []).append(r.score)
    for county in fitted.groups.to_pylist():
        one = md.fit_by_category(rows.where(F.col("county") != county), "land_cover", numbers, label)
        want = [r.log_odds for r in one.score(rows.where(F.col("county") == county)).collect()]
        assert sorted(scored[county]) == pytest.approx(sorted(want), abs=1e-3)
    rows.unpersist()
    assert holdout.fit_without_each_group(rows.limit(0), "county", "land_cover", numbers, label) is None


def test_odds_ratios_and_their_limits(spark):
    df = _toy(spark)
    got = {r.feature: (r.odds_ratio, r.low, r.high) for r in odds_ratios(df, "cat", ["x1", "x2"], "change").collect()}
    pdf = df.toPandas()
    shown = [int(c) for c in sorted(pdf["cat"].unique(), key=lambda c: -(pdf["cat"] == c).sum())[:-1]]
    x = np.column_stack([*(pdf["cat"] == c for c in shown), pdf["x1"] / pdf["x1"].std(), pdf["x2"] / pdf["x2"].std()]).astype(float)
    b = newton_logistic(x, pdf["change"].to_numpy())
    full = np.hstack([x, np.ones((len(x), 1))])
    p = 1 / (1 + np.exp(-full @ b))
    s = np.sqrt(np.diag(np.linalg.inv((full * (p * (1 - p))[:, None]).T @ full)))
    want = np.exp([b, b - 1.96 * s, b + 1.96 * s]).T
    assert list(got) == [f"cat_{c}" for c in shown] + ["x1", "x2"]
    assert np.allclose(list(got.values()), want[:-1], rtol=1e-6)


def test_no_odds_ratios_without_a_single_finite_fit(spark):
    df = _toy(spark, n=300)
    one = df.withColumn("cat", F.lit(10))
    assert [r.feature for r in odds_ratios(one, "cat", ["x1"], "change").collect()] == ["x1"]
    assert odds_ratios(df.withColumn("x1", F.lit(2.0)), "cat", ["x1"], "change").count() == 0  # constant
    assert odds_ratios(df.withColumn("x2", F.col("x1") * 3), "cat", ["x1", "x2"], "change").count() == 0  # same twice
    assert odds_ratios(df.withColumn("x1", F.col("change") * 2 + F.rand(1)), "cat", ["x1"], "change").count() == 0  # separates the outcomes
    assert odds_ratios(df.withColumn("change", F.lit(1)), "cat", ["x1"], "change").count() == 0
    assert odds_ratios(df.limit(0), "cat", ["x1"], "change").count() == 0
