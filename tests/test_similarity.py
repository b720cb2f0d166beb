"""Cosine similarity over co-raters: hand-computed cases and properties."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import defaultdict

import pytest

from fieldwork.operators import similarity as sim
from fieldwork.plans import similarity

# Made-up ratings for the test: (user, item, rating).
CASE = [
    (1, 1, 5.0), (1, 2, 4.0), (1, 3, 1.0), (2, 1, 3.0), (2, 2, 3.0), (3, 1, 4.0),
    (4, 4, 0.0), (4, 5, 2.0), (5, 6, 1.0), (5, 6, 2.0), (5, 7, 3.0),
]
SCHEMA = "user_id long, item_id long, rating double"


def brute_force(rows):
    """All pairs of rows of one user, summed per item pair (a < b)."""
    by_user = defaultdict(list)
    for u, i, r in rows:
        if r is not None:
            by_user[u].append((i, r))
    acc = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for items in by_user.values():
        for (ia, ra), (ib, rb) in itertools.permutations(items, 2):
            if ia < ib:
                s = acc[(ia, ib)]
                s[0] += 1
                s[1] += ra * rb
                s[2] += ra * ra
                s[3] += rb * rb
    out = {}
    for k, (n, xy, xx, yy) in acc.items():
        d = math.sqrt(xx) * math.sqrt(yy)
        out[k] = (round(xy / d, 6) if d else 0.0, n)
    return out


def as_dict(df):
    return {(r.item_a, r.item_b): (round(r.score, 6), r.strength) for r in df.collect()}


def test_small_case(spark):
    got = as_dict(sim.item_similarities(spark.createDataFrame(CASE, SCHEMA)))
    assert got[(1, 2)] == (0.994692, 2)  # user 3 rated only item 1 and stays out of its norm
    assert got[(1, 3)] == (1.0, 1)
    assert got[(2, 3)] == (1.0, 1)
    assert got[(4, 5)] == (0.0, 1)  # zero norm scores 0
    assert got[(6, 7)] == (0.948683, 2)  # repeated rows both count
    assert set(got) == {(1, 2), (1, 3), (2, 3), (4, 5), (6, 7)}


def random_ratings(seed, users=30, items=12, rows=300):
    rnd = random.Random(seed)
    out = [(rnd.randrange(users), rnd.randrange(items), float(rnd.randint(0, 5))) for _ in range(rows)]
    out += [(0, i, float(rnd.randint(1, 5))) for i in range(items)]  # one user rates everything
    out += out[:20]  # exact repeats
    out += [(1, 3, None), (2, 4, None)]  # missing ratings are dropped
    return out


@pytest.mark.parametrize("salt_rows", [1, 3, 2000])
def test_matches_brute_force_with_any_salting(spark, salt_rows):
    rows = random_ratings(7)
    df = spark.createDataFrame(rows, SCHEMA)
    assert as_dict(sim.item_similarities(df, salt_rows=salt_rows)) == brute_force(rows)


def test_co_ratings_is_the_row_pair_multiset(spark):
    rows = random_ratings(3, rows=80)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in sim.co_ratings(df, salt_rows=2).collect())
    by_user = defaultdict(list)
    for u, i, r in rows:
        if r is not None:
            by_user[u].append((i, r))
    want = sorted(
        (a[0], b[0], a[1], b[1]) for items in by_user.values() for a, b in itertools.permutations(items, 2) if a[0] < b[0]
    )
    assert got == want


def test_one_item_path_equals_all_pairs(spark):
    df = spark.createDataFrame(random_ratings(11), SCHEMA)
    item = sim.most_rated_item(df)
    one = {r.neighbour_id: (round(r.score, 6), r.strength) for r in sim.similarities_for_item(df, item).collect()}
    pairs = as_dict(sim.item_similarities(df))
    want = {(b if a == item else a): v for (a, b), v in pairs.items() if item in (a, b)}
    assert one == want


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(random_ratings(5), SCHEMA)
    a = as_dict(sim.item_similarities(df.repartition(1)))
    b = as_dict(sim.item_similarities(df.repartition(7, "item_id")))
    assert a == b


def test_thresholds_are_strict_and_ties_break_on_id(spark):
    sims = spark.createDataFrame(
        [(1, 2, 0.98, 51), (1, 3, 0.98, 51), (1, 4, 0.97, 100), (1, 5, 0.99, 50), (0, 1, 0.99, 60)],
        "item_a long, item_b long, score double, strength long",
    )
    top = [tuple(r) for r in sim.similar_items_from_table(sims, 1).collect()]
    assert top == [(1, 0, 0.99, 60), (2, 2, 0.98, 51), (3, 3, 0.98, 51)]


def test_top_for_every_item_agrees_with_single_item(spark):
    df = spark.createDataFrame(random_ratings(13, rows=600), SCHEMA)
    sims = sim.item_similarities(df)
    every = sim.top_for_every_item(sims, k=3, min_score=0.5, min_strength=1).collect()
    for item in {r.item_id for r in every}:
        single = [
            (r.rank, r.neighbour_id) for r in sim.similar_items_from_table(sims, item, k=3, min_score=0.5, min_strength=1).collect()
        ]
        assert sorted((r.rank, r.neighbour_id) for r in every if r.item_id == item) == single


def test_salted_join_has_no_cartesian_product(spark):
    df = spark.createDataFrame(CASE, SCHEMA)
    plan = sim.item_similarities(df)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_latest_rating_replaces_older_ones(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    # Made-up events: user 1 re-rates item 2, and one exact copy is re-sent.
    rows = [
        (1, 2, 1.0, t, t), (1, 2, 5.0, t + dt.timedelta(days=1), t + dt.timedelta(days=1)),
        (1, 3, 4.0, t, t), (1, 3, 4.0, t, t), (2, 2, None, t, t),
    ]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, rated_at timestamp, loaded_at timestamp")
    got = sorted(tuple(r) for r in sim.latest_ratings(df).collect())
    assert got == [(1, 2, 5.0), (1, 3, 4.0)]


def test_pairs_from_text_files(spark, scratch):
    for folder in ("ratings", "items"):
        os.mkdir(f"{scratch}/{folder}")
    with open(f"{scratch}/ratings/a", "wb") as f:
        f.write(b"user item rating\n1\t10 4 881250949\r\n 1 20 2.0\n\n2 10 3\r2 20 3 x y\n2 30 4,5\n1 40 1")
    with open(f"{scratch}/items/all", "wb") as f:
        f.write(b"10|Old|\n20|Caf\xe9 \xc3\xa9 |x\r\n\n10| New\n7\n")
    got = similarity.similarity_files_job(spark, f"{scratch}/ratings", f"{scratch}/items", f"{scratch}/out").collect()
    pairs = {(r.item_a, r.item_b): (r.title_a, r.title_b, r.strength) for r in got}
    assert pairs == {(10, 20): (" New", "Caf  ", 2), (10, 40): (" New", None, 1), (20, 40): ("Caf  ", None, 1)}
    assert next(r.score for r in got if r.strength == 2) == pytest.approx(17 / (5 * 13**0.5))
    bad = {r.line for r in spark.read.parquet(f"{scratch}/out/quarantine/ratings").collect()}
    assert bad == {"user item rating", "2 30 4,5"}
    assert [bytes(r.line) for r in spark.read.parquet(f"{scratch}/out/quarantine/items").collect()] == [b"7"]


def test_recommendations_use_own_ratings_of_similar_items(spark):
    rows = [(u, i, 4.0) for u in range(60) for i in (1, 2)] + [(100, 1, 5.0), (100, 1, 2.0), (101, 1, 3.0), (101, 2, None)]
    got = sim.recommendations(spark.createDataFrame(rows, "user_id long, item_id long, rating double")).collect()
    assert [tuple(r) for r in got] == [(100, 1, 2, 3.5, 2)]


def _most_joined_rows(df) -> int:
    """Rows that the largest inner join of ``df`` made when it ran."""
    df.collect()
    most, open_nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while open_nodes:
        node = open_nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            open_nodes.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            open_nodes.append(node.plan())
        if name.endswith("JoinExec") and node.joinType().toString() == "Inner":
            most = max(most, node.metrics().apply("numOutputRows").value())
        open_nodes += [node.children().apply(i) for i in range(node.children().size())]
    return most


def test_raters_of_a_popular_item_do_not_shuffle_all_its_neighbours(spark, monkeypatch):
    """Ratings made up for the test: item 0 is similar to 60 items, and 500 more users rated it, one of them item 1 too."""
    teachers = [(1000 + i, item, 4.0) for i in range(1, 61) for item in (0, i)]
    rated = spark.createDataFrame([*teachers, *((u, 0, 3.0) for u in range(500)), (7, 1, None)], "user_id long, item_id long, rating double")
    for size in ("RATINGS_PER_GROUP", "NEIGHBOURS_PER_PART", "EVIDENCE_AT_ONCE"):
        found = sim.recommendations(rated, 3, 0.5, 0)
        best = {(r.user_id, r.rank, r.item_id, r.predicted, r.support) for r in found.collect() if r.user_id < 1000}
        assert best == {(u, i, i + (u == 7), 3.0, 1) for u in range(500) for i in (1, 2, 3)}
        assert _most_joined_rows(found) < 5000
        monkeypatch.setattr(sim, size, 50)


def test_predictions_do_not_meet_all_neighbours_of_a_popular_item(spark):
    """Ratings made up for the test: item 0 is similar to 60 items, and 500 users with one other rating ask for it."""
    schema = "user_id long, item_id long, rating double"
    teachers = [(1000 + i, item, 4.0) for i in range(1, 61) for item in (0, i)]
    known = spark.createDataFrame(teachers + [(u, 1 + u % 60, 3.0) for u in range(500)], schema)
    found = sim.predicted_ratings(known, spark.createDataFrame([(u, 0, 5.0) for u in range(500)], schema), 0.5, 0)
    assert {(r.user_id, r.predicted) for r in found.collect()} == {(u, 3.0) for u in range(500)}
    assert _most_joined_rows(found) < 5000


def test_tasks_that_pair_items_grow_with_the_pairs(spark, monkeypatch):
    """60 made-up users with 20 items each have 12,000 pairs, for tasks of about 400."""
    df = spark.createDataFrame([(u, i, 1.0 + (u + i) % 5) for u in range(60) for i in range(20)], SCHEMA)
    whole = {tuple(r) for r in sim.item_similarities(df).collect()}
    monkeypatch.setattr(sim, "PAIRS_PER_TASK", 400)
    assert sim.co_ratings(df).rdd.getNumPartitions() == 30
    assert {tuple(r) for r in sim.item_similarities(df).collect()} == whole
