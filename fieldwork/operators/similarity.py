"""Item-to-item cosine similarity over co-raters.

For two items a < b, every pair of rating rows one user gave to a (rating x) and to b
(rating y) contributes: ``strength`` counts such row pairs and ``score = Σxy / (√Σx² · √Σy²)``,
0 on a zero denominator. Sums run over co-raters only, with no mean-centring, and repeated
rows all count.

Scale notes:

- Repeated ``(user, item)`` rows are reduced exactly to a count ``n``, a sum ``s`` and a sum of
  squares ``q`` before pairing, since over the row pairs of one user Σxy = s_a·s_b,
  Σx² = q_a·n_b, Σy² = q_b·n_a and the count is n_a·n_b.
- The self-join on user grows with the square of a user's item count. Users with more than
  ``salt_rows`` items are split: the left side is replicated over ``k`` salts and the right
  side keeps one salt per item, so each pair is made once and no task holds more than about
  ``n · salt_rows`` pairs of one user. Which users are heavy is a small aggregate that
  adaptive execution broadcasts when it is small and shuffles when it is not.
- Pairs take far more room than the ratings they come from. The join has as many tasks as the number
  of pairs asks for, since tasks sized by the ratings would each need more memory the larger the table.
- Pair sums use partial (map-side) aggregation, so the blockbuster item's pairs are reduced
  before the shuffle.
- The one-item path joins only the item's raters with their other ratings, instead of scoring
  all pairs and filtering afterwards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.similarity import guarded_cosine, neighbour_of, report_line
from fieldwork.session import stored

SCORE_THRESHOLD = 0.97  # a neighbour needs a score strictly above this
STRENGTH_THRESHOLD = 50  # and strictly more co-rating pairs than this
TOP_K = 10
SALT_ROWS = 2000  # items per user above which the user's pairs are split over salts
PAIRS_PER_TASK = 1_000_000  # about; a task that sums up pairs holds some 100 bytes for each
RATINGS_PER_GROUP = 100_000  # about, of the users who get recommendations together
NEIGHBOURS_PER_PART = 1_000_000  # about, that such a group meets at once
EVIDENCE_AT_ONCE = 500_000  # about; ratings times neighbours that a task adds up together


def rating_rows(ratings: DataFrame) -> DataFrame:
    """Ratings with a non-null rating, as ``user_id, item_id, rating``; repeated rows kept."""
    return ratings.where(F.col("rating").isNotNull()).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("item_id").cast("bigint").alias("item_id"),
        F.col("rating").cast("double").alias("rating"),
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest non-null rating per item: the row with the largest ``rated_at``,
    then ``loaded_at``, so a re-rate replaces the older rating. A partial aggregate."""
    r = ratings.where(F.col("rating").isNotNull())
    return r.groupBy("user_id", "item_id").agg(
        F.max_by("rating", F.struct("rated_at", "loaded_at", "rating")).alias("rating")
    )


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Exact per ``(user, item)`` reduction: row count ``n``, sum ``s`` and sum of squares ``q``."""
    r = rating_rows(ratings)
    return r.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("s"),
        F.sum(F.col("rating") * F.col("rating")).alias("q"),
    )


def _pair_tasks(rows: DataFrame) -> int:
    """Tasks to pair the rows of each user in, at ``PAIRS_PER_TASK`` each; one number reaches the driver."""
    users = rows.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = users.agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    return math.ceil(pairs / PAIRS_PER_TASK)


def _salted_user_pairs(rows: DataFrame, payload: list[str], salt_rows: int) -> DataFrame:
    """Pairs of rows of the same user with ``a.item_id < b.item_id``, split for heavy users.

    ``rows`` holds ``user_id``, ``item_id`` and the ``payload`` columns. Returns
    ``item_a, item_b`` and each payload column twice, suffixed ``_a`` and ``_b``.
    """
    heavy = (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > salt_rows)
        .select("user_id", F.ceil(F.col("_rows") / salt_rows).cast("int").alias("_salts"))
    )
    sized = rows.join(heavy, "user_id", "left").withColumn("_salts", F.coalesce("_salts", F.lit(1)))
    left = sized.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    right = sized.withColumn("_salt", F.pmod(F.xxhash64("item_id"), F.col("_salts")).cast("int"))
    a = left.select(
        "user_id", "_salt", F.col("item_id").alias("item_a"), *[F.col(c).alias(f"{c}_a") for c in payload]
    )
    b = right.select(
        "user_id", "_salt", F.col("item_id").alias("item_b"), *[F.col(c).alias(f"{c}_b") for c in payload]
    )
    tasks = _pair_tasks(rows)
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        a, b = (side.repartition(tasks, "user_id", "_salt") for side in (a, b))
    return a.join(b, ["user_id", "_salt"]).where(F.col("item_a") < F.col("item_b")).drop("_salt")


def co_ratings(ratings: DataFrame, salt_rows: int = SALT_ROWS) -> DataFrame:
    """Every pair of rating rows one user gave to two items, smaller item first.

    A multiset of ``item_a, item_b, rating_a, rating_b``: repeated rows each pair up, and no row
    pairs an item with itself.
    """
    r = rating_rows(ratings)
    pairs = _salted_user_pairs(r, ["rating"], salt_rows)
    return pairs.select("item_a", "item_b", "rating_a", "rating_b")


def _pair_sums(stats_pairs: DataFrame) -> DataFrame:
    return stats_pairs.groupBy("item_a", "item_b").agg(
        F.sum(F.col("n_a") * F.col("n_b")).alias("strength"),
        F.sum(F.col("s_a") * F.col("s_b")).alias("xy"),
        F.sum(F.col("q_a") * F.col("n_b")).alias("xx"),
        F.sum(F.col("q_b") * F.col("n_a")).alias("yy"),
    )


def scored(sums: DataFrame) -> DataFrame:
    """``item_a, item_b, score, strength`` from pair sums ``strength, xy, xx, yy``."""
    return sums.select(
        "item_a",
        "item_b",
        guarded_cosine(F.col("xy"), F.col("xx"), F.col("yy")).alias("score"),
        F.col("strength").cast("bigint").alias("strength"),
    )


def pair_sums(ratings: DataFrame, salt_rows: int = SALT_ROWS) -> DataFrame:
    """Additive sufficient statistics of every co-rated pair: ``strength, xy, xx, yy``."""
    stats = rating_stats(ratings)
    return _pair_sums(_salted_user_pairs(stats, ["n", "s", "q"], salt_rows))


def item_similarities(
    ratings: DataFrame, salt_rows: int = SALT_ROWS, persist: bool = False
) -> DataFrame:
    """Score and strength of every item pair with a shared rater: ``item_a < item_b``."""
    out = scored(pair_sums(ratings, salt_rows))
    return out.persist() if persist else out


def similarities_for_item(ratings: DataFrame, item_id: int) -> DataFrame:
    """Score ``item_id`` against every item sharing a rater with it, with no thresholds.

    Equal to the rows of :func:`item_similarities` that contain the item, with the other member
    as ``neighbour_id``. Only the item's raters are joined with their other ratings; each of
    them has one reduced row for the item, so the join does not fan out.
    """
    stats = rating_stats(ratings)
    mine = stats.where(F.col("item_id") == F.lit(item_id)).select(
        "user_id", F.col("n").alias("n_i"), F.col("s").alias("s_i"), F.col("q").alias("q_i")
    )
    others = stats.where(F.col("item_id") != F.lit(item_id))
    joined = mine.join(others, "user_id")
    sums = joined.groupBy(F.col("item_id").alias("neighbour_id")).agg(
        F.sum(F.col("n_i") * F.col("n")).alias("strength"),
        F.sum(F.col("s_i") * F.col("s")).alias("xy"),
        F.sum(F.col("q_i") * F.col("n")).alias("xx"),
        F.sum(F.col("q") * F.col("n_i")).alias("yy"),
    )
    return sums.select(
        "neighbour_id",
        guarded_cosine(F.col("xy"), F.col("xx"), F.col("yy")).alias("score"),
        F.col("strength").cast("bigint").alias("strength"),
    )


def passes(score: Column, strength: Column, min_score: float, min_strength: int) -> Column:
    """Both quality thresholds, strict."""
    return (score > F.lit(min_score)) & (strength > F.lit(min_strength))


def filter_similar(
    sims: DataFrame,
    item_id: int,
    min_score: float = SCORE_THRESHOLD,
    min_strength: int = STRENGTH_THRESHOLD,
) -> DataFrame:
    """Pairs containing ``item_id`` whose score and strength are strictly above the thresholds."""
    item = F.lit(item_id)
    return sims.where(
        ((F.col("item_a") == item) | (F.col("item_b") == item))
        & passes(F.col("score"), F.col("strength"), min_score, min_strength)
    )


def _rank_order() -> list[Column]:
    return [F.col("score").desc(), F.col("strength").desc(), F.col("neighbour_id").asc()]


def top_neighbours(neighbours: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best of ``neighbour_id, score, strength`` by score, strength, then id; rank 1..k.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject); the rank is numbered over
    at most ``k`` rows.
    """
    top = neighbours.orderBy(*_rank_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_rank_order())).cast("int").alias("rank"),
        "neighbour_id",
        "score",
        "strength",
    )


def similar_items(
    ratings: DataFrame,
    item_id: int,
    k: int = TOP_K,
    min_score: float = SCORE_THRESHOLD,
    min_strength: int = STRENGTH_THRESHOLD,
) -> DataFrame:
    """The ``k`` best neighbours of ``item_id`` among pairs passing both thresholds."""
    cand = similarities_for_item(ratings, item_id).where(
        passes(F.col("score"), F.col("strength"), min_score, min_strength)
    )
    return top_neighbours(cand, k)


def similar_items_from_table(
    sims: DataFrame,
    item_id: int,
    k: int = TOP_K,
    min_score: float = SCORE_THRESHOLD,
    min_strength: int = STRENGTH_THRESHOLD,
) -> DataFrame:
    """:func:`similar_items` read off a stored all-pairs table."""
    cand = filter_similar(sims, item_id, min_score, min_strength).select(
        neighbour_of(F.col("item_a"), F.col("item_b"), F.lit(item_id)).alias("neighbour_id"), "score", "strength"
    )
    return top_neighbours(cand, k)


def top_for_every_item(
    sims: DataFrame,
    k: int = TOP_K,
    min_score: float = SCORE_THRESHOLD,
    min_strength: int = STRENGTH_THRESHOLD,
) -> DataFrame:
    """For every item, its ``k`` best neighbours among qualifying pairs; rank 1..k.

    Each qualifying pair is seen from both sides. The ``row_number() <= k`` filter lets Spark
    insert a per-partition group limit before the shuffle, so a hot item sends at most ``k``
    candidates per map task.
    """
    q = sims.where(passes(F.col("score"), F.col("strength"), min_score, min_strength))
    both = q.select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbour_id"), "score", "strength"
    ).unionByName(
        q.select(F.col("item_b").alias("item_id"), F.col("item_a").alias("neighbour_id"), "score", "strength")
    )
    w = Window.partitionBy("item_id").orderBy(*_rank_order())
    ranked = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "neighbour_id", "score", "strength")


def changed_neighbours(before: DataFrame, after: DataFrame) -> DataFrame:
    """``item_id, neighbour_id, old_rank, new_rank`` where an item's best neighbours differ between two pair tables.

    Ranks are those of :func:`top_for_every_item` with scores rounded to 6 decimals, so that differences in
    the last digits of a sum do not count; null where the neighbour is not in that list.
    """

    def ranked(sims: DataFrame, rank: str) -> DataFrame:
        good = sims.where(passes(F.col("score"), F.col("strength"), SCORE_THRESHOLD, STRENGTH_THRESHOLD))
        top = top_for_every_item(good.withColumn("score", F.round("score", 6)), min_score=0.0)
        return top.select("item_id", "neighbour_id", F.col("rank").alias(rank))

    both = ranked(before, "old_rank").join(ranked(after, "new_rank"), ["item_id", "neighbour_id"], "full")
    return both.where("NOT old_rank <=> new_rank")


def with_titles(df: DataFrame, titles: DataFrame, on: str, title_col: str = "title") -> DataFrame:
    """Left join ``titles`` (``item_id, title``) on column ``on``; missing titles stay null."""
    t = titles.select(F.col("item_id").alias(on), F.col("title").alias(title_col))
    return df.join(t, on, "left")


def pairs_with_titles(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach ``title_a`` and ``title_b`` to a pair table; a missing title never drops a pair."""
    out = with_titles(pairs, titles, "item_a", "title_a")
    out = with_titles(out, titles, "item_b", "title_b")
    return out.select("item_a", "title_a", "item_b", "title_b", "score", "strength")


def report_lines(top: DataFrame, titles: DataFrame) -> DataFrame:
    """Tab-separated report lines ``title, score, strength`` for ranked neighbours."""
    named = with_titles(top, titles, "neighbour_id")
    return named.select("rank", report_line(F.col("title"), F.col("score"), F.col("strength")).alias("line"))


def most_rated_item(ratings: DataFrame) -> int | None:
    """The item with the most non-null ratings, the smallest id on a tie.

    A grouped count with a top-1; only one value reaches the driver.
    """
    row = (
        rating_rows(ratings)
        .groupBy("item_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("item_id").asc())
        .select("item_id")
        .first()
    )
    return None if row is None else int(row[0])


def _similar_both_ways(ratings: DataFrame, min_score: float, min_strength: int) -> DataFrame:
    """``score, item_id, candidate``: every pair that passes both thresholds, seen from either item."""
    similar = item_similarities(ratings).where(passes(F.col("score"), F.col("strength"), min_score, min_strength))
    sides = F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("candidate")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("candidate")),
    )
    return similar.select("score", F.inline(sides))


def _best_unrated(rated: pa.Table, similar: pa.Table, k: int) -> pa.Table:
    """``user_id, item_id, predicted, support``: the ``k`` best candidates of each user of ``rated(user_id, item_id, n, s)``.

    Evidence of a few users at a time is spread out and added up, so its size does not matter.
    """
    users = rated["user_id"].combine_chunks().dictionary_encode("encode")
    user, item, n, s = (x.to_numpy() for x in (users.indices, rated["item_id"], rated["n"], rated["s"]))
    similar = similar.sort_by("item_id")
    source, score = similar["item_id"].to_numpy(), similar["score"].to_numpy()
    names, candidate = np.unique(similar["candidate"].to_numpy(), return_inverse=True)
    user = user.astype(np.int64) * len(names)
    seen = (user + np.searchsorted(names, item))[np.isin(item, names) & rated["user_id"].is_valid().to_numpy()]

    first = np.searchsorted(source, item)
    count = np.where(n > 0, np.searchsorted(source, item, "right") - first, 0)
    order = np.argsort(user, kind="stable")
    order = order[count[order] > 0]
    user, n, s, first, count = (x[order] for x in (user, n, s, first, count))
    starts = np.flatnonzero(np.diff(user, prepend=-1))
    before = (np.cumsum(count) - count)[starts]
    cuts = [*starts[np.flatnonzero(np.diff(before // EVIDENCE_AT_ONCE, prepend=-1))], len(user)]
    found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    for a, b in zip(cuts, cuts[1:], strict=False):
        row = np.repeat(np.arange(a, b), count[a:b])
        at = np.arange(len(row)) + np.repeat(first[a:b] - np.cumsum(count[a:b]) + count[a:b], count[a:b])
        keys, group = np.unique(user[row] + candidate[at], return_inverse=True)
        mean = np.bincount(group, score[at] * s[row]) / np.bincount(group, score[at] * n[row])
        mean = np.copysign(np.floor(np.abs(mean) * 1e6 + 0.5) / 1e6, mean)
        support = np.bincount(group, n[row]).astype(np.int64)
        new = ~np.isin(keys, seen)
        keys, mean, support = keys[new], mean[new], support[new]
        best = np.lexsort((keys, -support, np.where(np.isnan(mean), -np.inf, -mean), keys // len(names)))
        own = keys[best] // len(names)
        best = best[np.arange(len(best)) - np.searchsorted(own, own) < k]
        found.append((keys[best], mean[best], support[best]))
    keys, mean, support = (np.concatenate(x) for x in zip(*found, strict=True))
    who, what = np.divmod(keys, max(len(names), 1))
    return pa.table({"user_id": users.dictionary.take(pa.array(who)), "item_id": names[what], "predicted": mean, "support": support})


def recommendations(
    ratings: DataFrame, k: int = TOP_K, min_score: float = SCORE_THRESHOLD, min_strength: int = STRENGTH_THRESHOLD
) -> DataFrame:
    """For every user, the ``k`` unrated items with the highest predicted rating.

    The prediction is the mean of the user's own ratings of items similar to the candidate, weighted
    by their similarity; ``support`` counts those ratings. An item the user has any row for, also
    without a rating, is no candidate. Users without a candidate have no rows.

    Raters of a popular item meet all its neighbours, which grows with the square of the table. So users are
    dealt into groups, and each gets the neighbours of its items once: only a user's best candidates are shuffled.
    Very many neighbours are dealt into parts by candidate, which each group meets one by one.
    """
    neighbours = stored(_similar_both_ways(ratings, min_score, min_strength), "similar-items")
    groups = math.ceil(ratings.count() / RATINGS_PER_GROUP) or 1
    parts = math.ceil(neighbours.count() / NEIGHBOURS_PER_PART) or 1
    rows = ratings.where("item_id IS NOT NULL").groupBy(F.col("user_id").cast("bigint"), F.col("item_id").cast("bigint"))
    rows = rows.agg(F.count("rating").alias("n"), F.sum(F.col("rating").cast("double")).alias("s"))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("user_id"), F.lit(groups)))
    near = rows.where("n > 0").select("group", "item_id").distinct().join(neighbours, "item_id")
    near = near.withColumn("part", F.pmod(F.xxhash64("candidate"), F.lit(parts)))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def best(rated: pa.Table, similar: pa.Table) -> pa.Table:
        return _best_unrated(rated, similar, k)

    near = near.toDF(*near.columns)  # columns of its own, though it comes from the same rows
    met = rows.groupBy("group", "part").cogroup(near.groupBy("group", "part"))
    found = met.applyInArrow(best, "user_id long, item_id long, predicted double, support long")
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), F.desc("support"), "item_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "item_id", "predicted", "support")


def predicted_ratings(
    known: DataFrame, unseen: DataFrame, min_score: float = SCORE_THRESHOLD, min_strength: int = STRENGTH_THRESHOLD
) -> DataFrame:
    """The rows of ``unseen(user_id, item_id, rating)`` with ``predicted``, learnt from the ratings in ``known`` alone.

    The prediction is the mean of the user's known ratings of similar items, weighted by similarity, and
    null without any. A user's items meet in pairs, as they do to score the items, and only then the similar
    ones are kept. A popular item has more neighbours than its raters have ratings, so meeting those first
    would grow with the square of the table.
    """
    asked = unseen.select("user_id", "item_id").distinct().withColumn("asked", F.lit(True))
    rows = rating_stats(known).join(asked, ["user_id", "item_id"], "full").select("user_id", "item_id", "n", "s", "asked")
    pairs = _salted_user_pairs(rows, ["n", "s", "asked"], SALT_ROWS)
    useful = pairs.where("asked_a AND n_b IS NOT NULL OR asked_b AND n_a IS NOT NULL")
    similar = item_similarities(known).where(passes(F.col("score"), F.col("strength"), min_score, min_strength))
    sides = "inline(array(struct(item_a AS item_id, asked_a AS asked, n_b AS n, s_b AS s), struct(item_b AS item_id, asked_b AS asked, n_a AS n, s_a AS s)))"
    evidence = useful.join(similar.select("item_a", "item_b", "score"), ["item_a", "item_b"]).select("user_id", "score", F.expr(sides))
    predicted = evidence.where("asked AND n IS NOT NULL").groupBy("user_id", "item_id").agg(
        (F.sum(F.col("score") * F.col("s")) / F.sum(F.col("score") * F.col("n"))).alias("predicted")
    )
    return unseen.join(predicted, ["user_id", "item_id"], "left").select("user_id", "item_id", "rating", "predicted")
