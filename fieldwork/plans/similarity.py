"""Item-similarity queries and jobs over the ``user_ratings``, ``rating_lines`` and ``catalog_lines`` tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame. Where a query is
about one item and none is given, it uses the most-rated item, found with one grouped count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import ingest
from fieldwork.operators import similarity as sim
from fieldwork.operators.features import keyed_split_column
from fieldwork.session import job_dir
from fieldwork.sources import text
from fieldwork.sources.neighbours import write_neighbours
from fieldwork.sources.tables import read_table
from fieldwork.streaming import similarity as kept


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_ratings").select("user_id", "item_id", "rating")


def _item(ratings: DataFrame, item_id: int | None) -> int:
    if item_id is not None:
        return item_id
    found = sim.most_rated_item(ratings)
    return -1 if found is None else found


def catalog_titles(spark: SparkSession, root: str) -> DataFrame:
    """Current title per item from the raw catalogue: ``item_id, title, line_no``."""
    return ingest.current_titles(ingest.parse_catalog_lines(read_table(spark, root, "catalog_lines")))


def co_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of ratings one user gave to two different items, smaller item first."""
    return sim.co_ratings(_ratings(spark, root))


def item_pair_similarity_for_item(spark: SparkSession, root: str, item_id: int | None = None) -> DataFrame:
    """Score one item against every item that shares a rater with it, with no thresholds."""
    r = _ratings(spark, root)
    return sim.similarities_for_item(r, _item(r, item_id))


def similar_items_filtered(spark: SparkSession, root: str, item_id: int | None = None) -> DataFrame:
    """Pairs containing the item that pass both thresholds, as ``item_a < item_b``; no limit."""
    r = _ratings(spark, root)
    item = _item(r, item_id)
    n = sim.similarities_for_item(r, item).where(
        sim.passes(F.col("score"), F.col("strength"), sim.SCORE_THRESHOLD, sim.STRENGTH_THRESHOLD)
    )
    return n.select(
        F.least(F.lit(item).cast("bigint"), F.col("neighbour_id")).alias("item_a"),
        F.greatest(F.lit(item).cast("bigint"), F.col("neighbour_id")).alias("item_b"),
        "score",
        "strength",
    )


def top_similar_items(spark: SparkSession, root: str, item_id: int | None = None) -> DataFrame:
    """The 10 best neighbours of the item among pairs with score > 0.97 and strength > 50."""
    r = _ratings(spark, root)
    return sim.similar_items(r, _item(r, item_id))


def similar_pairs_with_titles(spark: SparkSession, root: str, item_id: int | None = None) -> DataFrame:
    """Qualifying pairs containing the item, with current catalogue titles on both sides."""
    pairs = similar_items_filtered(spark, root, item_id)
    return sim.pairs_with_titles(pairs, catalog_titles(spark, root))


def similarity_report_lines(spark: SparkSession, root: str, item_id: int | None = None) -> DataFrame:
    """The item's top-10 neighbours as ``title<TAB>score: ..<TAB>strength: ..`` lines."""
    top = top_similar_items(spark, root, item_id)
    return sim.report_lines(top, catalog_titles(spark, root))


def top_similar_for_every_item(spark: SparkSession, root: str) -> DataFrame:
    """For every rated item, its 10 best qualifying neighbours."""
    return sim.top_for_every_item(sim.item_similarities(_ratings(spark, root)))


def parsed_line_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings of the valid raw rating lines."""
    return ingest.valid_ratings(ingest.parse_rating_lines(read_table(spark, root, "rating_lines")))


def similar_items_from_lines(spark: SparkSession, root: str, item_id: int | None = None) -> DataFrame:
    """Score pairs from the raw rating lines and return the item's 10 best neighbours."""
    r = parsed_line_ratings(spark, root).select("user_id", "item_id", "rating")
    return sim.similar_items(r, _item(r, item_id))


def similarity_table_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score every co-rated pair and store the table ordered by ``item_a, item_b``.

    The output folder is replaced on a rerun. The stored table is range-partitioned on the
    pair, so its files, read in name order, hold the rows in pair order. Returns the stored
    table.
    """
    out = out_dir or job_dir(spark, "similarity_table", root)
    sims = sim.item_similarities(_ratings(spark, root))
    sims.orderBy("item_a", "item_b").write.mode("overwrite").parquet(f"{out}/pair_scores")
    return spark.read.parquet(f"{out}/pair_scores")


def similar_items_job(
    spark: SparkSession, root: str, item_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Entry-point job: score all pairs, store them, and return the item's top 10 with titles.

    Reads ``user_ratings`` and ``catalog_lines`` with declared schemas, writes every co-rated
    pair's score and strength under ``out_dir/pair_scores`` (replaced on a rerun), then reads
    the top 10 off the stored table. ``title`` is the neighbour's current title, null when the
    catalogue lacks it.
    """
    out = out_dir or job_dir(spark, "similar_items", root)
    r = _ratings(spark, root)
    item = _item(r, item_id)
    sim.item_similarities(r).write.mode("overwrite").parquet(f"{out}/pair_scores")
    stored = spark.read.parquet(f"{out}/pair_scores")
    top = sim.similar_items_from_table(stored, item)
    named = sim.with_titles(top, catalog_titles(spark, root), "neighbour_id")
    return named.select("rank", "neighbour_id", "title", "score", "strength")


def similar_items_latest_ratings(spark: SparkSession, root: str, item_id: int | None = None) -> DataFrame:
    """The item's 10 best neighbours when only each user's latest rating of an item counts.

    Re-rates (same user and item, later ``rated_at``) replace the older rating, and exact
    re-sent copies collapse to one, instead of each counting as another co-rating.
    """
    latest = sim.latest_ratings(read_table(spark, root, "user_ratings"))
    return sim.similar_items(latest, _item(latest, item_id))


def item_recommendations_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Recommend to every user the 10 unrated items with the highest predicted rating.

    Stores them under ``out_dir/recommendations`` (replaced on a rerun) and returns the stored table.
    """
    path = f"{out_dir or job_dir(spark, 'item_recommendations', root)}/recommendations"
    sim.recommendations(_ratings(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommendation_holdout_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How far predictions are from ratings that the recommender has not seen: 30% of all, held back by user and item.

    Returns ``item_id, test_rows, predicted_rows, mean_abs_error``. Stores every held-back rating with its
    prediction under ``out_dir/predictions``, and the error over all of them under ``out_dir/overall``.
    """
    out = out_dir or job_dir(spark, "recommendation_holdout", root)
    rated = _ratings(spark, root).where("rating IS NOT NULL")
    split = keyed_split_column(F.concat(F.col("user_id").cast("string"), F.lit(":"), F.col("item_id").cast("string")))
    rated = rated.withColumn("split", split)
    known, unseen = (rated.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    sim.predicted_ratings(known, unseen).write.mode("overwrite").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    errors = [
        F.count("*").alias("test_rows"),
        F.count("predicted").alias("predicted_rows"),
        F.avg(F.abs(F.col("predicted") - F.col("rating"))).alias("mean_abs_error"),
    ]
    predictions.agg(*errors).write.mode("overwrite").parquet(f"{out}/overall")
    return predictions.groupBy("item_id").agg(*errors)


def similarity_files_job(spark: SparkSession, ratings_path: str, items_path: str, out_dir: str) -> DataFrame:
    """From text files to named pairs: score every co-rated item pair of the rating files, with both titles.

    Non-empty lines that do not parse go to ``out_dir/quarantine``, those of the rating files under
    ``ratings`` and those of the item files under ``items``. Titles are null for unlisted items.
    """
    ratings = text.read_rating_lines(spark, ratings_path)
    items = text.read_item_lines(spark, items_path)
    ingest.rating_quarantine(ratings).drop("line_no").write.mode("overwrite").parquet(f"{out_dir}/quarantine/ratings")
    ingest.catalog_quarantine(items).select("line").write.mode("overwrite").parquet(f"{out_dir}/quarantine/items")
    scored = sim.item_similarities(ingest.valid_ratings(ratings))
    named = sim.pairs_with_titles(scored, ingest.current_titles(items))
    return named.select("item_a", "item_b", "title_a", "title_b", "score", "strength")


def similarity_refresh_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Add the new rating lines to the ratings already scored, and list every change in the items' 10 best neighbours.

    Only pairs with a new rating are scored again. Stores the updated score and strength of every pair
    under ``out_dir/neighbours``, by item, and lines that do not parse under ``out_dir/quarantine``. The
    drop is one batch of the stored statistics, so a rerun replaces it and counts no line twice.
    """
    out = out_dir or job_dir(spark, "similarity_refresh", root)
    lines = ingest.parse_rating_lines(read_table(spark, root, "rating_lines"))
    ingest.rating_quarantine(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    kept.add_ratings(_ratings(spark, root), f"{out}/statistics", 0)
    kept.add_ratings(ingest.valid_ratings(lines), f"{out}/statistics", 1)
    before, after = (kept.current_pairs(spark, f"{out}/statistics", n) for n in (1, 2))
    write_neighbours(after, f"{out}/neighbours")
    return sim.changed_neighbours(before, after)
