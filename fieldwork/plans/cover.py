"""Queries over two-date land-cover maps (``cover_grids`` and ``cover_blocks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldwork.operators import cover
from fieldwork.operators.models import fit_by_category
from fieldwork.operators.patches import growth_patches
from fieldwork.operators.raster import BASE_ZOOM
from fieldwork.session import job_dir
from fieldwork.sources.tables import read_table


def _maps(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "cover_blocks"), read_table(spark, root, "cover_grids")


def land_cover_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How much of every class stayed between the two maps of each region, and what the rest became."""
    return cover.transitions(*_maps(spark, root))


def reproject_equal_area(spark: SparkSession, root: str) -> DataFrame:
    """Both maps of each region warped from Albers equal-area to Web Mercator cells at zoom 13."""
    return cover.reproject_albers(*_maps(spark, root), BASE_ZOOM)


def land_change_observations_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the change model's input table: every undeveloped cell with class, distance to developed land and outcome.

    Stores it under ``out_dir/observations`` (replaced on a rerun) and returns the stored table.
    """
    path = f"{out_dir or job_dir(spark, 'land_change_observations', root)}/observations"
    cover.change_observations(*_maps(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def land_change_projection_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Learn from both maps where land gets developed, and apply it to what is still open on the later map.

    Stores the probability of every scored cell under ``out_dir/probabilities`` and returns, per
    block, the number of scored cells and how many of them are expected to be developed. Without both
    outcomes to learn from there are no rows.
    """
    out = out_dir or job_dir(spark, "land_change_projection", root)
    blocks, grids = _maps(spark, root)
    observed = cover.change_observations(blocks, grids).where("developped_dist IS NOT NULL")
    observed.select("land_cover", "developped_dist", "change").write.mode("overwrite").parquet(f"{out}/training")
    model = fit_by_category(spark.read.parquet(f"{out}/training"), "land_cover", ["developped_dist"], "change")

    later = cover.paired_blocks(blocks, grids).drop("nodata", "before").withColumnRenamed("after", "cells")
    still_open = cover.open_land(later.withColumn("later", F.lit(None).cast("array<int>")), grids).where("distance IS NOT NULL")
    cells = still_open.select("grid_id", "px", "py", F.col("value").alias("land_cover"), F.col("distance").alias("developped_dist"))
    scored = model.score(cells).withColumn("probability", 1 / (1 + F.exp(-F.col("log_odds"))))
    scored.select("grid_id", "px", "py", "probability").write.mode("overwrite").parquet(f"{out}/probabilities")
    block = [F.floor(F.col(c) / cover.BLOCK).cast("int").alias(n) for c, n in (("px", "block_col"), ("py", "block_row"))]
    stored = spark.read.parquet(f"{out}/probabilities")
    return stored.groupBy("grid_id", *block).agg(F.count("*").alias("cells"), F.sum("probability").alias("expected"))


def urban_growth_patches_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tell growth at the edge of towns from scattered growth: every patch of new development and what it adjoins.

    Stores the patches under ``out_dir/patches`` (replaced on a rerun) and returns the stored table.
    """
    path = f"{out_dir or job_dir(spark, 'urban_growth_patches', root)}/patches"
    growth_patches(*_maps(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
