"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.session import stored


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """One half step: link neighbours of each node to the least node among them and itself.

    ``larger`` moves the neighbours above the node, otherwise those below it and the node itself.
    """
    if larger:
        around = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, store: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)``; a component is named by its least node.

    Alternates large-star and small-star steps until the links stand still. Each step only joins
    and aggregates, so a node may have any number of links; the steps grow with the logarithm of
    the graph's size. Loops and repeated links do no harm. Nodes may be of any type with an order.
    ``store`` writes the links between steps.
    """
    links = store(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        links = store(_towards_least(_towards_least(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
