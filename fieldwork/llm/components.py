"""Connected components of the links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldwork.llm.storage import stored
from fieldwork.operators import graph


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links(a, b)``; a component is named by its least node."""
    return graph.components(links, stored)
