"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and links of a node
    to itself don't matter, and links with a null end are ignored. Each pass points a
    node's neighbours at the smallest among them, first the larger neighbours and then
    the smaller ones, until every component is a star round its smallest node. The
    number of passes grows with the logarithm of the graph's size, and no pass brings a
    node's neighbours together in one row.
    """
    edges = checkpointed(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _point_at_smallest(both, both.filter("b > a"))
        edges = checkpointed(_point_at_smallest(edges, edges, keep_node=True))


def _point_at_smallest(neighbours: DataFrame, moved: DataFrame, keep_node: bool = False) -> DataFrame:
    """Link the ``b`` of each ``moved`` row to the smallest of ``a`` and its neighbours.

    With ``keep_node``, ``a`` itself is linked to that node too.
    """
    smallest = neighbours.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    links = moved.join(smallest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_node:
        links = links.union(smallest.select("node", "low"))
    return links.filter("a <> b").distinct()
