"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.tables import Scratch


def _to_smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself."""
    smallest = edges.groupBy(node).agg(F.min(other).alias("m")).select(node, F.least(node, "m").alias("m"))
    return edges.join(smallest, node)


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the component's smallest node.

    Alternates two local steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Rounds grow
    with the logarithm of the longest chain; each keeps its edges as a table.
    Self-links are allowed; an empty table gives an empty result.
    """
    rounds, tables = 0, Scratch(edges.sparkSession, "components")
    links = tables.store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .where("a <> b").distinct(), "links-0")
    before = _state(links)
    while True:
        both = links.union(links.select("b", "a")).toDF("u", "v")
        large = _to_smallest(both, "u", "v").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .distinct()
        small = _to_smallest(large, "u", "v")
        rounds += 1
        links = tables.store(small.select(F.col("v").alias("a"), F.col("m").alias("b"))
                             .union(small.select("u", "m")).where("a <> b").distinct(), f"links-{rounds}")
        tables.drop(f"links-{rounds - 1}")
        now = _state(links)
        if now == before:
            return links.toDF("node", "root").union(links.select("b", "b").distinct())
        before = now
