"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import stored


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the smaller of itself and its least neighbour, joined to its edges."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _linked_to_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _linked_to_least(down)
    moved = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
    return moved.unionByName(linked.select("u", F.col("m").alias("v"))).distinct()


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes that hang on two others, or hang on one and have others hanging on them."""
    ends = F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
        F.struct(F.col("v").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")),
    )
    nodes = links.select(F.explode(ends).alias("end")).select("end.*").groupBy("node")
    return nodes.agg(F.sum("above").alias("above"), F.max("below").alias("below")).filter("above > 0 AND above + below > 1")


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (u, v) with the least node of its component: ``node``, ``root``.

    Nodes may be of any type that can be ordered. The links stay in the shared folder between
    steps; the driver only learns whether every component has become a star around its least node.
    """
    links = stored(edges.filter("u != v"), "links")
    while not _unsettled(links).isEmpty() or not links.filter("u < v").isEmpty():
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
