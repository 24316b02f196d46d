"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` that is not its component's smallest.

    ``links`` holds pairs of long ids. Links are rewired towards ever smaller neighbours until
    each component is a star around its smallest id (the large-star and small-star steps of
    Kiveris et al., 2014). Both steps take a minimum per node, combined before the shuffle, and
    join it back, so a node with very many links never gathers them in one place.
    """
    a, b = F.col(left), F.col(right)
    edges = cut_lineage(links.where(a != b)
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                        .distinct())
    before, now = None, _state(edges)
    while now != before:
        edges = cut_lineage(_small_star(_large_star(edges)))
        before, now = now, _state(edges)
    return edges


def _state(edges: DataFrame) -> tuple:
    digest = F.xxhash64("node", "component").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("component").alias("node"),
                                          F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
    return (both.join(least, "node").where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = (edges.join(least, "node").where(F.col("component") > F.col("least"))
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.unionByName(least.withColumnRenamed("least", "component")).distinct()
