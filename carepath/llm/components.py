"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.session import cut_lineage


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the node's smallest neighbour.

    ``links`` have a > b.  With ``both_ways`` the larger neighbours of each node
    move, else the smaller ones and the node itself do."""
    around = links.union(links.select("b", "a")).toDF("node", "next") if both_ways else links.toDF("node", "next")
    smallest = around.groupBy("node").agg(F.min("next").alias("root"))
    smallest = smallest.withColumn("root", F.least("node", "root"))
    moved = around.join(smallest, "node")
    if both_ways:
        moved = moved.where(F.col("next") > F.col("node")).select(F.col("next").alias("a"), F.col("root").alias("b"))
    else:
        moved = (moved.where("next > root").select(F.col("next").alias("a"), F.col("root").alias("b"))
                 .union(smallest.select("node", "root")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` but the roots themselves.

    ``links`` has two long columns; a link of a node to itself, a null end and a
    repeated link change nothing.  The root is the smallest node of the component.
    The alternating star contraction of Kiveris et al. (2014) needs a number of
    steps that grows with the logarithm of the component size; every step is two
    joins, and its links go to the shared checkpoint folder.  Smallest neighbours
    are pre-aggregated, so a node with very many links is no single task's work.
    """
    a, b = links.columns
    links = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(F.col(a) != F.col(b)).distinct())
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            return links.toDF("node", "root")
        before = now
        links = cut_lineage(_to_smallest(_to_smallest(links, True), False))
