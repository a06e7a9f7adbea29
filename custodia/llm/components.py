"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.session import cut


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges (a, b)`` the smallest node it can reach.

    Alternates large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to its smallest one, until every component is
    a star.  Only per-node minima are shuffled whole, so a node with very many
    edges is no group of its own, and each step is written to the shared
    checkpoint folder.  Returns ``node, root`` for all nodes but the roots;
    edges from a node to itself and repeated edges have no effect.
    """
    links = cut(_point_down(edges.select("a", "b")))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = _point_down(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut(_point_down(smaller.unionByName(least.withColumnRenamed("m", "b"))))
        roots = links.select(F.col("b").alias("a")).distinct()
        if links.join(roots, "a", "left_semi").isEmpty() and links.groupBy("a").count().filter("count > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _point_down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node, without loops."""
    return (
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
