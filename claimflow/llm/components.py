"""Connected components of a link table, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import settled


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at the smallest id around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (a, b: long) as (node, component).

    ``component`` is the smallest id that a node reaches; nodes without links are
    absent. Large-star and small-star steps alternate until nothing moves, which
    takes a number of rounds logarithmic in the longest chain. Minimums are
    aggregated before the shuffle and joined back, so a node with very many
    links is never gathered in one task. Null ids and self-links are ignored.
    """
    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    seen = None
    while True:
        edges = settled(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = now
