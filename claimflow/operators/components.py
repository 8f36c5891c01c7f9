"""Connected components of a link table of any key type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.store import written_once


def link_components(links: DataFrame) -> DataFrame:
    """Components of undirected links (a, b) as (node, component), ``component`` being the smallest node in it.

    In every round each node joins the neighbour, or itself, that comes first in
    an order drawn anew by hash, and joined nodes become one. That leaves a fixed
    share of the nodes on average, for long chains too, so rounds grow with the
    logarithm of the links. What each round joined is then followed from the last
    round back. All rounds are written to shared storage. Links with a null or to
    the node itself are ignored; nodes without links are absent.
    """
    edges = written_once(links.select("a", "b").where("a <> b").distinct(), "links")
    rounds: list[DataFrame] = []
    while edges.limit(1).count():
        def drawn(node: str, number: int = len(rounds)) -> Column:
            return F.struct(F.xxhash64(F.lit(number), node).alias("place"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(drawn("b")).alias("b")).select(F.col("a").alias("node"), F.least(drawn("a"), "b")["node"].alias("into"))
        rounds.append(written_once(first, "joined"))
        for end in ("a", "b"):
            edges = edges.join(rounds[-1].withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        edges = written_once(edges.select("a", "b").where("a <> b").distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    for joined in reversed(rounds):
        later = found.select(F.col("node").alias("into"), F.col("into").alias("final"))
        found = written_once(joined.join(later, "into", "left").select("node", F.coalesce("final", "into").alias("into")), "joined")
    return found.join(found.groupBy("into").agg(F.min("node").alias("component")), "into").select("node", "component")
