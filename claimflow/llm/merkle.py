"""A manifest of a dataset as hash trees, with a proof for every row.

The leaves of each source form a tree, and the roots of these trees form another
above them. A node is labelled with the interval of leaf ranks below it. A node's
parent is the one of the next level whose interval contains its own, and its
siblings are what remains of the parent's interval without its own. Proofs grow
from the root downwards, one level at a time, so no join has a key with more rows
than a node has children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import settled

FANOUT = 16
_STEP = "struct<left:string,right:string>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place ``lo`` in their tree's order, from 0, and the tree's number of leaves ``n``.

    Rows are dealt by ranges of the order and counted per range, so a large tree is spread over many tasks.
    """
    order = ["tree", "position", "digest"]
    placed = settled(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
                     .withColumn("part", F.shiftright("place", 33)))
    ranges = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(Window.partitionBy("tree")).alias("n"))
    return placed.join(ranges, ["tree", "part"]).select("tree", "n", (F.col("place") + F.col("shift")).alias("lo"), "digest", "carried")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes above the leaves, level by level: tree, n, lo, hi, digest and the nodes directly below, in order."""
    largest = leaves.agg(F.max("n")).first()[0] or 0
    below = leaves.select("tree", "n", "lo", F.col("lo").alias("hi"), "digest", "carried")
    levels: list[DataFrame] = []
    width = 1
    while largest > width:
        child = F.struct(*(c for c in below.columns if c not in ("tree", "n", "below")))
        grouped = below.where(F.col("n") > width).groupBy("tree", "n", F.floor(F.col("lo") / (width * FANOUT)).alias("bucket")).agg(F.sort_array(F.collect_list(child)).alias("below"))
        levels.append(settled(grouped.select("tree", "n", F.col("below")[0]["lo"].alias("lo"), F.element_at("below", -1)["hi"].alias("hi"),
                                             F.sha2(_joined(F.col("below.digest")), 256).alias("digest"), "below")))
        below = levels[-1]
        width *= FANOUT
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """tree and digest of every tree's root, which is the leaf itself where there is but one."""
    found = leaves.where("n = 1").select("tree", "digest")
    for i, level in enumerate(levels, 1):
        found = found.union(level.where(F.col("n") <= FANOUT**i).select("tree", "digest"))
    return found


def _proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """What every leaf carries, its digest, the columns of ``above`` and the whole ``path`` up to the last root.

    ``above`` has for each tree the path that continues from its root. A step of a
    path holds the digests to the left and to the right within a node's parent.
    """
    kept = [c for c in above.columns if c not in ("tree", "path")]
    found = leaves.where("n = 1").join(above, "tree").select("carried", "digest", *kept, "path")
    reached = None
    for i in range(len(levels), 0, -1):
        level = levels[i - 1]
        known = level.where(F.col("n") <= FANOUT**i).join(above, "tree").select("tree", "n", "below", *kept, "path")
        if reached is not None:
            bucket = F.floor(F.col("lo") / FANOUT**i)
            inner = level.where(F.col("n") > FANOUT**i).select("tree", "n", "lo", "hi", "below", bucket.alias("bucket"))
            outer = reached.select("tree", F.col("node.lo").alias("from"), F.col("node.hi").alias("to"), F.floor(F.col("node.lo") / FANOUT**i).alias("bucket"), *kept, "path")
            contained = (F.col("lo") >= F.col("from")) & (F.col("hi") <= F.col("to"))
            known = known.union(inner.join(outer, ["tree", "bucket"]).where(contained).select("tree", "n", "below", *kept, "path"))
        children = known.select("*", F.explode("below").alias("node"))
        step = F.struct(_joined(F.filter("below", lambda b: b["hi"] < F.col("node.lo"))["digest"]).alias("left"),
                        _joined(F.filter("below", lambda b: b["lo"] > F.col("node.hi"))["digest"]).alias("right"))
        reached = children.select("tree", "n", "node", *kept, F.concat(F.array(step), "path").alias("path"))
    return found if reached is None else found.union(reached.select("node.carried", "node.digest", *kept, "path"))


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """The hash trees over ``leaves`` (tree: string, position, digest and any further columns).

    Leaves of a tree are ordered by position, then digest, nulls first. While a
    tree has several nodes, each run of 16 neighbours becomes the SHA-256 of their
    digests. The roots of all trees, ordered by ``tree`` in bytes with null first,
    are combined likewise into one.

    Returns all given columns with ``subroot`` and ``root``, and ``path``: for
    each level from the leaf up to the root the digests ``left`` and ``right`` of
    a node among its siblings. Rows that repeat are leaves of their own. An empty
    table gives no rows. Columns named subroot, root or path must be renamed before.
    """
    # A prefix keeps null apart from text, and before it.
    named = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit("-"))
    ranked = settled(_ranked(settled(leaves.select(named.alias("tree"), "position", "digest", F.struct(*leaves.columns).alias("carried")))))
    levels = _levels(ranked)
    roots = _roots(ranked, levels)
    tops = settled(_ranked(roots.select(F.lit("").alias("tree"), F.col("tree").alias("position"), "digest", F.struct(F.col("tree").alias("of")).alias("carried"))))
    over = _levels(tops)
    last = _roots(tops, over).select("tree", F.col("digest").alias("root"), F.array().cast(f"array<{_STEP}>").alias("path"))
    above = settled(_proofs(tops, over, last).select(F.col("carried.of").alias("tree"), F.col("digest").alias("subroot"), "root", "path"))
    return _proofs(ranked, levels, above).select("carried.*", "subroot", "root", "path")


def siblings_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all siblings on a path, level by level from the leaf, left to right."""
    return F.sha2(_joined(F.transform(path, lambda s: F.concat(s["left"], s["right"]))), 256)


def folded_root(digest: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from a leaf's digest and its path; it differs from the manifest's if the leaf does."""
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))
