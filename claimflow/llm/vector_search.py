"""Approximate nearest neighbours by inner product, with one navigable graph per shard.

The vectors are dealt into shards of bounded size. Each shard is a hierarchical
navigable small-world graph: every vector is on the lowest level, one in 16 on
the next, and so on; the neighbours of a level are rows of a flat array. A query
walks down the levels of every shard, and the best of all shards are merged.
Equal vectors are one node, which stands for the smallest of their ids.

One more component gives all vectors the same length, so that the largest inner
product is the smallest distance and the graph can be walked by either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.embedding_dedup import usable, whole_groups
from claimflow.llm.tables import settled

SHARD = 4096
LEVEL_RATIO = 16
NEIGHBOURS = 24


class ShardGraph:
    """A navigable graph over the rows of ``vectors``, as flat neighbour arrays."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        norms = (vectors**2).sum(1)
        self.points = np.concatenate([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]], 1).astype(np.float32)
        order = np.random.default_rng(seed).permutation(len(vectors))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # rows of a level, and their neighbours by row
        while True:
            self.levels.append((order, self._connect(order)))
            if len(order) <= LEVEL_RATIO:
                break
            order = order[:len(order) // LEVEL_RATIO]

    def _connect(self, rows: np.ndarray) -> np.ndarray:
        """Near neighbours in different directions, and for each also some that chose it."""
        x, table = self.points[rows], np.full((len(self.points), 2 * NEIGHBOURS), -1, np.int32)
        width = min(3 * NEIGHBOURS, len(rows) - 1)
        if width < 1:
            return table
        chosen = np.full((len(rows), NEIGHBOURS), -1)
        for start in range(0, len(rows), 256):
            near = x[start:start + 256] @ x.T
            near[np.arange(len(near)), np.arange(start, start + len(near))] = -np.inf
            pool = np.argpartition(-near, width - 1, 1)[:, :width]
            pool = np.take_along_axis(pool, np.argsort(-np.take_along_axis(near, pool, 1), 1, kind="stable"), 1)
            own = np.take_along_axis(near, pool, 1)
            between = x[pool] @ x[pool].transpose(0, 2, 1)
            kept = np.zeros(pool.shape, bool)
            for k in range(width):  # one that is nearer to a neighbour already kept is reached through that
                covered = (kept & (between[:, :, k] > own[:, k, None])).any(1)
                kept[:, k] = ~covered & (kept.sum(1) < NEIGHBOURS)
            rank = np.argsort(~kept, 1, kind="stable")[:, :NEIGHBOURS]  # then the nearest of the others
            chosen[start:start + 256, :rank.shape[1]] = np.take_along_axis(pool, rank, 1)
        table[rows, :NEIGHBOURS] = np.where(chosen >= 0, rows[chosen], -1)
        source, target = np.repeat(np.arange(len(rows)), NEIGHBOURS), chosen.reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        some = place < NEIGHBOURS
        table[rows[target[some]], NEIGHBOURS + place[some]] = rows[source[some]]
        return table

    def search(self, queries: np.ndarray, k: int, breadth: int = 128) -> np.ndarray:
        """About the ``k`` rows of largest inner product for each query; -1 where there are fewer."""
        q = np.concatenate([queries, np.zeros((len(queries), 1))], 1).astype(np.float32)
        top = self.levels[-1][0]
        best = top[(q @ self.points[top].T).argmax(1)]
        for _, table in self.levels[-2:0:-1]:
            while True:
                near = np.concatenate([best[:, None], table[best]], 1)
                score = np.where(near >= 0, np.einsum("nd,nkd->nk", q, self.points[near]), -np.inf)
                step = near[np.arange(len(q)), score.argmax(1)]
                if (step == best).all():
                    break
                best = step
        every, table = np.arange(len(q)), self.levels[0][1]
        met = np.zeros((len(q), len(self.points) + 1), bool)
        met[every, best] = met[:, -1] = True
        found = np.full((len(q), breadth), -1)
        found[:, 0] = best
        score = np.full((len(q), breadth), -np.inf, np.float32)
        score[:, 0] = np.einsum("nd,nd->n", q, self.points[best])
        done = found < 0
        while not done.all():
            at = np.where(done, -np.inf, score).argsort(1)[:, -4:]  # walk on from the four best not yet left
            from_ = np.where(np.take_along_axis(done, at, 1), -1, np.take_along_axis(found, at, 1))
            np.put_along_axis(done, at, True, 1)
            near = np.where(from_[:, :, None] >= 0, table[from_], -1).reshape(len(q), -1)
            near = np.sort(near, 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near = np.where(met[every[:, None], near], -1, near)
            met[every[:, None], near] = True
            fresh = np.where(near >= 0, np.einsum("nd,nkd->nk", q, self.points[near]), -np.inf)
            score = np.concatenate([score, fresh], 1)
            keep = np.argpartition(-score, breadth - 1, 1)[:, :breadth]
            found = np.take_along_axis(np.concatenate([found, near], 1), keep, 1)
            done = np.take_along_axis(np.concatenate([done, near < 0], 1), keep, 1) | (found < 0)
            score = np.take_along_axis(score, keep, 1)
        order = np.argsort(-score, 1, kind="stable")[:, :k]
        return np.take_along_axis(found, order, 1)


def distinct_vectors(rows: DataFrame, n_ids: int) -> DataFrame:
    """(vec_ids, vector): each distinct vector once, with the ``n_ids`` smallest of its ids in order."""
    def smallest(ids: Column) -> Column:
        return F.slice(F.array_sort(ids), 1, n_ids)

    # A vector with very many copies is gathered in parts first.
    parts = rows.groupBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("part")).agg(smallest(F.collect_list("vec_id")).alias("vec_ids"))
    return parts.groupBy("vector").agg(smallest(F.flatten(F.collect_list("vec_ids"))).alias("vec_ids")).select("vec_ids", "vector")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` rows of largest inner product found for each query.

    Both tables have vec_id and embedding. A row is no neighbour of a query with
    its own vec_id. Scores are inner products of the original vectors in double
    precision; ties go to the smaller vec_id. Vectors that are null, zero, not
    finite throughout or of another length than most take no part, nor do rows
    without vec_id. Repeated rows count once. Other columns are not read.
    """
    def clean(df: DataFrame) -> DataFrame:
        df = df.where("vec_id IS NOT NULL").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        return df.where(usable("vector")).dropDuplicates(["vec_id"])

    spark = vectors.sparkSession
    rows = settled(clean(vectors))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    nodes = settled(distinct_vectors(rows.where(F.size("vector") == common["n"]), k + 1))
    shards = max(1, round(nodes.count() / shard_rows))
    dealt = nodes.select(F.pmod(F.xxhash64(F.col("vec_ids")[0]), F.lit(shards).cast("long")).alias("shard"), F.lit(False).alias("asks"), "vec_ids", "vector")
    asked = (clean(queries).where(F.size("vector") == common["n"])
             .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), F.array("vec_id").alias("vec_ids"), "vector"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = ids = held = points = None
        for part in whole_groups(batches, "unit"):
            x = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
            if not part["asks"][0].as_py():
                count, points = part["vec_ids"].value_lengths().to_numpy(), x
                held = np.arange(count.max()) < count[:, None]
                ids = np.zeros(held.shape, np.int64)
                ids[held] = part["vec_ids"].flatten().to_numpy()
                graph = ShardGraph(x)
                continue
            for start in range(0, len(x) if graph else 0, 256):
                q, asks = x[start:start + 256], part["vec_ids"].flatten().to_numpy()[start:start + 256]
                found = graph.search(q, k + 1)
                score = np.repeat(np.einsum("nd,nkd->nk", q, points[found]), ids.shape[1], 1)
                near = ids[found].reshape(len(q), -1)
                good = ((found >= 0)[:, :, None] & held[found]).reshape(near.shape) & (near != asks[:, None])
                best = np.lexsort((near, np.where(good, -score, np.inf)))[:, :k]
                near, score, good = (np.take_along_axis(values, best, 1) for values in (near, score, good))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(asks[:, None], near.shape)[good]), pa.array(near[good]), pa.array(score[good])],
                    names=["query_id", "vec_id", "score"])

    # A shard's own rows come before the queries to it.
    work = (dealt.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks", "vec_ids")
            .select((F.col("shard") * 2 + F.col("asks").cast("long")).alias("unit"), "asks", "vec_ids", "vector"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (work.mapInArrow(searched, result).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
