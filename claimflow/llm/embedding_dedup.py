"""Near-duplicate vectors by rotated binary codes and multi-index Hamming tables.

Iterative quantisation turns the principal axes of a sample so that the signs of
the coordinates keep as much of the vectors as possible. The 64 signs are the
vector's code; vectors of fewer dimensions are turned in several ways. Twelve tables each file the
vectors under 16 bits of the code, together with their label. Vectors that meet
in a table are compared by cosine on the original values.

Equal vectors are one entry with a weight. A full cell of a table is divided into
blocks, and each pair of blocks is a unit of work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.tables import bounded_sample, for_tasks, settled

TABLES = 12
KEY_BITS = 16
BLOCK = 512


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_rotation(sample: np.ndarray, bits: int = 64, steps: int = 30) -> np.ndarray:
    """Directions (dimension, bit) whose signs are the code of a vector.

    The leading principal axes of the unit vectors in ``sample``, turned until
    turned coordinates and their signs agree best. With fewer dimensions than
    bits, further turns start elsewhere and take fewer steps, so that they differ.
    """
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]
    flat, width, rng, turns = sample @ axes, axes.shape[1], np.random.default_rng(3), []
    while len(turns) * width < bits:
        turn, _ = np.linalg.qr(rng.normal(size=(width, width)))
        for _ in range(2 if turns else steps):
            left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        turns.append(turn)
    return (axes @ np.concatenate(turns, 1))[:, :bits]


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _table_bits(bits: int) -> np.ndarray:
    """The code bits that each table looks at."""
    rng = np.random.default_rng(17)
    return np.stack([rng.permutation(bits)[:KEY_BITS] for _ in range(TABLES)])


def _compare(x: np.ndarray, y: np.ndarray, keys_x: np.ndarray, keys_y: np.ndarray, table: int, least: float) -> np.ndarray:
    """Pairs (row of x, row of y) that are near and don't meet in an earlier table."""
    near = x @ y.T >= least
    for earlier in range(table):
        near &= keys_x[:, earlier, None] != keys_y[None, :, earlier]
    return near


def _local_classes(links: np.ndarray) -> np.ndarray:
    """Smallest row that each row of a symmetric link matrix reaches."""
    found = np.arange(len(links))
    while True:
        least = np.minimum(found, np.where(links, found, len(links)).min(1, initial=len(links)))
        least = least[least]
        if (least == found).all():
            return found
        found = least


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, max_sample: int = 20_000) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): n_links, component_id, kept.

    Two vectors with the same label are linked when their cosine is ``least`` or
    more. component_id is the smallest vec_id reachable by links, itself included;
    kept marks the row of that id. Null labels and vectors that are null, zero, of
    another length than most or not finite throughout link with nothing. Rows
    without vec_id are left out, and rows that repeat another count once. A vec_id that occurs with several vectors has
    the links of all of them together. Other columns are not read.
    """
    ids = vectors.where("vec_id IS NOT NULL").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    good = ids.where(F.col("label").isNotNull() & usable("vector"))
    common = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = ids.select("vec_id").distinct()
    if common is None:
        return alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    good = good.where(F.size("vector") == common["n"]).distinct()  # a row delivered twice is no link
    kinds = settled(good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")))
    sample = bounded_sample(kinds, "id", max_sample).select("vector").toArrow()["vector"].combine_chunks()
    shared = for_tasks(vectors, fit_rotation(unit_rows(sample)))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = _table_bits(shared.value.shape[1])
        for batch in batches:
            if batch.num_rows:
                signs = unit_rows(batch["vector"]) @ shared.value >= 0
                keys = signs[:, chosen] @ (1 << np.arange(chosen.shape[1]))
                yield batch.append_column("keys", pa.FixedSizeListArray.from_arrays(keys.reshape(-1), TABLES).cast(pa.list_(pa.int64())))

    filed = settled(kinds.mapInArrow(keyed, "label " + dict(kinds.dtypes)["label"] + ", vector array<double>, id long, weight long, keys array<long>"))
    entries = filed.select("id", "label", F.posexplode("keys").alias("table", "key"))
    cells = (entries.groupBy("label", "table", "key").agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK)))
    # A row of block b goes to the units (b, b), (b, j) and (j, b) of its cell, the smaller number first.
    block = F.pmod(F.xxhash64("id", "table"), F.col("blocks"))
    units = (entries.join(cells, ["label", "table", "key"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("id", "table", "block", F.xxhash64("label", "table", "key", F.least("block", "other"), F.greatest("block", "other")).alias("unit"), "other"))
    work = (units.join(filed.select("id", "vector", "weight", "keys", "label"), "id").repartition("unit")
            .sortWithinPartitions("unit", "label", "table", "block", "id").select("unit", "table", "block", "other", "id", "vector", "weight", "keys"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "unit"):
            x, keys = unit_rows(rows["vector"]), np.array(rows["keys"].to_pylist())
            ids, weight, block = (rows[c].to_numpy() for c in ("id", "weight", "block"))
            near = _compare(x, x, keys, keys, rows["table"][0].as_py(), least)
            if (block != rows["other"].to_numpy()).any():  # two blocks: pairs inside one belong to its own unit
                near &= block[:, None] != block[None, :]
            np.fill_diagonal(near, False)
            some = near.any(1)
            if some.any():
                nearest = ids[_local_classes(near)]
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array((near @ weight)[some]), pa.array(nearest[some])], names=["id", "n", "to"])

    links = settled(work.mapInArrow(linked, "id long, n long, to long"))
    joined = connected_components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = (kinds.join(counts, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "id").alias("component")))
    per_id = good.join(found, ["label", "vector"]).groupBy("vec_id").agg(F.sum("n").alias("n"), F.min("component").alias("component"))
    return (alone.join(per_id, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each value of ``key`` together, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            part = batch.slice(a, b - a)
            if held and held[-1][key][0].as_py() != keys[a]:
                yield pa.concat_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.concat_batches(held)
