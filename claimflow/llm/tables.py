"""Reading corpus tables, and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or a folder in the warehouse where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/work").rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def on_columns(docs: DataFrame, used: Iterable[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` changed by ``change``, which sees only the columns ``used``.

    The other columns go along in one struct, so that whatever columns ``change``
    adds for itself replace none of them.
    """
    column = {c: F.col(f"`{c}`") for c in docs.columns}
    others = [c for c in docs.columns if c not in set(used)]
    if not others:
        return change(docs).select(*column.values())
    seen = docs.select(*(column[c] for c in docs.columns if c not in others), F.struct(*(column[c] for c in others)).alias("others"))
    return change(seen).select(*(F.col("others").getField(c).alias(c) if c in others else column[c] for c in docs.columns))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept out of training: crc32 of the id's text leaves remainder 1 by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if fewer), picked by a hash of ``key``.

    The same table always gives the same sample, whatever its partitioning.
    """
    total = df.count()
    if total <= rows:
        return df
    cut = int(rows / total * 2**31)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(2**31)) < cut)


def narrow_batches(df: DataFrame) -> None:
    """Give Python tasks few rows at a time, for the rest of the session.

    Texts are long; with Spark's default of 10,000 rows a batch would take too
    much of an executor's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def for_tasks(df: DataFrame, value: Any) -> Broadcast:
    """``value`` for the Python tasks over ``df``."""
    narrow_batches(df)
    return df.sparkSession.sparkContext.broadcast(value)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches in slices, so that a task holds the results of few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
