"""Per-group top-k that does not sort a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts every row
of a group in a single task; with a group holding a third of the data that
task holds a third of the data. Here the rows of each group are first split
over ``buckets`` hash buckets and only the best ``k`` of each (group,
bucket) survive; the final ranking then sorts at most ``k x buckets`` rows
per group. The result equals the single window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    bucket_by: Sequence[str], buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order).

    ``bucket_by`` names columns whose hash spreads a group's rows over
    buckets; it must be a function of the row so recomputation is stable.
    """
    groups = list(groups)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_by]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    partial = staged.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return partial.withColumn(rank_name, F.row_number().over(w2)).filter(F.col(rank_name) <= k)
