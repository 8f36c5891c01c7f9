"""Latest-version selection: the core of every upsert in the claims load.

Feeds resend corrected versions of a key. The version that wins is the one
with the greatest ordering tuple, by default (received_at, src_file,
src_line). Selection is a ``groupBy`` with ``max`` over a struct, which
Spark evaluates with partial (map-side) aggregation: a key sent a million
times is reduced inside each map task before the shuffle, so a hot key never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("received_at", "src_file", "src_line")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = VERSION_ORDER,
                  keep_order_columns: bool = True) -> DataFrame:
    """One row per key: all values of the row with the greatest ``order`` tuple.

    Rows equal in every ordering column must be copies of each other (the feeds
    promise this for (src_file, src_line)); values are taken whole, nulls
    included. The ordering columns are kept unless ``keep_order_columns`` is
    false, so a later upsert can compare versions again.
    """
    keys = list(keys)
    order = list(order)
    values = [c for c in df.columns if c not in keys and c not in order]
    # The ordering columns stand first in the greatest struct, so each is moved once.
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias("_latest"))
    return latest.select(*keys, *(F.col("_latest")[c].alias(c) for c in (values + order if keep_order_columns else values)))


def upsert_latest(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Merge a batch into stored rows: per key the later version wins.

    Both inputs carry the ordering columns. Stored keys absent from the batch
    keep their row, new keys are inserted, and a batch line older than the
    stored version never overwrites it, so replaying lines changes nothing.
    """
    if existing is None:
        return latest_by_key(batch, keys, order)
    merged = existing.unionByName(batch.select(*existing.columns))
    return latest_by_key(merged, keys, order)
