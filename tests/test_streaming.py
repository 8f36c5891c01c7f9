"""Streaming upserts equal the batch load whatever the batch sizes, arrival order and restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimflow import jobs
from claimflow.sources import feeds
from claimflow.store import TableStore
from claimflow.streaming import upserts


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def land_in_pieces(spark, data_dir, feed, pieces=4):
    """Split a feed into files by arrival time; return the folder and the pieces, newest first."""
    raw = feeds.read_feed(spark, os.path.join(data_dir, "sf0.001"), feed)
    ranked = raw.withColumn("_p", F.ntile(pieces).over(Window.orderBy("received_at", "src_file", "src_line")))
    parts = [ranked.filter(F.col("_p") == i).drop("_p") for i in range(pieces, 0, -1)]
    return tempfile.mkdtemp(prefix="claimflow-landing-"), parts


def test_payment_stream_with_restart_equals_batch_load(spark, data_dir):
    landing, parts = land_in_pieces(spark, data_dir, feeds.PAYMENT_RECORDS)
    store = TableStore(spark, tempfile.mkdtemp(prefix="claimflow-stream-store-"))
    # The newest lines land first, so older versions arrive after newer ones.
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(landing, f"piece={i}"))
    upserts.run_feed_upsert(spark, landing + "/*", feeds.PAYMENT_RECORDS, store, files_per_batch=1)
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(os.path.join(landing, f"piece={i}"))
    # Restart on the same checkpoint: only the new files are read.
    got = upserts.run_feed_upsert(spark, landing + "/*", feeds.PAYMENT_RECORDS, store, files_per_batch=1)
    expected = jobs.load_claims_payment(spark, os.path.join(data_dir, "sf0.001"))
    assert rows(got) == rows(expected)
