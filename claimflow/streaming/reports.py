"""Reports kept current by streams of claim, payment and document lines.

The claim and payment streams are the upserts of ``upserts``; after every
micro-batch the report is recomputed from the stored tables and written
whole as a new version, so it always reflects the latest version of every
claim and payment (a corrected payment moves between counts, a payment that
arrived before its claim joins once the claim arrives).

Intake counts are additive: each micro-batch appends its partial counts per
(feed, hour, file) under its batch id, once, and the report sums the partials.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import utc_hour_start
from claimflow.plans import reports
from claimflow.plans.tables import ClaimsTables
from claimflow.sources import feeds
from claimflow.store import TableStore
from claimflow.streaming import upserts


def _with_refresh(store: TableStore, feed: str, refresh: Callable[[TableStore], None], one_at_a_time: Lock):
    upsert = upserts._upsert_batch(store, feed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        with one_at_a_time:
            if store.exists("claims_master") and store.exists("claims_payment"):
                refresh(store)

    return handle


def _run_two_streams(spark: SparkSession, root: str, store: TableStore, refresh) -> None:
    """Run both streams together; each refreshes the report after every batch."""
    one_at_a_time = Lock()
    running = [
        upserts.feed_stream(spark, feeds.feed_path(root, feed), feed).writeStream
        .foreachBatch(_with_refresh(store, feed, refresh, one_at_a_time))
        .option("checkpointLocation", f"{store.root}/_checkpoints/{table}").trigger(availableNow=True).start()
        for feed, table in ((feeds.CLAIM_RECORDS, "claims_master"), (feeds.PAYMENT_RECORDS, "claims_payment"))]
    for query in running:
        query.awaitTermination()


def _stored_claims_and_payments(store: TableStore) -> ClaimsTables:
    return ClaimsTables({
        "claims_master": lambda *_: upserts.current_rows(store, feeds.CLAIM_RECORDS),
        "claims_payment": lambda *_: upserts.current_rows(store, feeds.PAYMENT_RECORDS),
    })


def _refresh_processing_time(store: TableStore) -> None:
    t = _stored_claims_and_payments(store)
    store.replace("reports/processing_time_by_region", reports.processing_time_by_region(t))


def run_processing_time_by_region(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Processing-time report per claim type and region, refreshed after every batch of either stream."""
    store = store or TableStore.fresh(spark, "stream-processing-time")
    _run_two_streams(spark, root, store, _refresh_processing_time)
    return store.read("reports/processing_time_by_region")


def customer_status_counts(t: ClaimsTables) -> DataFrame:
    """Paid, pending, rejected and all payments per claim customer (non-null customers only)."""
    rows = reports.payments_with_claims(t, reports.payments(t, "claim_id", "payment_status"),
                                        reports.claims(t, "claim_id", "customer_id"))
    status = F.col("payment_status")
    return (rows.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_if(status == "Paid").alias("paid_payments"),
        F.count_if(status == "Pending").alias("pending_payments"),
        F.count_if(status == "Rejected").alias("rejected_payments"),
        F.count(F.lit(1)).alias("total_payments")))


def _refresh_status_counts(store: TableStore) -> None:
    store.replace("reports/customer_status_counts", customer_status_counts(_stored_claims_and_payments(store)))


def run_customer_status_counts(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, "stream-status-counts")
    _run_two_streams(spark, root, store, _refresh_status_counts)
    return store.read("reports/customer_status_counts")


def run_hourly_intake_counts(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Lines received per feed and UTC hour, repeats included, with distinct files."""
    store = store or TableStore.fresh(spark, "stream-intake")
    for feed in (feeds.CLAIM_RECORDS, feeds.PAYMENT_RECORDS, feeds.PREMIUM_RECORDS, feeds.CLAIM_DOCUMENTS):
        file_col = "doc_path" if feed == feeds.CLAIM_DOCUMENTS else "src_file"

        def handle(batch: DataFrame, batch_id: int, feed: str = feed, file_col: str = file_col) -> None:
            partial = batch.groupBy(utc_hour_start("received_at").alias("hour_start"),
                                    F.col(file_col).alias("file")).agg(F.count(F.lit(1)).alias("n"))
            store.append("intake_partials", partial.withColumn("source_table", F.lit(feed)),
                         batch=f"{feed}-{batch_id}")

        (upserts.feed_stream(spark, feeds.feed_path(root, feed), feed).writeStream
         .foreachBatch(handle)
         .option("checkpointLocation", f"{store.root}/_checkpoints/intake-{feed}")
         .trigger(availableNow=True).start().awaitTermination())
    partials = store.read_appended("intake_partials")
    return partials.groupBy("source_table", "hour_start").agg(
        F.sum("n").alias("lines"), F.count_distinct("file").alias("distinct_files"))
