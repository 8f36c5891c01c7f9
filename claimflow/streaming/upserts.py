"""Structured Streaming versions of the load: feeds arrive as files, tables stay current.

Each stream reads the raw feed files of a folder as they land and, per
micro-batch (``foreachBatch``), cleans the lines with the load's rules and
stores the latest version of each key it brought under the batch's id. The
table is the latest version per key over all batches, by (received_at,
src_file, src_line), so

* a line arriving out of order never overwrites a newer stored version,
* replaying a micro-batch after a restart changes nothing, and
* the final table equals the batch load over all lines, whatever the batch
  sizes and however often the query was stopped.

Progress is checkpointed under the store, so a restart neither loses nor
repeats a file. Rejected lines are appended to the store's quarantine under
the micro-batch id; a batch that is stored already is not stored again.
Procedure codes are appended the same way, exactly once per batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.functions.dates import utc_date, with_parsed_dates
from claimflow.functions.text import canonical_key, is_missing, is_valid_key
from claimflow.operators.latest import latest_by_key
from claimflow.plans import load
from claimflow.plans.load import DOCUMENT_ORDER
from claimflow.sources import feeds
from claimflow.store import TableStore, written_once

# How each delimited feed is cleaned, its key, the stored table and its columns.
FEED_SPECS = {
    feeds.PAYMENT_RECORDS: (load.clean_payment_lines, "payment_id", "claims_payment", load.CLAIMS_PAYMENT_COLUMNS),
    feeds.CLAIM_RECORDS: (load.clean_claim_lines, "claim_id", "claims_master", load.CLAIMS_MASTER_COLUMNS),
    feeds.PREMIUM_RECORDS: (load.clean_premium_lines, "policy_id", "policy_premium", load.POLICY_PREMIUM_COLUMNS),
}


def _is_file(spark: SparkSession, path: str) -> bool:
    if any(ch in path for ch in "*?["):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def feed_stream(spark: SparkSession, folder: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one feed landing in ``folder``.

    ``folder`` may also name a single Parquet file; its parent folder is then
    watched for files of that name only.
    """
    schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, folder):
        parent, name = folder.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent).select(*feeds.FEED_COLUMNS[feed])
    return reader.parquet(folder).select(*feeds.FEED_COLUMNS[feed])


def _upsert_batch(store: TableStore, feed: str) -> Callable[[DataFrame, int], None]:
    clean, key, table, _ = FEED_SPECS[feed]

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append("quarantine", load.rejected_lines(batch, feed, key), batch=f"{feed}-{batch_id}")
        store.append(table, latest_by_key(clean(batch), [key]), batch=str(batch_id))

    return handle


def current_rows(store: TableStore, feed: str) -> DataFrame | None:
    """The table of a feed as its stream has it now; None before the first batch."""
    _, key, table, _ = FEED_SPECS[feed]
    versions = store.read_appended(table)
    return None if versions is None else latest_by_key(versions, [key])


def start_feed_upsert(spark: SparkSession, folder: str, feed: str, store: TableStore,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream of one delimited feed into ``store``."""
    _, _, table, _ = FEED_SPECS[feed]
    writer = (feed_stream(spark, folder, feed, files_per_batch).writeStream
              .foreachBatch(_upsert_batch(store, feed))
              .option("checkpointLocation", f"{store.root}/_checkpoints/{table}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_table(store: TableStore, feed: str) -> DataFrame:
    return current_rows(store, feed).select(*FEED_SPECS[feed][3])


def run_feed_upsert(spark: SparkSession, folder: str, feed: str, store: TableStore | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Process every file now in ``folder`` and return the stored table."""
    store = store or TableStore.fresh(spark, f"stream-{feed}")
    start_feed_upsert(spark, folder, feed, store, files_per_batch).awaitTermination()
    return stored_table(store, feed)


# ---------------------------------------------------------------- documents

def _document_batch(store: TableStore) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = written_once(load.parse_documents(batch), "parsed-documents")
        store.append("quarantine", load.rejected_documents(parsed), batch=f"documents-{batch_id}")
        docs = load.accepted_documents(parsed).select(
            "claim_id", "diagnosis", "service_date", "provider", F.lit("USA").alias("country"), *DOCUMENT_ORDER)
        store.append("claim_details", latest_by_key(docs, ["claim_id"], DOCUMENT_ORDER), batch=str(batch_id))
        # A batch is stored once, under ids of its own.
        store.append("procedure_codes", load.procedure_code_rows(parsed).select("claim_id", "procedure_code"), batch=f"{batch_id}-codes", id_column="code_id")

    return handle


def run_document_ingest(spark: SparkSession, folder: str, store: TableStore | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Stream claim documents into claim_details (upsert) and procedure_codes (append once)."""
    store = store or TableStore.fresh(spark, "stream-documents")
    (feed_stream(spark, folder, feeds.CLAIM_DOCUMENTS, files_per_batch).writeStream
     .foreachBatch(_document_batch(store))
     .option("checkpointLocation", f"{store.root}/_checkpoints/claim_details")
     .trigger(availableNow=True).start().awaitTermination())
    return latest_by_key(store.read_appended("claim_details"), ["claim_id"], DOCUMENT_ORDER).select(*load.CLAIM_DETAILS_COLUMNS)


# ---------------------------------------------------------------- alerts

def late_payment_alerts(lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Payment lines with a valid id received more than ``late_after_days`` after their payment date."""
    df = lines.filter(~is_missing("payment_id") & is_valid_key("payment_id"))
    df = with_parsed_dates(df, {"_pd": "payment_date"})
    df = df.select("src_file", "src_line", canonical_key("payment_id").alias("payment_id"),
                   canonical_key("claim_id").alias("claim_id"), F.col("_pd").alias("payment_date"),
                   "received_at", F.datediff(utc_date("received_at"), "_pd").alias("lag_days"))
    return df.filter(F.col("lag_days") > late_after_days)


def run_late_payment_alerts(spark: SparkSession, folder: str, store: TableStore | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream payment lines, append alerts per batch id, and return each alert once."""
    store = store or TableStore.fresh(spark, "stream-alerts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        line = ["src_file", "src_line"]  # a line repeated verbatim alerts once
        alerts, stored = late_payment_alerts(batch).dropDuplicates(line), store.read_appended("late_payment_alerts")
        store.append("late_payment_alerts", alerts if stored is None else alerts.join(stored, line, "left_anti"), batch=str(batch_id))

    (feed_stream(spark, folder, feeds.PAYMENT_RECORDS, files_per_batch).writeStream
     .foreachBatch(handle)
     .option("checkpointLocation", f"{store.root}/_checkpoints/late_payment_alerts")
     .trigger(availableNow=True).start().awaitTermination())
    return store.read_appended("late_payment_alerts")
