"""Readers for the raw claims feeds.

Three feeds are delimited extracts landed line by line (every field still
text) and carry ``src_file``, ``src_line`` and ``received_at``; the fourth
holds one JSON document per claim. Each reader selects only the columns the
feed defines, so later projections prune the Parquet scan further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLAIM_RECORDS = "claim_records"
PAYMENT_RECORDS = "payment_records"
PREMIUM_RECORDS = "premium_records"
CLAIM_DOCUMENTS = "claim_documents"

FILE_COLUMNS = ("src_file", "src_line", "received_at")

FEED_COLUMNS = {
    CLAIM_RECORDS: (
        "claim_id", "policy_id", "customer_id", "claim_date", "claim_amount", "claim_type",
        "region", "customer_age", "customer_gender", "policy_start_date", "policy_end_date",
    ) + FILE_COLUMNS,
    PAYMENT_RECORDS: (
        "payment_id", "claim_id", "payment_date", "payment_amount", "payment_status",
    ) + FILE_COLUMNS,
    PREMIUM_RECORDS: (
        "policy_id", "customer_id", "premium_amount", "payment_frequency", "last_payment_date",
    ) + FILE_COLUMNS,
    CLAIM_DOCUMENTS: ("doc_path", "body", "received_at"),
}


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed stored as Parquet under ``root``.

    Cleaning all columns of a feed makes methods that Java won't compile, above
    8,000 bytes. For the rest of the session, Spark then uses several smaller ones.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    return spark.read.parquet(feed_path(root, name)).select(*FEED_COLUMNS[name])


def read_claim_records(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, CLAIM_RECORDS)


def read_payment_records(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, PAYMENT_RECORDS)


def read_premium_records(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, PREMIUM_RECORDS)


def read_claim_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, CLAIM_DOCUMENTS)
