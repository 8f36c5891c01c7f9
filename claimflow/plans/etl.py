"""The whole load: raw feeds into the five stored claims tables.

Tables are loaded in order (claims, payments, premiums, details, codes).
Each upserted table is merged with its stored version (per key the later
version by arrival order wins, so replaying the same lines changes nothing)
and written whole as a new version; procedure codes are appended under new
ids. Rejected lines go to a quarantine table. Any
failure raises and stops the load; tables finished before it stay whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.text import with_packed_keys, with_readable_keys
from claimflow.operators.latest import VERSION_ORDER, upsert_latest
from claimflow.plans import load, reports
from claimflow.plans.audits import quarantine_rejected_records
from claimflow.plans.load import DOCUMENT_ORDER
from claimflow.plans.schema import CLAIM_TABLES, create_tables
from claimflow.plans.tables import ClaimsTables
from claimflow.sources import feeds, files
from claimflow.store import TableStore, written_once

TABLE_ORDER = ("claims_master", "claims_payment", "policy_premium", "claim_details", "procedure_codes")


def _upsert(store: TableStore, table: str, batch: DataFrame, key: str, order=VERSION_ORDER) -> None:
    existing = store.read(table)
    merged = upsert_latest(None if existing is None else with_packed_keys(existing), with_packed_keys(batch), [key], order)
    store.replace(table, with_readable_keys(merged))


def load_table(spark: SparkSession, root: str, table: str, store: TableStore | None = None) -> DataFrame:
    """Load one table from its feed under ``root`` into ``store`` and return it as stored.

    Without a store, a new one is made in the session's shared folder.
    """
    store = store or TableStore.fresh(spark, table)
    create_tables(store)
    feed = TABLE_FEEDS[table]
    LOADERS[table](feeds.read_feed(spark, root, feed), store)
    if table == "procedure_codes":
        return store.read_appended(table)
    return load.public(store.read(table), TABLE_COLUMNS[table])


def _load_claims(raw: DataFrame, store: TableStore) -> None:
    _upsert(store, "claims_master", load.clean_claim_lines(raw), "claim_id")


def _load_payments(raw: DataFrame, store: TableStore) -> None:
    _upsert(store, "claims_payment", load.clean_payment_lines(raw), "payment_id")


def _load_premiums(raw: DataFrame, store: TableStore) -> None:
    _upsert(store, "policy_premium", load.clean_premium_lines(raw), "policy_id")


def _load_details(raw: DataFrame, store: TableStore) -> None:
    docs = load.accepted_documents(raw).select(
        "claim_id", "diagnosis", "service_date", "provider", F.lit("USA").alias("country"), *DOCUMENT_ORDER)
    _upsert(store, "claim_details", docs, "claim_id", DOCUMENT_ORDER)


def _load_codes(raw: DataFrame, store: TableStore) -> None:
    store.append("procedure_codes", load.procedure_code_rows(raw).select("claim_id", "procedure_code"), id_column="code_id")


LOADERS = {"claims_master": _load_claims, "claims_payment": _load_payments, "policy_premium": _load_premiums,
           "claim_details": _load_details, "procedure_codes": _load_codes}
TABLE_FEEDS = {"claims_master": feeds.CLAIM_RECORDS, "claims_payment": feeds.PAYMENT_RECORDS,
               "policy_premium": feeds.PREMIUM_RECORDS, "claim_details": feeds.CLAIM_DOCUMENTS,
               "procedure_codes": feeds.CLAIM_DOCUMENTS}
TABLE_COLUMNS = {"claims_master": load.CLAIMS_MASTER_COLUMNS, "claims_payment": load.CLAIMS_PAYMENT_COLUMNS,
                 "policy_premium": load.POLICY_PREMIUM_COLUMNS, "claim_details": load.CLAIM_DETAILS_COLUMNS}


def run_load(spark: SparkSession, raw: dict[str, DataFrame], store: TableStore) -> None:
    """Load the raw feeds into ``store`` (creating the tables on first use).

    Documents are parsed once for the three tables that are made of them.
    """
    create_tables(store)
    raw = {**raw, feeds.CLAIM_DOCUMENTS: written_once(load.parse_documents(raw[feeds.CLAIM_DOCUMENTS]), "parsed-documents")}
    for table in TABLE_ORDER:
        LOADERS[table](raw[TABLE_FEEDS[table]], store)
    store.replace("quarantine", quarantine_rejected_records(raw))


def table_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """One row per claims table with its stored row count."""
    parts = []
    for table in TABLE_ORDER:
        df = store.read_appended(table) if table == "procedure_codes" else store.read(table)
        parts.append(df.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def claims_etl(spark: SparkSession, root: str, runs: int = 1, store: TableStore | None = None) -> DataFrame:
    """Run the load ``runs`` times into ``store`` (a new one, if not given) and report each table's rows."""
    raw = {name: feeds.read_feed(spark, root, name) for name in feeds.FEED_COLUMNS}
    store = store or TableStore.fresh(spark, "claims-load")
    for _ in range(runs):
        run_load(spark, raw, store)
    return table_counts(spark, store)


def create_claim_tables(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Declare the claims tables, load them, declare them again, and describe each column as the store has it then."""
    store = store or TableStore.fresh(spark, "claims-tables")
    create_tables(store)
    counts = claims_etl(spark, root, store=store)
    create_tables(store)
    columns = [(table, f.name, i, f.dataType.simpleString(), not f.nullable)
               for table in CLAIM_TABLES for i, f in enumerate((f for f in store.declared(table) if "version" not in f.metadata), 1)]
    return spark.createDataFrame(columns, "table_name string, column_name string, position int, data_type string, required boolean").join(counts, "table_name")


def load_files(spark: SparkSession, claims: str, payments: str, premiums: str, documents: str, store: TableStore) -> None:
    """Run the load from folders of delimited extracts and of JSON documents, one per file.

    Opening many small files takes most of the time, so each is opened once and its rows are kept for all steps.
    """
    delivered = {
        feeds.CLAIM_RECORDS: files.read_extracts(spark, claims, feeds.CLAIM_RECORDS),
        feeds.PAYMENT_RECORDS: files.read_extracts(spark, payments, feeds.PAYMENT_RECORDS),
        feeds.PREMIUM_RECORDS: files.read_extracts(spark, premiums, feeds.PREMIUM_RECORDS),
        feeds.CLAIM_DOCUMENTS: files.read_document_files(spark, documents)}
    run_load(spark, {feed: written_once(rows.hint("rebalance"), f"delivered-{feed}") for feed, rows in delivered.items()}, store)


def stored_profile(store: TableStore) -> DataFrame:
    """Rows, values and distinct values of every column of the five stored tables.

    Equal values are counted together first, so one that fills a column is no
    burden to any task.
    """
    parts = []
    for table in TABLE_ORDER:
        stored = store.read_appended(table) if table == "procedure_codes" else store.read(table)
        columns = TABLE_COLUMNS.get(table, load.PROCEDURE_CODES_COLUMNS)
        # Adding zero makes a negative zero equal to a positive one.
        texts = [(F.col(c) + 0.0 if stored.schema[c].dataType.typeName() == "double" else F.col(c)).cast("string") for c in columns]
        cells = stored.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), t.alias("value")) for c, t in zip(columns, texts)))).alias("cell"))
        counted = cells.groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n")).groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
            F.count("value").alias("distinct_values"))
        names = store.spark.createDataFrame([(table, c) for c in columns], "table_name string, column_name string")
        parts.append(names.join(counted, "column_name", "left").select("table_name", "column_name", *(
            F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("row_count", "non_null", "distinct_values"))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


REPORTS = ("fraud_features", "customer_retention", "processing_time", "processing_time_by_region",
           "policy_segments", "regional_insights", "premium_quartiles", "premium_ranges")


def claims_reports_refresh(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Run the load into ``store`` (a new one, if not given), then store each of the eight reports whole.

    Each report is written as a new version under ``reports/<name>`` only
    after the load finished; the result lists the rows each report stored.
    """
    raw = {name: feeds.read_feed(spark, root, name) for name in feeds.FEED_COLUMNS}
    store = store or TableStore.fresh(spark, "claims-refresh")
    run_load(spark, raw, store)
    tables = ClaimsTables.from_store(store, packed_keys=True)
    parts = []
    for name in REPORTS:
        store.replace(f"reports/{name}", with_readable_keys(getattr(reports, name)(tables)))
        stored = store.read(f"reports/{name}")
        parts.append(stored.agg(F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
