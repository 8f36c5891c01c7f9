"""Job entry points: each takes a SparkSession and the folder holding the raw
feeds (``claim_records``, ``payment_records``, ``premium_records`` and
``claim_documents`` as Parquet) and returns the job's result DataFrame.

Reports read the tables as the load would write them, derived here from the
feeds. Jobs that write tables (the load, its rerun, the refresh, merges and
streams) put them under the session's shared work folder, see
``claimflow.store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans import analytics, audits, etl, oversight, rejection, reports
from claimflow.plans.tables import ClaimsTables
from claimflow.sources import feeds
from claimflow.store import TableStore
from claimflow.streaming import reports as stream_reports
from claimflow.streaming import upserts


def _tables(spark: SparkSession, root: str) -> ClaimsTables:
    return ClaimsTables.from_feeds(spark, root)


# ---------------------------------------------------------------- loads

def load_claims_master(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return etl.load_table(spark, root, "claims_master", store)


def load_claims_payment(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return etl.load_table(spark, root, "claims_payment", store)


def load_policy_premium(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return etl.load_table(spark, root, "policy_premium", store)


def load_claim_details(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return etl.load_table(spark, root, "claim_details", store)


def load_procedure_codes(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return etl.load_table(spark, root, "procedure_codes", store)


# ---------------------------------------------------------------- standing reports

def fraud_features(spark: SparkSession, root: str) -> DataFrame:
    return reports.fraud_features(_tables(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_retention(_tables(spark, root))


def processing_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.processing_time(_tables(spark, root))


def processing_time_by_region(spark: SparkSession, root: str) -> DataFrame:
    return reports.processing_time_by_region(_tables(spark, root))


def policy_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.policy_segments(_tables(spark, root))


def regional_insights(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_insights(_tables(spark, root))


def premium_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.premium_quartiles(_tables(spark, root))


def premium_ranges(spark: SparkSession, root: str) -> DataFrame:
    return reports.premium_ranges(_tables(spark, root))


# ---------------------------------------------------------------- audits of the raw feeds

def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: feeds.read_feed(spark, root, name) for name in feeds.FEED_COLUMNS}


def date_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.date_parse_audit(_raw(spark, root))


def region_value_mapping(spark: SparkSession, root: str) -> DataFrame:
    return audits.region_value_mapping(_raw(spark, root))


def payment_status_mapping(spark: SparkSession, root: str) -> DataFrame:
    return audits.payment_status_mapping(_raw(spark, root))


def gender_value_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.gender_value_audit(_raw(spark, root))


def key_format_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.key_format_audit(_raw(spark, root))


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_field_profile(_raw(spark, root))


def quarantine_rejected_records(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.fresh(spark, "quarantine")
    store.replace("quarantine", audits.quarantine_rejected_records(_raw(spark, root)))
    return store.read("quarantine")


def document_field_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.document_field_audit(_raw(spark, root))


def conflicting_key_versions(spark: SparkSession, root: str) -> DataFrame:
    return audits.conflicting_key_versions(_raw(spark, root))


# ---------------------------------------------------------------- further reports and load variants

def claim_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.claim_payment_reconciliation(_tables(spark, root))


def monthly_claims_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_claims_trend(_tables(spark, root))


def policy_loss_ratio(spark: SparkSession, root: str) -> DataFrame:
    return analytics.policy_loss_ratio(_tables(spark, root))


def procedure_code_pairs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.procedure_code_pairs(_tables(spark, root))


def procedure_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.procedure_code_frequency(_tables(spark, root))


def diagnosis_mismatch_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.diagnosis_mismatch_summary(_tables(spark, root))


def provider_claim_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.provider_claim_profile(_tables(spark, root))


def top_discrepancy_claims(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_discrepancy_claims(_tables(spark, root))


def open_claims_aging(spark: SparkSession, root: str) -> DataFrame:
    return analytics.open_claims_aging(_tables(spark, root))


def claims_outside_coverage(spark: SparkSession, root: str) -> DataFrame:
    return analytics.claims_outside_coverage(_tables(spark, root))


def customer_policy_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_policy_mismatch(_tables(spark, root))


def repeat_claim_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeat_claim_intervals(_tables(spark, root))


def payment_status_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.payment_status_history(_tables(spark, root))


def claim_settlement_times(spark: SparkSession, root: str) -> DataFrame:
    return analytics.claim_settlement_times(_tables(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.late_arrival_report(_tables(spark, root))


def claims_as_of(spark: SparkSession, root: str) -> DataFrame:
    return analytics.claims_as_of(feeds.read_claim_records(spark, root))


def merge_late_claim_files(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return analytics.merge_late_claim_files(feeds.read_claim_records(spark, root), store or TableStore.fresh(spark, "late-claims"))


def null_orphan_payment_claims(spark: SparkSession, root: str) -> DataFrame:
    return analytics.null_orphan_payment_claims(_tables(spark, root))


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orphan_key_report(_tables(spark, root))


def approx_distinct_customers_by_region(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_region(_tables(spark, root))


def approx_premium_quartile_cuts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_premium_quartile_cuts(_tables(spark, root))


def approx_processing_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_processing_time_quantiles(_tables(spark, root))


def approx_top_providers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_providers(_tables(spark, root))


def sampled_claim_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sampled_claim_audit(_tables(spark, root))


def payment_rejection_model(spark: SparkSession, root: str) -> DataFrame:
    return rejection.payment_rejection_model(_tables(spark, root))


# ---------------------------------------------------------------- oversight

def claims_master_history(spark: SparkSession, root: str) -> DataFrame:
    return oversight.claims_master_history(feeds.read_claim_records(spark, root))


def load_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return oversight.load_file_reconciliation(_raw(spark, root))


def customer_link_components(spark: SparkSession, root: str) -> DataFrame:
    return oversight.customer_link_components(_tables(spark, root))


def claims_runoff_projection(spark: SparkSession, root: str) -> DataFrame:
    return oversight.claims_runoff_projection(_tables(spark, root))


def deidentified_claims_export(spark: SparkSession, root: str) -> DataFrame:
    return oversight.deidentified_claims_export(_tables(spark, root))


# ---------------------------------------------------------------- stored load

def create_claim_tables(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return etl.create_claim_tables(spark, root, store)


def claims_etl(spark: SparkSession, root: str) -> DataFrame:
    return etl.claims_etl(spark, root, runs=1)


def claims_etl_rerun(spark: SparkSession, root: str) -> DataFrame:
    return etl.claims_etl(spark, root, runs=2)


def claims_reports_refresh(spark: SparkSession, root: str) -> DataFrame:
    return etl.claims_reports_refresh(spark, root)


def duplicate_claim_candidates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.duplicate_claim_candidates(_tables(spark, root))


# ---------------------------------------------------------------- streams over the landed feed files

def stream_payment_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upserts.run_feed_upsert(spark, feeds.feed_path(root, feeds.PAYMENT_RECORDS), feeds.PAYMENT_RECORDS)


def stream_claim_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upserts.run_feed_upsert(spark, feeds.feed_path(root, feeds.CLAIM_RECORDS), feeds.CLAIM_RECORDS)


def stream_premium_upsert(spark: SparkSession, root: str) -> DataFrame:
    return upserts.run_feed_upsert(spark, feeds.feed_path(root, feeds.PREMIUM_RECORDS), feeds.PREMIUM_RECORDS)


def stream_document_ingest(spark: SparkSession, root: str) -> DataFrame:
    return upserts.run_document_ingest(spark, feeds.feed_path(root, feeds.CLAIM_DOCUMENTS))


def stream_late_payment_alerts(spark: SparkSession, root: str) -> DataFrame:
    return upserts.run_late_payment_alerts(spark, feeds.feed_path(root, feeds.PAYMENT_RECORDS))


def stream_processing_time_by_region(spark: SparkSession, root: str) -> DataFrame:
    return stream_reports.run_processing_time_by_region(spark, root)


def stream_customer_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_reports.run_customer_status_counts(spark, root)


def stream_hourly_intake_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_reports.run_hourly_intake_counts(spark, root)
