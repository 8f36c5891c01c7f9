"""Tables that are declared before they are loaded. All rows are made up for the tests."""

import pytest
from pyspark.sql import types as T

from claimflow import jobs
from claimflow.plans.load import parse_documents
from claimflow.sources.feeds import CLAIM_DOCUMENTS
from claimflow.store import TableStore

CODES = "claim_id string, procedure_code string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_creation_and_load(spark, data_dir):
    store = TableStore.fresh(spark, "declared")
    got = jobs.create_claim_tables(spark, f"{data_dir}/odd", store).collect()
    assert len(got) == 11 + 5 + 5 + 5 + 3
    assert [(r.column_name, r.position, r.data_type, r.required) for r in got if r.table_name == "procedure_codes"] == [
        ("code_id", 1, "bigint", True), ("claim_id", 2, "string", True), ("procedure_code", 3, "string", True)]
    assert {r.table_name: r.row_count for r in got}["claims_master"] == store.read("claims_master").count() > 0


def test_a_document_may_repeat_a_field(spark):
    body = '{"ClaimID": "707c35b9-f064-4a84-a020-fb083ef0b232", "Details": {"Provider": "A", "Provider": "B"}}'
    got = parse_documents(spark.createDataFrame([("d", body, None)], "doc_path string, body string, received_at timestamp")).first()
    assert (got.reason, got.provider) == (None, "B")
