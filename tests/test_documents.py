"""Claim documents are parsed once, whatever is made of them."""

import json

import pytest

from claimflow.plans import etl, load
from claimflow.sources import feeds
from claimflow.store import TableStore
from claimflow.streaming import upserts

KEY = "00000000-0000-4000-8000-000000000001"
#: Made-up documents: an accepted one with codes that are no texts, and a rejected one.
BODIES = [json.dumps({"ClaimID": KEY, "Details": {"Diagnosis": "Flu", "ProcedureCodes": ["A1", None, 7, "A1"]}}), "no document"]


@pytest.fixture
def parsed(monkeypatch):
    """Calls of the parser."""
    calls, parse = [], load.parse_documents
    monkeypatch.setattr(load, "parse_documents", lambda raw: calls.append(raw) or parse(raw))
    return calls


def _documents(spark):
    return (spark.createDataFrame([(str(i), body) for i, body in enumerate(BODIES)], "doc_path string, body string")
            .selectExpr("doc_path", "body", "TIMESTAMP '2024-01-01' AS received_at"))


def _check(store, details):
    assert [(r.claim_id, r.diagnosis) for r in details.collect()] == [(KEY, "Flu")]
    assert [r.procedure_code for r in store.read_appended("procedure_codes").collect()] == ["A1", "A1"]


def test_a_stream_parses_each_document_once(spark, tmp_path, parsed):
    _documents(spark).write.parquet(str(tmp_path / "documents"))
    store = TableStore(spark, str(tmp_path / "store"))
    _check(store, upserts.run_document_ingest(spark, str(tmp_path / "documents"), store))
    assert len(parsed) == 1
    assert [r.reason for r in store.read_appended("quarantine").collect()] == ["malformed_document"]


def test_a_load_parses_each_document_once(spark, tmp_path, parsed):
    raw = {name: spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == 'received_at' else 'bigint' if c == 'src_line' else 'string'}" for c in columns))
           for name, columns in feeds.FEED_COLUMNS.items()}
    store = TableStore(spark, str(tmp_path / "store"))
    etl.run_load(spark, raw | {feeds.CLAIM_DOCUMENTS: _documents(spark)}, store)
    _check(store, store.read("claim_details"))
    assert len(parsed) == 1
    assert [r.reason for r in store.read("quarantine").collect()] == ["malformed_document"]
