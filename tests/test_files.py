"""The load from delimited extracts and JSON documents."""

import json

import pytest

from claimflow.plans import etl
from claimflow.store import TableStore

KEYS = [f"00000000-0000-4000-8000-00000000000{i}" for i in range(4)]


@pytest.fixture
def delivered(tmp_path):
    """Made-up extracts with three different headers, and two documents."""
    for name in ("claims/north", "payments", "premiums", "documents/2023"):
        (tmp_path / name).mkdir(parents=True)
    (tmp_path / "claims/a.csv").write_text(f'ClaimID,Region,ClaimType,ClaimAmount\n{KEYS[0]},Asia,"Health, ""basic""\nplan",10\n{KEYS[1]},Europe,Dental,5\n')
    (tmp_path / "claims/b +1.csv").write_text(f"claim_amount,note,CLAIM_ID\n7.5,x,{KEYS[1]}\n8.5,y,{KEYS[1]}\n1,z,N/A\n")
    (tmp_path / "claims/north/c.csv").write_text(f"customer_gender,claim_id\nMale,{KEYS[2]}\n")
    (tmp_path / "claims/empty.csv").write_text("")
    (tmp_path / "payments/a.csv").write_text(f"PaymentID,ClaimID,PaymentStatus\n{KEYS[3]},{KEYS[0]},paid\n")
    (tmp_path / "premiums/a.csv").write_text("PolicyID,PremiumAmount\n")
    (tmp_path / "documents/2023/1.json").write_text(json.dumps(
        {"ClaimID": KEYS[0], "Details": {"Diagnosis": "Flu", "ProcedureCodes": ["A1", "B2"]}}, indent=2))
    (tmp_path / "documents/2.json").write_text("not a document")
    return tmp_path


def test_files_with_differing_headers_load_into_the_claims_tables(spark, delivered):
    store = TableStore(spark, str(delivered / "store"))
    etl.load_files(spark, *(str(delivered / name) for name in ("claims", "payments", "premiums", "documents")), store)
    claims = store.read("claims_master").orderBy("claim_id").select("claim_id", "claim_type", "claim_amount", "region", "customer_gender").collect()
    assert [tuple(c) for c in claims] == [
        (KEYS[0], 'Health, "basic"\nplan', 10.0, "Asia", None), (KEYS[1], None, 8.5, None, None), (KEYS[2], None, None, None, "Male")]
    assert [r.payment_status for r in store.read("claims_payment").collect()] == ["Paid"]
    assert sorted(r.procedure_code for r in store.read_appended("procedure_codes").collect()) == ["A1", "B2"]
    assert sorted(r.reason for r in store.read("quarantine").collect()) == ["malformed_document", "missing_key"]

    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in etl.stored_profile(store).collect()}
    assert profile["claims_master", "claim_amount"] == (3, 2, 2)
    assert profile["policy_premium", "policy_id"] == (0, 0, 0)
    assert profile["procedure_codes", "claim_id"] == (2, 2, 1)
