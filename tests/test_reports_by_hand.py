"""The eight reports and the code pairs on a few rows, with results worked out by hand."""

import datetime as dt

import pytest

from claimflow.plans import analytics, reports
from claimflow.plans.tables import ClaimsTables


def day(text):
    return dt.date.fromisoformat(text) if text else None


@pytest.fixture(scope="module")
def tables(spark):
    claims = spark.createDataFrame([
        ("c1", "p1", "u1", day("2023-01-10"), 100.0, "Health", "Asia", 30, "Male", day("2022-01-01"), day("2023-01-01")),
        ("c2", "p1", "u1", day("2023-03-01"), 300.0, "Dental", "Asia", 30, "Male", day("2022-01-01"), day("2023-01-01")),
        ("c3", "p2", "u2", day("2023-02-01"), 500.0, "Health", "Asia", None, "female", day("2020-02-29"), day("2021-02-28")),
        ("c4", "p9", "u3", day("2023-04-01"), 50.0, "Travel", "Europe", 65, "Female", day("2023-01-01"), day("2023-01-01")),
    ], "claim_id string, policy_id string, customer_id string, claim_date date, claim_amount double, claim_type string, region string, "
       "customer_age int, customer_gender string, policy_start_date date, policy_end_date date")
    payments = spark.createDataFrame([
        ("y1", "c1", day("2023-01-20"), 60.0, "Paid"), ("y2", "c1", day("2023-01-30"), 40.0, "Pending"),
        ("y3", "c2", day("2023-02-27"), 300.0, "Rejected"), ("y4", "c3", day("2023-03-05"), 500.0, "Paid"),
        ("y5", "c9", day("2023-05-01"), 10.0, "Paid"),
    ], "payment_id string, claim_id string, payment_date date, payment_amount double, payment_status string")
    policies = spark.createDataFrame([
        ("p1", "u1", 1000.0, "Monthly", None), ("p2", "u2", 5000.0, "Annual", None),
        ("p3", "u4", 2500.0, "Quarterly", None), ("p4", "u5", None, "Annual", None),
    ], "policy_id string, customer_id string, premium_amount double, payment_frequency string, last_payment_date date")
    details = spark.createDataFrame([
        ("c1", "Dental Cleaning", day("2023-01-05"), "A", "USA"), ("c2", "Fracture", day("2023-03-05"), "B", "USA"),
        ("c3", "Diabetes", None, "A", "USA"),
    ], "claim_id string, diagnosis string, service_date date, provider string, country string")
    codes = spark.createDataFrame([
        (1, "c1", "A"), (2, "c1", "B"), (3, "c1", "B"), (4, "c2", "B"), (5, "c2", "A"), (6, "c3", "A"), (7, "c3", "B"), (8, "c3", "C"), (9, "c4", "C"),
    ], "code_id long, claim_id string, procedure_code string")
    return ClaimsTables({
        "claims_master": lambda *_: claims, "claims_payment": lambda *_: payments, "policy_premium": lambda *_: policies,
        "claim_details": lambda *_: details, "procedure_codes": lambda *_: codes})


def column(rows, name):
    return [r[name] for r in rows]


def near(*values):
    return pytest.approx(values, abs=0.005)


def test_fraud_features(tables):
    rows = reports.fraud_features(tables).collect()
    assert column(rows, "claim_id") == ["c3", "c2", "c1", "c1"]
    assert tuple(column(rows, "claim_amount_discrepancy")) == near(266.667, 0, 133.333, 133.333)
    assert tuple(column(rows, "provider_claim_amount_deviation")) == near(-16.667, 50, -16.667, -16.667)
    assert [bool(x) for x in column(rows, "is_claim_type_and_diagnosis_mismatch")] == [False, True, True, True]
    assert [bool(x) for x in column(rows, "is_claim_date_before_service_date")] == [False, True, False, False]
    assert rows[0]["age_group"] == "65+"
    assert column(rows, "annual_premium_amount") == [5000, 12000, 12000, 12000]
    counts = [(r.no_of_payments_completed, r.no_of_payments_pending, r.no_of_payments_rejected) for r in rows]
    assert counts == [(1, 0, 0), (1, 1, 1), (1, 1, 1), (1, 1, 1)]


def test_customer_retention(tables):
    first, second = reports.customer_retention(tables).collect()
    assert (first.customer_id, first.total_claims, first.total_claim_amount, first.distinct_claim_types) == ("u1", 3, 500, 2)
    assert (first.days_between_first_and_last_claim, first.days_since_policy_start_to_last_claim, first.policy_duration_in_days) == (50, 424, 365)
    assert tuple(map(float, (first.paid_claim_ratio, first.pending_claim_ratio, first.rejected_claim_ratio))) == near(0.33, 0.33, 0.33)
    assert (second.customer_id, second.total_claims, float(second.paid_claim_ratio)) == ("u2", 1, 1.0)


def test_processing_time(tables):
    rows = reports.processing_time(tables).collect()
    assert column(rows, "processing_time_days") == [32, 20, 10, -2]
    r = rows[0]
    assert (r.avg_processing_time_days, r.median_processing_time_days, r.std_dev_processing_time_days) == near(15, 15, 14.468)


def test_processing_time_by_region(tables):
    health, dental = reports.processing_time_by_region(tables).collect()
    assert (health.claim_type, health.region, health.total_claims) == ("Health", "Asia", 3)
    assert (health.avg_processing_time_days, health.median_processing_time_days, health.std_dev_processing_time_days,
            health.avg_claim_amount) == near(20.667, 20, 11.015, 233.333)
    assert (dental.claim_type, dental.total_claims, dental.avg_processing_time_days, dental.std_dev_processing_time_days) == ("Dental", 1, -2, None)


def test_policy_segments(tables):
    male, female = reports.policy_segments(tables).collect()
    assert (male.region, male.customer_age_group, male.customer_gender, male.premium_amount_class, male.payment_frequency) == (
        "Asia", "19-30", "Male", "1000-2500", "Monthly")
    assert (male.number_of_policies, male.total_claim_amount, float(male.claim_to_premium_ratio)) == (2, 400, 0.2)
    assert (female.customer_age_group, female.customer_gender, female.premium_amount_class, female.number_of_policies) == ("65+", "female", "2500-5000", 1)
    assert float(female.claim_to_premium_ratio) == 0.1


def test_regional_insights(tables):
    health, dental, travel = reports.regional_insights(tables).collect()
    assert (health.claim_type, health.total_claims, health.total_claim_amount, float(health.percentage_of_total_claims)) == ("Health", 3, 700, 75)
    assert (health.total_pending_claim_amount, health.total_paid_claim_amount, health.total_policy_premium_amount) == (40, 560, 29000)
    assert health.average_policy_duration == pytest.approx(2 / 3)
    assert (health.no_of_male_customers, health.no_of_female_customers) == (2, 0)
    assert (dental.total_claims, dental.total_rejected_claim_amount, dental.total_policy_premium_amount) == (1, 300, 12000)
    assert (travel.region, float(travel.percentage_of_total_claims), travel.total_paid_claim_amount, travel.total_policy_premium_amount) == (
        "Europe", 100, 0, None)


def test_premium_reports(tables):
    quartiles = [(r.premium_bucket[:2], r.policy_count, r.avg_premium) for r in reports.premium_quartiles(tables).collect()]
    assert quartiles == [("Q1", 1, 1000), ("Q2", 1, 2500), ("Q4", 2, 5000)]
    ranges = [(r.premium_bucket, r.policy_count, r.avg_premium) for r in reports.premium_ranges(tables).collect()]
    assert ranges == [("1000-2500", 2, 1750), ("2500-5000", 1, 5000), ("Unknown", 1, None)]


def test_procedure_code_pairs(tables):
    assert [tuple(r) for r in analytics.procedure_code_pairs(tables).collect()] == [("A", "B", 3, 0.75)]


def test_reports_read_only_columns_they_need(spark, data_dir):
    plan = reports.processing_time(ClaimsTables.from_feeds(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "claim_date" in plan
    scans = [line for line in plan.splitlines() if "Relation" in line]
    wanted = [line for line in plan.splitlines() if "Project" in line]
    assert scans and not any("customer_gender#" in line or "payment_amount#" in line for line in wanted)
