"""Laws and brute-force checks for the jobs that have no DuckDB statement."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimflow import jobs
from claimflow.store import TableStore
from claimflow.plans import analytics
from claimflow.plans.tables import ClaimsTables
from claimflow.sources import feeds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_of_late_files_equals_full_load(spark, root):
    raw = feeds.read_claim_records(spark, root)
    full = rows(jobs.load_claims_master(spark, root))
    for cutoff in (dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)):
        assert rows(analytics.merge_late_claim_files(raw, TableStore.fresh(spark, "late"), cutoff)) == full


def test_claims_as_of_after_last_arrival_equals_full_load(spark, root):
    raw = feeds.read_claim_records(spark, root)
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert rows(analytics.claims_as_of(raw, late)) == rows(jobs.load_claims_master(spark, root))


def test_gender_rows_add_up(spark, root):
    total = feeds.read_claim_records(spark, root).count()
    assert jobs.gender_value_audit(spark, root).agg(F.sum("rows")).first()[0] == total


def test_premium_range_counts_add_up(spark, root):
    total = jobs.load_policy_premium(spark, root).count()
    assert jobs.premium_ranges(spark, root).agg(F.sum("policy_count")).first()[0] == total


def test_canonical_region_is_a_fixed_point(spark, root):
    mapping = jobs.region_value_mapping(spark, root).collect()
    canon = {r.raw_region: r.canonical_region for r in mapping}
    for r in mapping:
        if r.canonical_region in canon:
            assert canon[r.canonical_region] == r.canonical_region


def test_top_discrepancy_matches_single_window(spark, root):
    t = ClaimsTables.from_feeds(spark, root)
    got = rows(analytics.top_discrepancy_claims(t))
    claims = (analytics.reports.fraud_features(t)
              .select("region", "claim_id", "claim_type", "claim_amount", "claim_amount_discrepancy")
              .filter(F.col("claim_amount_discrepancy").isNotNull()).dropDuplicates(["claim_id"]))
    w = Window.partitionBy("region").orderBy(F.desc("claim_amount_discrepancy"), F.asc("claim_id"))
    brute = (claims.withColumn("rank", F.row_number().over(w)).filter("rank <= 10")
             .select("region", F.col("rank").cast("int"), "claim_id", "claim_type", "claim_amount",
                     "claim_amount_discrepancy"))
    assert got == rows(brute)


def test_repeat_intervals_match_brute_force(spark, root):
    t = ClaimsTables.from_feeds(spark, root)
    got = {r.claim_id: (r.previous_claim_date, r.days_since_previous, r.claim_seq)
           for r in analytics.repeat_claim_intervals(t).collect()}
    claims = [r for r in analytics.reports.claims(t).select("claim_id", "customer_id", "claim_date").collect()
              if r.customer_id is not None and r.claim_date is not None]
    by_customer = {}
    for r in claims:
        by_customer.setdefault(r.customer_id, []).append(r.claim_date)
    assert len(got) == len(claims)
    for r in claims:
        earlier = [d for d in by_customer[r.customer_id] if d < r.claim_date]
        prev = max(earlier) if earlier else None
        gap = (r.claim_date - prev).days if prev else None
        assert got[r.claim_id] == (prev, gap, 1 + len(earlier))


def test_stratified_sample_sizes(spark, root):
    t = ClaimsTables.from_feeds(spark, root)
    sample = analytics.sampled_claim_audit(t)
    per = {(r.region, r.claim_type): (r.n, r.s) for r in
           sample.groupBy("region", "claim_type").agg(F.count("*").alias("n"), F.first("stratum_claims").alias("s")).collect()}
    sizes = {(r.region, r.claim_type): r["count"] for r in
             analytics.reports.claims(t).groupBy("region", "claim_type").count().collect()}
    assert set(per) == set(sizes)
    for k, s in sizes.items():
        assert per[k] == (min(s, 20), s)
    assert sample.select("claim_id").distinct().count() == sample.count()


def test_approx_quartile_cuts_rank_bound(spark, root):
    t = ClaimsTables.from_feeds(spark, root)
    values = sorted(r[0] for r in analytics.reports.policies(t).select("premium_amount").collect() if r[0] is not None)
    n = len(values)
    for r in analytics.approx_premium_quartile_cuts(t).collect():
        assert r["values"] == n
        positions = [i + 1 for i, v in enumerate(values) if v == r.cut]
        assert any(abs(p - r.quantile * n) <= 0.01 * n + 1 for p in positions)


def test_payment_status_history_final_equals_loaded_status(spark, root):
    t = ClaimsTables.from_feeds(spark, root)
    final = {r.payment_id: r.final_status for r in analytics.payment_status_history(t).collect()}
    loaded = {r.payment_id: r.payment_status for r in jobs.load_claims_payment(spark, root).collect()}
    assert final == loaded


def test_orphan_payment_claims_keeps_every_payment(spark, root):
    t = ClaimsTables.from_feeds(spark, root)
    out = analytics.null_orphan_payment_claims(t)
    known = {r.claim_id for r in analytics.reports.claims(t).select("claim_id").collect()}
    loaded = {r.payment_id: r.claim_id for r in jobs.load_claims_payment(spark, root).collect()}
    got = {r.payment_id: r.claim_id for r in out.collect()}
    assert got == {p: (c if c in known else None) for p, c in loaded.items()}


def test_duplicate_candidates_match_brute_force(spark, root):
    t = ClaimsTables.from_feeds(spark, root)
    got = rows(analytics.duplicate_claim_candidates(t))
    claims = [r for r in analytics.reports.claims(t).collect()
              if None not in (r.customer_id, r.claim_type, r.claim_amount, r.claim_date)]
    expected = []
    for i, a in enumerate(claims):
        for b in claims[i + 1:]:
            same = (a.customer_id, a.claim_type, a.claim_amount) == (b.customer_id, b.claim_type, b.claim_amount)
            gap = abs((a.claim_date - b.claim_date).days)
            if same and gap <= 30:
                lo, hi = sorted([a.claim_id, b.claim_id])
                expected.append((lo, hi, a.customer_id, a.claim_type, a.claim_amount, gap))
    assert got == sorted(expected)
