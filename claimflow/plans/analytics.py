"""Further claims reports and load variants over the loaded tables.

Design rules used throughout:

* aggregate the many side before joining (payments per claim, claims per
  policy), so a claim with a huge number of payments is reduced by partial
  aggregation before any shuffle and the join is one-to-one;
* windows run over aggregated rows (per customer and day, per claim type
  and month), never over all raw rows of a possibly hot group;
* per-group top-k and stratified samples use ``top_k_per_group``.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import utc_date, with_parsed_dates
from claimflow.functions.features import days_between, diagnosis_mismatch
from claimflow.operators.latest import VERSION_ORDER, upsert_latest
from claimflow.operators.topk import top_k_per_group
from claimflow.plans import load, reports
from claimflow.plans.tables import ClaimsTables
from claimflow.store import TableStore
from claimflow.sources.feeds import CLAIM_RECORDS, PAYMENT_RECORDS


def _status_count(value: str) -> Column:
    return F.count_if(F.col("payment_status") == value)


def _status_sum(value: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("payment_status") == value, F.col("payment_amount"))), F.lit(0.0))


def claim_payment_reconciliation(t: ClaimsTables) -> DataFrame:
    """Per claim: payments by outcome and the amount still outstanding."""
    per_claim = reports.payments(t).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("payments"),
        _status_sum("Paid").alias("paid_amount"),
        _status_sum("Pending").alias("pending_amount"),
        _status_sum("Rejected").alias("rejected_amount"),
        F.count_if(~F.coalesce(F.col("payment_status").isin("Paid", "Pending", "Rejected"), F.lit(False)))
        .alias("other_status_payments"),
    )
    rows = reports.claims(t, "claim_id", "claim_amount").join(per_claim, "claim_id", "left")
    zero = F.lit(0.0)
    return rows.select(
        "claim_id", "claim_amount",
        F.coalesce("payments", F.lit(0).cast("bigint")).alias("payments"),
        F.coalesce("paid_amount", zero).alias("paid_amount"),
        F.coalesce("pending_amount", zero).alias("pending_amount"),
        F.coalesce("rejected_amount", zero).alias("rejected_amount"),
        F.coalesce("other_status_payments", F.lit(0).cast("bigint")).alias("other_status_payments"),
        (F.col("claim_amount") - F.coalesce("paid_amount", zero)).alias("outstanding_amount"),
    )


def monthly_claims_trend(t: ClaimsTables) -> DataFrame:
    """Monthly claim counts and amounts per claim type, running totals and the year-earlier month."""
    monthly = (reports.claims(t).filter(F.col("claim_date").isNotNull())
               .withColumn("claim_month", F.trunc("claim_date", "month"))
               .groupBy("claim_month", "claim_type")
               .agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("total_claim_amount"),
                    F.avg("claim_amount").alias("avg_claim_amount")))
    running = Window.partitionBy("claim_type").orderBy("claim_month").rowsBetween(Window.unboundedPreceding, 0)
    monthly = monthly.withColumn("cumulative_claims", F.sum("claims").over(running))
    prior = monthly.select(F.add_months("claim_month", 12).alias("_m"), F.col("claim_type").alias("_t"),
                           F.col("claims").alias("_prior"))
    cond = (F.col("claim_month") == F.col("_m")) & F.col("claim_type").eqNullSafe(F.col("_t"))
    return monthly.join(prior, cond, "left").select(
        "claim_month", "claim_type", "claims", "total_claim_amount", "avg_claim_amount",
        "cumulative_claims", F.coalesce("_prior", F.lit(0).cast("bigint")).alias("prior_year_claims"))


def policy_loss_ratio(t: ClaimsTables) -> DataFrame:
    """Per policy: its claims, their total amount and claimed amount over premium."""
    per_policy = reports.claims(t).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("total_claim_amount"))
    rows = reports.policies(t).join(per_policy, "policy_id", "left")
    total = F.coalesce("total_claim_amount", F.lit(0.0))
    return rows.select(
        "policy_id", "customer_id", "premium_amount", "payment_frequency",
        F.coalesce("claims", F.lit(0).cast("bigint")).alias("claims"),
        total.alias("total_claim_amount"),
        (total / F.nullif(F.col("premium_amount"), F.lit(0.0))).alias("loss_ratio"),
    )


def procedure_code_frequency(t: ClaimsTables) -> DataFrame:
    """How often each code is billed per claim type, with the amount of the claims carrying it."""
    rows = t.procedure_codes.select("claim_id", "procedure_code").join(
        reports.claims(t, "claim_id", "claim_type", "claim_amount"), "claim_id", "inner")
    per_claim = rows.groupBy("procedure_code", "claim_type", "claim_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("claim_amount").alias("_amount"))
    return per_claim.groupBy("procedure_code", "claim_type").agg(
        F.sum("_rows").alias("code_rows"), F.count(F.lit(1)).alias("claims"),
        F.sum("_amount").alias("total_claim_amount"))


def procedure_code_pairs(t: ClaimsTables, min_claims: int = 2) -> DataFrame:
    """Codes billed together on at least ``min_claims`` claims, with their share of all claims that have a code.

    Claims with the same set of codes are counted together before sets are expanded into pairs.
    """
    by_claim = t.procedure_codes.groupBy("claim_id").agg(F.sort_array(F.collect_set("procedure_code")).alias("codes"))
    by_set = by_claim.groupBy("codes").agg(F.count("*").alias("claims"))
    first = by_set.select("codes", "claims", F.posexplode("codes").alias("place", "code_a"))
    pairs = first.select("code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("code_b"), "claims")
    total = by_set.agg(F.sum("claims")).scalar()
    return (pairs.groupBy("code_a", "code_b").agg(F.sum("claims").alias("claims")).where(F.col("claims") >= min_claims)
            .withColumn("support", F.col("claims") / total))


def _claims_with_details(t: ClaimsTables) -> DataFrame:
    return reports.claims(t).join(reports.details(t), "claim_id", "inner")


def diagnosis_mismatch_summary(t: ClaimsTables) -> DataFrame:
    rows = _claims_with_details(t).withColumn("_m", diagnosis_mismatch("claim_type", "diagnosis"))
    return rows.groupBy("claim_type", "diagnosis").agg(
        F.count(F.lit(1)).alias("claims"), F.count_if("_m").alias("mismatched"),
        (F.count_if("_m") / F.count(F.lit(1))).alias("mismatch_share"),
        F.avg("claim_amount").alias("avg_claim_amount"))


def provider_claim_profile(t: ClaimsTables) -> DataFrame:
    """Per provider: claims, amounts, deviation from the overall mean and fraud flag counts."""
    rows = _claims_with_details(t)
    overall = rows.agg(F.avg("claim_amount")).scalar()
    agg = rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("total_claim_amount"),
        F.avg("claim_amount").alias("avg_claim_amount"),
        F.count_if(diagnosis_mismatch("claim_type", "diagnosis")).alias("mismatch_claims"),
        F.count_if(F.col("service_date") > F.col("claim_date")).alias("service_after_claim"))
    return agg.select("provider", "claims", "total_claim_amount", "avg_claim_amount",
                      (F.col("avg_claim_amount") - overall).alias("deviation_from_overall"),
                      "mismatch_claims", "service_after_claim")


def top_discrepancy_claims(t: ClaimsTables, k: int = 10) -> DataFrame:
    """Per region, the k claims whose amount departs most from their type-region mean."""
    claims = (reports.fraud_rows(t)
              .select("region", "claim_id", "claim_type", "claim_amount", "claim_amount_discrepancy")
              .filter(F.col("claim_amount_discrepancy").isNotNull())
              .dropDuplicates(["claim_id"]))
    ranked = top_k_per_group(claims, ["region"],
                             [F.desc("claim_amount_discrepancy"), F.asc("claim_id")], k, ["claim_id"])
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "claim_id", "claim_type",
                         "claim_amount", "claim_amount_discrepancy")


def open_claims_aging(t: ClaimsTables, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Claims with no Paid or Rejected payment as of a date, with days open and pending payments."""
    d = F.lit(as_of)
    per_claim = reports.payments(t).groupBy("claim_id").agg(
        F.count_if(F.col("payment_status").isin("Paid", "Rejected")).alias("_final"),
        _status_count("Pending").alias("pending_payments"))
    rows = (reports.claims(t).filter(F.col("claim_date") <= d)
            .join(per_claim, "claim_id", "left")
            .filter(F.coalesce("_final", F.lit(0)) == 0))
    return rows.select("claim_id", "claim_type", "region", "claim_amount", "claim_date",
                       F.datediff(d, "claim_date").alias("days_open"),
                       F.coalesce("pending_payments", F.lit(0).cast("bigint")).alias("pending_payments"))


def duplicate_claim_candidates(t: ClaimsTables, window_days: int = 30) -> DataFrame:
    """Pairs of claims of one customer, type and amount at most ``window_days`` apart.

    Claims are keyed by (customer, type, amount, date bucket of
    ``window_days`` days); two claims within the window sit in the same or
    adjacent buckets, so each claim meets only its bucket and the next one
    rather than every claim of the customer. The earlier claim of a pair
    (by date, then id) is the left side, so each pair is found once.
    """
    keys = ["customer_id", "claim_type", "claim_amount"]
    c = (reports.claims(t).select("claim_id", "claim_date", *keys)
         .filter(F.col("customer_id").isNotNull() & F.col("claim_type").isNotNull()
                 & F.col("claim_amount").isNotNull() & F.col("claim_date").isNotNull())
         .withColumn("_b", F.floor(F.unix_date("claim_date") / F.lit(window_days))))
    left = c.select(*keys, "_b", F.col("claim_id").alias("_ida"), F.col("claim_date").alias("_da"))
    right = c.select(*keys, F.explode(F.array(F.col("_b"), F.col("_b") - 1)).alias("_b"),
                     F.col("claim_id").alias("_idb"), F.col("claim_date").alias("_db"))
    pairs = left.join(right, keys + ["_b"]).filter(
        ((F.col("_da") < F.col("_db")) | ((F.col("_da") == F.col("_db")) & (F.col("_ida") < F.col("_idb"))))
        & (F.datediff("_db", "_da") <= window_days))
    return pairs.select(F.least("_ida", "_idb").alias("claim_id_a"), F.greatest("_ida", "_idb").alias("claim_id_b"),
                        "customer_id", "claim_type", "claim_amount",
                        F.abs(F.datediff("_db", "_da")).alias("days_apart"))


def claims_outside_coverage(t: ClaimsTables) -> DataFrame:
    c, s, e = F.col("claim_date"), F.col("policy_start_date"), F.col("policy_end_date")
    rows = reports.claims(t).filter(c.isNotNull() & s.isNotNull() & e.isNotNull() & ((c < s) | (c > e)))
    side = F.when(c < s, F.lit("before_start")).otherwise(F.lit("after_end"))
    days = F.when(c < s, F.datediff(s, c)).otherwise(F.datediff(c, e))
    return rows.select("claim_id", "customer_id", "claim_date", "policy_start_date", "policy_end_date",
                       side.alias("side"), days.alias("days_outside"))


def customer_policy_mismatch(t: ClaimsTables) -> DataFrame:
    pol = reports.policies(t).select("policy_id", F.col("customer_id").alias("policy_customer_id"))
    rows = reports.claims_with_policies(
        t, reports.claims(t).select("claim_id", "policy_id", F.col("customer_id").alias("claim_customer_id"),
                                    "claim_amount"), pol)
    return rows.filter(F.col("claim_customer_id").isNotNull() & F.col("policy_customer_id").isNotNull()
                       & (F.col("claim_customer_id") != F.col("policy_customer_id"))).select(
        "claim_id", "policy_id", "claim_customer_id", "policy_customer_id", "claim_amount")


def repeat_claim_intervals(t: ClaimsTables) -> DataFrame:
    """Each claim's previous claim date of the same customer, gap and sequence number.

    The window runs over (customer, claim date) pairs with their claim counts,
    so a customer's window holds at most one row per distinct day.
    """
    claims = reports.claims(t).filter(F.col("customer_id").isNotNull() & F.col("claim_date").isNotNull())
    days = claims.groupBy("customer_id", "claim_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("claim_date")
    days = days.select(
        "customer_id", "claim_date",
        F.lag("claim_date").over(w).alias("previous_claim_date"),
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("bigint").alias("claim_seq"))
    rows = claims.select("claim_id", "customer_id", "claim_date").join(days, ["customer_id", "claim_date"])
    return rows.select("claim_id", "customer_id", "claim_date", "previous_claim_date",
                       days_between("claim_date", "previous_claim_date").alias("days_since_previous"),
                       "claim_seq")


def payment_status_history(t: ClaimsTables) -> DataFrame:
    """Per payment: versions sent, first and final status and their arrival times."""
    lines = load.clean_payment_lines(t.raw[PAYMENT_RECORDS])
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    agg = lines.groupBy("payment_id").agg(
        F.count_distinct("src_file", "src_line").alias("versions"),
        F.min_by("payment_status", order).alias("first_status"),
        F.max_by("payment_status", order).alias("final_status"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("final_received_at"))
    return agg.withColumn("status_changed", ~F.col("first_status").eqNullSafe(F.col("final_status")))


def claim_settlement_times(t: ClaimsTables) -> DataFrame:
    paid = reports.payments(t).filter(F.col("payment_status") == "Paid").groupBy("claim_id").agg(
        F.min("payment_date").alias("first_paid_date"), F.max("payment_date").alias("last_paid_date"),
        F.count(F.lit(1)).alias("paid_payments"),
        F.coalesce(F.sum("payment_amount"), F.lit(0.0)).alias("paid_amount"))
    rows = reports.claims(t, "claim_id", "claim_date").join(paid, "claim_id", "inner")
    return rows.select("claim_id", "claim_date", "first_paid_date", "last_paid_date",
                       days_between("first_paid_date", "claim_date").alias("days_to_first_payment"),
                       "paid_payments", "paid_amount")


def late_arrival_report(t: ClaimsTables, late_after_days: int = 30) -> DataFrame:
    """How late claim and payment lines arrive after their event date, per feed and arrival month."""
    parts = []
    for table, date_col in ((CLAIM_RECORDS, "claim_date"), (PAYMENT_RECORDS, "payment_date")):
        df = with_parsed_dates(t.raw[table].select(date_col, "received_at"), {"_event": date_col})
        parts.append(df.select(F.lit(table).alias("source_table"), "_event", "received_at"))
    # Lines without an event date are dropped by conditional counting after the
    # aggregation rather than by a filter, which Catalyst would push below the
    # staged date parsing and so evaluate the parse twice.
    lines = parts[0].unionByName(parts[1])
    received = utc_date("received_at")
    lines = lines.select("source_table", F.trunc(received, "month").alias("arrival_month"),
                         F.datediff(received, "_event").alias("_lag"))
    lag = F.col("_lag")
    agg = lines.groupBy("source_table", "arrival_month").agg(
        F.count(lag).alias("lines"), F.count_if(lag > late_after_days).alias("late_lines"),
        F.max(lag).alias("max_lag_days"), F.count_if(lag < 0).alias("negative_lag_lines"))
    return agg.filter(F.col("lines") > 0)


DEFAULT_AS_OF = dt.datetime(2022, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
DEFAULT_MERGE_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime) -> Column:
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def claims_as_of(raw_claims: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """claims_master as it stood at ``as_of``: the load over lines received by then."""
    kept = raw_claims.filter(F.col("received_at") <= _ts(as_of))
    return load.public(load.load_claims_master(kept), load.CLAIMS_MASTER_COLUMNS)


def merge_late_claim_files(raw_claims: DataFrame, store: TableStore, cutoff: dt.datetime = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """Merge lines received at or after ``cutoff`` into the stored claims_master.

    A store without that table first gets it from the lines received before. The
    merged table is a new version, so after a failed merge the old one is in force.
    """
    if store.read("claims_master") is None:
        store.replace("claims_master", load.load_claims_master(raw_claims.filter(F.col("received_at") < _ts(cutoff))))
    late = load.clean_claim_lines(raw_claims.filter(F.col("received_at") >= _ts(cutoff)))
    store.replace("claims_master", upsert_latest(store.read("claims_master"), late, ["claim_id"]))
    return load.public(store.read("claims_master"), load.CLAIMS_MASTER_COLUMNS)


def null_orphan_payment_claims(t: ClaimsTables) -> DataFrame:
    """Every payment, with claim_id blanked when no loaded claim carries it."""
    known = reports.claims(t).select("claim_id", F.lit(True).alias("_known"))
    rows = reports.payments(t).join(known, "claim_id", "left")
    return rows.select("payment_id", F.when(F.col("_known"), F.col("claim_id")).alias("claim_id"),
                       "payment_date", "payment_amount", "payment_status")


def _orphans(relation: str, child: DataFrame, ref: str, parent: DataFrame, key: str) -> DataFrame:
    refs = child.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(key).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct() \
        .withColumn("_parent", F.lit(True))
    joined = refs.join(keys, "_ref", "left")
    orphan = F.col("_parent").isNull()
    return joined.agg(
        F.lit(relation).alias("relation"), F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))


def orphan_key_report(t: ClaimsTables) -> DataFrame:
    """References whose parent row is missing, per relation of the loaded tables."""
    return (_orphans("claims_payment.claim_id->claims_master", t.claims_payment, "claim_id",
                     t.claims_master, "claim_id")
            .unionByName(_orphans("claims_master.policy_id->policy_premium", t.claims_master, "policy_id",
                                  t.policy_premium, "policy_id"))
            .unionByName(_orphans("claim_details.claim_id->claims_master", t.claim_details, "claim_id",
                                  t.claims_master, "claim_id"))
            .unionByName(_orphans("procedure_codes.claim_id->claim_details", t.procedure_codes, "claim_id",
                                  t.claim_details, "claim_id")))


# ---------------------------------------------------------------- approximate and sampled

def approx_distinct_customers_by_region(t: ClaimsTables, rsd: float = 0.01) -> DataFrame:
    """Exact claims and HyperLogLog++ estimates of distinct customers per region."""
    return reports.claims(t).groupBy("region").agg(
        F.count(F.lit(1)).alias("claims"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))


def approx_premium_quartile_cuts(t: ClaimsTables, accuracy: int = 10000) -> DataFrame:
    """Premium quartile cuts with rank error at most n / accuracy."""
    quantiles = [0.25, 0.5, 0.75]
    p = reports.policies(t, "premium_amount").filter(F.col("premium_amount").isNotNull())
    agg = p.agg(F.percentile_approx("premium_amount", quantiles, accuracy).alias("_cuts"),
                F.count(F.lit(1)).alias("values"))
    return agg.select(F.posexplode("_cuts").alias("_i", "cut"), "values").select(
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("_i") + 1).alias("quantile"),
        "cut", "values")


def approx_processing_time_quantiles(t: ClaimsTables, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile processing times per claim type and region."""
    quantiles = [0.5, 0.9, 0.99]
    base = reports.processing_base(t).filter(F.col("processing_time_days").isNotNull())
    agg = base.groupBy("claim_type", "region").agg(
        F.percentile_approx("processing_time_days", quantiles, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("group_values"))
    return agg.select("claim_type", "region", F.posexplode("_v").alias("_i", "value"), "group_values").select(
        "claim_type", "region",
        F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("_i") + 1).alias("quantile"),
        F.col("value").cast("int").alias("value"), "group_values")


def approx_top_providers(t: ClaimsTables, share: float = 0.015) -> DataFrame:
    """Providers holding at least ``share`` of claim_details rows, with their counts.

    Counts are exact (a partial-aggregated ``groupBy``); ``share`` sits
    between the 1% floor and the 2% must-list line.
    """
    det = t.claim_details.select("provider")
    n = det.agg(F.count(F.lit(1))).scalar()
    counts = det.filter(F.col("provider").isNotNull()).groupBy("provider").agg(
        F.count(F.lit(1)).alias("estimated_claims"))
    return counts.filter(F.col("estimated_claims") >= n * F.lit(share))


def sampled_claim_audit(t: ClaimsTables, per_stratum: int = 20, seed: int | None = None) -> DataFrame:
    """A uniform random sample of min(s, 20) claims from each (region, claim type) stratum.

    Claims are ordered by a seeded hash of their id, which makes every subset
    of m claims equally likely; each call draws a new seed unless one is given; the m smallest per stratum are kept with a
    two-stage top-k, so no stratum is sorted whole in one task.
    """
    seed = random.getrandbits(62) if seed is None else seed
    claims = reports.claims(t, "claim_id", "region", "claim_type", "claim_amount", "claim_date")
    sizes = claims.groupBy("region", "claim_type").agg(F.count(F.lit(1)).alias("stratum_claims"))
    keyed = claims.withColumn("_h", F.xxhash64(F.lit(seed), "claim_id"))
    strata = keyed.withColumn("_s", F.struct("region", "claim_type"))
    picked = top_k_per_group(strata, ["_s"], [F.asc("_h"), F.asc("claim_id")], per_stratum, ["claim_id"])
    joined = picked.join(sizes, (picked["region"].eqNullSafe(sizes["region"]))
                         & (picked["claim_type"].eqNullSafe(sizes["claim_type"])), "inner")
    return joined.select("claim_id", picked["region"], picked["claim_type"], "claim_amount", "claim_date",
                         "stratum_claims")
