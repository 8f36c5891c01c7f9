"""The eight standing reports over the loaded claims tables.

Every report is a function of ``ClaimsTables`` returning a lazy DataFrame.
Shared shapes:

* payments joined to their claim, and a claim to its policy: many-to-one joins
  where one claim or policy may hold a large share of all rows. They are plain
  joins, whose oversized partitions Spark's adaptive execution splits;
* statistics over all rows are scalar subqueries (computed once, no cross
  join); statistics per group are ``groupBy`` aggregates with partial
  aggregation, joined back where rows need them.

Exact medians use Spark's ``percentile`` aggregate, whose buffer is a map
from distinct value to count: for day counts its size is bounded by the
number of distinct days, not by the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.features import (
    age_band,
    count_share,
    days_between,
    diagnosis_mismatch,
    duration_band,
    premium_band,
    two_place_ratio,
    whole_years_between,
)
from claimflow.operators.percentile import exact_percentiles
from claimflow.plans.load import (
    CLAIM_DETAILS_COLUMNS,
    CLAIMS_MASTER_COLUMNS,
    CLAIMS_PAYMENT_COLUMNS,
    POLICY_PREMIUM_COLUMNS,
)
from claimflow.plans.tables import ClaimsTables
from claimflow.store import written_once

# Stand-in key so that a null customer forms one group in joins.
NULL_GROUP = "\u0000"


def claims(t: ClaimsTables, *columns: str) -> DataFrame:
    return t.select("claims_master", *(columns or CLAIMS_MASTER_COLUMNS))


def payments(t: ClaimsTables, *columns: str) -> DataFrame:
    return t.select("claims_payment", *(columns or CLAIMS_PAYMENT_COLUMNS))


def policies(t: ClaimsTables, *columns: str) -> DataFrame:
    return t.select("policy_premium", *(columns or POLICY_PREMIUM_COLUMNS))


def details(t: ClaimsTables, *columns: str) -> DataFrame:
    return t.select("claim_details", *(columns or CLAIM_DETAILS_COLUMNS))


def payments_with_claims(t: ClaimsTables, pay: DataFrame, clm: DataFrame) -> DataFrame:
    """Inner join of payment rows to one-row-per-claim rows on claim_id."""
    return pay.join(clm, "claim_id")


def claims_with_policies(t: ClaimsTables, rows: DataFrame, pol: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows carrying policy_id to one-row-per-policy rows."""
    return rows.join(pol, "policy_id", how)


def claims_left_join_payments(t: ClaimsTables, clm: DataFrame, pay: DataFrame) -> DataFrame:
    """Claims left-joined to their payments, with claims unique on the left.

    Written as matched pairs plus claims without any payment: the payments of
    one claim can only be divided between tasks in an inner join.
    """
    matched = payments_with_claims(t, pay, clm)
    paid_ids = pay.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    unmatched = clm.join(paid_ids, "claim_id", "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


# ---------------------------------------------------------------- fraud features

FRAUD_FEATURE_COLUMNS = (
    "claim_id", "customer_id", "claim_date", "claim_amount", "claim_type", "region",
    "customer_age", "customer_gender", "policy_start_date", "policy_end_date", "payment_date",
    "payment_amount", "payment_status", "diagnosis", "provider", "service_date", "premium_amount",
    "payment_frequency", "last_payment_date", "is_claim_type_and_diagnosis_mismatch", "age_group",
    "annual_premium_amount", "no_of_payments_completed", "no_of_payments_pending",
    "no_of_payments_rejected", "is_claim_date_before_service_date", "policy_duration_in_days",
    "claim_amount_discrepancy", "provider_claim_amount_deviation",
)


def fraud_base(t: ClaimsTables) -> DataFrame:
    """Payments with their claim, claim details and the claim's policy (all inner).

    Here and below, policies join the claims before the payments do, of which there are more.
    """
    insured = claims_with_policies(t, claims(t), policies(t).drop("customer_id"))
    return payments_with_claims(t, payments(t).drop("payment_id"), insured.join(details(t), "claim_id"))


def fraud_features(t: ClaimsTables) -> DataFrame:
    """Fraud indicators for every payment whose claim has details and a policy, largest claims first."""
    # The payments of one claim tie in amount; further columns let the sort divide them.
    return fraud_rows(t).orderBy(F.desc_nulls_first("claim_amount"), "claim_id", "payment_date", "payment_amount")


def fraud_rows(t: ClaimsTables) -> DataFrame:
    """The rows of ``fraud_features`` in any order.

    Customer payment counts and the peer means are computed over all base
    rows, before rows with a null claim type, region or provider are left
    out of the output. The joined rows have four readers and are written once.
    """
    base = written_once(fraud_base(t), "payments-in-context").withColumn("_cust", F.coalesce(F.col("customer_id").cast("binary"), F.lit(NULL_GROUP).cast("binary")))

    status_counts = base.groupBy("_cust").agg(
        F.count_if(F.col("payment_status") == "Paid").alias("no_of_payments_completed"),
        F.count_if(F.col("payment_status") == "Pending").alias("no_of_payments_pending"),
        F.count_if(F.col("payment_status") == "Rejected").alias("no_of_payments_rejected"),
    )
    type_region_mean = (base.groupBy("claim_type", "region")
                        .agg(F.avg("claim_amount").alias("_type_region_mean")))
    provider_mean = base.groupBy("provider").agg(F.avg("claim_amount").alias("_provider_mean"))
    overall_mean = base.agg(F.avg("claim_amount")).scalar()

    rows = base.join(status_counts, "_cust")
    rows = (rows.filter(F.col("claim_type").isNotNull() & F.col("region").isNotNull()
                        & F.col("provider").isNotNull())
            .join(type_region_mean, ["claim_type", "region"], "inner")
            .join(provider_mean, ["provider"], "inner"))

    premium = F.col("premium_amount")
    return rows.select(
        *[c for c in FRAUD_FEATURE_COLUMNS[:19]],
        diagnosis_mismatch("claim_type", "diagnosis").alias("is_claim_type_and_diagnosis_mismatch"),
        age_band("customer_age").alias("age_group"),
        F.coalesce(F.when(F.col("payment_frequency") == "Monthly", premium * 12).otherwise(premium),
                   F.lit(0.0)).alias("annual_premium_amount"),
        "no_of_payments_completed",
        "no_of_payments_pending",
        "no_of_payments_rejected",
        F.coalesce(F.col("service_date") > F.col("claim_date"), F.lit(False))
        .alias("is_claim_date_before_service_date"),
        F.nullif(days_between("policy_end_date", "policy_start_date"), F.lit(0))
        .alias("policy_duration_in_days"),
        F.abs(F.col("claim_amount") - F.col("_type_region_mean")).alias("claim_amount_discrepancy"),
        (F.col("_provider_mean") - overall_mean).alias("provider_claim_amount_deviation"),
    )


# ---------------------------------------------------------------- customer retention

def customer_retention(t: ClaimsTables) -> DataFrame:
    """Claim history per claim customer over payments joined to claims and policies."""
    insured = claims_with_policies(t, claims(
        t, "claim_id", "policy_id", "customer_id", "claim_date", "claim_amount", "claim_type", "policy_start_date", "policy_end_date"),
        policies(t, "policy_id", "premium_amount")).drop("policy_id")
    rows = payments_with_claims(t, payments(t, "claim_id", "payment_status"), insured)
    status = F.col("payment_status")
    agg = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(status == "Paid").alias("total_paid_claims"),
        F.count_if(status == "Rejected").alias("total_rejected_claims"),
        F.count_if(status == "Pending").alias("total_pending_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.avg("claim_amount").alias("avg_claim_amount"),
        F.max("claim_date").alias("last_claim_date"),
        F.min("claim_date").alias("first_claim_date"),
        F.avg("premium_amount").alias("avg_premium_amount"),
        F.count_distinct("claim_type").alias("distinct_claim_types"),
        F.min("policy_start_date").alias("_first_start"),
        F.max("policy_end_date").alias("_last_end"),
    )
    total = F.col("total_claims")
    return agg.select(
        "customer_id", "total_claims", "total_paid_claims", "total_rejected_claims",
        "total_pending_claims", "total_claim_amount", "avg_claim_amount", "last_claim_date",
        "first_claim_date", "avg_premium_amount", "distinct_claim_types",
        days_between("last_claim_date", "first_claim_date").alias("days_between_first_and_last_claim"),
        days_between("last_claim_date", "_first_start").alias("days_since_policy_start_to_last_claim"),
        days_between("_last_end", "_first_start").alias("policy_duration_in_days"),
        count_share(F.col("total_rejected_claims"), total).alias("rejected_claim_ratio"),
        count_share(F.col("total_paid_claims"), total).alias("paid_claim_ratio"),
        count_share(F.col("total_pending_claims"), total).alias("pending_claim_ratio"),
    ).orderBy(F.asc_nulls_last("customer_id"))


# ---------------------------------------------------------------- processing time

def processing_base(t: ClaimsTables) -> DataFrame:
    """One row per payment matched to a claim, with processing_time_days."""
    rows = payments_with_claims(
        t,
        payments(t, "claim_id", "payment_date", "payment_status"),
        claims(t, "claim_id", "claim_type", "region", "claim_amount", "claim_date"),
    )
    return rows.withColumn("processing_time_days", days_between("payment_date", "claim_date"))


def _time_stats(c: Column):
    return (
        F.min(c).alias("min_processing_time_days"),
        F.max(c).alias("max_processing_time_days"),
        F.avg(c).alias("avg_processing_time_days"),
        F.median(c).alias("median_processing_time_days"),
        F.stddev_samp(c).alias("std_dev_processing_time_days"),
    )


def processing_time(t: ClaimsTables) -> DataFrame:
    """Days from claim to each payment beside the statistics over all payments."""
    base = processing_base(t)
    stats = base.agg(F.struct(*_time_stats(F.col("processing_time_days")))).scalar()
    return (base.withColumn("_s", stats)
            .select("claim_id", "claim_type", "claim_amount", "payment_date", "payment_status",
                    "claim_date", "processing_time_days",
                    F.col("_s.min_processing_time_days").alias("min_processing_time_days"),
                    F.col("_s.max_processing_time_days").alias("max_processing_time_days"),
                    F.col("_s.avg_processing_time_days").alias("avg_processing_time_days"),
                    F.col("_s.median_processing_time_days").alias("median_processing_time_days"),
                    F.col("_s.std_dev_processing_time_days").alias("std_dev_processing_time_days"))
            .orderBy(F.desc_nulls_first("processing_time_days"), "claim_id", "payment_date"))


def processing_time_by_region_from(base: DataFrame) -> DataFrame:
    c = F.col("processing_time_days")
    mn, mx, avg, med, sd = _time_stats(c)
    return (base.groupBy("claim_type", "region")
            .agg(F.count(F.lit(1)).alias("total_claims"), avg, mn, mx, med, sd,
                 F.avg("claim_amount").alias("avg_claim_amount"))
            .orderBy(F.desc_nulls_first("avg_processing_time_days")))


def processing_time_by_region(t: ClaimsTables) -> DataFrame:
    """Processing-time statistics and mean claim amount per claim type and region."""
    return processing_time_by_region_from(processing_base(t))


# ---------------------------------------------------------------- policy segments

def policy_segments(t: ClaimsTables) -> DataFrame:
    """Claim-to-premium statistics over six policy dimensions."""
    rows = claims_with_policies(
        t,
        claims(t, "policy_id", "region", "customer_age", "customer_gender", "claim_amount", "policy_start_date",
               "policy_end_date"),
        policies(t, "policy_id", "premium_amount", "payment_frequency"),
    )
    d = days_between("policy_end_date", "policy_start_date")
    keyed = rows.select(
        "region",
        age_band("customer_age").alias("customer_age_group"),
        "customer_gender",
        duration_band(d).alias("policy_duration_bucket"),
        premium_band("premium_amount").alias("premium_amount_class"),
        "payment_frequency",
        "claim_amount",
        "premium_amount",
        d.alias("_d"),
    )
    keys = ["region", "customer_age_group", "customer_gender", "policy_duration_bucket",
            "premium_amount_class", "payment_frequency"]
    agg = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("number_of_policies"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.avg("claim_amount").alias("average_claim_amount"),
        F.avg("premium_amount").alias("average_premium"),
        F.avg("_d").alias("average_policy_duration"),
    )
    return (agg.withColumn("claim_to_premium_ratio",
                           two_place_ratio(F.col("average_claim_amount"), F.col("average_premium")))
            .orderBy(*[F.asc_nulls_last(k) for k in
                       ("premium_amount_class", "policy_duration_bucket", "region", "customer_age_group")]))


# ---------------------------------------------------------------- regional insights

def regional_insights(t: ClaimsTables) -> DataFrame:
    """Volume, share, outcome amounts, subscriptions and demographics per region and type."""
    clm = claims(t, "claim_id", "policy_id", "region", "claim_type", "claim_amount", "customer_age", "customer_gender",
                 "policy_start_date", "policy_end_date")
    pay = payments(t, "claim_id", "payment_amount", "payment_status")
    clm = claims_with_policies(t, clm, policies(t, "policy_id", "premium_amount", "payment_frequency"), how="left").drop("policy_id")
    rows = claims_left_join_payments(t, clm, pay)
    status, amount, freq = F.col("payment_status"), F.col("payment_amount"), F.col("payment_frequency")
    premium = F.col("premium_amount")

    def status_sum(value: str) -> Column:
        return F.sum(F.when(status == value, amount).otherwise(F.lit(0.0)))

    agg = rows.groupBy("region", "claim_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        F.avg("claim_amount").alias("avg_claim_amount"),
        status_sum("Pending").alias("total_pending_claim_amount"),
        status_sum("Paid").alias("total_paid_claim_amount"),
        status_sum("Rejected").alias("total_rejected_claim_amount"),
        F.count_if(freq == "Annual").alias("number_of_annual_policy_subscriptions"),
        F.count_if(freq == "Monthly").alias("number_of_monthly_policy_subscriptions"),
        F.avg(whole_years_between("policy_start_date", "policy_end_date").cast("double"))
        .alias("average_policy_duration"),
        F.sum(F.when(freq == "Annual", premium).otherwise(premium * 12)).alias("total_policy_premium_amount"),
        F.avg("customer_age").alias("average_age_of_customer"),
        F.count_if(F.col("customer_gender") == "Male").alias("no_of_male_customers"),
        F.count_if(F.col("customer_gender") == "Female").alias("no_of_female_customers"),
    )
    # The aggregate has one row per (region, type); the share needs the region's
    # total, a window over that small result rather than over the claims.
    region_total = F.sum("total_claims").over(Window.partitionBy("region"))
    out = agg.select(
        "region", "claim_type", "total_claims", "total_claim_amount", "avg_claim_amount",
        count_share(F.col("total_claims"), region_total, 100, precision=5).alias("percentage_of_total_claims"),
        "total_pending_claim_amount", "total_paid_claim_amount", "total_rejected_claim_amount",
        "number_of_annual_policy_subscriptions", "number_of_monthly_policy_subscriptions",
        "average_policy_duration", "total_policy_premium_amount", "average_age_of_customer",
        "no_of_male_customers", "no_of_female_customers",
    )
    return out.orderBy(F.asc_nulls_last("region"), F.desc_nulls_first("total_claim_amount"))


# ---------------------------------------------------------------- premiums


def _premium_summary(banded: DataFrame) -> DataFrame:
    p = F.col("premium_amount")
    return (banded.groupBy("premium_bucket")
            .agg(F.count(F.lit(1)).alias("policy_count"), F.avg(p).alias("avg_premium"),
                 F.min(p).alias("min_premium"), F.max(p).alias("max_premium"))
            .orderBy(F.asc_nulls_last("premium_bucket")))


def premium_quartiles(t: ClaimsTables) -> DataFrame:
    """Premium summary per quartile band, cut at the continuous 25th/50th/75th percentiles.

    The premiums are written once, since finding the cuts reads them several times.
    """
    pol = written_once(policies(t, "premium_amount"), "premiums")
    band, p = F.lit("Q4: 76-100%"), F.col("premium_amount")
    cuts = exact_percentiles(pol, "premium_amount", [0.25, 0.5, 0.75])
    for cut, name in zip(reversed(cuts or []), ("Q3: 51-75%", "Q2: 26-50%", "Q1: 0-25%")):
        band = F.when(p <= cut, F.lit(name)).otherwise(band)
    return _premium_summary(pol.withColumn("premium_bucket", band))


def premium_ranges(t: ClaimsTables) -> DataFrame:
    """Premium summary per fixed range, null premiums reported as 'Unknown'."""
    banded = policies(t).select("premium_amount",
                                premium_band("premium_amount", null_label="Unknown").alias("premium_bucket"))
    return _premium_summary(banded)
