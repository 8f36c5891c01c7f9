"""How likely a pending payment is to be rejected, learnt from decided payments."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.plans.tables import ClaimsTables
from claimflow.store import work_root, written_once

CATEGORIES = ["claim_type", "region", "customer_gender", "diagnosis", "payment_frequency", "claim_and_diagnosis"]
NUMBERS = ["claim_amount", "customer_age", "payment_amount", "premium_amount", "share_of_claim", "claim_to_premium",
           "days_to_payment", "days_to_claim", "days_into_policy", "days_after_policy", "payment_month"]


def payment_features(t: ClaimsTables) -> DataFrame:
    """One row per payment of a loaded claim: what was known of it before it was decided.

    ``label`` is 1 for Rejected, 0 for Paid and null for others. Payments whose id
    ends in 0 to 3 are the hold-out.
    """
    details = t.select("claim_details", "claim_id", "diagnosis", "service_date")
    policies = t.select("policy_premium", "policy_id", "premium_amount", "payment_frequency")
    claims = t.claims_master.select(
        "claim_id", "policy_id", "claim_date", "claim_amount", "claim_type", "region", "customer_age", "customer_gender",
        "policy_start_date", "policy_end_date").join(details, "claim_id", "left").join(policies, "policy_id", "left")
    rows = t.select("claims_payment", "payment_id", "claim_id", "payment_date", "payment_amount", "payment_status").join(claims, "claim_id")
    status = F.col("payment_status")
    rows = rows.withColumns({
        "label": F.when(status == "Rejected", 1.0).when(status == "Paid", 0.0),
        "in_holdout": F.col("payment_id").rlike("[0-3]$"),
        "claim_and_diagnosis": F.concat_ws("/", "claim_type", "diagnosis"),
        "share_of_claim": F.expr("try_divide(payment_amount, claim_amount)"),
        "claim_to_premium": F.expr("try_divide(claim_amount, premium_amount)"),
        "days_to_payment": F.datediff("payment_date", "claim_date"),
        "days_to_claim": F.datediff("claim_date", "service_date"),
        "days_into_policy": F.datediff("claim_date", "policy_start_date"),
        "days_after_policy": F.datediff("claim_date", "policy_end_date"),
        "payment_month": F.month("payment_date"),
    })
    return rows.select("payment_id", "payment_status", "in_holdout", "label", *CATEGORIES, *(F.col(c).cast("double").alias(c) for c in NUMBERS))


def payment_rejection_model(t: ClaimsTables, path: str | None = None) -> DataFrame:
    """Rejection probability of every pending payment and every payment of the hold-out.

    A random forest is fitted to the decided payments outside the hold-out, of
    which both outcomes must occur, and saved at ``path`` (by default in the
    session's shared folder) as a Spark ML pipeline that takes ``payment_features``.
    Categories are hashed, so their number doesn't matter. Places that are the same in
    all payments learnt from tell nothing and are left out, since the forest holds every
    place of every payment.
    """
    rows = written_once(payment_features(t), "payment-features")
    model = Pipeline(stages=[
        FeatureHasher(inputCols=CATEGORIES + NUMBERS, outputCol="hashed", numFeatures=512),
        VarianceThresholdSelector(featuresCol="hashed", outputCol="features"),
        RandomForestClassifier(numTrees=60, maxDepth=7, minInstancesPerNode=10, seed=3),
    ]).fit(rows.where("label IS NOT NULL AND NOT in_holdout"))
    model.save(path or f"{work_root(rows.sparkSession)}/rejection-model-{uuid.uuid4().hex}")
    wanted = rows.where("in_holdout OR payment_status = 'Pending'")
    return model.transform(wanted).select("payment_id", "in_holdout", vector_to_array("probability")[1].alias("rejection_probability"))
