"""Reports and exports for auditors, actuaries and outside analysts."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.features import age_band
from claimflow.functions.text import canonical_key
from claimflow.operators.components import link_components
from claimflow.operators.latest import VERSION_ORDER, latest_by_key
from claimflow.plans.load import CLAIMS_MASTER_COLUMNS, clean_claim_lines
from claimflow.plans.reports import claims, details, payments, policies
from claimflow.plans.tables import ClaimsTables
from claimflow.sources import feeds

FEED_KEYS = {feeds.CLAIM_RECORDS: "claim_id", feeds.PAYMENT_RECORDS: "payment_id", feeds.PREMIUM_RECORDS: "policy_id"}


def claims_master_history(raw_claims: DataFrame) -> DataFrame:
    """Every version of each claim with the period ``valid_from`` up to before ``valid_to`` (null: still valid).

    Lines that change no cleaned column open no version. At any moment the valid
    rows are claims_master as it stood then.
    """
    lines = latest_by_key(clean_claim_lines(raw_claims), ["claim_id", "received_at"], ("src_file", "src_line"), keep_order_columns=False)
    in_order = Window.partitionBy("claim_id").orderBy("received_at")
    content = F.struct(*CLAIMS_MASTER_COLUMNS)
    opened = lines.withColumn("_same", content.eqNullSafe(F.lag(content).over(in_order))).where("not _same")
    return opened.select(*CLAIMS_MASTER_COLUMNS, F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))


def load_file_reconciliation(raw: dict[str, DataFrame]) -> DataFrame:
    """Per delivered file: its lines, repeats and gaps, and how many lines are rejected, superseded or live."""
    found = None
    for feed, key in FEED_KEYS.items():
        keyed = raw[feed].select(canonical_key(key).alias("key"), *VERSION_ORDER)
        lines = keyed.groupBy("src_file", "src_line").agg(F.count("*").alias("times"), F.first("key").isNull().alias("rejected"))
        files = lines.groupBy("src_file").agg(
            F.count("*").alias("lines"), (F.sum("times") - F.count("*")).alias("copies"), (F.max("src_line") - F.count("*")).alias("missing_lines"),
            F.count_if("rejected").alias("rejected"))
        live = latest_by_key(keyed.where("key is not null"), ["key"]).groupBy("src_file").agg(F.count("*").alias("live"))
        live_lines = F.coalesce("live", F.lit(0))
        part = files.join(live, "src_file", "left").select(
            F.lit(feed).alias("source_table"), "src_file", "lines", "copies", "missing_lines", "rejected",
            (F.col("lines") - F.col("rejected") - live_lines).alias("superseded"), live_lines.alias("live"))
        found = part if found is None else found.unionByName(part)
    return found


def customer_link_components(t: ClaimsTables) -> DataFrame:
    """Groups of customers linked by claims that one made under another's policy, with each group's size."""
    holders = policies(t, "policy_id", "customer_id").withColumnRenamed("customer_id", "b").where("b is not null")
    links = claims(t, "policy_id", "customer_id").join(holders, "policy_id").select(F.col("customer_id").alias("a"), "b")
    nodes = claims(t, "customer_id").union(policies(t, "customer_id")).where("customer_id is not null").distinct()
    grouped = nodes.join(link_components(links).withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("component_id"))
    return grouped.join(grouped.groupBy("component_id").agg(F.count("*").alias("component_size")), "component_id").select("customer_id", "component_id", "component_size")


def claims_runoff_projection(t: ClaimsTables, year: int = 2024) -> DataFrame:
    """Paid amounts per claim year as they add up over the following years, projected where ``year`` isn't past yet.

    A projected amount grows from the year before as the older claim years together
    did. All but the sums per claim year and delay is work on a table of years.
    """
    paid = payments(t, "claim_id", "payment_date", "payment_amount", "payment_status").where("payment_status = 'Paid' and payment_amount is not null")
    both = paid.join(claims(t, "claim_id", "claim_date"), "claim_id").select(
        F.year("claim_date").alias("claim_year"), F.year("payment_date").alias("paid_year"), "payment_amount").where((F.col("claim_year") <= year) & (F.col("paid_year") <= year))
    delay = F.greatest(F.col("paid_year") - F.col("claim_year"), F.lit(0))
    sums = both.groupBy("claim_year", delay.alias("development_year")).agg(F.sum("payment_amount").alias("paid"))

    in_order = Window.partitionBy("claim_year").orderBy("development_year")
    years = sums.select("claim_year").distinct()
    cells = years.withColumn("first", years.agg(F.min("claim_year")).scalar()).select("claim_year", F.explode(F.sequence(F.lit(0), year - F.col("first"))).alias("development_year"))
    projected = F.col("claim_year") + F.col("development_year") > year
    known = cells.join(sums, ["claim_year", "development_year"], "left").withColumn("projected", projected).withColumn(
        "total", F.when(~projected, F.coalesce(F.sum("paid").over(in_order), F.lit(0.0))))
    pairs = known.withColumn("before", F.lag("total").over(in_order)).where("not projected and development_year > 0")
    growth = pairs.groupBy("development_year").agg(F.when(F.sum("before") == 0, 1.0).otherwise(F.sum("total") / F.sum("before")).alias("factor"))
    factors = growth.agg(F.sort_array(F.collect_list(F.struct("development_year", "factor")))).scalar()
    since = F.filter("factors", lambda f: (f["development_year"] > year - F.col("claim_year")) & (f["development_year"] <= F.col("development_year")))
    last = F.last("total", ignorenulls=True).over(in_order)
    return known.withColumn("factors", factors).withColumn("last", last).select(
        "claim_year", "development_year", F.when(projected, F.aggregate(since, F.col("last"), lambda total, f: total * f["factor"])).otherwise(F.col("total")).alias("cumulative_paid"), "projected")


def deidentified_claims_export(t: ClaimsTables, secret: str | None = None, least_customers: int = 5) -> DataFrame:
    """Claims for outside analysis: new keys, coarser attributes, none from a group of few customers.

    A group shares region, age band and gender. Keys can be computed from ids only
    with ``secret``, by default a new one for every export; pass one to get the same
    keys again. Spark's plans and logs show it, so keep them as safe as the claims.
    """
    secret = secret or secrets.token_hex(32)

    def key(kind: str, of: str) -> Column:
        inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), of), 256)
        return F.sha2(F.concat(F.lit(secret), inner), 256).alias(f"{kind}_key")

    group = ["region", "age_group", "customer_gender"]
    known = claims(t).where("customer_id is not null").withColumn("age_group", age_band("customer_age"))
    large = known.select(*group, "customer_id").distinct().groupBy(*group).count().where(F.col("count") >= least_customers).select(*(F.col(c).alias(f"_{c}") for c in group))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return known.join(large, same, "left_semi").join(details(t, "claim_id", "diagnosis"), "claim_id", "left").select(
        key("claim", "claim_id"), key("customer", "customer_id"), *group, F.trunc("claim_date", "month").alias("claim_month"), "claim_type", "claim_amount", "diagnosis")
