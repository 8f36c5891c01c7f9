"""History, reconciliation, customer groups, run-off and the export, by law or by hand. Hand-made rows are made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimflow import jobs
from claimflow.operators.components import link_components
from claimflow.plans import analytics, oversight
from claimflow.plans.load import CLAIMS_MASTER_COLUMNS
from claimflow.plans.tables import ClaimsTables
from claimflow.sources import feeds


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def tables(spark, **rows):
    """Claims tables of a few given rows, columns not given being null."""
    schemas = {"claims_master": "claim_id string, policy_id string, customer_id string, claim_date date, claim_amount double, claim_type string, region string, "
                                "customer_age int, customer_gender string, policy_start_date date, policy_end_date date",
               "claims_payment": "payment_id string, claim_id string, payment_date date, payment_amount double, payment_status string",
               "claim_details": "claim_id string, diagnosis string, service_date date, provider string, country string"}
    made = {name: spark.createDataFrame([tuple(r.get(c.split()[0]) for c in schema.split(", ")) for r in rows.get(name, [])], schema) for name, schema in schemas.items()}
    return ClaimsTables({name: lambda *_, df=df: df for name, df in made.items()})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_repeats_claims_as_of_any_moment(spark, data_dir, folder):
    raw = feeds.read_claim_records(spark, f"{data_dir}/{folder}")
    history = oversight.claims_master_history(raw).cache()
    arrivals = [r[0] for r in raw.select("received_at").distinct().orderBy("received_at").collect()]
    for moment in (arrivals[len(arrivals) // 4], arrivals[len(arrivals) // 2] - dt.timedelta(seconds=1), arrivals[-1]):
        at = F.lit(moment)
        valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert bag(valid.select(*CLAIMS_MASTER_COLUMNS)) == bag(analytics.claims_as_of(raw.where(F.col("received_at") <= at), dt.datetime(2100, 1, 1)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_accounts_for_every_line(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = jobs.load_file_reconciliation(spark, root).collect()
    assert all(r.lines == r.rejected + r.superseded + r.live and None not in r and min(r[2:]) >= 0 for r in got)
    loaded = ClaimsTables.from_feeds(spark, root)
    for feed, table in ((feeds.CLAIM_RECORDS, loaded.claims_master), (feeds.PAYMENT_RECORDS, loaded.claims_payment), (feeds.PREMIUM_RECORDS, loaded.policy_premium)):
        part = [r for r in got if r.source_table == feed]
        assert sum(r.lines + r.copies for r in part) == feeds.read_feed(spark, root, feed).count()
        assert sum(r.live for r in part) == table.count()


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("z", f"s{i}") for i in range(30)] + [("p", "q"), ("q", "p"), ("q", "q"), (None, "p")]
    got = {r.node: r.component for r in link_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"c{i:03}": "c000" for i in range(61)} | {n: "s0" for n in ["z", *(f"s{i}" for i in range(30))]} | {"p": "p", "q": "p"}
    assert link_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_customer_groups_equal_brute_force(spark, data_dir):
    loaded = ClaimsTables.from_feeds(spark, f"{data_dir}/sf0.001")
    holder = {r.policy_id: r.customer_id for r in loaded.policy_premium.collect()}
    claims = loaded.claims_master.collect()
    group = {c: {c} for c in [*holder.values(), *(r.customer_id for r in claims)] if c}
    for r in claims:
        a, b = r.customer_id, holder.get(r.policy_id)
        if a and b and group[a] is not group[b]:
            group[a] |= group[b]
            for member in group[b]:
                group[member] = group[a]
    got = {r.customer_id: (r.component_id, r.component_size) for r in jobs.customer_link_components(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {c: (min(g), len(g)) for c, g in group.items()}


def test_runoff_of_a_small_triangle(spark):
    claim = [{"claim_id": str(y), "claim_date": dt.date(y, 6, 1)} for y in (2021, 2023, 2024, 2025)] + [{"claim_id": "undated"}]
    paid = [("2021", 2020, 10.0), ("2021", 2021, 90.0), ("2021", 2022, 100.0), ("2021", 2024, 50.0), ("2023", 2023, 40.0), ("2023", 2024, 20.0), ("2024", 2024, 10.0),
            ("2024", 2025, 99.0), ("2025", 2025, 99.0), ("undated", 2022, 99.0)]
    rows = [{"payment_id": str(i), "claim_id": c, "payment_date": dt.date(y, 2, 1), "payment_amount": a, "payment_status": "Paid"} for i, (c, y, a) in enumerate(paid)]
    rows += [dict(rows[0], payment_status="Pending"), dict(rows[0], payment_amount=None), dict(rows[0], payment_date=None)]
    got = {(r.claim_year, r.development_year): (round(r.cumulative_paid, 6), r.projected) for r in oversight.claims_runoff_projection(tables(spark, claims_master=claim, claims_payment=rows)).collect()}
    first = 260 / 140  # both older years grew from 100 + 40 to 200 + 60
    assert got == {(2021, 0): (100, False), (2021, 1): (200, False), (2021, 2): (200, False), (2021, 3): (250, False),
                   (2023, 0): (40, False), (2023, 1): (60, False), (2023, 2): (60, True), (2023, 3): (75, True),
                   (2024, 0): (10, False), (2024, 1): (round(10 * first, 6), True), (2024, 2): (round(10 * first, 6), True), (2024, 3): (round(12.5 * first, 6), True)}


def test_export_holds_no_small_group_and_no_known_key(spark):
    people = [("Asia", 30, "Male", n) for n in range(5)] + [("Asia", 30, None, n) for n in range(4)] + [(None, None, None, n) for n in range(6)] + [("Asia", 30, None, None)]
    claim = [{"claim_id": f"claim{i}", "customer_id": n if n is None else f"{region}{gender}{n}", "region": region, "customer_age": age, "customer_gender": gender, "claim_date": dt.date(2024, 3, 9)}
             for i, (region, age, gender, n) in enumerate(people * 2)]
    t = tables(spark, claims_master=claim, claim_details=[{"claim_id": "claim0", "diagnosis": "Flu"}])
    got = oversight.deidentified_claims_export(t).collect()
    people_of = defaultdict(set)
    for r in got:
        people_of[r.region, r.age_group, r.customer_gender].add(r.customer_key)
    assert len(got) == len({r.claim_key for r in got}) == 22 and sorted(map(len, people_of.values())) == [5, 6]
    assert [r.diagnosis for r in got if r.diagnosis] == ["Flu"] and {r.claim_month for r in got} == {dt.date(2024, 3, 1)}
    again, other = ({r.claim_key for r in oversight.deidentified_claims_export(t, secret).collect()} for secret in ("one", "two"))
    assert again == {r.claim_key for r in oversight.deidentified_claims_export(t, "one").collect()} and not again & other
