"""Cleaning rules on small hand-made values, edge cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.functions.dates import normalize_date_text, with_parsed_dates
from claimflow.functions.text import canonical_key, key_class
from claimflow.functions.values import (
    PAYMENT_STATUSES,
    REGIONS,
    clean_gender,
    parse_amount,
    parse_whole_number,
    with_prefix_canonical,
)


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def dates(spark, values, **options):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.d for r in with_parsed_dates(df, {"d": "v"}, **options).collect()]


def nearest(spark, values, vocabulary):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.c for r in with_prefix_canonical(df, "c", "v", vocabulary).collect()]


DATE_CASES = [
    ("2023-04-05", dt.date(2023, 5, 4)),      # day-first reading swaps ISO text
    ("2023-04-25", dt.date(2023, 4, 25)),     # last field above 12: read as written
    ("05/04/2023", dt.date(2023, 4, 5)),
    ("5/4/2023", dt.date(2023, 4, 5)),
    ("05-04-2023", dt.date(2023, 4, 5)),
    ("04/25/2023", dt.date(2023, 4, 25)),     # month first when day first is impossible
    ("20230405", dt.date(2023, 5, 4)),        # yyyyddMM first
    ("20230425", dt.date(2023, 4, 25)),
    ("5 April 2023", dt.date(2023, 4, 5)),
    ("5 apr 2023", dt.date(2023, 4, 5)),
    ("Apr 5, 2023", dt.date(2023, 4, 5)),
    ("APRIL 5, 2023", dt.date(2023, 4, 5)),
    ("05-Apr-2023", dt.date(2023, 4, 5)),
    ("05-April-2023", None),
    ("2023/04/05", dt.date(2023, 5, 4)),
    ("31-02-2023", None),
    ("29-02-2024", dt.date(2024, 2, 29)),
    ("2017-13-45", None),
    (" 2023-04-05", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("0000-01-01", None),
    ("Sept 5, 2023", None),
]


def test_day_first_dates(spark):
    got = dates(spark, [c[0] for c in DATE_CASES])
    assert got == [c[1] for c in DATE_CASES]


def test_iso_safe_dates(spark):
    got = dates(spark, ["2023-04-05", "20230405", "05/04/2023", "2023-25-04", "5 May 2023"], day_first=False)
    assert got == [dt.date(2023, 4, 5), dt.date(2023, 4, 5), dt.date(2023, 4, 5), None, dt.date(2023, 5, 5)]


def test_normalize_date_text(spark):
    got = one_column(spark, ["5/4/2023", "15/4/2023", "5-12-2023", "2023/4/5", "x5/4/2023"],
                     normalize_date_text)
    assert got == ["05-04-2023", "15-04-2023", "05-12-2023", "2023-4-5", "x5-4-2023"]


def test_keys(spark):
    values = [
        "707c35b9-f064-4a84-a020-fb083ef0b232",
        "EFC024E5-EA45-45DA-B466-5C319FFD2286",
        "{37e933c2-ebe8-46bc-97d7-333551756269}",
        "37e933c2ebe846bc97d7333551756269",
        "  707c35b9-f064-4a84-a020-fb083ef0b232 ",
        "{37e933c2-ebe8-46bc-97d7-333551756269",
        "707c35b9-f064-4a84-a020",
        "N/A",
        None,
    ]
    assert one_column(spark, values, canonical_key) == [
        "707c35b9-f064-4a84-a020-fb083ef0b232",
        "efc024e5-ea45-45da-b466-5c319ffd2286",
        "37e933c2-ebe8-46bc-97d7-333551756269",
        "37e933c2-ebe8-46bc-97d7-333551756269",
        "707c35b9-f064-4a84-a020-fb083ef0b232",
        None, None, None, None,
    ]
    assert one_column(spark, values, key_class) == [
        "valid", "valid", "valid", "valid", "valid", "invalid", "invalid", "missing", "missing"]


def test_amounts(spark):
    # Rounding is half to even on the double value times 100: 12.345 * 100 is
    # 1234.4999... in binary, so it rounds down, as does 1.015.
    values = ["870.8343", " 12.345 ", "1.015", "2.5e3", "TBD", "NaN", "", None, "-3.125", "1e-2"]
    assert one_column(spark, values, parse_amount) == [
        870.83, 12.34, 1.01, 2500.0, None, None, None, None, -3.12, 0.01]


def test_whole_numbers(spark):
    values = ["34", "34.0", "-1", "212", "forty", "34.5", "N/A", None, "1e2"]
    assert one_column(spark, values, parse_whole_number) == [34, 34, -1, 212, None, None, None, None, 100]


def test_region_prefix_rule(spark):
    values = ["Europe", "eur", "EU", "Asia-Pacific", "N. America", " Australia\t", "Africa",
              "NA", "Antarctica", "Zanzibar", None, "asia", "A"]
    assert nearest(spark, values, REGIONS) == [
        "Europe", "Europe", "Europe", "Asia", "North America", "Australia", "Australia",
        None, "Australia", "Zanzibar", None, "Asia", "Australia"]


def test_region_rule_is_idempotent(spark):
    values = ["eur", "Asia-Pacific", "N. America", "Zanzibar", "Africa"]
    once = nearest(spark, values, REGIONS)
    assert nearest(spark, once, REGIONS) == once


def test_status_prefix_rule(spark):
    values = ["paid", " Paid ", "Pd", "pendng", "Rej", "Processed", "Settled", "On Hold", "Declined", None]
    assert nearest(spark, values, PAYMENT_STATUSES) == [
        "Paid", "Paid", "Paid", "Pending", "Rejected", "Paid", "Settled", "On Hold", "Declined", None]


@pytest.mark.parametrize("value,expected", [
    ("Male", "Male"), ("MALE", "MALE"), ("female", "female"), (" Male", None), ("M", None),
    ("Other", None), (None, None), ("N/A", None)])
def test_gender(spark, value, expected):
    assert one_column(spark, [value], clean_gender) == [expected]
