"""Derived claim features: flags, bands and date arithmetic used by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.text import col_of

# Diagnoses that do not fit a claim type: (claim type, diagnoses).
DIAGNOSIS_MISMATCHES: Mapping[str, Sequence[str]] = {
    "Health": ("Dental Cleaning",),
    "Travel": ("Diabetes", "Dental Cleaning"),
    "Dental": ("Diabetes", "Fracture", "Hypertension"),
}

# Customer age bands, inclusive bounds; every other age (null too) is '65+'.
AGE_BANDS = (("0-18", 0, 18), ("19-30", 19, 30), ("31-50", 31, 50), ("51-65", 51, 65))


def diagnosis_mismatch(claim_type: Column | str, diagnosis: Column | str,
                       rules: Mapping[str, Sequence[str]] = DIAGNOSIS_MISMATCHES) -> Column:
    """True when the diagnosis is one the claim type should not carry (exact text)."""
    t, d = col_of(claim_type), col_of(diagnosis)
    cond = F.lit(False)
    for ctype, diags in rules.items():
        cond = cond | ((t == ctype) & d.isin(*diags))
    return F.coalesce(cond, F.lit(False))


def age_band(age: Column | str) -> Column:
    a = col_of(age)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = a.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def premium_band(amount: Column | str, null_label: str = "5000+") -> Column:
    """Fixed premium classes: below 1000, 1000-2500, (2500, 5000], above 5000."""
    p = col_of(amount)
    return (
        F.when(p.isNull(), F.lit(null_label))
        .when(p < 1000, F.lit("0-1000"))
        .when(p <= 2500, F.lit("1000-2500"))
        .when(p <= 5000, F.lit("2500-5000"))
        .otherwise(F.lit("5000+"))
    )


def duration_band(days: Column | str) -> Column:
    d = col_of(days)
    return (
        F.when(d < 365, F.lit("Less than a year"))
        .when(d <= 730, F.lit("1-2 years"))
        .when(d <= 1095, F.lit("2-3 years"))
        .otherwise(F.lit("3+ years"))
    )


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed day count from start to end; null when either is null."""
    return F.datediff(col_of(end), col_of(start))


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Completed calendar years from start to end, truncated toward zero."""
    return F.timestamp_diff("YEAR", col_of(start), col_of(end))


def two_place_ratio(num: Column, den: Column, precision: int = 10) -> Column:
    """num / den of doubles to two decimals, half away from zero; null for a zero or null divisor.

    The double quotient is converted through its shortest decimal text, so
    0.575 becomes 0.58 as a reader of the printed number expects.
    """
    q = num.cast("double") / F.nullif(den.cast("double"), F.lit(0.0))
    return q.cast(f"decimal({precision},2)")


def count_share(part: Column, whole: Column, scale_by: int = 1, precision: int = 10) -> Column:
    """Exact decimal part / whole x scale_by, rounded to two places half away from zero."""
    p = part.cast("decimal(20,0)") * F.lit(scale_by).cast("decimal(5,0)")
    w = F.nullif(whole.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(p / w, 2).cast(f"decimal({precision},2)")
