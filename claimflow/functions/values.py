"""Column expressions that clean numeric and categorical fields of the feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import col_of, null_if_missing, strip_space

# Canonical regions, in tie-breaking order.
REGIONS = ("Europe", "Australia", "Asia", "North America")
# Canonical payment outcomes, in tie-breaking order.
PAYMENT_STATUSES = ("Paid", "Pending", "Rejected")
# Gender values that survive validation, compared in lower case.
GENDERS = ("male", "female")

# Decimal or exponent notation, with optional sign and surrounding white space.
_NUMERIC = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c: Column | str) -> Column:
    """Numeric value of decimal or exponent text; null for anything else."""
    c = null_if_missing(c)
    return F.when(c.rlike(_NUMERIC), F.trim(c).try_cast("double"))


def round_cents(x: Column | str) -> Column:
    """Round to cents: half to even on the value times 100, in double precision."""
    return F.rint(col_of(x) * F.lit(100.0)) / F.lit(100.0)


def parse_amount(c: Column | str) -> Column:
    """A money amount: the numeric value of the text rounded to cents."""
    return round_cents(parse_number(c))


def parse_whole_number(c: Column | str) -> Column:
    """Integer value of numeric text that is a whole number (34, 34.0, -1), else null."""
    v = parse_number(c)
    ok = (v == F.floor(v)) & (F.abs(v) < F.lit(2147483648.0))
    return F.when(ok, v.cast("int"))


def with_prefix_canonical(df: DataFrame, output: str, source: str, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``output``: the entry of ``vocabulary`` nearest to the text of ``source``.

    That is the entry sharing the longest prefix with the trimmed text, whatever the
    case, ties going to the earlier one. Text that shares not even its first character
    with any entry is kept trimmed; missing markers give null. Staged as trim and lower-case, then match, so that each value is trimmed
    once even though the match tests every prefix. The match is handed to
    Spark as one SQL ``CASE`` expression.
    """
    tests: list[tuple[str, str]] = []
    seen: set[str] = set()
    for k in range(max(len(v) for v in vocabulary), 0, -1):
        for entry in vocabulary:
            if len(entry) >= k and entry[:k].lower() not in seen:
                seen.add(entry[:k].lower())
                tests.append((entry[:k].lower(), entry))
    t, low = f"_pt_{output}", f"_pl_{output}"
    df = df.withColumns({t: strip_space(null_if_missing(source))})
    df = df.withColumns({low: F.lower(t)})
    branches = " ".join(
        "WHEN startswith(`{}`, '{}') THEN '{}'".format(low, p.replace("'", "''"), e.replace("'", "''"))
        for p, e in tests)
    return df.withColumn(output, F.expr(f"CASE {branches} ELSE `{t}` END")).drop(t, low)


def clean_gender(c: Column | str) -> Column:
    """The text unchanged when its lower case is exactly male or female, else null."""
    c = col_of(c)
    return F.when(F.lower(c).isin(*GENDERS), c)
