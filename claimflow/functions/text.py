"""Column expressions for raw text fields: missing values, trimming and UUID keys.

All functions take and return ``pyspark.sql.Column`` objects, so they run
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts that the claims feeds use for "no value". A field equal to one of
# these (exactly: case and spaces count) is treated as null. These are the
# default missing-value markers of the pandas CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Leading/trailing white space of any Unicode kind (spaces, tabs, line breaks).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A key is 32 hex digits, bare or hyphenated 8-4-4-4-12, optionally in one pair of braces, with white space around.
# The empty first group takes part only after an opening brace; the third holds the hyphen or nothing.
_H = "[0-9a-fA-F]"
# The usual spelling, hyphenated and with nothing around it, which is much quicker to tell.
_PLAIN_KEY = rf"^{_H}{{8}}-{_H}{{4}}-{_H}{{4}}-{_H}{{4}}-{_H}{{12}}\z"
KEY_PATTERN = rf"(?sU)^\s*(?:\{{())?({_H}{{8}})(-?)({_H}{{4}})\3({_H}{{4}})\3({_H}{{4}})\3({_H}{{12}})(?:\1\}}|(?!\1))\s*$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def is_missing(c: Column | str) -> Column:
    """True when the raw text is null or one of the missing-value markers."""
    if isinstance(c, str):
        n = _sql_name(c)
        return F.expr(f"({n} IS NULL OR {n} IN ({_sql_tokens()}))")
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The raw text, or null when it is a missing-value marker."""
    c = col_of(c)
    return F.when(~is_missing(c), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, including tabs and line breaks."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_valid_key(c: Column | str) -> Column:
    """True when the text, trimmed, is a UUID in one of the accepted spellings.

    Null input gives null; combine with ``is_missing`` to classify.
    """
    return col_of(c).rlike(_PLAIN_KEY) | col_of(c).rlike(KEY_PATTERN)


def canonical_key(c: Column | str) -> Column:
    """Lower-case 8-4-4-4-12 form of a valid key; null for missing or invalid text.

    Text in the usual spelling is taken as it is. Otherwise one expression matches and
    rewrites; text that is no key leaves only hyphens.
    """
    dashed = F.regexp_replace(col_of(c), KEY_PATTERN + "|^.*$", "$2-$4-$5-$6-$7")
    return F.lower(F.when(col_of(c).rlike(_PLAIN_KEY), col_of(c)).otherwise(F.nullif(dashed, F.lit("----"))))


_CANONICAL_KEY = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
#: Before texts that are no canonical key, so that they are longer than a packed one.
_NOT_PACKED = bytes(17)
KEY_COLUMNS = ("claim_id", "payment_id", "policy_id", "customer_id")


def with_packed_keys(df: DataFrame) -> DataFrame:
    """``df`` with its key columns in binary: 16 bytes for a canonical key, which keep its order.

    Keys are random, so Spark can't compress them; packed, they take less than half of
    what is moved and written. Other texts are kept too.
    """
    return df.withColumns({k: F.when(F.col(k).rlike(_CANONICAL_KEY), F.unhex(F.replace(k, F.lit("-"))))
                           .otherwise(F.concat(F.lit(_NOT_PACKED), F.col(k).cast("binary"))) for k in KEY_COLUMNS if k in df.columns})


def with_readable_keys(df: DataFrame) -> DataFrame:
    """The texts of keys that ``with_packed_keys`` has packed."""
    dashed = {k: F.regexp_replace(F.lower(F.hex(k)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-") for k in KEY_COLUMNS if k in df.columns}
    return df.withColumns({k: F.when(F.length(k) == 16, text).otherwise(F.substring(k, len(_NOT_PACKED) + 1, 2**31 - 1).cast("string"))
                           for k, text in dashed.items()})


def key_class(c: Column | str) -> Column:
    """'missing', 'invalid' or 'valid' for a raw key text."""
    c = col_of(c)
    return (
        F.when(is_missing(c), F.lit("missing"))
        .when(is_valid_key(c), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
