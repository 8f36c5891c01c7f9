"""Day-first parsing of the mixed date texts found in the claims feeds.

The load reads dates the way a day-first free-text parser would: numeric dates
are day-month-year, or month-day-year where that is no real date, and text that
starts with the year is read year-day-month before year-month-day. ISO text such
as ``2023-04-03`` thus is 4 March whenever its last field is 12 or less.
``with_parsed_dates(..., day_first=False)`` reads such text as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.text import col_of

# English month names, January first. Their first three letters are read too.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

_NUM_DMY = r"^(\d{1,2})-(\d{1,2})-(\d{4})\z"

# The accepted texts. The numbers of the groups are used below.
_DATE_TEXT = (
    r"(?s)^(?:"
    r"([0-9]{1,2})[-/]([0-9]{1,2})[-/]([0-9]{4})"  # 1-3: 05/04/2023
    r"|([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})"  # 4-6: 2023-04-05
    r"|([0-9]{4})([0-9]{2})([0-9]{2})"  # 7-9: 20230405
    r"|([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})"  # 10-12: 5 April 2023
    r"|([0-9]{1,2})[-/]([A-Za-z]{3})[-/]([0-9]{4})"  # 13-15: 05-Apr-2023
    r"|([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})"  # 16-18: Apr 5, 2023
    r")\z|^.*$"
)
# Year, two numbers to be told apart, certain day, certain month by number and by name. Groups that took no part
# are empty, so that a number then is 0: text that is no number would cost a caught error per row.
_DAY_FIRST_FIELDS = "0$3$4$7$12$15$18,0$1$5$8,0$2$6$9,0$10$13$17,0,$11$14$16"
_ISO_SAFE_FIELDS = "0$3$4$7$12$15$18,0$1,0$2,0$6$9$10$13$17,0$5$8,$11$14$16"


def normalize_date_text(c: Column | str) -> Column:
    """Replace '/' by '-' and zero-pad a one-digit day or month of d-m-yyyy text."""
    t = F.translate(col_of(c), "/", "-")
    parts = F.split(t, "-")
    padded = F.concat_ws(
        "-",
        F.lpad(parts.getItem(0), 2, "0"),
        F.lpad(parts.getItem(1), 2, "0"),
        parts.getItem(2),
    )
    return F.when(t.rlike(_NUM_DMY), padded).otherwise(t)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_parsed_dates(df: DataFrame, columns: dict[str, str], day_first: bool = True) -> DataFrame:
    """Replace or add date columns: ``{output: raw text column}``.

    Text that is missing, of another form or no real date gives null. Each text is
    matched once, and its fields are read once, in projections that Spark keeps
    apart because what they compute is used several times. The expressions are
    handed over as SQL text, one call per column, which keeps planning fast.
    """
    found = _ISO_SAFE_FIELDS if not day_first else _DAY_FIRST_FIELDS
    months = "map(" + ", ".join(f"'{key}', {i}" for i, name in enumerate(MONTH_NAMES, 1) for key in dict.fromkeys((name, name[:3]))) + ")"
    parts, fields = {out: f"_dt_{out}" for out in columns}, {out: f"_df_{out}" for out in columns}
    df = df.withColumns({parts[o]: F.split(F.regexp_replace(i, _DATE_TEXT, found), ",") for o, i in columns.items()})
    # Of two numbers, the second is the month unless it is above 12. Dates are made in one place: code for
    # several columns must stay small enough for Java to compile it.
    df = df.withColumns({fields[o]: F.expr(
        "named_struct('year', int({0}[0]), "
        "'month', CASE WHEN {0}[5] <> '' THEN try_element_at({1}, lower({0}[5])) WHEN {0}[1] = '0' THEN int({0}[4]) ELSE if(int({0}[2]) <= 12, int({0}[2]), int({0}[1])) END, "
        "'day', CASE WHEN {0}[1] = '0' THEN int({0}[3]) ELSE if(int({0}[2]) <= 12, int({0}[1]), int({0}[2])) END)".format(_quoted(parts[o]), months)) for o in columns})
    dates = {o: F.expr("CASE WHEN {0}.year >= 1 AND {0}.month <= 12 AND {0}.day <= 31 THEN "
                       "to_date(try_make_timestamp_ntz({0}.year, {0}.month, {0}.day, 0, 0, 0)) END".format(_quoted(fields[o]))) for o in columns}
    return df.withColumns(dates).drop(*parts.values(), *fields.values())


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.timestamp_seconds(F.floor(secs / F.lit(3600)) * F.lit(3600))
