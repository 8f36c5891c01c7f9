"""Column-level building blocks: cleaning rules and derived features."""

from claimflow.functions.dates import (
    normalize_date_text,
    utc_date,
    utc_hour_start,
    with_parsed_dates,
)
from claimflow.functions.features import (
    age_band,
    days_between,
    diagnosis_mismatch,
    duration_band,
    premium_band,
    whole_years_between,
)
from claimflow.functions.text import (
    MISSING_TOKENS,
    canonical_key,
    is_missing,
    is_valid_key,
    key_class,
    null_if_missing,
    strip_space,
)
from claimflow.functions.values import (
    PAYMENT_STATUSES,
    REGIONS,
    clean_gender,
    parse_amount,
    parse_number,
    parse_whole_number,
    round_cents,
    with_prefix_canonical,
)

__all__ = [
    "MISSING_TOKENS", "PAYMENT_STATUSES", "REGIONS",
    "age_band", "canonical_key", "clean_gender",
    "days_between", "diagnosis_mismatch", "duration_band", "is_missing", "is_valid_key",
    "key_class", "normalize_date_text", "null_if_missing", "parse_amount",
    "parse_number", "parse_whole_number",
    "premium_band", "round_cents", "strip_space", "utc_date",
    "utc_hour_start", "whole_years_between", "with_parsed_dates",
    "with_prefix_canonical",
]
