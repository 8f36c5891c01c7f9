"""Cleaning and latest-version loading of the four raw feeds.

Each ``clean_*`` function turns raw lines into typed rows, keeping every line
whose key is valid together with its file columns. Each ``load_*`` function
then keeps the latest version per canonical key, the way an upsert into an
empty table would. ``rejected_*`` functions list what the load sets aside.

All of it is column expressions plus one ``groupBy`` per table; nothing here
runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import with_parsed_dates
from claimflow.functions.text import canonical_key, is_missing, is_valid_key, null_if_missing
from claimflow.functions.values import (
    PAYMENT_STATUSES,
    REGIONS,
    clean_gender,
    parse_amount,
    parse_whole_number,
    with_prefix_canonical,
)
from claimflow.operators.latest import VERSION_ORDER, latest_by_key

CLAIMS_MASTER_COLUMNS = (
    "claim_id", "policy_id", "customer_id", "claim_date", "claim_amount", "claim_type",
    "region", "customer_age", "customer_gender", "policy_start_date", "policy_end_date",
)
CLAIMS_PAYMENT_COLUMNS = ("payment_id", "claim_id", "payment_date", "payment_amount", "payment_status")
POLICY_PREMIUM_COLUMNS = ("policy_id", "customer_id", "premium_amount", "payment_frequency",
                          "last_payment_date")
CLAIM_DETAILS_COLUMNS = ("claim_id", "diagnosis", "service_date", "provider", "country")
PROCEDURE_CODES_COLUMNS = ("code_id", "claim_id", "procedure_code")

DOCUMENT_ORDER = ("received_at", "doc_path")


# ---------------------------------------------------------------- delimited feeds

def _keep_valid(raw: DataFrame, key: str) -> DataFrame:
    return raw.filter(is_valid_key(key))


def clean_claim_lines(raw: DataFrame) -> DataFrame:
    """Typed claim lines with a valid claim_id, file columns kept."""
    df = _keep_valid(raw, "claim_id").select(
        canonical_key("claim_id").alias("claim_id"),
        canonical_key("policy_id").alias("policy_id"),
        canonical_key("customer_id").alias("customer_id"),
        "claim_date",
        parse_amount("claim_amount").alias("claim_amount"),
        null_if_missing("claim_type").alias("claim_type"),
        F.col("region").alias("_raw_region"),
        parse_whole_number("customer_age").alias("customer_age"),
        clean_gender(null_if_missing("customer_gender")).alias("customer_gender"),
        "policy_start_date",
        "policy_end_date",
        *VERSION_ORDER,
    )
    df = with_parsed_dates(df, {c: c for c in ("claim_date", "policy_start_date", "policy_end_date")})
    df = with_prefix_canonical(df, "region", "_raw_region", REGIONS)
    return df.select(*CLAIMS_MASTER_COLUMNS, *VERSION_ORDER)


def clean_payment_lines(raw: DataFrame) -> DataFrame:
    """Typed payment lines with a valid payment_id, file columns kept."""
    df = _keep_valid(raw, "payment_id").select(
        canonical_key("payment_id").alias("payment_id"),
        canonical_key("claim_id").alias("claim_id"),
        "payment_date",
        parse_amount("payment_amount").alias("payment_amount"),
        F.col("payment_status").alias("_raw_status"),
        *VERSION_ORDER,
    )
    df = with_parsed_dates(df, {"payment_date": "payment_date"})
    df = with_prefix_canonical(df, "payment_status", "_raw_status", PAYMENT_STATUSES)
    return df.select(*CLAIMS_PAYMENT_COLUMNS, *VERSION_ORDER)


def clean_premium_lines(raw: DataFrame) -> DataFrame:
    """Typed premium lines with a valid policy_id, file columns kept."""
    df = _keep_valid(raw, "policy_id").select(
        canonical_key("policy_id").alias("policy_id"),
        canonical_key("customer_id").alias("customer_id"),
        parse_amount("premium_amount").alias("premium_amount"),
        null_if_missing("payment_frequency").alias("payment_frequency"),
        "last_payment_date",
        *VERSION_ORDER,
    )
    df = with_parsed_dates(df, {"last_payment_date": "last_payment_date"})
    return df.select(*POLICY_PREMIUM_COLUMNS, *VERSION_ORDER)


def _latest(lines: DataFrame, key: str, columns: Sequence[str], order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """The latest line per ``key`` with ``columns`` only, so that no other is read, parsed or shuffled."""
    return latest_by_key(lines.select(*dict.fromkeys([key, *columns, *order])), [key], order)


def load_claims_master(raw: DataFrame, columns: Sequence[str] = CLAIMS_MASTER_COLUMNS) -> DataFrame:
    """claims_master: one row per claim, the latest line winning (file columns kept)."""
    return _latest(clean_claim_lines(raw), "claim_id", columns)


def load_claims_payment(raw: DataFrame, columns: Sequence[str] = CLAIMS_PAYMENT_COLUMNS) -> DataFrame:
    """claims_payment: one row per payment, the latest line winning (file columns kept)."""
    return _latest(clean_payment_lines(raw), "payment_id", columns)


def load_policy_premium(raw: DataFrame, columns: Sequence[str] = POLICY_PREMIUM_COLUMNS) -> DataFrame:
    """policy_premium: one row per policy, the latest line winning (file columns kept)."""
    return _latest(clean_premium_lines(raw), "policy_id", columns)


def rejected_lines(raw: DataFrame, source_table: str, key: str) -> DataFrame:
    """Lines set aside for a missing or invalid key, one row per occurrence."""
    reason = (F.when(is_missing(key), F.lit("missing_key"))
              .when(~is_valid_key(key), F.lit("invalid_key")))
    return (raw.select(F.lit(source_table).alias("source_table"), "src_file",
                       F.col("src_line").cast("bigint").alias("src_line"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# ---------------------------------------------------------------- documents

def _vget(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _vtype(x: Column) -> Column:
    return F.schema_of_variant(x)


def json_object(text: str) -> Column:
    """``text`` as a variant if the whole of it is one JSON object, else null.

    The parser stops after the first value. As the only element of an array,
    the value can have nothing behind it.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one = F.try_variant_get(listed, "$[1]", "variant").isNull() & F.col(text).rlike(r"^\s*\{") & F.col(text).rlike(r"\}\s*\z")
    return F.when(one, F.try_variant_get(listed, "$[0]", "variant"))


def accept_repeated_fields(raw: DataFrame) -> None:
    """Of a field given twice in a document, let the last value count, for the rest of the session."""
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_documents(raw: DataFrame) -> DataFrame:
    """Parse claim documents once; classify each and extract its fields.

    Output columns: doc_path, received_at, reason (null when accepted),
    claim_id, diagnosis, service_date, provider, codes (texts; null for elements that are none).
    A field absent from Details gives SQL null from ``variant_get`` while a
    JSON null gives a variant null, which is how absent and null differ.

    The body is parsed into a variant column in its own projection, so each
    document is parsed exactly once however many fields are read from it.
    """
    accept_repeated_fields(raw)
    parsed = raw.select(
        "doc_path", "received_at",
        json_object("body").alias("_v"),
    )
    v = F.col("_v")
    fields = parsed.select(
        "doc_path", "received_at",
        v.isNotNull().alias("_object"),
        _vget(v, "$.ClaimID").alias("_cid"),
        _vget(v, "$.Details").alias("_det"),
        _vget(v, "$.Details.Diagnosis").alias("_diag"),
        _vget(v, "$.Details.Provider").alias("_prov"),
        _vget(v, "$.Details.ServiceDate").alias("_sd"),
        F.try_variant_get(v, "$.Details.ProcedureCodes", "array<variant>").alias("codes"),
    )
    cid = F.col("_cid")
    cid_text = F.when(_vtype(cid) == "STRING", F.variant_get(cid, "$", "string"))
    det = F.col("_det")
    det_is_object = det.isNotNull() & _vtype(det).startswith("OBJECT")

    def text_field(f: Column) -> Column:
        return (F.when(f.isNull(), F.lit(""))
                .when(_vtype(f) == "STRING", F.variant_get(f, "$", "string")))

    typed = fields.select(
        "doc_path", "received_at", "_object", "codes",
        cid_text.alias("_cid_text"),
        (cid.isNull() | F.is_variant_null(cid)).alias("_cid_missing"),
        det_is_object.alias("_det_object"),
        text_field(F.col("_diag")).alias("diagnosis"),
        text_field(F.col("_prov")).alias("provider"),
        F.when(_vtype(F.col("_sd")) == "STRING", F.variant_get(F.col("_sd"), "$", "string"))
        .alias("_service_text"),
    )
    ct = F.col("_cid_text")
    reason = (
        F.when(~F.col("_object"), F.lit("malformed_document"))
        .when(F.col("_cid_missing") | (ct == ""), F.lit("missing_key"))
        .when(ct.isNull() | ~is_valid_key(ct), F.lit("invalid_key"))
        .when(~F.col("_det_object"), F.lit("missing_details"))
    )
    out = typed.select(
        "doc_path", "received_at", reason.alias("reason"),
        canonical_key(ct).alias("claim_id"),
        "diagnosis", "_service_text", "provider",
        F.transform("codes", lambda code: F.when(_vtype(code) == "STRING", F.variant_get(code, "$", "string"))).alias("codes"),
    )
    out = with_parsed_dates(out, {"service_date": "_service_text"})
    return out.select("doc_path", "received_at", "reason", "claim_id", "diagnosis",
                      "service_date", "provider", "codes")


def _parsed(documents: DataFrame) -> DataFrame:
    return documents if "reason" in documents.columns else parse_documents(documents)


def accepted_documents(documents: DataFrame) -> DataFrame:
    """Fields of the documents that the load accepts. Like all that follows, it takes documents raw or parsed."""
    return _parsed(documents).filter(F.col("reason").isNull()).drop("reason")


def load_claim_details(raw: DataFrame, columns: Sequence[str] = CLAIM_DETAILS_COLUMNS) -> DataFrame:
    """claim_details: one row per claim, the latest accepted document winning."""
    docs = accepted_documents(raw).select(
        "claim_id", "diagnosis", "service_date", "provider",
        F.lit("USA").alias("country"), *DOCUMENT_ORDER,
    )
    return _latest(docs, "claim_id", columns, DOCUMENT_ORDER)


def procedure_code_rows(raw: DataFrame) -> DataFrame:
    """One row per string element of every accepted document's ProcedureCodes.

    Repeats inside an array are kept; null and non-string elements dropped.
    Carries doc_path and the element position so ids can be made stable.
    """
    docs = accepted_documents(raw).select("doc_path", "claim_id", "codes")
    exploded = docs.select("doc_path", F.posexplode("codes").alias("pos", "procedure_code"), "claim_id")
    return exploded.filter("procedure_code IS NOT NULL")


def load_procedure_codes(raw: DataFrame) -> DataFrame:
    """procedure_codes as one load into an empty table makes it, with unique 64-bit ids."""
    return procedure_code_rows(raw).select(
        (F.monotonically_increasing_id() + 1).alias("code_id"),
        "claim_id",
        "procedure_code",
    )


def rejected_documents(raw: DataFrame) -> DataFrame:
    return (_parsed(raw).filter(F.col("reason").isNotNull())
            .select(F.lit("claim_documents").alias("source_table"),
                    F.col("doc_path").alias("src_file"),
                    F.lit(None).cast("bigint").alias("src_line"), "reason"))


def public(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Project a loaded table to its published columns."""
    return df.select(*columns)
