"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage reads what the stage before it kept and returns documents with the
same columns; the last one returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.bpe import encode_documents
from claimflow.llm.jaccard_join import near_duplicate_classes
from claimflow.llm.language_id import UNDETERMINED, identify_language, train_language_model
from claimflow.llm.mixing import mixed_documents
from claimflow.llm.secret_scan import find_secrets, labelled_findings, mask_secrets, train_secret_network
from claimflow.llm.tables import on_columns, read_table, settled

#: The columns of documents that stages read or change; any others pass through them.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without a letter go.

    A missing ``lang`` is filled in. Without any labelled document nothing can be told, and all stay.
    """
    model = train_language_model(docs)
    if not model.langs:
        return docs

    def told(seen: DataFrame) -> DataFrame:
        return identify_language(seen, model).where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.coalesce("lang", "lang_pred"))

    return on_columns(docs, COLUMNS, told)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each class of near duplicates.

    Rows are told apart by a key of their own, since a doc_id can be missing or occur twice.
    """

    def firsts(seen: DataFrame) -> DataFrame:
        keyed = settled(seen.withColumn("row_key", F.monotonically_increasing_id()))
        classes = near_duplicate_classes(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "component_id")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
        kept = keyed.select("row_key", "doc_id").join(classes, "row_key").groupBy("component_id").agg(first.alias("first")).select("first.row_key")
        return keyed.join(kept, "row_key", "left_semi")

    return on_columns(docs, COLUMNS, firsts)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` counted anew.

    Findings are written before texts are masked, so that no task needs two Python workers at once.
    """
    network = train_secret_network(labelled_findings(docs))

    def masked(seen: DataFrame) -> DataFrame:
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return mask_secrets(settled(find_secrets(seen, network))).withColumn("n_chars", n_chars)

    return on_columns(docs, COLUMNS, masked)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources by weights 5, 2, 1 takes them."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, tokenizer).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_credentials),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
