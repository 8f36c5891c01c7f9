"""The operators applied to the tables of a corpus folder, one function per job."""

from __future__ import annotations

import os
import string
import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.bpe import decode_documents, encode_documents
from claimflow.llm.embedding_dedup import near_duplicate_vectors
from claimflow.llm.jaccard_join import near_duplicate_classes
from claimflow.llm.language_id import identify_language, train_language_model
from claimflow.llm.merkle import folded_root, merkle_manifest, row_digest, siblings_digest
from claimflow.llm.mixing import mix_to_weights
from claimflow.llm.packing import document_pieces, place_pieces
from claimflow.llm.secret_scan import find_secrets, labelled_findings, train_secret_network
from claimflow.llm.tables import is_held_out, read_table, shared_folder
from claimflow.llm.text_likelihood import score_likelihood, train_window_network
from claimflow.llm.token_files import read_token_files, write_token_files
from claimflow.llm.toxicity import score_toxicity, train_toxicity_model
from claimflow.llm.vector_search import nearest_neighbours
from claimflow.llm.whitening import whiten, whole_entries


def _checksum(ids: str) -> Column:
    """Unsigned CRC-32 of an array of ids as little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def checksum(listed):
        import pandas as pd

        return pd.Series([zlib.crc32(i.astype("<u4").tobytes()) for i in listed], dtype="int64")

    return checksum(ids)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def document_overlap_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 90 % of their three-word shingles, as classes."""
    return near_duplicate_classes(read_table(spark, folder, "documents"), words_per_shingle=3, percent=90)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of these and the list of all."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_secret_network(labelled_findings(docs)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2, 1 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_to_weights(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, tokenizer).drop("text")
    return decode_documents(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label that are nearly the same, as classes of which one is kept."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids are in the corpus's token files, with a checksum of them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), tokenizer, path)

    stored = read_token_files(spark, path, tokenizer)
    return stored.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), _checksum("ids").alias("ids_crc32"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of those that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~is_held_out()).select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity_model(docs.join(labels, "doc_id")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a network trained on the whole corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_likelihood(docs, train_window_network(docs)).select("doc_id", "mean_log_likelihood", "log_likelihood", "n_words")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight uncorrelated components of every usable embedding, in fixed-point steps of 1/1024."""
    white = whiten(whole_entries(read_table(spark, folder, "embeddings")))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document, cut at 4,096 tokens, goes in training sequences of that length."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = document_pieces(read_table(spark, folder, "documents"), tokenizer)
    digests = pieces.select("row_id", "doc_id", "piece", "start", "length", _checksum("ids").alias("ids_crc32"))
    return digests.join(place_pieces(pieces), ["row_id", "piece"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a manifest of the corpus, tried on copies of which a fifth have changed texts.

    The changed copies have ``text`` in lower case; the proof must fail for those that this alters.
    """
    def digest(text: str | Column) -> Column:
        return row_digest("doc_id", "source", "lang", "n_chars", text)

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = read_table(spark, folder, "documents").select(
        F.col("source").alias("tree"), F.col("doc_id").alias("position"), digest("text").alias("digest"), F.when(changed, digest(lowered)).alias("copy"))
    proven = merkle_manifest(leaves).withColumn("folded_root", folded_root(F.coalesce("copy", "digest")))
    return proven.select(F.col("position").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", siblings_digest().alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
