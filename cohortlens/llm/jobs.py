"""Corpus jobs: each applies one operator to a whole table of a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (bpe_codec, chat_roles, curve_sharding, decontamination, importance_sampling, language_id,
                            personal_data, repeated_passages, shingle_join, source_mixing, token_alignment, token_counts,
                            vector_search)

CONTEXT_TOKENS = 512


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training context."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(
        docs, _tokenizer("byte_bpe_50k.json"))
    return counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words each document contributes to a mix of one and a half times the corpus."""
    docs = _table(spark, source_dir, "documents")
    sized = docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    mix = source_mixing.balanced_copies(sized)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes along a Hilbert curve over size, source and language."""
    return shard_table(_table(spark, source_dir, "documents"))


def shard_table(docs: DataFrame) -> DataFrame:
    placed = curve_sharding.hilbert_shards(docs)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return shingle_join.near_duplicate_groups(_table(spark, source_dir, "documents"))


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    left = repeated_passages.without_repeats(_table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; held-out documents took no part in the training."""
    docs = _table(spark, source_dir, "documents")
    model = language_id.fit(docs.where(~_held_out()).select("doc_id", "text", "lang"))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with how much of it is there."""
    return decontamination.contaminated_passages(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data, how much of each strict kind, and the secrets and all spans."""
    found = personal_data.personal_spans(_table(spark, source_dir, "documents"))
    number = lambda kind, spans: F.size(F.filter(
        spans, lambda span: span["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    counts = [number(kind, "base") for kind in personal_data.STRICT]
    return found.select("doc_id", *counts, F.sha2(F.col("base_text").cast("binary"), 256).alias("base_sha256"),
                        F.col("spans_text").alias("spans"), number("secret", "spans"),
                        F.size("spans").cast("long").alias("n_spans"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return vector_search.top_inner_products(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def chat_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded turn with its repaired role and its piece of the chat template."""
    return chat_roles.repaired_turns(_table(spark, source_dir, "conversations"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return importance_sampling.resampled_documents(
        _table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model line up in every document."""
    return token_alignment.alignment_strength(
        _table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = _tokenizer("byte_bpe_50k.json")
    encoded = bpe_codec.with_token_ids(_table(spark, source_dir, "documents").select("doc_id", "text"), vocabulary)
    decoded = bpe_codec.with_decoded_text(encoded.select("doc_id", "ids"), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
