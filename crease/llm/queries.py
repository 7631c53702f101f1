"""Runnable jobs over the text tables: each takes a session and a source folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    decontamination,
    licences,
    line_dedup,
    ngram_join,
    packing,
    personal_data,
    quality,
    residual_packing,
    secrets,
    url_filter,
)
from crease.llm.spans import count_of, span_list

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Documents that may share a training sequence of 2,048 tokens.
MAX_SEGMENTS = 64


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is quoted from benchmark items, and whether to drop it."""
    found = decontamination.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by the most specific URL rule that fits it."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), url_filter.rule_table(spark, URL_RULES))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("base"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys and other credentials."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_of(F.col("base"), k).alias(f"n_{k}") for k in secrets.KINDS],
        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), max_segments=MAX_SEGMENTS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by the overlap of their four-word sequences."""
    found = ngram_join.jaccard_groups(_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether its quality suffices for training."""
    found = quality.judge_quality(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity"
    )


def distinct_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the lines removed that repeat, or nearly repeat, an earlier line of any document."""
    return line_dedup.drop_repeated_lines(_table(spark, source_dir, "documents")).select("doc_id", "n_lines", "n_dropped", "text")


def licence_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which licence each document is, and which licences its lines name."""
    return licences.find_licences(_table(spark, source_dir, "documents"), licences.known_digests(spark))


def best_fit_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents tokenised and packed, uncut where possible, into as few sequences of 4,096 tokens as possible."""
    return residual_packing.pack_best_fit(_table(spark, source_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
