"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept, and its result is written
as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import decontamination, line_dedup, ngram_join, packing, quality
from crease.llm.storage import written


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or lie outside their language's perplexity band."""
    return quality.drop_rejected(docs, quality.judge_quality(docs))


def repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents of which nothing is left."""
    lines = line_dedup.drop_repeated_lines(docs)
    left = lines.filter((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", F.when(F.col("n_dropped") > 0, length).otherwise(F.col("n_chars"))).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word sequences."""
    return ngram_join.keep_one_of_each_group(docs, n=5, min_percent=80)


def benchmark_overlap(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, decontamination.find_contamination(docs, benchmark))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_overlap),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, source_dir), f"stage_{place}")
    return docs
