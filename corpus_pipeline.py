"""From raw documents to token ids: five stages, each a table of its own.

Every stage reads what its predecessor has kept, decides by itself, and
returns documents with the same columns; the last one returns their ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import decontamination, piece_codec, quality, secret_scan, shingle_join
from sluice.llm.staging import stage

#: Quality scores below this are rejected.
LEAST_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose compression score resembles that of accepted ones."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group that shares at least
    80 % of its five-word shingles."""
    groups = shingle_join.near_duplicates(docs, width=5, percent=80)
    kept = groups.where("doc_id = component_id or doc_id is null").select("doc_id").distinct()
    return docs.join(kept.hint("merge"), docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return docs.where(F.size(decontamination.benchmark_matches(F.col("text"), benchmark)) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    masked = secret_scan.redact_secrets(docs, vocabulary)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return piece_codec.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables), f"corpus-{name}")
    return docs
