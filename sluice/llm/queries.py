"""The corpus jobs over a folder of tables, with production parameters.

Each function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    collocations, decontamination, divergence, language_model, min_max, neighbours, piece_codec, quality,
    secret_scan, shingle_join, token_counts, token_files, url_filter,
)
from sluice.llm.staging import shared_path


#: Hosts with paths whose pages are always taken or left.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's token ids as addressable codes, and read back
    where each document lies with the checksum of its ids."""
    docs = _documents(spark, tables)
    path = shared_path(spark, "token-files")
    token_files.write_token_files(docs, _tokenizer("word_bpe_49k.json"), path, end_id=1)
    return token_files.read_token_files(spark, path)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = _documents(spark, tables)
    return token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))


def _fold(id_column: str, folds: int):
    """A stable fold number from an id's decimal digits."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document; one fifth of the ids is held out
    of the fit."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    docs = _documents(spark, tables)
    model = quality.fit_quality(docs, labels.where(_fold("doc_id", 5) != 0))
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"),
                         quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of declared secrets in every document, a digest of their places,
    and all places with those of random strings."""
    found = secret_scan.find_secrets(_documents(spark, tables), _tokenizer("byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.near_duplicates(_documents(spark, tables), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat benchmark items, with the place of each passage."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return decontamination.contaminated_documents(_documents(spark, tables), benchmark)


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to it."""
    return piece_codec.tokenized(_documents(spark, tables), _tokenizer("piece_bpe_32k.model"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 chance of every document by word counts and by a word model;
    one seventh of the ids is held out of both."""
    docs = _documents(spark, tables)
    model = language_model.fit_word_model(docs.where(_fold("doc_id", 7) != 2))
    scored = docs.select("doc_id", (_fold("doc_id", 7) == 2).alias("held_out"),
                         language_model.word_scores(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the URL of every page is accepted, by rule or by resemblance."""
    return url_filter.judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 50 = 0"), count=5)


def source_vocabularies(spark: SparkSession, tables: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which."""
    return divergence.source_divergence(_documents(spark, tables))


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.phrases(_documents(spark, tables), min_count=100, top=2000)


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles,
    and the one of each group that stays."""
    found = min_max.near_copies(_documents(spark, tables), width=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
