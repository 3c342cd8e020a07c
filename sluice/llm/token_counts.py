"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.pieces import byte_slices, distinct_pieces, encode_pieces

#: Bytes of text that are encoded at a time.
BATCH_BYTES = 8 << 20


@lru_cache(maxsize=2)
def _sentencepiece(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def batch_lengths(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text.  With a ``.json`` tokenizer every distinct piece
    is encoded once, and a text's count is the sum over its pieces."""
    if path.endswith(".model"):
        coded = _sentencepiece(path).encode([t or "" for t in texts.to_pylist()], num_threads=1)
        return np.fromiter(map(len, coded), np.int64, len(coded))
    pieces, index, per_text = distinct_pieces(texts)
    lengths = np.fromiter(map(len, encode_pieces(pieces, path)), np.int64, len(pieces)) // 4
    totals = np.concatenate([[0], np.cumsum(lengths[index])])
    ends = np.cumsum(per_text)
    return totals[ends] - totals[ends - per_text]


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of ``text`` as the tokenizer file's library gives
    them, without added special tokens; 0 for null and empty texts.

    Texts travel in Arrow batches and only the counts come back.  A batch is
    encoded in slices of equal bytes, and long texts in pieces cut where no
    token can cross.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        parts = [batch_lengths(part, tokenizer) for part in byte_slices(texts, BATCH_BYTES)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64), pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` per row.

    Rows with equal ids each keep their own row; null texts count as empty;
    other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                          token_count(text, tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
