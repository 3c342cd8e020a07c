"""Token counts equal those of the tokenizer libraries."""

from __future__ import annotations

import os

import pytest

from sluice.llm.pieces import load_tokenizer
from sluice.llm.token_counts import count_tokens

TEXTS = ["", None, "One two  three\n\n four. ", " lead", "ab c", "x \x1c y", "it's <|endoftext|> here",
         "a  b​ c", "é ́x", "word " * 2000, "same", "same"]


def test_counts_as_the_json_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    encode = load_tokenizer(path).encode
    got = {r.doc_id: r for r in count_tokens(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        expected = len(encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes) == (expected, len((text or "").encode()))
        assert got[i].over_limit == (expected > 512)


def test_counts_as_the_sentencepiece_model(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
