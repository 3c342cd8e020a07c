"""The rebuilt tokenizer agrees with the sentencepiece library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from sluice.llm import piece_codec

sentencepiece = pytest.importorskip("sentencepiece")

TEXTS = ["", "  two  spaces ", "\n\n line\tfeed", "emoji 😀 é ́ ﷽", "<s> a </s> <unk> <0x41>", "a▁b", "long" * 800,
         " ", "Ab, c. d!", "x\x00y", "同じ 文字"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids(model):
    rng = random.Random(1)
    mixed = ["".join(rng.choice("aeiourst  \n.,éß字") for _ in range(rng.randrange(200))) for _ in range(200)]
    assert piece_codec.parity_errors(TEXTS + mixed, model) == []


def test_decodes_as_the_rebuilt_tokenizer(model):
    rng, decode = random.Random(2), piece_codec.load_model(model).decode_batch
    lists = [[rng.randrange(32_000) for _ in range(rng.randrange(8))] for _ in range(400)]
    lists += [[100, 200], [28705, 28705, 400], [229, 143, 154]]  # bytes that form no character, and some that do
    for rows in (lists, *([row] for row in lists)):
        assert piece_codec.decode_column(pa.array(rows, pa.list_(pa.int32())), model).to_pylist() == decode(
            rows, skip_special_tokens=False)


def test_rows(spark, model):
    texts = [*TEXTS, None, "same", "same"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    reference = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: r for r in piece_codec.tokenized(docs, model).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == reference.encode(text or "") and got[i].n_tokens == len(got[i].ids)
        assert got[i].round_trip == (reference.decode(got[i].ids) == (text or ""))
    assert piece_codec.tokenized(docs.limit(0), model).count() == 0
    lists = spark.createDataFrame([([1000, 2000],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in lists.select(piece_codec.decode_ids(lists.ids, model)).collect()] == [
        reference.decode([1000, 2000]), None, ""]
