"""Token files give back every id, by whole segments and one at a time."""

from __future__ import annotations

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import token_files
from sluice.llm.pieces import load_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_segment_gives_back_ids_of_every_width():
    ids = np.concatenate([np.arange(2000), [255, 256, 65535, 65536, 2**32 - 1]]).astype(np.uint32)
    packed = token_files.pack_segment(pa.array([7, None]), np.array([1500, len(ids) - 1500]), ids)
    segment = token_files.Segment(packed)
    assert (segment.ids() == ids).all()
    assert [segment.token(i) for i in range(len(ids))] == ids.tolist()
    assert segment.end == len(packed)


def test_files_hold_documents_in_order(spark, tokenizer, scratch_dir):
    rows = [(5, "One two  three\n\nfour.", "x"), (2, None, "x"), (9, "", None), (None, "lost id", "x"),
            (2, "again", "x"), (1, "long " * 3000 + "!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file string")
    path = os.path.join(scratch_dir, "ids")
    token_files.write_token_files(docs, tokenizer, path, end_id=1, partitions=3)
    got = token_files.read_token_files(spark, path).orderBy("start").collect()
    encode = load_tokenizer(tokenizer).encode
    assert [r.doc_id for r in got] == [None, 1, 2, 2, 5, 9]
    expected = {(i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
                for i, text, _ in rows for ids in [[*encode(text or "", add_special_tokens=False).ids, 1]]}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in got} == expected
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    files = [f for f in sorted(glob.glob(f"{path}/part-*")) if os.path.getsize(f)]
    mapped = [s for f in files for s in token_files.open_segments(f)]
    assert sum(s.tokens for s in mapped) == sum(r.n_tokens for r in got)
    assert mapped[0].token(0) == encode("lost id", add_special_tokens=False).ids[0]


def test_no_documents(spark, tokenizer, scratch_dir):
    path = os.path.join(scratch_dir, "ids")
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer, path, end_id=1)
    assert token_files.read_token_files(spark, path).count() == 0
