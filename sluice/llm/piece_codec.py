"""SentencePiece encoding and decoding on the tokenizers library.

The model file is read field by field and its normaliser, space marker, scores
and byte fallback are rebuilt as a tokenizer that encodes batches of texts in
parallel threads.  ``parity_errors`` compares the result with the library that
the model was made for.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.pieces import byte_slices, distinct_pieces, encode_pieces

#: Stands for a space inside the pieces.
MARKER = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Bytes of text that are encoded at a time.
BATCH_BYTES = 2 << 20
#: Texts that are decoded in one call.
DECODED_AT_A_TIME = 256


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at:at + size]
        at += size


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model file says about encoding."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    add_prefix: bool
    trim_spaces: bool


def read_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        fields = list(_fields(file.read()))
    pieces = []
    for number, value in fields:
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
    trainer, normalizer = (dict(_fields(dict(fields).get(number, b""))) for number in (2, 3))
    return PieceModel(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                      bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """All ways to join two pieces to a third, the best third first."""
    rank = {piece: k for k, (piece, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-model.pieces[k][1], rank[piece[:cut]], rank[piece[cut:]], piece[:cut], piece[cut:])
             for piece, k in rank.items() for cut in range(1, len(piece))
             if piece[:cut] in rank and piece[cut:] in rank]
    return [(left, right) for *_, left, right in sorted(found)]


def splits_at_spaces(model: PieceModel) -> bool:
    """Whether no piece goes on behind a space, so that words are encoded one
    by one."""
    return not any(MARKER in piece.lstrip(MARKER) for piece, *_ in model.pieces)


def build_tokenizer(model: PieceModel):
    """The model as a tokenizer of the tokenizers library."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next(k for k, (*_, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == BPE:
        vocabulary = {piece: k for k, (piece, *_) in enumerate(model.pieces)}
        core = models.BPE(vocabulary, _merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True,
                          byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are known")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(" ")] if model.add_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    if splits_at_spaces(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARKER}*[^{MARKER}]+|{MARKER}+"), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.add_prefix else [])])
    tokenizer.add_tokens([AddedToken(piece, normalized=False) for piece, _, kind in model.pieces
                          if kind == USER_DEFINED])
    return tokenizer


def _use_task_threads() -> None:
    """Encode batches with a thread for each core that Spark grants a task."""
    os.environ.setdefault("RAYON_NUM_THREADS", os.environ.get("OMP_NUM_THREADS", "1"))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")


@lru_cache(maxsize=1)
def load_model(path: str):
    """The rebuilt tokenizer for whole texts, kept by the worker."""
    _use_task_threads()
    return build_tokenizer(read_model(path))


@lru_cache(maxsize=1)
def load_word_model(path: str):
    """The tokenizer for single words of a text whose first word has been
    given its space; None if the model needs whole texts."""
    model = read_model(path)
    if model.charsmap or model.trim_spaces or not splits_at_spaces(model):
        return None
    _use_task_threads()
    return build_tokenizer(replace(model, add_prefix=False))


def encode_batch(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in turn, and the number of ids of each."""
    texts = pc.fill_null(texts, "")
    if load_word_model(path) is None:
        coded = load_model(path).encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        return (np.concatenate([np.empty(0, np.int32), *(np.array(one.ids, np.int32) for one in coded)]),
                np.fromiter(map(len, coded), np.int64, len(coded)))
    if read_prefix(path):
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    pieces, index, per_text = distinct_pieces(texts)
    coded = encode_pieces(pieces, path, load_word_model, endings="")
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    totals, stops = np.concatenate([[0], np.cumsum(sizes[index])]), np.concatenate([[0], np.cumsum(per_text)])
    return np.frombuffer(b"".join([coded[i] for i in index.tolist()]), np.int32), np.diff(totals[stops])


@lru_cache(maxsize=2)
def read_prefix(path: str) -> bool:
    return read_model(path).add_prefix


def encode_column(texts: pa.Array, path: str) -> pa.Array:
    parts = [encode_batch(some, path) for some in byte_slices(texts, BATCH_BYTES)]
    ids = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in parts)])
    ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in parts)])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))


@lru_cache(maxsize=2)
def piece_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that all ids stand for in turn, and where each id's start."""
    own = [bytes([int(piece[3:-1], 16)]) if kind == BYTE else piece.replace(MARKER, " ").encode()
           for piece, _, kind in read_model(path).pieces]
    return np.frombuffer(b"".join(own), np.uint8), np.cumsum([0, *map(len, own)])


def decode_column(lists: pa.Array, path: str) -> pa.Array:
    """The text of each list of ids.  Bytes that form no characters are left
    to the tokenizer's decoder."""
    parts = [_decode(lists.slice(start, DECODED_AT_A_TIME), path) for start in range(0, len(lists), DECODED_AT_A_TIME)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _decode(lists: pa.Array, path: str) -> pa.Array:
    data, places = piece_bytes(path)
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = places[ids + 1] - places[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    out = data[np.repeat(places[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
    bounds = ends[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])]
    if read_prefix(path):
        first = bounds[:-1][bounds[:-1] < bounds[1:]]
        extra = first[out[first] == ord(" ")]
        out, bounds = np.delete(out, extra), bounds - np.searchsorted(extra, bounds)
    texts = pa.Array.from_buffers(pa.binary(), len(lists), [
        None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        rows = [row or [] for row in lists.to_pylist()]
        texts = pa.array(load_model(path).decode_batch(rows, skip_special_tokens=False), pa.string())
    return pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))


def encode_texts(text: Column, model: str) -> Column:
    """The ids of ``text`` as an array of int; empty for null texts."""
    return F.arrow_udf(lambda texts: encode_column(texts, model), "array<int>")(text)


def decode_ids(ids: Column, model: str) -> Column:
    """The text of an array of ids; null for null arrays."""
    return F.arrow_udf(lambda lists: decode_column(lists, model), "string")(ids)


def tokenized(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``ids``, ``n_tokens`` and ``round_trip`` of every row.

    ``round_trip`` says whether decoding the ids gives the text back; it is
    true for null and empty texts, which have no ids.  Repeated rows stay.
    """
    @F.arrow_udf("struct<ids:array<int>,round_trip:boolean>")
    def both(texts: pa.Array) -> pa.Array:
        ids = encode_column(texts, model)
        back = pc.equal(decode_column(ids, model), pc.fill_null(texts, ""))
        return pa.StructArray.from_arrays([ids, back], ["ids", "round_trip"])

    coded = docs.select(F.col(id_column), both(F.col(text_column)).alias("coded"))
    return coded.select(id_column, "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.round_trip")


def parity_errors(texts: list[str], model: str) -> list[str]:
    """The texts whose ids differ from those of the sentencepiece library."""
    import sentencepiece

    reference = sentencepiece.SentencePieceProcessor(model_file=model)
    ids, sizes = encode_batch(pa.array(texts, pa.string()), model)
    own = np.split(ids, np.cumsum(sizes)[:-1])
    return [text for text, mine, theirs in zip(texts, own, reference.encode(texts)) if mine.tolist() != theirs]
