"""An interpolated modified Kneser-Ney word model, counted by Spark.

Pairs of neighbouring words are counted in every task and summed by ranges of
the first word's hash.  Each range becomes a file of sorted hashes with their
counts in the shared folder; workers map these files into memory and look up
whole batches of sorted hashes, so a model may be larger than their memory.

A text is the sequence of its lower-cased words and one end mark.  The chance
of a word is its discounted share among the words seen after its predecessor;
what the discounts leave over goes by the number of different words that it
follows, and a last part is equal for all words, unknown ones included.
"""

from __future__ import annotations

import mmap
import os
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.pieces import byte_slices
from sluice.llm.staging import shared_path
from sluice.llm.words import SLICE_BYTES, hash_words, mixed

START, END = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
#: Words whose pairs a task counts before it passes the counts on.
WORDS_AT_A_TIME = 2_000_000
#: Pair counts from here on stand in files of their own, so that most take two bytes.
LARGE = 65535
UPPER = np.uint64(0xFFFFFFFF00000000)
PACKED = "part int, contexts binary, runs binary, words binary, counts binary"
SUMS = "part int, words binary, before binary, counts binary, sizes array<long>"

SCORES = "struct<n_tokens:long,n_known:long,base_score:double,score:double>"


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's predecessor, the tokens, and where each text's start."""
    words, bounds = hash_words(texts)
    tokens = np.insert(words, bounds[1:], END)
    starts = bounds[:-1] + np.arange(len(texts))
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[starts] = START
    return before, tokens, starts


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in the order of the predecessor's upper 16 bits."""
    return before & np.uint64(0xFFFF << 48) | mixed(before * np.uint64(3) + words) >> np.uint64(16)


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v in column)])


def _binary(values: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes()], pa.binary())


def _write_sorted(folder: str, name: str, part: int, keys: np.ndarray, *columns: np.ndarray) -> None:
    """A file that appears whole under its name, also when a task runs twice."""
    path = os.path.join(folder, f"{name}-{part}")
    passing = f"{path}.{uuid.uuid4().hex}"
    with open(passing, "wb") as file:
        for values in (np.array([len(keys)], np.uint64), keys, *columns):
            file.write(values.tobytes())
    os.replace(passing, path)


@lru_cache(maxsize=4096)
def _mapped(path: str, *kinds: type) -> list[np.ndarray] | None:
    """Keys and columns of a file, mapped into memory; None if it is missing."""
    if not os.path.exists(path):
        return None
    with open(path, "rb") as file:
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    count, at, out = int(np.frombuffer(data, np.uint64, 1)[0]), 8, []
    for kind in (np.uint64, *kinds):
        out.append(np.frombuffer(data, kind, count, at))
        at += out[-1].nbytes
    return out


def discounts(sizes: list[int]) -> tuple[float, float, float]:
    """What to take off counts of one, two, and more, from how many entries
    have the counts one to four."""
    n1, n2, n3, n4 = sizes
    if not n1 or not n2 or not n3:
        return 0.5, 1.0, 1.5
    share = n1 / (n1 + 2 * n2)
    found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return tuple(min(max(d, 0.05), k) for k, d in enumerate(found, 1))


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


@dataclass(frozen=True)
class WordModel:
    """A fitted model: where its files are, and its totals."""

    folder: str
    bits: int
    tokens: int
    distinct: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float

    def find(self, name: str, keys: np.ndarray, *kinds: type) -> list[np.ndarray]:
        """The columns of ``keys`` in the files ``name``; 0 where absent."""
        some, index = np.unique(keys, return_inverse=True)
        out = [np.zeros(len(some), kind) for kind in kinds]
        parts = (some >> np.uint64(64 - self.bits)).astype(np.int64)
        starts = _runs(parts)
        for a, b in zip(starts, [*starts[1:], len(parts)]):
            table = _mapped(os.path.join(self.folder, f"{name}-{parts[a]}"), *kinds)
            if table and len(table[0]):
                at = np.minimum(np.searchsorted(table[0], some[a:b]), len(table[0]) - 1)
                hit = table[0][at] == some[a:b]
                for values, column in zip(out, table[1:]):
                    values[a:b][hit] = column[at[hit]]
        return [values[index] for values in out]


def _local_folder(df: DataFrame) -> str:
    url = urlparse(shared_path(df.sparkSession, "word-model"))
    if url.scheme not in ("", "file"):
        raise ValueError("workers map the model into memory: mount spark.checkpoint.dir and name it by file:")
    os.makedirs(folder := unquote(url.path))
    return folder


def fit_word_model(docs: DataFrame, text_column: str = "text") -> WordModel:
    """Count the words of all rows and write the model's files.

    Null and empty texts count as their end mark.  ``spark.checkpoint.dir``
    must be a folder that every worker reaches under the same path.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = min(16, max(1, (parts - 1).bit_length()))
    folder = _local_folder(docs)

    def packed(before: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(before & UPPER | words >> np.uint64(32))
        before, words = before[order], words[order]
        starts = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (words[1:] != words[:-1])]))
        counts = np.diff(starts, append=len(words)).astype(np.uint32)
        before, words = before[starts], words[starts]
        bounds = np.searchsorted(before >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
        for part in range(1 << bits):
            a, b = bounds[part], bounds[part + 1]
            if a < b:
                runs = _runs(before[a:b])
                yield pa.record_batch({
                    "part": pa.array([part], pa.int32()), "contexts": _binary(before[a:b][runs]),
                    "runs": _binary(np.diff(runs, append=b - a).astype(np.uint32)),
                    "words": _binary(words[a:b]), "counts": _binary(counts[a:b])})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for texts in byte_slices(batch["text"], SLICE_BYTES):
                waiting.append(token_pairs(texts)[:2])
                size += len(waiting[-1][0])
                if size >= WORDS_AT_A_TIME:
                    yield from packed(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if size:
            yield from packed(*map(np.concatenate, zip(*waiting)))

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
        rows = defaultdict(list)
        for batch in batches:
            for k, part in enumerate(batch["part"].to_pylist()):
                rows[part].append(batch.slice(k, 1))
        while rows:
            part, some = rows.popitem()
            yield part, pa.Table.from_batches(some)

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, table in by_part(batches):
            before = np.repeat(_numbers(table["contexts"], np.uint64), _numbers(table["runs"], np.uint32))
            words, counts = _numbers(table["words"], np.uint64), _numbers(table["counts"], np.uint32)
            keys = pair_hashes(before, words)
            order = np.argsort(keys)
            starts = _runs(keys[order])
            counts = np.add.reduceat(counts[order], starts, dtype=np.int64)
            keys, before, words = keys[order][starts], before[order][starts], words[order][starts]
            _write_sorted(folder, "pairs", part, keys, np.minimum(counts, LARGE).astype(np.uint16))
            if (large := counts >= LARGE).any():
                _write_sorted(folder, "large-pairs", part, keys[large], counts[large])

            order = np.argsort(before)
            starts = _runs(before[order])
            groups = [np.add.reduceat(values[order], starts, dtype=np.int64).astype(np.float64) for values in
                      (counts, counts == 1, counts == 2, counts > 2)]
            _write_sorted(folder, "contexts", part, before[order][starts], *groups)

            order = np.argsort(words)
            starts = _runs(words[order])
            own = np.diff(starts, append=len(words)).astype(np.uint32)
            totals, words = np.add.reduceat(counts[order], starts), words[order][starts]
            sizes = _counts_of_counts(counts).tolist()
            bounds = np.searchsorted(words >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            for other in range(1 << bits):
                a, b = bounds[other], bounds[other + 1]
                if a < b or sizes:
                    yield pa.record_batch({
                        "part": pa.array([other], pa.int32()), "words": _binary(words[a:b]),
                        "before": _binary(own[a:b]), "counts": _binary(totals[a:b]),
                        "sizes": pa.array([sizes], pa.list_(pa.int64()))})
                    sizes = []

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, table in by_part(batches):
            pair_sizes = np.sum([s for s in table["sizes"].to_pylist() if s] or [[0] * 4], axis=0)
            words = _numbers(table["words"], np.uint64)
            order = np.argsort(words)
            starts = _runs(words[order])
            own, totals = (np.add.reduceat(values[order], starts, dtype=np.int64) if len(starts) else order for values in
                           (_numbers(table["before"], np.uint32), _numbers(table["counts"], np.int64)))
            _write_sorted(folder, "words", part, words[order][starts], totals, own.astype(np.float64))
            more = int((own > 2).sum())
            yield pa.record_batch({"totals": pa.array(
                [[int(totals.sum()), len(starts), int(own.sum()), *pair_sizes.tolist(),
                  *_counts_of_counts(own).tolist(), more]], pa.list_(pa.int64()))})

    totals = (docs.select(F.col(text_column).alias("text")).mapInArrow(count, PACKED)
              .repartition(parts, "part").mapInArrow(write_pairs, SUMS)
              .repartition(parts, "part").mapInArrow(write_words, "totals array<long>").collect())
    tokens, distinct, pairs, *sizes, more = np.sum([row.totals for row in totals] or [[0] * 12], axis=0).tolist()
    word_discounts = discounts(sizes[4:])
    rest = sum(d * n for d, n in zip(word_discounts, (sizes[4], sizes[5], more))) / max(pairs, 1)
    return WordModel(folder, bits, tokens, distinct, pairs, discounts(sizes[:4]), word_discounts, rest)


def _less(counts: np.ndarray, off: tuple[float, float, float]) -> np.ndarray:
    """Counts after their discounts."""
    return counts - np.array([0.0, *off])[np.minimum(counts, 3).astype(np.int64)]


def score_batch(texts: pa.Array, model: WordModel) -> dict[str, np.ndarray]:
    """Tokens, known tokens, and both scores of every text."""
    before, tokens, starts = token_pairs(texts)
    known, after = model.find("words", tokens, np.int64, np.float64)
    base = np.log10((known + 1) / (model.tokens + model.distinct + 1))
    alone = (_less(after.astype(float), model.word_discounts) / max(model.pairs, 1)
             + (model.word_rest if model.pairs else 1.0) / (model.distinct + 1))
    seen, *kinds = model.find("contexts", before, *[np.float64] * 4)
    keys = pair_hashes(before, tokens)
    pairs = model.find("pairs", keys, np.uint16)[0].astype(float)
    large = pairs >= LARGE
    pairs[large] = model.find("large-pairs", keys[large], np.int64)[0]
    rest = sum(d * n for d, n in zip(model.pair_discounts, kinds))
    whole = np.maximum(seen, 1)
    chance = np.where(seen > 0, (_less(pairs, model.pair_discounts) + rest * alone) / whole, alone)
    return {"n_tokens": np.diff(starts, append=len(tokens)),
            "n_known": np.add.reduceat((known > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts)}


def word_scores(text: Column, model: WordModel) -> Column:
    """A struct of ``n_tokens``, ``n_known`` (in the fitted texts),
    ``base_score`` (log10 chance by add-one word counts) and ``score`` (log10
    chance by the model) of each whole text; null counts as empty."""
    @F.arrow_udf(SCORES)
    def score(texts: pa.Array) -> pa.Array:
        parts = [score_batch(some, model) for some in byte_slices(texts, SLICE_BYTES)]
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.empty(0), *(p[name] for p in parts)]), kind, safe=False)
             for name, kind in kinds.items()], list(kinds))

    return score(text)
