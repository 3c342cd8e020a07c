"""Hashed words of text batches, computed on the bytes of a whole batch.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  Its 64-bit hash is the sum of its bytes, each times a random
weight of its place, then mixed; different words share a hash with a chance of
about 2**-57.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, so that the work arrays stay small.
SLICE_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_weights(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit integers that depend on place and seed alone."""
    places = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(places + np.uint64(seed)) | np.uint64(1)


#: Bytes that part words.
BLANKS = b" \t\n\x0b\x0c\r"
_BYTES = np.arange(256)
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64)
_PLACES = random_weights(1 << 16, seed=1)


def any_byte(values: bytes) -> np.ndarray:
    """For every byte, whether it is one of ``values``."""
    return np.isin(_BYTES, list(values))


def word_places(texts: pa.Array, blanks: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word starts, and the number of the
    first word of each text, with the total last.  Null texts have no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~any_byte(blanks)[data]
    first = np.ones(len(data), bool)
    first[1:] = ~solid[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & solid)
    return data, starts, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, blanks: bytes = BLANKS) -> np.ndarray:
    """The hash of the word at each of ``starts``."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weights = _PLACES[place & 0xFFFF]
    if lengths.max() > len(_PLACES):
        weights = weights * (2 * (place >> 16) + 1).astype(np.uint64)
    value = np.where(any_byte(blanks), 0, _LOWER + 1).astype(np.uint64)
    return mixed(np.add.reduceat(value[data[starts[0]:]] * weights, starts - starts[0]))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in turn, and where each text's words start,
    with the total last.  Null texts have no words."""
    data, starts, bounds = word_places(texts)
    return word_hashes(data, starts), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The hashed shingles of each text in turn, repeats included: its runs of
    ``width`` words, the whole sequence if it is shorter, none without words."""
    weights = random_weights(width, seed=2)

    def joined(run: np.ndarray, size: int) -> np.ndarray:
        count = len(run) - size + 1
        return mixed(sum(run[k:k + count] * weights[k] for k in range(size)) + np.uint64(size))

    runs = joined(words, width) if len(words) >= width else words[:0]
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if stop - start >= width:
            yield runs[start:stop - width + 1]
        elif stop > start:
            yield joined(words[start:stop], stop - start)
        else:
            yield words[:0]
