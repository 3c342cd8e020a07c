"""Passages of documents that repeat benchmark items, up to a few edited words.

An item is cut into one more block of words than edits are allowed.  An edit
changes one block at most, so every passage within the distance holds some
block unchanged.  Wherever a document holds a block of an item, the words around
it are measured by their exact edit distance.  No passage is missed, however
long the item and wherever the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.pieces import byte_slices
from sluice.llm.words import SLICE_BYTES, hash_words, mixed, random_weights

#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 10_000

MATCHES = "array<struct<item_id:long,first_word:int,edits:int>>"


def run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A key for each run of ``length`` words."""
    count = max(0, len(words) - length + 1)
    weights = random_weights(length, seed=length)
    return mixed(sum(words[k:k + count] * weights[k] for k in range(length)))


def passage_edits(item: np.ndarray, window: np.ndarray, edit: int = 1) -> int:
    """Least cost of turning a passage of ``window`` into ``item``.

    An inserted, removed or replaced word costs ``edit``, and a word of the
    window before the passage costs 1; those behind it are free.
    """
    places = np.arange(len(window) + 1)
    row = places
    for i, word in enumerate(item, 1):
        best = np.concatenate([[i * edit], np.minimum(row[1:] + edit, row[:-1] + edit * (window != word))])
        row = np.minimum.accumulate(best - places * edit) + places * edit
    return int(row.min())


def nearest_passage(item: np.ndarray, text: np.ndarray, starts: list[int], most: int) -> tuple[int, int] | None:
    """Edits and first word of the passage nearest to ``item``, the first of
    equals, among those that start within ``most`` words of the ascending
    ``starts``; None if all need more than ``most`` edits."""
    size, found, done = len(item), [], -len(item) - 1
    for start in starts:
        if start >= 0 and np.array_equal(text[start:start + size], item):
            return 0, start
    for start in starts if most else []:
        if start > done:
            done, low = start + most, max(0, start - most)
            near = text[low:done + size + 2 * most]
            if np.isin(item, near).sum() >= size - most:  # an edit takes one word of the item at most
                edits, skipped = divmod(passage_edits(item, near, 1 << 32), 1 << 32)
                found += [(edits, low + skipped)] if edits <= most else []
    return min(found, default=None)


@dataclass
class ItemIndex:
    """Benchmark items, and their blocks in the order of their keys."""

    tolerance: float
    items: list[tuple[int, np.ndarray]]
    lengths: list[int]
    keys: np.ndarray
    #: the item of each block, as its place in ``items``, and the block's first word
    owners: np.ndarray
    offsets: np.ndarray


def build_index(items: list[tuple[int, str | None]], tolerance: float, least_words: int) -> ItemIndex:
    words, bounds = hash_words(pa.array([text for _, text in items], pa.string()))
    kept = [(item, words[a:b]) for (item, _), a, b in zip(items, bounds, bounds[1:]) if b - a >= max(1, least_words)]
    lengths, blocks = set(), []
    for k, (_, own) in enumerate(kept):
        count = int(len(own) * tolerance) + 1
        length = max(1, len(own) // count)
        lengths.add(length)
        keys = run_keys(own, length)
        blocks += [(keys[at], k, at) for at in range(0, len(keys), length)]
    keys, owners, offsets = (np.array([b[c] for b in blocks], kind) for c, kind in enumerate((np.uint64, int, int)))
    order = np.argsort(keys, kind="stable")
    return ItemIndex(tolerance, kept, sorted(lengths), keys[order], owners[order], offsets[order])


def search(texts: pa.Array, index: ItemIndex) -> Iterator[list[dict]]:
    """For each text the items it repeats, with the best place of each."""
    words, bounds = hash_words(texts)
    held: dict[int, list[tuple[int, int]]] = {}  # text -> places of blocks, in the text and among the keys
    for length in index.lengths:
        keys = run_keys(words, length)
        ranks = np.searchsorted(index.keys, keys)
        places = np.flatnonzero(index.keys[np.minimum(ranks, len(index.keys) - 1)] == keys)
        owners = np.searchsorted(bounds, places, "right") - 1
        inside = places + length <= bounds[owners + 1]  # no block crosses two texts
        for text, place in zip(owners[inside].tolist(), places[inside].tolist()):
            held.setdefault(text, []).append((place - int(bounds[text]), int(ranks[place])))
    for text in range(len(texts)):
        starts: dict[int, set[int]] = {}
        for place, rank in held.get(text, []):
            for k in range(rank, int(np.searchsorted(index.keys, index.keys[rank], "right"))):
                starts.setdefault(int(index.owners[k]), set()).add(place - int(index.offsets[k]))
        found: dict[int, tuple[int, int]] = {}
        for k, some in sorted(starts.items()):
            item, own = index.items[k]
            best = nearest_passage(own, words[bounds[text]:bounds[text + 1]], sorted(some),
                                   int(len(own) * index.tolerance))
            if best:
                found[item] = min(found.get(item, best), best)
        yield [{"item_id": item, "first_word": at, "edits": edits} for item, (edits, at) in found.items()]


def benchmark_matches(text: Column, benchmark: DataFrame, tolerance: float = 0.1, least_words: int = 8,
                      item_column: str = "item_id", item_text: str = "text") -> Column:
    """The benchmark items that ``text`` repeats with at most ``tolerance``
    edited words per word of the item; an empty array for null texts.

    Items are loaded ``ITEMS_PER_PASS`` at a time, and each such part is
    searched for by its own function, so that what travels to the tasks stays
    small.  Items of fewer than ``least_words`` words, which any text may hold
    by chance, and items without id or text are not searched for.
    """
    parts: list[list[tuple[int, str]]] = [[]]
    for row in benchmark.select(item_column, item_text).dropna().distinct().toLocalIterator():
        if len(parts[-1]) == ITEMS_PER_PASS:
            parts.append([])
        parts[-1].append((row[0], row[1]))

    def searcher(part: list[tuple[int, str]]) -> Column:
        index = build_index(sorted(part), tolerance, least_words)

        @F.arrow_udf(MATCHES)
        def matches(texts: pa.Array) -> pa.Array:
            rows = [row for some in byte_slices(texts, SLICE_BYTES) for row in search(some, index)]
            return pa.array(rows, pa.list_(pa.struct(
                [("item_id", pa.int64()), ("first_word", pa.int32()), ("edits", pa.int32())])))

        return matches(text)

    return F.concat(*map(searcher, parts))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.1,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it repeats: the id,
    ``item_id``, the passage's ``first_word`` and its ``edits``.

    Documents that repeat no item have no row; repeated rows each have theirs.
    """
    found = benchmark_matches(F.col(text_column), benchmark, tolerance)
    return docs.select(F.col(id_column), F.explode(found).alias("match")).select(id_column, "match.*")
