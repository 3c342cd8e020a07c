"""Phrases whose words attract each other, counted in independent subtrees.

1. Words are counted per language.  A phrase can't be frequent if one of its
   words is rare, so rare words end a run of words like a full stop does.
2. Every run has a suffix at each word, cut after the longest phrase.  The
   suffixes are grouped by their beginning: the words up to the first one that
   isn't very frequent, so that no beginning has more suffixes than a small
   part of a group's budget.
3. Each group is one task's subtree of suffixes.  Sorted, equal beginnings lie
   together, and a phrase occurs as often as there are leaves below it.  Only
   phrases of very frequent words alone lie in several groups; their counts
   are added up.

Words are told apart by 64-bit hashes of word and language until the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.bit_filter import bit_filter, passes
from sluice.llm.pieces import byte_slices
from sluice.llm.staging import stage
from sluice.llm.words import SLICE_BYTES, any_byte, mixed, random_weights, word_hashes, word_places

#: Bytes that end a run of words, and those that part its words.
STOPS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t" + STOPS
#: Suffixes of one group, and the most that one beginning may have.
GROUP_SUFFIXES = 2_000_000
#: Words whose suffixes a task combines before it hands them on.
WORDS_AT_ONCE = 1_000_000
#: The most frequent words, which have short numbers in all tasks.
COMMON_WORDS = 1 << 20
_WEIGHTS = random_weights(16, seed=3)


def _keyed_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: the key of every word with its language, whether it
    starts a run, the row of its text, the slice's bytes and each word's place."""
    lang = batch["lang"].dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())
                      for name in lang.dictionary.to_pylist()], np.uint64)
    row = 0
    for texts in byte_slices(batch["text"], SLICE_BYTES):
        data, starts, bounds = word_places(texts, BLANKS)
        owner = np.repeat(np.arange(row, row + len(texts)), np.diff(bounds))
        row += len(texts)
        if len(starts):
            stops = np.cumsum(any_byte(STOPS)[data])[starts]
            fresh = np.ones(len(starts), bool)
            fresh[1:] = (stops[1:] != stops[:-1]) | (owner[1:] != owner[:-1])
            keys = mixed(word_hashes(data, starts, BLANKS) ^ salts[lang.indices.to_numpy()[owner]])
            yield keys, fresh, owner, data, starts


def count_words(docs: DataFrame) -> DataFrame:
    """``key``, ``lang``, ``word`` and ``n`` for every word of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _, owner, data, starts in _keyed_words(batch):
                found, first, n = np.unique(keys, return_index=True, return_counts=True)
                ends = np.append(starts[1:], len(data))
                words = [data[a:b].tobytes().rstrip(BLANKS).lower() for a, b in zip(starts[first], ends[first])]
                yield pa.record_batch({"key": pa.array(found.view(np.int64)), "lang": batch["lang"].take(pa.array(owner[first])),
                                       "word": pa.array(words, pa.binary()).cast(pa.string()), "n": pa.array(n, pa.int64())})

    return (docs.mapInArrow(count, "key long, lang string, word string, n long")
            .groupBy("key", "lang", "word").agg(F.sum("n").alias("n")))


class WordCodes:
    """Short numbers for words: 0 for none, then the common words from the
    most frequent on, then those that a task adds."""

    def __init__(self, single: DataFrame):
        rows = single.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).select("key", "n").toPandas()
        self.keys = np.append(0, rows["key"].to_numpy(np.int64)).view(np.uint64)
        #: Up to this number words are so frequent that beginnings go on behind them.
        self.hot = int((rows["n"] > GROUP_SUFFIXES).sum())
        self.order = np.argsort(self.keys).astype(np.uint32)

    def encode(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers for ``keys``, and the keys of all numbers."""
        place = self.order[np.searchsorted(self.keys, keys, sorter=self.order) % len(self.keys)]
        new = self.keys[place] != keys
        added, number = np.unique(keys[new], return_inverse=True)
        place[new] = len(self.keys) + number
        return place, np.concatenate([self.keys, added])


def combined(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal columns of ``suffixes`` once, in order, with their added counts."""
    if not len(counts):
        return suffixes, counts
    bits = max(1, int(suffixes.max()).bit_length())
    keys, fit = [], 64 // bits
    for first in range(0, len(suffixes), fit):
        key = suffixes[first].astype(np.uint64)
        for row in suffixes[first + 1:first + fit]:
            key = key << np.uint64(bits) | row
        keys.append(key)
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(new)
    return suffixes[:, order[starts]], np.add.reduceat(counts[order], starts)


def packed(suffixes: np.ndarray, counts: np.ndarray, keys: np.ndarray, common: int) -> bytes:
    """Columns of word numbers with their counts, and the keys of words that
    aren't common.  Bytes of equal weight lie together, which packs better."""
    rare, number = np.unique(suffixes[suffixes >= common], return_inverse=True)
    suffixes = suffixes.copy()
    suffixes[suffixes >= common] = common + number
    planes = suffixes.view(np.uint8).reshape(*suffixes.shape, 4).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=1).compress(b"".join(
        part.tobytes() for part in (np.array([len(rare)], np.uint64), keys[rare], counts.astype(np.uint64), planes)))


def unpacked(value: bytes, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes, counts and keys of rare words that ``packed`` was given."""
    data = zstandard.decompress(value)
    rare = int(np.frombuffer(data, np.uint64, 1)[0])
    size = (len(data) - 8 - 8 * rare) // (8 + 4 * longest)
    keys, counts = np.split(np.frombuffer(data, np.uint64, rare + size, 8), [rare])
    planes = np.frombuffer(data, np.uint8, -1, 8 + 8 * (rare + size)).reshape(longest, 4, size)
    suffixes = planes.transpose(0, 2, 1).copy().view(np.uint32)[:, :, 0]
    return suffixes, counts.astype(np.int64), keys


def suffix_rows(docs: DataFrame, longest: int, groups: int, codes: WordCodes, frequent: np.ndarray) -> DataFrame:
    """``group`` and ``packed``: the combined suffixes of at least two words."""
    def grouped(words: np.ndarray, fresh: np.ndarray) -> Iterator[pa.RecordBatch]:
        known = passes(frequent, words)
        numbers, keys = codes.encode(np.where(known, words, 0).astype(np.uint64))
        suffixes = np.zeros((longest, len(numbers)), np.uint32)
        suffixes[0], runs = numbers, known
        for k in range(1, min(longest, len(numbers))):
            runs = runs[:-1] & ~fresh[k:] & known[k:]
            suffixes[k, :len(runs)] = np.where(runs, numbers[k:], 0)
        suffixes = suffixes[:, suffixes[1] > 0]
        suffixes, counts = combined(suffixes, np.ones(suffixes.shape[1], np.int64))
        beginning, goes_on = np.zeros(len(counts), np.uint64), np.ones(len(counts), bool)
        for row, weight in zip(suffixes, _WEIGHTS):
            beginning[goes_on] += keys[row[goes_on]] * weight
            goes_on &= (row > 0) & (row <= codes.hot)
        group = (mixed(beginning) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(np.diff(group[order], prepend=-1))
        if len(starts):
            parts = [packed(suffixes[:, part], counts[part], keys, len(codes.keys)) for part in np.split(order, starts[1:])]
            yield pa.record_batch({"group": pa.array(group[order[starts]]), "packed": pa.array(parts, pa.binary())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for words, fresh, *_ in _keyed_words(batch):
                waiting.append((words, fresh))
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield from grouped(*map(np.concatenate, zip(*waiting)))
                    waiting, size = [], 0
        if waiting:
            yield from grouped(*map(np.concatenate, zip(*waiting)))

    return docs.mapInArrow(cut, "group int, packed binary")


def count_phrases(rows: DataFrame, longest: int, min_count: int, codes: WordCodes) -> DataFrame:
    """``words`` (keys) and ``a`` for all phrases of at least ``min_count``."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, rare = len(codes.keys), {}
        parts, size, merged = [(np.zeros((longest, 0), np.uint32), np.zeros(0, np.int64))], 0, 0
        for batch in batches:
            for value in batch["packed"]:
                suffixes, counts, keys = unpacked(value.as_py(), longest)
                if len(keys):
                    number = np.array([rare.setdefault(key, common + len(rare)) for key in keys.tolist()], np.uint32)
                    other = suffixes >= common
                    suffixes[other] = number[suffixes[other] - common]
                parts.append((suffixes, counts))
                size += len(counts)
                if size > max(GROUP_SUFFIXES, merged):
                    parts, size = [combined(*map(np.hstack, zip(*parts)))], 0
                    merged = len(parts[0][1])
        suffixes, counts = combined(*map(np.hstack, zip(*parts)))
        keys = np.append(codes.keys, np.array(list(rare), np.uint64))
        new, split = np.zeros(len(counts), bool), np.ones(len(counts), bool)
        new[:1] = True
        for k, row in enumerate(suffixes):
            new[1:] |= row[1:] != row[:-1]
            split &= row <= codes.hot  # groups that go on behind this phrase hold other parts of its count
            starts = np.flatnonzero(new)
            total = np.add.reduceat(counts, starts) if len(starts) else counts
            kept = (row[starts] > 0) & ((total >= min_count) | split[starts])
            if k and kept.any():
                words = keys[suffixes[:k + 1, starts[kept]]].T.ravel().view(np.int64)
                ends = pa.array(np.arange(0, len(words) + 1, k + 1), pa.int32())
                yield pa.record_batch({"words": pa.ListArray.from_arrays(ends, pa.array(words)), "a": pa.array(total[kept])})

    return (rows.groupBy("group").applyInArrow(leaves, "words array<long>, a long")
            .groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count))


def phrases(docs: DataFrame, min_count: int = 100, top: int = 2000, longest: int = 5,
            inside_percent: int = 100) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang``; a null text is empty, a null language
    is ``und``.  A-Z are lower-cased; punctuation and line ends part runs of
    words.  Phrases are the contiguous 2 to ``longest`` words of a run with
    ``a`` of at least ``min_count`` occurrences, overlaps included.  Cut in
    two, a phrase scores 1000 * a * n / (l * r), rounded down: ``n`` words in
    the language, ``l`` and ``r`` occurrences of the two parts.  The lowest
    cut counts, the first of equal ones.  Phrases inside a longer one that has
    ``inside_percent`` hundredths of their occurrences are left out.  The
    ``top`` phrases of each language are returned, ties by ``a`` and by text.
    An empty table gives no rows; other columns aren't read.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stage(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    single = words.where(F.col("n") >= min_count)
    size = words.agg(F.sum("n")).first()[0] or 0
    codes = WordCodes(single)
    rows = suffix_rows(docs, longest, 1 + 2 * size // GROUP_SUFFIXES, codes, bit_filter(single, F.col("key")))
    counted = stage(count_phrases(rows, longest, min_count, codes), "phrases")

    known = counted.union(single.select(F.array("key"), "n"))
    cuts = (counted.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("left", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("right", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
            .join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right"))
    a, n, left, right, thousand = (c.cast("decimal(38,0)") for c in (*map(F.col, "anlr"), F.lit(1000)))
    score = F.call_function("div", thousand * a * n, left * right).alias("score")
    scored = (cuts.withColumn("key", F.col("words")[0]).join(single.select("key", "lang"), "key").join(totals, "lang")
              .select("lang", "n", "words", "a", F.struct(score, "k", "l", "r").alias("cut"))
              .groupBy("lang", "n", "words", "a").agg(F.min("cut").alias("cut")))

    # a phrase inside a much longer one is also inside one that is longer by a word
    inner = lambda start: F.slice("words", F.lit(start), F.size("words") - 1)
    around = (counted.where(F.size("words") > 2).select(F.explode(F.array(inner(1), inner(2))).alias("words"), "a")
              .groupBy("words").agg(F.max("a").alias("around")))
    kept = (scored.join(around, "words", "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))
            .select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score"))

    order = [F.desc("score"), F.desc("a")]
    best = kept.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    spelled = (best.select("*", F.posexplode("words").alias("place", "key")).join(single.select("key", "word"), "key")
               .groupBy("lang", "words", "a", "l", "r", "n", "score")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"))
               .withColumn("phrase", F.array_join("spelled.word", " ")))
    return (spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
