"""Exact near-duplicate groups by the Jaccard similarity of word shingles.

1. Shingles are ordered from rare to frequent by a count table of fixed size.
   Two similar sets share some of their rarest shingles, so each set is listed
   under a short prefix of its own only, and a set that finds fewer of these
   in other lists than any similar set would share is left out.
2. Equal sets become one class.  All classes that share a listed shingle form
   a group under the smallest of them; one text mostly leads all the lists of
   its copies, so groups are few and overlap little.
3. Within a group, positions are sorted by set size, and blocks of positions
   whose sizes can't match are skipped.  The overlaps of a set with all others
   come from the index lists.  A set found similar takes over these answers
   and corrects them by the lists of the few shingles in which it differs.
4. The links found join groups of documents by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.pieces import byte_slices
from sluice.llm.staging import stage
from sluice.llm.words import SLICE_BYTES, hash_words, mixed, shingle_hashes

#: Counters for shingle frequencies, and how many of them travel in one row.
COUNTERS = 1 << 21
COUNTERS_PER_ROW = 1 << 15
#: One shingle in so many lengthens the prefix, so that chance finds show.
SHARED_PART = 20
#: Shingles of all sets that one task compares with each other.
GROUP_SHINGLES = 2_000_000


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for texts in byte_slices(batch["text"], SLICE_BYTES):
        yield from shingle_hashes(*hash_words(texts), width)


def shingle_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """Size class (binary digits) of the number of documents' shingles that
    fall on each counter, over all rows of the column ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for shingles in _sets(batch, width):
                np.add.at(counts, shingles & np.uint64(COUNTERS - 1), 1)
        parts = counts.astype("<u4").reshape(-1, COUNTERS_PER_ROW)
        for part, values in enumerate(parts):
            yield pa.record_batch({"part": pa.array([part], pa.int32()),
                                   "counts": pa.array([values.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                values = np.frombuffer(counts.as_buffer(), "<u4")
                totals[part] = totals.get(part, 0) + values.astype(np.int64)
        for part, values in totals.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "ranks": pa.array(
                [np.frexp(values.astype(np.float64))[1].astype(np.uint8).tobytes()], pa.binary())})

    schema = "part int, counts binary"
    rows = (texts.select("text").mapInArrow(count, schema).repartition(COUNTERS // COUNTERS_PER_ROW, "part")
            .mapInArrow(add, "part int, ranks binary").collect())
    ranks = np.zeros(COUNTERS, np.uint8)
    for row in rows:
        first = row.part * COUNTERS_PER_ROW
        ranks[first:first + COUNTERS_PER_ROW] = np.frombuffer(row.ranks, np.uint8)
    return ranks


def prefix_length(size: int, percent: int) -> int:
    """Shingles under which a set of ``size`` is listed.  Sets of the given
    similarity have at least ``least_shared`` of them in common."""
    return size - -(-percent * size // 100) + max(1, size // SHARED_PART) if size else 0


def least_shared(size: Column, percent: int) -> Column:
    return F.greatest(F.lit(1), F.floor(F.ceil(size * percent / 100) / SHARED_PART))


def ordered_set(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Distinct shingles, the rarer first, as 64-bit integers: six bits of
    rank above 58 bits of hash."""
    rank = ranks[shingles & np.uint64(COUNTERS - 1)].astype(np.uint64)
    return np.unique(rank << np.uint64(58) | shingles >> np.uint64(6))


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets of at least ``percent`` Jaccard similarity.

    Yields pairs of positions in ``sets``: for every group that the similar
    pairs connect, links that connect it too, one fewer than it has members.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    jumps = np.flatnonzero(sizes[:-1] * 100 < percent * sizes[1:]) + 1
    for block in np.split(order, jumps):
        if len(block) > 1:
            for a, b in _linked_block([sets[i] for i in block], percent):
                yield int(block[a]), int(block[b])


def _linked_block(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    count, sizes = len(sets), np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), sizes)
    own = np.split(tokens, np.cumsum(sizes)[:-1])
    lists = owner[np.argsort(tokens, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(tokens))])

    def overlaps(some: np.ndarray) -> np.ndarray:
        """How many of these shingles each set holds, from their lists."""
        lengths = starts[some + 1] - starts[some]
        ends = np.cumsum(lengths)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
        found = np.bincount(lists[np.repeat(starts[some], lengths) + within], minlength=count)
        return found.astype(np.int32)

    left = np.ones(count, bool)
    for root in range(count):
        waiting = [(root, None, None)] if left[root] else []
        left[root] = False
        while waiting:
            one, near, answers = waiting.pop()
            if near is not None:
                gone = np.setdiff1d(own[near], own[one], assume_unique=True)
                new = np.setdiff1d(own[one], own[near], assume_unique=True)
                answers = answers - overlaps(gone) + overlaps(new)
            else:
                answers = overlaps(own[one])
            close = 100 * answers >= percent * (sizes + sizes[one] - answers)
            for other in np.flatnonzero(close & left).tolist():
                left[other] = False
                waiting.append((other, one, answers))
                yield one, other


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents link when the Jaccard similarity of their distinct shingles
    of ``width`` lower-cased words is at least ``percent`` hundredths; a
    shorter text is one shingle.  ``component_id`` is the smallest id that
    links reach from a row, its own included.  Texts that are null or hold no
    word have no shingle and no link.  Rows with a null id take part in no
    link and keep a null component; rows that repeat an id stay, each with its
    own text.  Other columns are not read.

    The time for a group of similar but different texts grows with the square
    of their number, in blocks that are spread over the cluster.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ranks = shingle_ranks(docs, width)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in _sets(batch, width):
                own = ordered_set(shingles, ranks)
                prefix = own[:prefix_length(len(own), percent)]
                spread = mixed(own)
                rows.append((len(own), np.bitwise_xor.reduce(spread), spread.sum(dtype=np.uint64), prefix))
            sizes, left, right, prefixes = zip(*rows) if rows else ((), (), (), ())
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()),
                "left": pa.array(np.array(left, np.uint64).view(np.int64)),
                "right": pa.array(np.array(right, np.uint64).view(np.int64)),
                "prefix": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                    np.concatenate([np.empty(0, np.uint64), *prefixes]).view(np.int64)))})

    sets = stage(docs.mapInArrow(
        describe, "doc_id long, n_shingles long, left long, right long, prefix array<long>"), "shingle-sets")
    key = ["left", "right", "n_shingles"]
    classes = (sets.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
               .agg(F.min("doc_id").alias("class_id"), F.first("prefix").alias("prefix")))

    listed = classes.select("class_id", "n_shingles", F.explode("prefix").alias("shingle"))
    # both sides of these joins grow with the corpus, so neither is broadcast at any size
    repeated = listed.groupBy("shingle").count().where("count > 1").select("shingle").hint("merge")
    shared = stage(listed.join(repeated, "shingle"), "shared-shingles")
    likely = (shared.groupBy("class_id", "n_shingles").count()
              .where(F.col("count") >= least_shared(F.col("n_shingles"), percent)).select("class_id"))
    shared = shared.join(likely, "class_id")
    leaders = (shared.groupBy("shingle").agg(F.min("class_id").alias("leader"), F.count("*").alias("size"))
               .where("size > 1").select("shingle", "leader"))
    members = stage(shared.join(leaders, "shingle").select("leader", "class_id", "n_shingles").distinct(),
                    "shingle-groups")
    links = _group_links(members, docs, ranks, width, percent)
    found = connected_components(links)

    named = (classes.select(*key, "class_id").join(found.withColumnRenamed("id", "class_id"), "class_id", "left")
             .select(*key, F.coalesce("component", "class_id").alias("component")))
    return (sets.join(named, key, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def _group_links(members: DataFrame, docs: DataFrame, ranks: np.ndarray, width: int, percent: int) -> DataFrame:
    """Links within every group, found by the tasks that hold its blocks.

    A group of more than ``GROUP_SHINGLES`` shingles is dealt into blocks, and
    each pair of blocks is compared in a task of its own.
    """
    blocks = F.ceil(F.sum("n_shingles") / F.lit(GROUP_SHINGLES)).cast("int").alias("blocks")
    block = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    jobs = (members.join(members.groupBy("leader").agg(blocks), "leader").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where("blocks = 1 or block != other")
            .select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    F.col("class_id").alias("doc_id")))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [ordered_set(shingles, ranks).tobytes() for shingles in _sets(batch, width)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": pa.array(own, pa.binary())})

    wanted = docs.join(members.select(F.col("class_id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
    texts = wanted.mapInArrow(shingled, "doc_id long, shingles binary")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        own = [np.frombuffer(one.as_buffer(), np.uint64) for one in table["shingles"]]
        pairs = [(ids[a], ids[b]) for a, b in linked(own, percent)]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()),
                         "b": pa.array([b for _, b in pairs], pa.int64())})

    return jobs.join(texts, "doc_id").groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long")
