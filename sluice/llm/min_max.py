"""Near copies by min-max hashing, confirmed on full shingle sets.

1. Every permutation of the shingles gives a text two values: the smallest and
   the largest permuted shingle.  Either agrees between two texts as often as
   their sets are similar, so half the permutations make a whole signature.
2. Signatures are cut into bands.  Texts with an equal band share a bucket;
   the number of bands leaves one similar pair in ten million without one.
3. The texts that meet the smallest text of their bucket form a group.  A byte
   of every value tells which of them may be similar at all.
4. Those are compared on their full sets, and the links found are followed to
   connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.bit_filter import bit_filter, passes
from sluice.llm.components import connected_components
from sluice.llm.pieces import byte_slices
from sluice.llm.staging import stage
from sluice.llm.words import SLICE_BYTES, hash_words, mixed, random_weights, shingle_hashes

PERMUTATIONS = 64
VALUES = 2 * PERMUTATIONS
#: Chance that two texts of the least similarity share no band.
MISSED = 1e-7
#: Standard deviations by which a signature may fall short of that similarity.
SLACK = 6
#: Shingles of all sets that one task compares with each other.
GROUP_SHINGLES = 2_000_000
_FACTORS = random_weights(PERMUTATIONS, seed=4)


def band_size(percent: int) -> int:
    """The most values in a band that still miss few enough similar pairs."""
    missed = lambda size: (1 - (percent / 100) ** size) ** (VALUES // size)
    return max((size for size in range(1, 17) if missed(size) <= MISSED), default=1)


def least_equal(percent: int) -> int:
    """Values of a signature that similar texts have in common at least."""
    part = percent / 100
    return int(VALUES * part - SLACK * (VALUES * part * (1 - part)) ** 0.5)


def distinct_shingles(texts: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """The sets of a column of texts, a slice at a time."""
    for part in byte_slices(texts, SLICE_BYTES):
        yield [np.unique(shingles) for shingles in shingle_hashes(*hash_words(part), width)]


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    return mixed(np.array([mixed(own).sum(dtype=np.uint64) for own in sets], np.uint64))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, none of them empty, the minima and then the maxima."""
    shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), VALUES), np.uint64)
    for k, factor in enumerate(_FACTORS):
        permuted = shingles * factor
        values[:, k] = np.minimum.reduceat(permuted, starts)
        values[:, PERMUTATIONS + k] = np.maximum.reduceat(permuted, starts)
    return values


def alike(marks: np.ndarray, least: int) -> np.ndarray:
    """A number for each row of ``marks``; rows that chains of at least
    ``least`` equal bytes connect have the same."""
    part, left = np.full(len(marks), -1), np.arange(len(marks))
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
            part[waiting[0]] = waiting[0]
        one = waiting.pop()
        near = (marks[left] == marks[one]).sum(axis=1) >= least
        part[left[near]] = part[one]
        waiting += left[near].tolist()
        left = left[~near]
    return part


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect all sets of at least ``percent``
    hundredths Jaccard similarity; each pair is that similar itself."""
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(tokens, np.cumsum([len(one) for one in sets])[:-1])
    held, left, waiting = np.zeros(len(tokens), np.uint8), np.arange(len(sets)), []
    rest = None
    while len(left):
        if not waiting:
            waiting, left, rest = [int(left[0])], left[1:], None
            continue
        if rest is None:
            sizes = np.array([len(own[i]) for i in left])
            rest, starts = np.concatenate([own[i] for i in left]), np.cumsum(sizes) - sizes
        one = waiting.pop()
        held[own[one]] = 1
        shared = np.add.reduceat(held[rest], starts, dtype=np.int64)
        held[own[one]] = 0
        near = 100 * shared >= percent * (sizes + len(own[one]) - shared)
        if near.any():
            yield from ((one, other) for other in left[near].tolist())
            waiting += left[near].tolist()
            left, rest = left[~near], None


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    Two documents link when the Jaccard similarity of their distinct shingles
    of ``width`` lower-cased words is at least ``percent`` hundredths; a
    shorter text is one shingle.  ``component_id`` is the smallest id that
    links reach from a row, its own included.  Texts that are null or hold no
    word have no shingle and no link.  Rows that repeat an id are linked each
    by its own text.  Rows with a null id take part in no link and keep a null
    component.  An empty table gives no rows; other columns aren't read.

    A link counts on the full sets.  One in ten million pairs at the least
    similarity is never compared (``MISSED``).
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    size = band_size(percent)
    weights = random_weights(size, seed=5)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in distinct_shingles(batch["text"], width):
                filled = [i for i, own in enumerate(sets) if len(own)]
                values = signatures([sets[i] for i in filled]) if filled else np.empty((0, VALUES), np.uint64)
                bands = values[:, :VALUES // size * size].reshape(len(filled), -1, size)
                buckets = mixed((bands * weights).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))
                counts = np.zeros(len(sets), np.int64)
                counts[filled] = 1
                ends = np.append(0, np.cumsum(counts * bands.shape[1]))
                marks = np.zeros((len(sets), VALUES), np.uint8)
                marks[filled] = mixed(values) & np.uint64(255)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, len(sets)), "n_shingles": pa.array([len(own) for own in sets], pa.int64()),
                    "set_key": pa.array(set_keys(sets).view(np.int64)),
                    "buckets": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets.ravel().view(np.int64))),
                    "marks": pa.array([one.tobytes() for one in marks], pa.binary())})
                row += len(sets)

    sets = stage(docs.mapInArrow(
        describe, "doc_id long, n_shingles long, set_key long, buckets array<long>, marks binary"), "signatures")
    classes = (sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles")
               .agg(F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets"), F.first("marks").alias("marks")))

    # both sides of these joins grow with the corpus, so neither is broadcast at any size
    listed = classes.select("set_key", "n_shingles", F.explode("buckets").alias("bucket"))
    leaders = (listed.groupBy("bucket").agg(F.min("set_key").alias("leader"), F.count("*").alias("texts"))
               .where("texts > 1").select("bucket", "leader").hint("merge"))
    members = stage(listed.join(leaders, "bucket").select("leader", "set_key", "n_shingles").distinct(), "buckets")
    links = _links(_likely(members, classes, percent), classes, docs, width, percent)

    found = connected_components(links).withColumnRenamed("id", "set_key")
    named = found.join(classes.select("set_key", "first_id"), "set_key")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    named = classes.select("set_key", "first_id").join(
        found.join(smallest, "component").select("set_key", "smallest"), "set_key", "left")
    own = named.select("set_key", F.coalesce("smallest", "first_id").alias("component"))
    return (sets.select("doc_id", "n_shingles", "set_key").join(own, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.when(
                F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))).alias("component_id")))


def _likely(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``leader``, ``low``, ``high``, ``part`` and ``set_key``: the texts of
    each group that may be similar, in parts that can't be.

    A group of more than ``GROUP_SHINGLES`` shingles is dealt into blocks, and
    each pair of blocks is a group of its own.
    """
    least = least_equal(percent)
    blocks = F.ceil(F.sum("n_shingles") / F.lit(GROUP_SHINGLES)).cast("int").alias("blocks")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    jobs = (members.join(members.groupBy("leader").agg(blocks), "leader").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where("blocks = 1 or block != other")
            .select("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_key"))

    def divide(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, VALUES)
        part = alike(marks, least)
        _, where, sizes = np.unique(part, return_inverse=True, return_counts=True)
        return (table.drop_columns("marks").append_column("part", pa.array(part, pa.int32()))
                .select(["leader", "low", "high", "part", "set_key"]).filter(pa.array(sizes[where] > 1)))

    return stage(jobs.join(classes.select("set_key", "marks"), "set_key").groupBy("leader", "low", "high").applyInArrow(
        divide, "leader long, low int, high int, part int, set_key long"), "likely-copies")


def _links(likely: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts (``a``, ``b``: their set keys) on their full sets."""
    wanted = bit_filter(likely.select("set_key").distinct().join(classes.select("set_key", "first_id"), "set_key"),
                        F.col("first_id"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pc.fill_null(batch["doc_id"], -1).to_numpy().view(np.uint64)
            for sets in distinct_shingles(batch["text"].filter(pa.array(passes(wanted, ids))), width):
                yield pa.record_batch({"set_key": pa.array(set_keys(sets).view(np.int64)),
                                       "shingles": pa.array([one.tobytes() for one in sets], pa.binary())})

    texts = docs.mapInArrow(full, "set_key long, shingles binary").dropDuplicates(["set_key"])

    def compare(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        pairs = [*linked([np.frombuffer(one.as_buffer(), np.uint64) for one in table["shingles"]], percent)]
        one, other = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(keys[one]), "b": pa.array(keys[other])})

    return likely.join(texts, "set_key").groupBy("leader", "low", "high", "part").applyInArrow(compare, "a long, b long")
