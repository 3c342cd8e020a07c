"""Nearest neighbours by cosine from one-bit codes, reranked within error bounds.

Vectors of unit length are turned by a fixed random rotation into a longer
space and keep the signs of their coordinates only.  The sign vector of a code
and the share of the vector's length that it keeps give an unbiased estimate of
the inner product with any query, and a bound on its error.  A candidate is
measured exactly if its upper bound reaches the lower bound of enough others.

The index and the queries are tables of blocks, each a few thousand vectors, so
every pair of blocks is a small matrix product wherever it runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.staging import stage

#: Coordinates after the rotation, for each one before it.
LENGTHENED = 4
#: Standard deviations that the error bound allows for.
DEVIATIONS = 3.0
BLOCK_VECTORS = 4096
QUERY_VECTORS = 1024

BLOCKS = "size int, ids binary, vectors binary, codes binary, kept binary"


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """Columns of equal length at right angles, the same in every task."""
    random = np.random.default_rng(size).standard_normal((LENGTHENED * size, size))
    return np.linalg.qr(random)[0].astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs, and the inner product of each unit vector with its signs."""
    turned = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1], dtype=np.float32)


def estimate(codes: np.ndarray, kept: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines (vectors x queries) and each vector's error bound."""
    turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32) @ rotation(queries.shape[1]).T
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    products = signs @ turned.T / np.sqrt(bits, dtype=np.float32)
    return products / kept[:, None], DEVIATIONS * np.sqrt(np.maximum(1 - kept**2, 0) / (bits - 1)) / kept


def nearest(ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, kept: np.ndarray,
            query_ids: np.ndarray, queries: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ``count`` nearest ids of these vectors and their
    cosines, without the vectors that bear its own id."""
    repeated = len(np.unique(ids)) < len(ids)  # then fewer ids than vectors reach a bound
    near, error = estimate(codes, kept, queries)
    near[ids[:, None] == query_ids[None, :]] = -np.inf
    lower = near - error[:, None]
    least = np.partition(lower, -count, axis=0)[-count] if len(ids) > count and not repeated else np.full(len(queries), -np.inf)
    norms = np.linalg.norm(vectors, axis=1)
    for k, (query_id, query) in enumerate(zip(query_ids.tolist(), queries)):
        some = np.flatnonzero((near[:, k] + error >= least[k]) & np.isfinite(near[:, k]))
        cosines = vectors[some] @ query / (norms[some] * np.linalg.norm(query))
        best = np.lexsort((ids[some], -cosines))
        if repeated:
            best = best[np.sort(np.unique(ids[some[best]], return_index=True)[1])]
        best = best[:count]
        yield query_id, ids[some[best]], cosines[best]


def _by_size(ids: pa.Array, lists: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Usable vectors in groups of equal size: no null, zero or odd numbers."""
    usable = [k for k in range(len(ids)) if ids[k].is_valid and lists[k].is_valid and len(lists[k])]
    ids, lists = ids.take(pa.array(usable, pa.int64())), lists.take(pa.array(usable, pa.int64()))
    sizes = np.array(lists.value_lengths().to_numpy(zero_copy_only=False), int)
    for size in np.unique(sizes):
        own = pa.array(sizes == size)
        vectors = lists.filter(own).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
        good = np.isfinite(vectors).all(axis=1) & (np.abs(vectors).max(axis=1) > 0)
        yield int(size), ids.filter(own).cast(pa.int64()).to_numpy()[good], vectors[good]


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """The vectors ``id, vector`` packed with their codes, ``most`` to a row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(size: int, some: list) -> pa.RecordBatch:
            ids, vectors = (np.concatenate(part) for part in zip(*some))
            codes, kept = encode(vectors)
            columns = zip(("ids", "vectors", "codes", "kept"), (ids, vectors, codes, kept))
            return pa.record_batch({"size": pa.array([size], pa.int32())} | {
                name: pa.array([values.tobytes()], pa.binary()) for name, values in columns})

        for batch in batches:
            for size, ids, vectors in _by_size(batch["id"], batch["vector"]):
                for start in range(0, len(ids), most):
                    some = waiting.setdefault(size, [])
                    some.append((ids[start:start + most], vectors[start:start + most]))
                    if sum(len(i) for i, _ in some) >= most:
                        yield block(size, waiting.pop(size))
        for size, some in waiting.items():
            yield block(size, some)

    return rows.mapInArrow(pack, BLOCKS)


def build_index(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The index of all rows: blocks of ids, vectors, codes and corrections.

    Rows whose id or vector is null, and vectors that are zero or hold null or
    infinite numbers, are left out.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    return stage(_blocks(rows, BLOCK_VECTORS), "vector-index")


def search(index: DataFrame, queries: DataFrame, count: int = 5,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest.

    Nearest comes first, of equals the smaller id; a query finds every indexed
    vector of its own size but those with its id.  Queries with unusable
    vectors have no rows.  An id that several rows share, of queries or of
    vectors, counts once, by its largest cosine.
    """
    rows = queries.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    tasks = max(1, -(-rows.count() // QUERY_VECTORS))
    asked = stage(_blocks(rows.repartition(tasks, "id"), QUERY_VECTORS), "vector-queries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda value, kind: np.frombuffer(value.as_buffer(), kind)
        for batch in batches:
            for k, (size, other) in enumerate(zip(batch["size"].to_pylist(), batch["query_size"].to_pylist())):
                if size != other:
                    continue
                ids, vectors = read(batch["ids"][k], np.int64), read(batch["vectors"][k], np.float64).reshape(-1, size)
                codes = read(batch["codes"][k], np.uint8).reshape(len(ids), -1)
                found = list(nearest(ids, vectors, codes, read(batch["kept"][k], np.float32),
                                     read(batch["query_ids"][k], np.int64),
                                     read(batch["queries"][k], np.float64).reshape(-1, size), count))
                yield pa.record_batch({
                    "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                    "vec_id": pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                    "score": pa.array(np.concatenate([s for _, _, s in found]), pa.float64())})

    # every block meets every block of queries; both sides hold one row per thousands of vectors
    pairs = index.crossJoin(asked.select(F.col("size").alias("query_size"), F.col("ids").alias("query_ids"),
                                         F.col("vectors").alias("queries")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(compare, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
