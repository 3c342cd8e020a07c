"""Neighbours from one-bit codes against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score int"


def by_brute_force(rows, query_id, query, count):
    unit = lambda v: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float))
    scored = [(-float(unit(v) @ unit(query)), i) for i, v, _ in rows if i != query_id]
    return [(i, -s) for s, i in sorted(scored)[:count]]


@pytest.mark.parametrize("kind", ["random", "clustered"])
def test_finds_the_nearest(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "QUERY_VECTORS", 16)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 32))
    if kind == "clustered":
        vectors = vectors * 0.3 + rng.standard_normal((12, 32))[rng.integers(0, 12, 1500)]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got: dict[int, list] = {}
    index = neighbours.build_index(table)
    for r in neighbours.search(index, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 30
    hits = 0
    for query_id, found in got.items():
        expected = by_brute_force(rows, query_id, rows[query_id][1], 5)
        hits += len({i for i, _ in expected} & {i for i, _ in found})
        scores = dict(by_brute_force(rows, query_id, rows[query_id][1], 1500))
        assert all(s == pytest.approx(scores[i], abs=1e-12) for i, s in found)
    assert hits >= 0.98 * 150


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 0.0], 0), (3, [2.0, 0.0], 0), (2, [3.0, 0.0], 0), (4, [0.0, 1.0], 0), (5, None, 0),
            (6, [0.0, 0.0], 0), (7, [float("nan"), 1.0], 0), (8, [None, 1.0], 0), (9, [1.0, 0.0, 0.0], 0),
            (None, [1.0, 0.0], 0), (10, [], 0), (11, [float("inf"), 0.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    index = neighbours.build_index(table)
    got = neighbours.search(index, table.where("vec_id in (0, 5, 6, 9)")).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [
        (0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 0.0)]
    assert neighbours.search(neighbours.build_index(table.limit(0)), table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [3, 4096])
def test_repeated_ids_count_once(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(2)
    rows = [(k, rng.standard_normal(8).tolist(), 0) for k in range(39)]
    rows += [rows[0]] * 2 + [rows[k] for k in range(1, 39) for _ in range(6)]  # queries and vectors alike
    table = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.search(neighbours.build_index(table), table.where("vec_id = 0")).orderBy("rank").collect()
    want = by_brute_force(rows[:39], 0, rows[0][1], 5)
    assert [(r["rank"], r.vec_id) for r in got] == [(k, i) for k, (i, _) in enumerate(want, 1)]
    assert [r.score for r in got] == pytest.approx([s for _, s in want], abs=1e-12)
