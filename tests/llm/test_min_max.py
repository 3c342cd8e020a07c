"""Near copies equal those of comparing every pair of texts."""

from __future__ import annotations

import numpy as np
import pytest
from test_shingle_join import corpus, expected_groups, shingles

from sluice.llm import min_max


@pytest.mark.parametrize("width, percent, limit", [(4, 80, None), (5, 80, None), (4, 60, 300)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, width, percent, limit):
    if limit:  # groups dealt into blocks
        monkeypatch.setattr(min_max, "GROUP_SHINGLES", limit)
    rows = corpus(width + 10, 200)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, component_id int")
    got = {row.doc_id: row for row in min_max.near_copies(docs.repartition(3), width, percent).collect()}
    assert {i: row.component_id for i, row in got.items()} == expected_groups(rows, width, percent)
    assert all(got[i].n_shingles == len(shingles(text, width)) for i, text in rows)


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (5, text), (3, text + " "), (5, "quite another text of some words"), (None, text), (9, None),
            (8, ""), (7, "w " * 300_000), (6, "W " * 200_000)]
    got = min_max.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), width=4)
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got.collect()) == sorted([
        (5, 7, 3), (5, 7, 3), (3, 7, 3), (5, 3, 5), (0, 7, 0), (9, 0, 9), (8, 0, 8), (7, 1, 6), (6, 1, 6)])
    assert min_max.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    both = rng.integers(0, 2**63, 700, dtype=np.uint64)
    off = []
    for _ in range(100):
        one, other = np.split(rng.integers(0, 2**63, 300, dtype=np.uint64), 2)
        a, b = min_max.signatures([np.append(both, one), np.append(both, other)])
        off.append((a == b).mean() - 0.7)
    assert abs(np.mean(off)) < 0.02 and np.std(off) < 0.06
