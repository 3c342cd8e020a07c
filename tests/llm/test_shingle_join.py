"""Near-duplicate groups equal those of comparing every pair of texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sluice.llm import shingle_join
from sluice.llm.words import hash_words


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_groups(rows, width: int, percent: int) -> dict[int, int]:
    """Smallest reachable id by comparing all pairs."""
    sets = {i: shingles(text, width) for i, text in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                group[high] = low
    return {i: find(i) for i in sets}


def corpus(seed: int, size: int) -> list[tuple[int, str | None]]:
    """Made-up texts: random words, copies with a few changes, a shared line."""
    rng = random.Random(seed)
    word = lambda: rng.choice("aeiou") + rng.choice("bcdfg") + rng.choice("aeiou") + str(rng.randrange(60))
    bases = [[word() for _ in range(rng.randrange(1, 120))] for _ in range(size // 6)]
    rows = []
    for i in range(size):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = word()
        line = "The same closing line stands here." if rng.random() < 0.3 else ""
        rows.append((i * 3 + 1, rng.choice([" ", "\n", "  "]).join(words) + "\n" + line))
    return [*rows, (10_000, None), (10_001, ""), (10_002, " \n\t"), (10_003, "Word"), (10_004, "wORD ")]


@pytest.mark.parametrize("width, percent, limit", [(4, 85, None), (5, 80, None), (4, 85, 300)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, width, percent, limit):
    if limit:  # groups dealt into blocks
        monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", limit)
    rows = corpus(width, 150)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, component_id int")
    got = shingle_join.near_duplicates(docs.repartition(5), width, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == expected_groups(rows, width, percent)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(shingles(t, width)) for i, t in rows}


def test_null_ids_and_repeated_rows(spark):
    text = "one two three four five six seven eight nine"
    rows = [(None, text), (None, text), (4, text), (4, text), (2, text), (9, None), (9, "other words here now")]
    got = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [
        (0, 0), (0, 0), (2, 2), (4, 2), (4, 2), (9, 9), (9, 9)]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_duplicates(docs).count() == 0


def test_links_connect_what_similar_pairs_connect():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**40, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) > drop], rng.integers(0, 2**40, extra).astype(np.uint64)]))
            for drop, extra in zip(rng.choice([0.02, 0.08, 0.3], 120), rng.integers(0, 20, 120))]
    group = np.arange(len(sets))
    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            same = len(np.intersect1d(first, second))
            if 100 * same >= 85 * (len(first) + len(second) - same):
                group[group == group[a]] = group[b]
    links = list(shingle_join.linked(sets, 85))
    own = np.arange(len(sets))
    for a, b in links:
        own[own == own[a]] = own[b]
    assert len({*zip(group, own)}) == len({*group}) == len({*own}) == len(sets) - len(links)


def test_word_hashes_follow_words_alone():
    texts = pa.array(["Ab cd", None, " ab\tCD\x0b", "", "cd ab", "é" * 70_000 + " ab"])
    words, bounds = hash_words(texts)
    assert np.diff(bounds).tolist() == [2, 0, 2, 0, 2, 2]
    assert words[:2].tolist() == words[2:4].tolist() == words[5:3:-1].tolist()
    assert len({*words.tolist()}) == 3
    sliced, _ = hash_words(texts.slice(2, 1))
    assert sliced.tolist() == words[2:4].tolist()
