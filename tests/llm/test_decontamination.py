"""Repeated benchmark items are found, also with edited words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sluice.llm.decontamination import contaminated_documents, passage_edits


def made_up(rng: random.Random, count: int) -> list[str]:
    return [rng.choice("bcdfglmnprst") + rng.choice("aeiou") + str(rng.randrange(30)) for _ in range(count)]


def test_edits_equal_those_of_the_recursive_definition():
    def slow(a, b):
        if not a or not b:
            return len(a) + len(b)
        return min(slow(a[1:], b) + 1, slow(a, b[1:]) + 1, slow(a[1:], b[1:]) + (a[0] != b[0]))

    rng = random.Random(1)
    for _ in range(60):
        a, b = ([rng.randrange(3) for _ in range(rng.randrange(6))] for _ in range(2))
        assert passage_edits(np.array(a, int), np.array(b, int)) == min(slow(a, b[:k]) for k in range(len(b) + 1))


@pytest.fixture(scope="module")
def items():
    rng = random.Random(2)
    return [(k, made_up(rng, rng.randrange(12, 60))) for k in range(60)]


def test_passages_with_edits_are_found_and_clean_texts_left_alone(spark, items):
    rng, rows, planted = random.Random(3), [], set()
    for k in range(600):
        words = made_up(rng, rng.randrange(0, 300))
        if k % 2:
            item, passage = items[k % len(items)]
            passage = list(passage)
            for _ in range(rng.randrange(0, int(0.1 * len(passage)) + 1)):
                at = rng.randrange(len(passage))
                passage[at:at + 1] = rng.choice([[], made_up(rng, 1), [passage[at], *made_up(rng, 1)]])
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() for w in passage]
            planted.add((k, item))
        rows.append((k, rng.choice([" ", "\n"]).join(words), 5))
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in items], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()}
    assert not got - planted
    assert len(got) >= 0.95 * len(planted)


def test_no_passage_with_the_most_edits_is_missed(spark):
    rng = random.Random(4)
    items = [(k, made_up(rng, size)) for k, size in enumerate([8, 10, 19, 20, 45, 100, 300, 500, 800] * 4)]
    rows = []
    for k, words in items:
        passage = list(words)
        for at in sorted(rng.sample(range(len(words)), len(words) // 10), reverse=True):
            passage[at:at + 1] = rng.choice([[], ["other"], [words[at], "more"]])
        rows.append((k, " ".join([*made_up(rng, rng.randrange(90)), *passage, *made_up(rng, rng.randrange(90))])))
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in items], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()}
    assert got == {(k, k) for k, _ in items}


def test_odd_rows(spark, items):
    text = " ".join(items[0][1])
    benchmark = spark.createDataFrame([(1, text), (1, text), (2, None), (None, text), (3, "too short"), (4, "")],
                                      "item_id long, text string")
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, "too short"), (None, "x " * 50_000 + text), (5, text[:-20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = contaminated_documents(docs, benchmark).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.first_word, r.edits) for r in got if r.doc_id != 5) == [
        (0, 1, 50_000, 0), (1, 1, 0, 0), (1, 1, 0, 0)]
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0
