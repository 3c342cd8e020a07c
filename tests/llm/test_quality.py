"""The compression classifier separates texts it has not seen."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sluice.llm.quality import fit_quality, quality_score


def made_up(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choice(["ta", "ri", "on", "el", "su"]) for _ in range(rng.randrange(1, 4)))
             for _ in range(rng.randrange(20, 150))]
    return " ".join(words) if good else " ".join(w + rng.choice(["%%%", "***", "$$$"]) for w in words)


def test_held_out_accuracy(spark):
    rng = random.Random(1)
    labels = {k: int(rng.random() < 0.8) for k in range(900)}
    docs = spark.createDataFrame([(k, made_up(rng, bool(q)), "x") for k, q in labels.items()],
                                 "doc_id long, text string, quality string")
    known = spark.createDataFrame([(k, q) for k, q in labels.items() if k % 3], "doc_id long, quality int")
    model = fit_quality(docs, known, samples=150)
    scores = docs.where("doc_id % 3 = 0").select("doc_id", quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert sum((r.s >= 0.3) == labels[r.doc_id] for r in scores) >= 0.97 * len(scores)


def test_long_texts_are_judged_as_a_whole(spark):
    rng = random.Random(2)
    short = [(k, made_up(rng, k % 5 > 0)) for k in range(600)]
    pools = {good: [made_up(rng, good) for _ in range(4000)] for good in (False, True)}
    long = lambda good, size: " ".join(rng.choices(pools[good], k=size * 2000))
    # made up: 2 to 6 MB, of one kind throughout or with a beginning of the other
    texts = [(600 + k, " ".join([long(not good, 1)] * odd + [long(good, size)]), good)
             for k, (good, size, odd) in enumerate((g, n, o) for g in (False, True) for n in (2, 5) for o in (0, 1))]
    docs = spark.createDataFrame(short + [t[:2] for t in texts], "doc_id long, text string")
    known = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(600)], "doc_id long, quality int")
    model = fit_quality(docs, known, samples=100)
    scores = {r.doc_id: r.s for r in docs.where("doc_id >= 600").select(
        "doc_id", quality_score(F.col("text"), model).alias("s")).collect()}
    assert all(len(text) > 1_000_000 and (scores[k] >= 0.5) == good for k, text, good in texts)


@pytest.mark.parametrize("labels, low, high", [([], 0.5, 0.5), ([(1, 1)], 0.9, 1), ([(1, 0), (2, 0)], 0, 0.1),
                                               ([(1, 1), (2, 0), (2, 0), (3, None), (None, 1), (4, 7)], 0, 1)])
def test_few_labels_and_odd_texts(spark, labels, low, high):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, ""), (4, "long " * 30_000), (4, "again")],
                                 "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = [r.s for r in docs.select(quality_score(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == 5 and all(low <= s <= high for s in scores)
