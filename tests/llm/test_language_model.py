"""The word model equals its definition on small corpora and beats word counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from sluice.llm import language_model as lm

START, END = "<start>", "<end>"


def corpus(count: int, seed: int) -> list[str]:
    """Made-up texts in which each word prefers a few successors."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        word, words = rng.randrange(40), []
        for _ in range(rng.randrange(2, 60)):
            words.append(f"w{word}")
            word = (word * 7 + rng.choice([1, 1, 2, 3, 11])) % 40 if rng.random() < 0.9 else rng.randrange(60)
        texts.append(" ".join(words))
    return texts


def pairs_of(text: str | None) -> list[tuple[str, str]]:
    words = [*(text or "").lower().split(), END]
    return list(zip([START, *words], words))


def by_definition(train: list[str | None], text: str | None) -> tuple[int, float, float]:
    """Known tokens, add-one score and interpolated score, with plain counts."""
    pairs = Counter(p for t in train for p in pairs_of(t))
    words, seen = Counter(), Counter()
    for (a, b), n in pairs.items():
        words[b] += n
        seen[a] += n
    after = Counter(b for _, b in pairs)
    sizes = lambda counts: [sum(n == k for n in counts.values()) for k in (1, 2, 3, 4)]
    off2, off1 = (lambda d: lambda n: (0, *d)[min(n, 3)])(lm.discounts(sizes(pairs))), (
        lambda d: lambda n: (0, *d)[min(n, 3)])(lm.discounts(sizes(after)))
    rest = Counter()
    for (a, _), n in pairs.items():
        rest[a] += off2(n)
    base = score = 0.0
    for a, b in pairs_of(text):
        base += math.log10((words[b] + 1) / (words.total() + len(words) + 1))
        alone = (after[b] - off1(after[b])) / len(pairs) + sum(map(off1, after.values())) / len(pairs) / (len(words) + 1)
        score += math.log10((pairs[a, b] - off2(pairs[a, b]) + rest[a] * alone) / seen[a] if seen[a] else alone)
    return sum(words[b] > 0 for _, b in pairs_of(text)), base, score


def scored(spark, texts, model):
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = docs.select("doc_id", lm.word_scores(docs.text, model).alias("s")).select("doc_id", "s.*").collect()
    return [r for r in sorted(rows, key=lambda r: r.doc_id)]


def test_scores_equal_the_definition(spark, monkeypatch):
    monkeypatch.setattr(lm, "WORDS_AT_A_TIME", 500)
    train = [*corpus(80, 1), None, "", "W1 w2\tw1", "w1 w2 w1", "again " * 70_000]
    model = lm.fit_word_model(spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    texts = [*corpus(15, 2), None, "", "never met words", "long " * 3000, "again and again again"]
    for text, row in zip(texts, scored(spark, texts, model)):
        known, base, score = by_definition(train, text)
        assert (row.n_tokens, row.n_known) == (len(pairs_of(text)), known)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(score, rel=1e-9)
    assert model.tokens == sum(len(pairs_of(t)) for t in train)


def test_held_out_texts_are_likelier_than_by_word_counts(spark):
    model = lm.fit_word_model(spark.createDataFrame([(t,) for t in corpus(400, 3)], "text string"))
    rows = scored(spark, corpus(60, 4), model)
    assert sum(r.score for r in rows) > 0.8 * sum(r.base_score for r in rows)


def test_nothing_to_learn_from(spark):
    model = lm.fit_word_model(spark.createDataFrame([], "text string"))
    row, = scored(spark, ["a b"], model)
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)
