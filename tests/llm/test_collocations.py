"""Phrases equal those of counting every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from sluice.llm import collocations


def expected(rows, min_count: int, top: int, longest: int = 5) -> set[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und" if lang is None else lang].update(
                    tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = set()
    for lang, found in counts.items():
        n = sum(c for phrase, c in found.items() if len(phrase) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                cuts = [(1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result |= {(lang, i, p.decode(), -a, left, right, n, -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return result


@pytest.mark.parametrize("group, at_once, top", [(1_000_000, 1_000_000, 2000), (400, 300, 2000), (3000, 1000, 7)])
def test_phrases_equal_plain_counts(spark, monkeypatch, group, at_once, top):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)  # small groups: several, with beginnings of several words
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", at_once)
    if group < 1000:  # most words are numbered by each task
        monkeypatch.setattr(collocations, "COMMON_WORDS", 4)
    rng = random.Random(3)
    words = ["the", "The", "of", "naïve", "São", "PAULO", "paulo", "x-y", "\U0001f3c6", "a b", "in", "to"]
    fixed = ["in the middle of nowhere", "as far as I know", "the the the the the the"]
    rows = []
    for _ in range(400):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choices(words, range(12, 0, -1))[0] for _ in range(rng.randrange(12))]
        rows.append((rng.choice([" ", "  ", "\t", " . ", ", ", "\r\n"]).join(parts), rng.choice(["en", "en", "", None])))
    rows += [(None, "en"), ("", "en"), (" .!\n", "xx"), ("word " * 3000 + "end", "long"), ("z" * 70_000, "en")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(3)
    got = [tuple(row) for row in collocations.phrases(docs, min_count=8, top=top).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, 8, top)


def test_no_rows(spark):
    assert collocations.phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
