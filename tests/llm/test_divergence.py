"""Source differences equal those of plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.llm.divergence import source_divergence, terms


def expected(rows, min_documents: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    kept = {lang: [w for w, n in found.items() if n >= min_documents] for lang, found in documents.items()}

    def shares(found: Counter, words: list[str]) -> dict[str, int]:
        total = sum(found[w] for w in words)
        return {w: 1 + 1_000_000_000 * (found[w] + 5) // (total + 5 * len(words)) for w in words}

    result = set()
    for (lang, source), found in counts.items():
        words = kept[lang]
        p = shares(found, words)
        q = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()), words)
        others = {s: shares(c, words) for (other, s), c in counts.items() if other == lang and s != source}
        pairs = [(s, sum(abs(p[w] - r[w]) for w in words)) for s, r in others.items()]
        above = [(w, p[w] - q[w]) for w in words if found[w] and p[w] > q[w]]
        for part, values, limit in (("pair", pairs, None), ("term", above, top)):
            ordered = sorted(values, key=lambda v: (-v[1], v[0].encode()))[:limit]
            result |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ordered, 1)}
    return result


@pytest.mark.parametrize("min_documents, block", [(3, 512), (3, 4), (500, 512)])
def test_values_equal_plain_counts(spark, monkeypatch, min_documents, block):
    from sluice.llm import divergence
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", block)
    rng = random.Random(5)
    words = ["Straße", "the", "THE", "Of", "naïve", "日本", "x1y", "re-do", "\U0001f3c6", "É", "é", "z"]
    rows = [(" ".join(rng.choices(words, range(1, 13), k=rng.randrange(12))), rng.choice(["en", "de", "a b", None]),
             rng.choice(["web", "books", "", "s3"])) for _ in range(300)]
    rows += [(None, "en", "web"), ("", "fr", "alone"), ("1 2 3", "fr", "numbers"), ("word " * 30_000, "en", None)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, term int")
    got = [tuple(row) for row in source_divergence(docs, min_documents, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, min_documents, 4)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(docs).collect() == []


def test_only_ascii_letters_are_lower_cased(spark):
    letters = [chr(c) for c in range(128, 0x1F000) if not 0xD800 <= c < 0xE000]
    docs = spark.createDataFrame([(f"A{c} B", "xx", "s") for c in letters], "text string, lang string, source string")
    found = docs.select(F.explode(terms(F.col("text"), F.col("lang"))).alias("t")).distinct().collect()
    assert {row.t for row in found} == {f"xx a{c}" for c in letters} | {"xx b"}


def test_a_common_term_is_counted_no_further_than_needed(spark, monkeypatch):
    from sluice.llm import divergence
    counted, fit = [], divergence.fit_vocabulary

    def watched(docs, min_documents):
        counted.extend(docs.select(F.explode("terms")).groupBy("col").count().collect())
        return fit(docs, min_documents)

    monkeypatch.setattr(divergence, "fit_vocabulary", watched)
    rows = [("the same The", lang, source) for lang in ("en", "de") for source in ("a", "b") for _ in range(50)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)
    got = {tuple(row) for row in source_divergence(docs, 7).collect()}
    assert got == expected(rows, 7, 50)
    assert {row["count"] for row in counted} == {7} and len(counted) == 4


def test_slices_of_documents_add_up(spark, monkeypatch):
    from sluice.llm import divergence
    monkeypatch.setattr(divergence, "COUNTED_BYTES", 40)
    rng = random.Random(6)
    rows = [(" ".join(rng.choices("abcdefgh", range(1, 9), k=rng.randrange(30))), rng.choice(["en", "de"]),
             rng.choice(["web", "books"])) for _ in range(120)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(row) for row in source_divergence(docs, 20).collect()} == expected(rows, 20, 50)
