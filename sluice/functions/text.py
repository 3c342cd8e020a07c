"""Text column expressions: cleaning, keyword scoring, classification, previews.

All of them are built from JVM-side functions, so they stay inside
whole-stage code generation; lexicons and rule lists are parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose presence marks a comment as positive or negative in the keyword
# sentiment score.
POSITIVE_WORDS = ("great", "good", "awesome", "amazing", "excellent", "love", "best", "fantastic")
NEGATIVE_WORDS = ("bad", "terrible", "worst", "hate", "awful", "poor", "disappointing")

# Unicode white space, which Python's str.strip removes and Spark's trim does not.
_WS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"


def _col(c: Column | str) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def strip_unicode(text: Column | str) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), rf"(?U)^{_WS}+|{_WS}+$", "")


def clean_text(text: Column | str) -> Column:
    """Remove links, then everything but ASCII letters, digits and white space.

    The result is lower-cased and stripped; NULL text gives ''.
    """
    t = F.coalesce(_col(text), F.lit(""))
    no_links = F.regexp_replace(t, r"(?U)http[^\s\p{Z}\x{85}\x{1C}-\x{1F}]+", "")
    kept = F.regexp_replace(no_links, r"(?U)[^A-Za-z0-9\s\p{Z}\x{85}\x{1C}-\x{1F}]", "")
    return strip_unicode(F.lower(kept))


def count_present(text: Column, words: Sequence[str]) -> Column:
    """How many of ``words`` occur as substrings of ``text`` (each counted once)."""
    hits = [F.when(F.contains(text, F.lit(w)), 1).otherwise(0) for w in words]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total


def keyword_sentiment(text: Column | str, positive: Sequence[str] = POSITIVE_WORDS,
                      negative: Sequence[str] = NEGATIVE_WORDS) -> Column:
    """``(p - n) / (p + n)`` over lexicon words present in the lower-cased text; 0 if none."""
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    p = count_present(t, [w.lower() for w in positive])
    n = count_present(t, [w.lower() for w in negative])
    return F.when(p + n == 0, F.lit(0.0)).otherwise((p - n).cast("double") / (p + n))


def sentiment_class(score: Column | str, threshold: float = 0.5) -> Column:
    """``positive`` above the threshold, ``negative`` below its negative, else ``neutral``."""
    s = _col(score)
    return (F.when(s > threshold, F.lit("positive"))
            .when(s < -threshold, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def first_rule(text: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """Label of the first rule with a substring hit in ``text``; ``default`` otherwise."""
    expr = None
    for label, needles in rules:
        cond = None
        for needle in needles:
            c = F.contains(text, F.lit(needle))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def preview(text: Column | str, n: int = 3, none_text: str = "No preview available",
            stop: Sequence[str] = ()) -> Column:
    """First ``n`` meaningful lines, joined with a line break.

    Lines are stripped of Unicode white space; blank lines, lines wholly in
    square brackets and lines containing any ``stop`` phrase (case-insensitive)
    are dropped.  ``none_text`` when nothing remains.
    """
    lines = F.split(F.coalesce(_col(text), F.lit("")), r"\r\n|\r|\n")
    stripped = F.transform(lines, lambda x: strip_unicode(x))
    stops = [w.lower() for w in stop]

    def keep(x: Column) -> Column:
        cond = (x != "") & ~x.rlike(r"(?s)^\[.*\]$")
        for w in stops:
            cond = cond & ~F.contains(F.lower(x), F.lit(w))
        return cond

    kept = F.filter(stripped, keep)
    joined = F.array_join(F.slice(kept, 1, n), "\n")
    return F.when(F.size(kept) > 0, joined).otherwise(F.lit(none_text))


def letter_tokens(text: Column | str) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text, as an array."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.filter(F.split(lowered, r"(?U)[^\p{L}]+"), lambda x: x != "")


def contains_any(values: Column, needles: Sequence[str]) -> Column:
    """Elements of an array that contain any needle, case-insensitively; order kept."""
    lowered = [n.lower() for n in needles]

    def keep(x: Column) -> Column:
        lx = F.lower(x)
        cond = None
        for needle in lowered:
            c = F.contains(lx, F.lit(needle))
            cond = c if cond is None else (cond | c)
        return cond

    return F.filter(values, keep)
