"""Secrets in texts: declared patterns, and strings that a tokenizer finds random.

A byte-pair vocabulary spends few tokens on anything that resembles writing.
Keys and passwords of random characters take a token for every one or two
characters, which sets them apart from long words and paths.  Digests and
identifiers look just as random and are known by their form, so they are left
out of this test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group that must be long enough, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(?a)(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [kind for kind, *_ in PATTERNS]
#: Strings that the token test looks at.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Digests of the usual lengths, UUIDs, and plain numbers.
KNOWN_FORM = re.compile(
    r"(?i)[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9_/+-]+=*")
#: Characters per token below which a string counts as random.
LEAST_RATIO = 2.0
#: The vocabulary's split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a candidate that are encoded at a time.
RUN = 1000

SPANS = "array<struct<kind:string,start:int,end:int>>"


@lru_cache(maxsize=2)
def load_encoding(path: str):
    """A tiktoken encoding from its file of ranks, kept by the worker."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _undeclared(candidate: re.Match, declared: list[tuple[int, int, str]]) -> Iterator[re.Match]:
    """The parts of a candidate between declared secrets that are still long enough."""
    at, stop = candidate.span()
    for start, end, _ in [*(s for s in declared if s[0] < stop and at < s[1]), (stop, stop, "")]:
        yield from CANDIDATE.finditer(candidate.string, at, max(at, start))
        at = max(at, end)


def find_spans(text: str, vocabulary: str) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and kind of every secret, in order.

    The matches of each pattern don't overlap among themselves; a ``random``
    span overlaps no other.
    """
    found = [(m.start(), m.end(), kind) for kind, pattern, group, least in PATTERNS
             for m in pattern.finditer(text) if len(m[group]) >= least]
    declared = sorted(found)
    for m in CANDIDATE.finditer(text):
        if KNOWN_FORM.fullmatch(m[0]):
            continue
        for part in _undeclared(m, declared):
            if KNOWN_FORM.fullmatch(part[0]):
                continue
            encode = load_encoding(vocabulary).encode_ordinary
            tokens = sum(len(encode(part[0][k:k + RUN])) for k in range(0, len(part[0]), RUN))
            if len(part[0]) < LEAST_RATIO * tokens:
                found.append((part.start(), part.end(), "random"))
    return sorted(found, key=lambda span: (span[0], [*KINDS, "random"].index(span[2])))


def secret_spans(text: Column, vocabulary: str) -> Column:
    """All spans of ``find_spans`` as an array; empty for null texts.
    Positions count code points."""
    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[{"kind": kind, "start": a, "end": b} for a, b, kind in find_spans(t.as_py() or "", vocabulary)]
                 for t in texts]
        return pa.array(spans, pa.list_(pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return scan(text)


def find_secrets(docs: DataFrame, vocabulary: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``spans`` of every row; repeated rows each keep theirs."""
    return docs.select(F.col(id_column), secret_spans(F.col(text_column), vocabulary).alias("spans"))


def redact_secrets(docs: DataFrame, vocabulary: str, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mask``.
    Overlapping spans share one mask; null texts stay null."""
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, done = [], 0
            for start, end, _ in find_spans(text or "", vocabulary):
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_column, redact(F.col(text_column)))
