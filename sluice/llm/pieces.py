"""Texts as runs of pieces that a tokenizer treats one by one.

Tokenizers that pre-split at white space never join a printed character to
the blank or line feed after it, so a text's tokens are those of its pieces in
turn.  Words repeat: a batch of texts has far fewer distinct pieces than
pieces, and only the distinct ones need encoding.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A printed character and the blank or line feed behind it.
BOUNDARY = r"([^\s\x0b\p{Z}\p{C}])([ \n])"
#: A blank or line feed that doesn't follow a printed character.
NO_BOUNDARY = r"[\s\x0b\p{Z}\p{C}][ \n]"
#: The private-use characters; a batch's first unused one marks its boundaries.
MARKS = range(0xE000, 0xF8FF)
#: Marks that are tokens of their own at the end of a word.
ENDINGS = ".,;:!?%&$#*"
#: Encoded pieces after which a worker remembers no more, about 70 MB.
REMEMBERED = 500_000
#: Pieces that are encoded in one call, with a special token between them.
AT_A_TIME = 64


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in a ``.json`` file, kept for the life of the worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of about ``max_bytes``; a longer text has its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def piece_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct pieces of ``texts``, the index of each piece in turn, and
    the number of pieces of each text.  A null text counts as empty."""
    texts = pc.fill_null(texts, "")
    mark = next(chr(c) for c in MARKS if not pc.any(pc.match_substring(texts, chr(c))).as_py())
    marked = pc.replace_substring(pc.replace_substring(texts, " ", f"{mark} "), "\n", f"{mark}\n")
    mixed = pc.match_substring_regex(texts, NO_BOUNDARY)
    marked = pc.replace_with_mask(marked, mixed, pc.replace_substring_regex(
        texts.filter(mixed), BOUNDARY, rf"\1{mark}\2"))
    parts = pc.split_pattern(marked, mark)
    coded = parts.flatten().dictionary_encode()
    return (coded.dictionary, coded.indices.to_numpy(zero_copy_only=False),
            pc.list_value_length(parts).to_numpy(zero_copy_only=False))


def distinct_pieces(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``piece_codes`` with the pieces as a list."""
    pieces, index, per_text = piece_codes(texts)
    return pieces.to_pylist(), index, per_text


@lru_cache(maxsize=1)
def _memory(path: str) -> dict[str, bytes]:
    return {}


@lru_cache(maxsize=4)
def _separator(path: str, load: Callable) -> tuple[str, int] | None:
    """A special token that the tokenizer cuts out of a text as it stands."""
    added = load(path).get_added_tokens_decoder()
    return next(((token.content, number) for number, token in sorted(added.items())
                 if token.special and not (token.normalized or token.lstrip or token.rstrip
                                           or token.single_word)), None)


def _encode(pieces: list[str], path: str, load: Callable) -> list[bytes]:
    """The ids of each piece.  One call with a special token between the
    pieces costs far less than a call for each."""
    tokenizer, between = load(path), _separator(path, load)
    if between and not any(between[0] in piece for piece in pieces):
        coded, = tokenizer.encode_batch_fast([between[0].join(pieces)], add_special_tokens=False)
        ids = np.array(coded.ids, np.uint32)
        cuts = (np.flatnonzero(ids == between[1]) * 4).tolist()
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(raw)])]
    coded = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
    return [array("I", one.ids).tobytes() for one in coded]


def encode_pieces(pieces: list[str], path: str, load: Callable = load_tokenizer,
                  endings: str = ENDINGS) -> list[bytes]:
    """The ids of each piece as unsigned 32-bit integers, without added
    special tokens, by the tokenizer that ``load`` reads from ``path``.

    Words are encoded apart from the marks that end them.  Those met before in
    this worker come from memory.
    """
    known = _memory(path)
    words = [piece.rstrip(endings) for piece in pieces]
    marks = {}  # by the place of their piece
    for k, (word, piece) in enumerate(zip(words, pieces)):
        if len(word) != len(piece):
            if word[-1:].isalnum():
                marks[k] = piece[len(word):]
            else:
                words[k] = piece
    new = list({part for some in (words, marks.values()) for part in some if part not in known})
    fresh: dict[str, bytes] = {}
    for start in range(0, len(new), AT_A_TIME):
        some = new[start:start + AT_A_TIME]
        fresh.update(zip(some, _encode(some, path, load), strict=True))
    found = [known.get(word) or fresh.get(word, b"") for word in words]
    for k, mark in marks.items():
        found[k] += known.get(mark) or fresh.get(mark, b"")
    if len(known) < REMEMBERED:
        known.update(fresh)
    return found


class PieceTable:
    """Encoded pieces as Arrow and NumPy columns, a few bytes for each."""

    #: Pieces after which a table grows no more.
    MOST = 1_000_000

    def __init__(self, path: str):
        self.path = path
        self.pieces = pa.array([], pa.string())
        self.ids = np.empty(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and the number of ids of each."""
        pieces, index, per_text = piece_codes(texts)
        place = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(place.is_null())
        some = new.to_pylist()
        coded = [one for k in range(0, len(some), AT_A_TIME)
                 for one in _encode(some[k:k + AT_A_TIME], self.path, load_tokenizer)]
        ids = np.concatenate([self.ids, np.frombuffer(b"".join(coded), np.uint32)])
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        rows = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        rows[place.is_null().to_numpy(zero_copy_only=False)] = len(self.pieces) + np.arange(len(new))
        if len(self.pieces) < self.MOST:
            self.pieces, self.ids, self.starts = pa.concat_arrays([self.pieces, new]), ids, starts
        rows = rows[index]
        lengths = starts[rows + 1] - starts[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        stops = np.concatenate([[0], np.cumsum(per_text)])
        places = np.repeat((starts[rows] - ends[:-1]).astype(np.int32), lengths)
        places += np.arange(ends[-1], dtype=np.int32)
        return ids[places], np.diff(ends[stops])


@lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    """The worker's table for a tokenizer file."""
    return PieceTable(path)
