"""Distinct pieces of a slice of texts, so that each is tokenised only once.

Tokenisers cut a text into pieces and encode every piece by itself.  These
helpers find the pieces of a whole slice with array operations and name them
by hash, so the library is called once for each distinct piece.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import regex

from parcelyard.llm.textarrays import Texts, hash_spans

LETTER, NUMBER, BLANK, OTHER = 1, 2, 3, 0
KEPT_PIECES = 1_500_000


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    out = np.zeros(0x110000, dtype=np.uint8)
    code = np.arange(0x110000, dtype="<u4")
    every = code[(code < 0xD800) | (code >= 0xE000)].tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            out[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


def byte_level_starts(texts: Texts) -> np.ndarray:
    """Where the pieces of the usual byte-level split start.

    Pieces are the contractions 's 't 're 've 'm 'll 'd, runs of letters,
    numbers or other signs, each with one space before it, and the white
    space left between them.
    """
    code, size = texts.code, len(texts.code)
    if not size:
        return np.zeros(0, dtype=np.int64)
    kind = _classes()[code]
    edge = np.zeros(size + 1, dtype=bool)
    edge[texts.offsets] = True
    start = edge[:size].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last blank before a word or sign starts a piece, with that word if it is a space.
    blank = kind == BLANK
    last = blank.copy()
    last[:-1] &= ~blank[1:]
    last &= ~edge[1:]
    start |= last
    follows = np.flatnonzero(last & (code == 32)) + 1
    start[follows] = False
    # Contractions: an apostrophe that starts a piece of its own right before a letter.
    quote = np.flatnonzero(start[:-1] & (code[:-1] == 39) & (kind[1:] == LETTER) & ~edge[1:size])
    if len(quote):
        padded = np.concatenate([code, np.zeros(3, dtype=code.dtype)])
        one, two = padded[quote + 1], padded[quote + 2]
        two = np.where(edge[np.minimum(quote + 2, size)], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quote), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        for chosen, length in ((quote[short], 2), (quote[long], 3)):
            start[chosen + 1] = False
            rest = chosen + length
            rest = rest[rest < size]
            start[rest] = True
    return np.flatnonzero(start)


def space_led_starts(texts: Texts) -> np.ndarray:
    """Where runs of spaces start, each with the other characters after it."""
    space = (texts.code == 32) | (texts.code == 0x2581)
    start = space.copy()
    start[1:] &= ~space[:-1]
    edges = texts.offsets[:-1]
    start[edges[edges < len(start)]] = True
    return np.flatnonzero(start)


def distinct_spans(texts: Texts, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct pieces, one place of each (start and end),
    and for each piece in the texts its number among them."""
    ends = np.append(starts[1:], len(texts.code))
    hashes, first, number = np.unique(hash_spans(texts.code, starts, ends), return_index=True, return_inverse=True)
    return hashes, starts[first], ends[first], number


def distinct(texts: Texts, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct pieces, and for each piece in the texts its number among them."""
    _, begin, end, number = distinct_spans(texts, starts)
    text = texts.text
    return [text[a:b] for a, b in zip(begin.tolist(), end.tolist())], number


class PieceIds:
    """Ids of the pieces of byte-level BPE met so far, found by hash.

    ``encode_words`` gives the ids of new pieces.  Holds ``KEPT_PIECES``
    pieces and those of one slice at most, then starts afresh.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]]]):
        self.encode_words = encode_words
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.begin = self.size = np.zeros(0, dtype=np.int32)
        self.flat = np.zeros(0, dtype=np.int32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = self.encode_words(words)
        size = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        begin = np.cumsum(size) - size + len(self.flat)
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=int(size.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begin, self.size = (np.insert(old, at, new) for old, new in (
            (self.hashes, hashes), (self.begin, begin), (self.size, size)))

    def encode(self, part: Texts) -> list[np.ndarray]:
        """The ids of each text."""
        starts = byte_level_starts(part)
        hashes, begin, end, number = distinct_spans(part, starts)
        if len(self.hashes) > KEPT_PIECES:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes) if len(self.hashes) else np.arange(len(hashes))
        self.learn(hashes[new], [part.text[a:b] for a, b in zip(begin[new].tolist(), end[new].tolist())])
        known = np.searchsorted(self.hashes, hashes)[number]
        count = self.size[known]
        upto = np.cumsum(count)
        flat = self.flat[np.repeat(self.begin[known] - upto + count, count) + np.arange(upto[-1] if len(upto) else 0)]
        cuts = np.concatenate([[0], upto])[np.searchsorted(starts, part.offsets)]
        return np.split(flat, cuts[1:-1])
