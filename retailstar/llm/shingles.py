"""Sets of word shingles, hashed for many texts at a time.

Words are runs of anything but white space, and only A-Z count as a-z.  A word's hash is a polynomial
over its bytes, so that one running sum over a buffer gives the hashes of all words in it.  A
shingle's hash mixes those of its words in order.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

SHINGLE_WORDS = 5
#: Bytes of text that are hashed at a time; a longer text is cut between words.
PIECE = 1 << 17
_MIX = 0x9E3779B97F4A7C15
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b" " * 5)
_BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)) ^ np.uint64(_MIX)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the polynomial's factor and of its inverse modulo 2 ** 64."""
    inverse = pow(_MIX, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size - 1, factor, np.uint64)]) for factor in (_MIX, inverse))


def _words(piece: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every word; words are separated by spaces."""
    codes = np.frombuffer(piece, np.uint8)
    edges = np.flatnonzero(np.diff(codes != 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(max(2 * PIECE, 1 << len(piece).bit_length()))
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[codes] * powers[: len(piece)], out=sums[1:])
    return starts, (sums[ends] - sums[starts]) * inverse[starts]


def _all_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    found, at = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while at < len(text):
        end = len(text)
        if end - at > PIECE:
            end = text.rfind(b" ", at, at + PIECE)
            if end <= at:  # one word longer than a piece
                end = text.find(b" ", at + PIECE)
            end = end if end > at else len(text)
        starts, hashes = _words(text[at:end])
        found.append((starts + at, hashes))
        at = end
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    starts, hashes = _all_words(b" ".join(texts).translate(_PLAIN))
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    counts = np.diff(np.searchsorted(starts, begins))
    # Texts with fewer words than a shingle are filled up with the hash 0, so that they are one shingle.
    filled = np.where(counts > 0, np.maximum(counts, SHINGLE_WORDS), 0)
    shift = np.cumsum(filled) - filled - (np.cumsum(counts) - counts)
    words = np.zeros(filled.sum(), np.uint64)
    words[np.arange(len(hashes)) + np.repeat(shift, counts)] = hashes

    held = np.maximum(filled - SHINGLE_WORDS + 1, 0)
    first = np.arange(held.sum()) + np.repeat(np.cumsum(filled) - filled - (np.cumsum(held) - held), held)
    shingles = np.zeros(len(first), np.uint64)
    for at in range(SHINGLE_WORDS):
        shingles = (shingles ^ words[first + at]) * np.uint64(_MIX)
        shingles ^= shingles >> np.uint64(29)
    cuts = np.cumsum([0, *held])
    for begin, end in pairwise(cuts.tolist()):
        shingles[begin:end].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[cuts[:-1][held > 0]] = True
    cuts = np.concatenate(([0], np.cumsum(new)))[cuts]
    shingles = shingles[new]
    for begin, end in pairwise(cuts.tolist()):
        yield shingles[begin:end]


def shingle_sets(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its different shingles of five words.

    A text with fewer words is one shingle.  Null and texts without words have none.
    """
    waiting, size = [], 0
    for text in texts:
        waiting.append(text or b"")
        size += len(waiting[-1])
        if size >= PIECE:
            yield from _sets(waiting)
            waiting, size = [], 0
    if waiting:
        yield from _sets(waiting)
