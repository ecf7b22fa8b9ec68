"""Hashed words and word shingles of UTF-8 texts, computed with whole-array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WHITE = b" \t\n\r\x0b\x0c"

#: Byte classes: a token is a longest run of bytes of one class; class 0 separates tokens.
WORDS = np.ones(256, np.uint8)
WORDS[list(WHITE)] = 0
WORDS_AND_MARKS = np.full(256, 2, np.uint8)
WORDS_AND_MARKS[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
WORDS_AND_MARKS[list(WHITE)] = 0

_PIECE = 1 << 20
_random = np.random.default_rng(20240501)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))
_WORD_POWERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal and different ones different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in pieces of about a megabyte that end at white space, so that memory stays bounded."""
    at = 0
    while len(data) - at > _PIECE:
        cut = max(data.rfind(b" ", at, at + _PIECE), data.rfind(b"\n", at, at + _PIECE))
        if cut <= at:
            ends = [e for e in (data.find(b" ", at + _PIECE), data.find(b"\n", at + _PIECE)) if e > 0]
            cut = min(ends, default=len(data) - 1)
        yield at, data[at:cut + 1]
        at = cut + 1
    yield at, data[at:]


def token_hashes(data: bytes | None, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's 64-bit hash, first byte and end byte, in text order; null gives no tokens."""
    found = []
    for offset, piece in _pieces(data or b""):
        raw = np.frombuffer(piece, np.uint8)
        kind = classes[raw]
        bounds = np.concatenate(([0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(raw)]))
        starts, ends = bounds[:-1], bounds[1:]
        if not len(raw):
            continue
        place = np.arange(len(raw)) - np.repeat(starts, ends - starts)
        sums = np.add.reduceat(_BYTE_CODES[raw] * _POWERS[place & 0xFFF], starts)
        real = kind[starts] > 0
        found.append((mix(sums[real]), starts[real] + offset, ends[real] + offset))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for the run of ``size`` words from each place on; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += words[k:k + count] * _WORD_POWERS[k]
    return mix(total)
