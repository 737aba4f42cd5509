"""Vectorised 64-bit hashes of the words of many texts."""

from __future__ import annotations

import re

import numpy as np

#: Bytes hashed at once, so that the arrays stay in the processor's cache.
CHUNK = 1 << 15
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)]).view(np.int8)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers, `n` at least, of the base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(
            np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(n, 2 * CHUNK), base, np.uint64)])
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits; changes `x` in place."""
    for _ in range(2):
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _chunk_hashes(data: np.ndarray, beginning: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word, or of its first bytes, in a few bytes that cut no word."""
    inside = np.zeros(len(data) + 2, np.int8)
    np.take(_IS_WORD, data, out=inside[1:-1], mode="clip")
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    power, inverse = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    values = np.take(_BYTE_VALUES, data, mode="clip")
    values *= power[: len(data)]
    np.cumsum(values, out=sums[1:])
    starts, ends = edges[::2], edges[1::2]
    if beginning:
        ends = np.minimum(ends, starts + beginning)
    return starts, mixed((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: list[str | None], beginning: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and where each text's words start and end.

    Words lie between ASCII white space, A-Z lower-cased.  Text i has the
    hashes from `bounds[i]` to `bounds[i + 1]`.  Equal words have equal hashes
    wherever they stand: a word's hash is a difference of prefix sums, shifted
    back to the word's own start.  With `beginning` only so many bytes of each
    word count.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join([*encoded, b""]).lower()
    starts, hashes, at = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while at < len(data):
        space = _SPACE.search(data, at + CHUNK)
        end = space.start() if space else len(data)
        found = _chunk_hashes(np.frombuffer(data, np.uint8, end - at, at), beginning)
        starts.append(found[0] + at)
        hashes.append(found[1])
        at = end
    text_starts = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), text_starts)
