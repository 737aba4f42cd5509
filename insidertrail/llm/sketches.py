"""HyperMinHash sketches of word-shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from insidertrail.llm.words import mixed, word_hashes

BUCKETS = 256
MANTISSA_BITS = 10
#: Chance that the registers of two different smallest hashes are equal.
COLLISION = 0.1699 / (1 << MANTISSA_BITS)
_BUCKET_BITS = 8
_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)


def shingles(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of `size` words.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    hashes, bounds = word_hashes(texts)
    runs = _runs(hashes, size)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= size:
            found = np.sort(runs[start : end - size + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        else:
            yield _runs(hashes[start:end], end - start)


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words."""
    runs = np.full(max(0, len(words) - size + 1) if size else 0, size, np.uint64)
    for i in range(size if len(runs) else 0):
        runs = (runs ^ words[i : i + len(runs)]) * np.uint64(0xC2B2AE3D27D4EB4F)
        runs ^= runs >> np.uint64(29)
    return mixed(runs)


@lru_cache(1)
def _detours() -> np.ndarray:
    """For each bucket, a fixed random order in which it looks for a filled one."""
    return np.argsort(np.random.default_rng(7).random((BUCKETS, BUCKETS)), axis=1)


def _borrowed(filled: np.ndarray) -> np.ndarray:
    """For each empty bucket, the first filled one on its detour."""
    empty = np.flatnonzero(~filled)
    found = np.empty(len(empty), np.int64)
    left = np.arange(len(empty))
    for start, end in ((0, 8), (8, 64), (64, BUCKETS)):
        order = _detours()[empty[left], start:end]
        hit = filled[order]
        first = hit.argmax(axis=1)
        here = np.arange(len(left))
        found[left] = order[here, first]
        left = left[~hit[here, first]]
        if not len(left):
            break
    return found


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set: a 16-bit register for each bucket.

    The top bits of a hash choose its bucket.  Of the smallest rest in a bucket
    the register keeps the number of leading zeros and the bits that follow the
    first one.  An empty bucket borrows the register of a filled one, found in
    an order that is the same for every set, so the share of equal registers
    still estimates the Jaccard similarity.
    """
    starts = np.searchsorted(hashes, _STARTS)
    filled = np.diff(starts, append=len(hashes)) > 0
    rest = hashes[np.minimum(starts, len(hashes) - 1)] << np.uint64(_BUCKET_BITS)
    # The upper 53 bits fit a double exactly; its exponent counts the leading zeros.
    fraction, exponent = np.frexp(np.maximum(rest >> np.uint64(11), 1).astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    packed = ((53 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa
    if not filled.all():
        packed[~filled] = packed[_borrowed(filled)]
    return packed


def jaccard_estimate(equal_share: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers, without chance collisions."""
    return (equal_share - COLLISION) / (1 - COLLISION)
