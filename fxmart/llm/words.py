"""Hashes of a text's words, computed on all of its characters at once."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 16


@cache
def word_signs() -> np.ndarray:
    """Which of the first 65,536 characters belong to words; all later ones do."""
    return np.array([chr(i).isalnum() for i in range(1 << 16)])


@cache
def powers(base: int) -> np.ndarray:
    out = np.ones(CHUNK + 1, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word, in order: runs of letters and digits, in lower case."""
    signs = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(signs):
        return np.zeros(0, np.uint64)
    inside = word_signs()[np.minimum(signs, 0xFFFF)] | (signs > 0xFFFF)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    # A word's hash is the sum of its characters times powers of the base: a difference of running sums,
    # moved back to the start of the text. Powers repeat by chunk, so long texts need no longer table.
    at = np.arange(len(signs)) % CHUNK
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(signs * powers(BASE)[at], dtype=np.uint64)])
    hashes = (sums[end] - sums[start]) * powers(INVERSE)[start % CHUNK]
    for i in np.flatnonzero(start // CHUNK != (end - 1) // CHUNK):
        word = signs[start[i] : end[i]].astype(np.uint64)
        hashes[i] = sum(int(c) * pow(BASE, k, 1 << 64) for k, c in enumerate(word.tolist())) % (1 << 64)
    return scramble(hashes)
