"""Hashed word shingles of many texts at once, with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    back = np.uint64(pow(int(_BASE), -1, 1 << 64))
    steps = np.full(length, _BASE), np.full(length, back)
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], s[1:]]), dtype=np.uint64) for s in steps)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, in order, and the number of its text.

    A word's hash is a difference of two prefix sums, so one pass over the bytes serves all."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(20, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)],
                                                      dtype=np.uint64)])
    first = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(first, starts, "right") - 1


def shingle_sets(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``words`` words: number of the text, hash and count, sorted by both.

    A shorter text that has a word has one shingle, made of all its words."""
    hashes, owner = word_hashes(texts)
    sizes = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    total = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        inside = place + i < sizes[owner]
        total = mixed(total + np.where(inside, padded[i:i + len(hashes)], np.uint64(0)) + _BASE)
    full = (place + words <= sizes[owner]) | (place == 0)
    owner, total = owner[full], total[full]
    order = np.lexsort((total, owner))
    owner, total = owner[order], total[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (total[1:] != total[:-1])])[:len(owner)])
    return owner[new], total[new], np.diff(new, append=len(owner))
