"""Word shingles of whole texts as hashed arrays."""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np

SHINGLE_WORDS = 5
HASH_BITS = 44
SPACE = np.uint32(0)


@functools.lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For each code point, the one in lower case if it is a letter or digit, else 0."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalnum() else 0 for c in range(0x110000)], dtype=np.uint32)


@functools.lru_cache(maxsize=1)
def place_factors() -> np.ndarray:
    """Odd factors for the places in a word; longer words use them again from the start."""
    return np.random.default_rng(5).integers(0, 1 << 63, 1 << 12, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, and span of characters (two columns) of every word, in order.

    Words are runs of letters and digits in lower case.
    """
    codes = word_characters()[np.frombuffer(" ".join([*[t or "" for t in texts], ""]).encode("utf-32-le", "replace"), dtype=np.uint32)]
    inside = codes != SPACE
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, 2), np.int64)
    factors = place_factors()
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(codes)]])))
    parts = codes.astype(np.uint64) * factors[place & (len(factors) - 1)]
    hashes = mixed(np.add.reduceat(parts, starts) + (ends - starts).astype(np.uint64))
    lengths = np.cumsum([len(t or "") + 1 for t in texts])
    owner = np.searchsorted(lengths, starts, side="right")
    return owner, hashes, np.stack([starts, ends], axis=1) - np.concatenate([[0], lengths])[owner][:, None]


def running(owner: np.ndarray, hashes: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether its text has that many."""
    longer = np.concatenate([hashes, np.zeros(size, np.uint64)])
    owners = np.concatenate([owner, np.full(size, -1)])
    n, total = len(hashes), np.zeros(len(hashes), np.uint64)
    for i in range(size):
        same = owners[i:n + i] == owner
        total += np.where(same, longer[i:n + i], np.uint64(0)) * np.uint64((2 * i + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    return mixed(total), owners[size - 1:n + size - 1] == owner


def shingles(texts: Sequence[str | None], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct shingle, by text and hash.

    A text of fewer than ``size`` words has one shingle of them all; a text without words has none.
    """
    owner, hashes, _ = words(texts)
    if not len(owner):
        return owner, hashes, np.zeros(0, np.int64)
    total, whole = running(owner, hashes, size)
    kept = whole | np.concatenate([[True], owner[1:] != owner[:-1]])
    keys = (owner[kept].astype(np.uint64) << np.uint64(HASH_BITS)) | (total[kept] >> np.uint64(64 - HASH_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), counts


def starts_of(owner: np.ndarray) -> np.ndarray:
    """Where each text's run begins in a sorted array of text numbers."""
    return np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
