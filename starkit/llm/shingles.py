"""Hashed word shingles of texts, as sorted sets of 32-bit numbers."""

from __future__ import annotations

import numpy as np
import xxhash

#: Word hashes a task remembers before it starts anew.
REMEMBERED_WORDS = 300_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def _word_hashes(texts: list[list[bytes]], total: int, known: dict[bytes, int]) -> np.ndarray:
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    for word in {w for t in texts for w in t}.difference(known):
        known[word] = xxhash.xxh64_intdigest(word)
    return np.fromiter((known[w] for t in texts for w in t), dtype=np.uint64, count=total)


def shingle_sets(texts: list[list[bytes]], width: int, known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words of each text, laid end to end and sorted, and their numbers.

    A text with fewer words has one shingle of all its words; one without words has none.
    ``known`` keeps word hashes from call to call.
    """
    counts = np.array([len(t) for t in texts], dtype=np.int64)
    words = _word_hashes(texts, int(counts.sum()), known)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the end of the text
    hashes = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        later = np.zeros(len(words), dtype=np.uint64)
        later[: max(len(words) - k, 0)] = words[k:]
        hashes = np.where(left > k, _mixed(hashes + later), hashes)
    starts = np.concatenate(([0], np.cumsum(counts)[:-1])) if len(texts) else np.empty(0, dtype=np.int64)
    kept = left >= width
    kept[starts[(counts > 0) & (counts < width)]] = True
    keys = np.sort((owner[kept].astype(np.uint64) << np.uint64(32)) | (hashes[kept] >> np.uint64(32)))
    keys = keys[np.concatenate(([True], np.diff(keys) > 0))] if len(keys) else keys
    sizes = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(texts))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32), sizes


def sampled_shingles(shingles: np.ndarray, sizes: np.ndarray, samples: int) -> np.ndarray:
    """For each text and sample, the shingle that comes first in an order of that sample's own.

    Two sets choose the same shingle with the probability of their Jaccard similarity.
    """
    chosen = np.zeros((len(sizes), samples), dtype=np.uint32)
    full = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[full]
    if len(full):
        for k in range(samples):
            salt = np.uint64((k + 1) * 0x5851F42D4C957F2D % (1 << 64))
            order = _mixed(shingles.astype(np.uint64) + salt) >> np.uint64(32)
            chosen[full, k] = np.minimum.reduceat(order, starts)
    return chosen
