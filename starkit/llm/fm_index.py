"""An FM-index over words: finds all places of many phrases in one shard of text.

Words are numbers from 1; 0 separates stretches of text and occurs in no phrase.
All steps work on whole NumPy arrays, phrases and occurrences side by side.
"""

from __future__ import annotations

import numpy as np

#: Every so many words of a stretch, the index stores a suffix position.
SAMPLE_EVERY = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; each 0 counts as a letter of its own."""
    n = len(text)
    gaps = text == 0
    rank = text.astype(np.int64) + gaps.sum()
    rank[gaps] = np.arange(gaps.sum())
    width = 1
    order = np.argsort(rank, kind="stable")
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (max(int(rank.max()), n) + 2) + later
        order = np.argsort(key, kind="stable")
        steps = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = steps
        if not n or steps[-1] == n - 1:
            return order
        width *= 2


class WaveletMatrix:
    """Ranks of words in a sequence: one bit vector for each bit of the words, most significant first."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.bits = bits
        self.ones, self.zeros = [], []
        for bit in reversed(range(bits)):
            own = (sequence >> bit) & 1
            self.ones.append(np.concatenate(([0], np.cumsum(own, dtype=np.int32))).astype(np.int32))
            self.zeros.append(len(sequence) - int(self.ones[-1][-1]))
            sequence = np.concatenate((sequence[own == 0], sequence[own == 1]))
        self.begins = self._descend(np.arange(1 << bits), np.zeros(1 << bits, dtype=np.int64))

    def _descend(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in range(self.bits):
            ones = self.ones[level][at]
            up = (words >> (self.bits - 1 - level)) & 1
            at = np.where(up == 1, self.zeros[level] + ones, at - ones)
        return at

    def rank(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each word occurs before its position."""
        return self._descend(words, at) - self.begins[words]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word at each position and how often it occurs before."""
        words = np.zeros(len(at), dtype=np.int64)
        for level in range(self.bits):
            ones = self.ones[level][at]
            up = self.ones[level][at + 1] - ones
            words = words << 1 | up
            at = np.where(up == 1, self.zeros[level] + ones, at - ones)
        return words, at - self.begins[words]


class FMIndex:
    """Index of ``text``, stretches of words that each end with a 0."""

    def __init__(self, text: np.ndarray, n_words: int):
        order = suffix_array(text)
        self.size = len(text)
        self.last = WaveletMatrix(text[order - 1].astype(np.int64), max(1, int(n_words).bit_length()))
        counts = np.bincount(text, minlength=1 << self.last.bits)
        self.before = np.cumsum(counts) - counts
        ends = np.flatnonzero(text == 0)
        begins = np.concatenate(([0], ends[:-1] + 1))
        within = np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))
        # The first word of each stretch is stored, so no walk leaves its stretch.
        stored = (within % SAMPLE_EVERY == 0)[order]
        self.stored_before = np.concatenate(([0], np.cumsum(stored)))
        self.positions = order[stored]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the phrases, given as rows of words aligned to the right, by backward search."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        for step in range(phrases.shape[1]):
            open_ = np.flatnonzero((step < lengths) & (low < high))
            words = phrases[open_, phrases.shape[1] - 1 - step]
            low[open_] = self.before[words] + self.last.rank(words, low[open_])
            high[open_] = self.before[words] + self.last.rank(words, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back to a stored position and add the steps."""
        found = np.full(len(rows), -1, dtype=np.int64)
        walking, at, steps = np.arange(len(rows)), rows, 0
        while len(walking):
            stored = self.stored_before[at + 1] > self.stored_before[at]
            found[walking[stored]] = self.positions[self.stored_before[at[stored]]] + steps
            walking, at = walking[~stored], at[~stored]
            words, rank = self.last.access(at)
            at = self.before[words] + rank
            steps += 1
        return found
