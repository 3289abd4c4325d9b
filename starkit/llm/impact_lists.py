"""Impact lists of a block of documents, searched with the Best Position Algorithm."""

from __future__ import annotations

import numpy as np

#: Where a search begins: entries read from each list before it looks at the threshold; each further step doubles.
FIRST_STEP = 32


class ImpactLists:
    """For each term, the documents that hold it, highest impact first.

    ``documents`` numbers the block's documents from 0, ``terms`` the terms; a pair
    occurs once. Impacts are whole numbers.
    """

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_documents: int, n_terms: int):
        self.n_documents = n_documents
        order = np.lexsort((documents, -impacts, terms))
        self.start = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.ranked, self.impacts = documents[order], impacts[order]
        # The same entries by document, for direct access: each with its position in the ranked list.
        by_document = np.lexsort((self.ranked, terms[order]))
        self.sorted = self.ranked[by_document]
        self.position = by_document

    def _direct(self, term: int, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the sorted ``documents`` hold ``term``, and their positions in its list."""
        low, high = self.start[term], self.start[term + 1]
        own = self.sorted[low:high]
        at = np.minimum(np.searchsorted(own, documents), len(own) - 1)
        held = np.flatnonzero(own[at] == documents)
        return held, self.position[low + at[held]]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The ``k`` best (score, document) of this block above 0, among them those that beat ``best``.

        A score is the sum of weight x impact over ``terms``. Equal scores rank by
        document. ``best`` holds results of other blocks as (score, document); only their
        scores count here.

        The best position of a list is where its unbroken run of seen entries ends,
        whether they were read in order or by direct access. A document not seen yet lies
        behind the best position of each list, so the impacts there bound its score. The
        search ends once this bound is below the kth score; a tie must still be read, as
        its document may come first.
        """
        used = self.start[terms + 1] > self.start[terms]
        terms, weights = terms[used], weights[used]
        ends = self.start[terms + 1]
        at = self.start[terms].copy()
        seen = np.zeros(len(self.ranked) + 1, dtype=bool)
        known = np.zeros(self.n_documents, dtype=bool)
        scores = np.zeros(self.n_documents, dtype=np.int64)
        others = np.array([s for s, _ in best], dtype=np.int64)
        step = FIRST_STEP
        while True:
            open_lists = np.flatnonzero(at < ends)
            bound = int((weights[open_lists] * self.impacts[at[open_lists]]).sum())
            reached = np.concatenate((scores[known], others))
            kth = int(np.partition(reached, -k)[-k]) if len(reached) >= k else 0
            if bound < kth or bound <= 0:
                break
            fresh = np.zeros(self.n_documents, dtype=bool)
            for i in open_lists:
                fresh[self.ranked[at[i] : min(at[i] + step, ends[i])]] = True
            found = np.flatnonzero(fresh & ~known)
            known[found] = True
            for i in range(len(terms)) if len(found) else ():
                held, positions = self._direct(terms[i], found)
                scores[found[held]] += weights[i] * self.impacts[positions]
                seen[positions] = True
            for i in open_lists:
                rest = seen[at[i] : ends[i]]
                gap = int(np.argmin(rest))
                at[i] = at[i] + gap if not rest[gap] else ends[i]
            step *= 2
        found = np.flatnonzero(scores > 0)
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[np.lexsort((found, -scores[found]))][:k]
        return [(int(scores[d]), int(d)) for d in found]
