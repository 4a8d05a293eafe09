"""The best few of many scored rows, in each of many groups."""

from __future__ import annotations

import numpy as np


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, by group and falling score; of equal scores the smaller ids."""
    order = np.lexsort((ids, -score, group))
    own = group[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < k]


class Leaders:
    """The best ``k`` (id, score) found so far for each of ``groups`` queries."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        self.group, self.ids, self.score = (np.zeros(0, np.int64) for _ in range(3))
        # The lowest score that may still enter: that of the k-th row, once there are k.
        self.least = np.full(groups, np.iinfo(np.int64).min)

    def add(self, group: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        if not len(group):
            return
        group, ids, score = (np.concatenate(pair) for pair in ((self.group, group), (self.ids, ids), (self.score, score)))
        kept = best(group, score, ids, self.k)
        self.group, self.ids, self.score = group[kept], ids[kept], score[kept]
        last = np.searchsorted(self.group, np.arange(len(self.least)), side="right") - 1
        full = np.bincount(self.group, minlength=len(self.least)) == self.k
        self.least[full] = self.score[last[full]]
