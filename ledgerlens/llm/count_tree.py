"""An R-tree over group counts that finds the sets which may overlap enough.

The members of a set are hashed into groups; the counts per group are a point.
Two sets share at most the sum, over the groups, of the smaller of their counts.
A box of the tree keeps the largest count in each group and the smallest set in
it, so the same sum bounds the overlap with any set inside, and whole boxes are
passed over.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
#: Entries of a box.
FANOUT = 16


def group_counts(sets: list[np.ndarray], groups: int = GROUPS) -> np.ndarray:
    """How many members of each set fall into each group."""
    if not sets:
        return np.zeros((0, groups), dtype=np.int32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    group = (np.concatenate(sets) % np.uint64(groups)).astype(np.int64)
    return np.bincount(owner * groups + group, minlength=len(sets) * groups).reshape(len(sets), groups).astype(np.int32)


def least_overlap(a: int, b: np.ndarray, percent: int) -> np.ndarray:
    """The fewest members that sets of sizes ``a`` and ``b`` share at a Jaccard similarity of ``percent``."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """The tree; points are packed by size, then by their widest group, and boxes hold neighbours."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.sizes = counts, counts.sum(axis=1)
        widest = int(np.ptp(counts, axis=0).argmax())
        slab = np.argsort(np.argsort(self.sizes, kind="stable"), kind="stable") // (FANOUT * FANOUT)
        self.order = np.lexsort((counts[:, widest], slab))
        self.levels = [(counts[self.order], self.sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            most, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)))

    def may_overlap(self, point: int, percent: int) -> np.ndarray:
        """The points, ``point`` among them, whose similarity with it may reach ``percent``."""
        own, size = self.counts[point], int(self.sizes[point])
        at = np.arange(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[level]
            at = at[np.minimum(most[at], own).sum(axis=1) >= least_overlap(size, least[at], percent)]
            if level:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).reshape(-1)
                at = at[at < len(self.levels[level - 1][1])]
        return self.order[at]
