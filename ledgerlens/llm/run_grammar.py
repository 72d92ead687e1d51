"""A run-length grammar of a sequence, built by recompression, for comparing any two of its places.

Blocks of one symbol and pairs of symbols are replaced by new symbols in turn
until little is left.  What is replaced depends only on the symbols themselves,
so equal stretches shrink alike but for their ends.  How far the sequence reads
the same from two places is found by climbing the levels while it does, and
coming down again where it differs: a few steps a level instead of one a symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A sequence this short is compared symbol by symbol.
SHORT = 32


@dataclass
class Level:
    """Symbols, and where each one's parts begin on the level below, with the end of the last."""

    symbols: np.ndarray
    bounds: np.ndarray
    of_blocks: bool

    def __post_init__(self):
        self.parent = np.repeat(np.arange(len(self.symbols)), np.diff(self.bounds))

    def backwards(self) -> Level:
        return Level(self.symbols[::-1], self.bounds[-1] - self.bounds[::-1], self.of_blocks)


def _blocks(symbols: np.ndarray, fresh: int) -> Level:
    """Each longest run of one symbol as one symbol, the same for runs of the same length."""
    bounds = np.concatenate([[0], np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, [len(symbols)]])
    sizes, named = np.diff(bounds), symbols[bounds[:-1]].copy()
    long = np.flatnonzero(sizes > 1)
    names = np.unique(np.stack([named[long], sizes[long]]), axis=1, return_inverse=True)[1]
    named[long] = fresh + names.reshape(-1)
    return Level(named, bounds, True)


def _pairs(symbols: np.ndarray, fresh: int) -> Level:
    """Symbols fall into two halves by chance; each one of the first half and its successor of the second become one."""
    factor = np.random.default_rng(fresh).integers(1 << 63, dtype=np.uint64) | np.uint64(1)
    side = ((symbols.astype(np.uint64) + np.uint64(1)) * factor >> np.uint64(62)).astype(np.int8) & 1
    step = np.diff(side)
    first = np.flatnonzero(step == (1 if (step == 1).sum() >= (step == -1).sum() else -1))
    begins = np.ones(len(symbols), dtype=bool)
    begins[first + 1] = False
    bounds = np.append(np.flatnonzero(begins), len(symbols))
    names = np.unique(symbols[first] * fresh + symbols[first + 1], return_inverse=True)[1]
    named = symbols.copy()
    named[first] = fresh + names
    return Level(named[bounds[:-1]], bounds, False)


class RunGrammar:
    """The grammar of a sequence of small non-negative integers.

    The sequence must begin and end with symbols that stand nowhere else in it;
    more of them may part it into texts, and no comparison reads past one.
    """

    def __init__(self, symbols: np.ndarray):
        symbols = symbols.astype(np.int64)
        self.levels = [Level(symbols, np.arange(len(symbols) + 1), False)]
        while len(symbols) > SHORT:
            fresh = int(symbols.max()) + 1 if len(self.levels) == 1 else fresh + len(symbols)
            level = _blocks(symbols, fresh) if (symbols[1:] == symbols[:-1]).any() else _pairs(symbols, fresh)
            if len(level.symbols) < len(symbols):
                self.levels.append(level)
            symbols = level.symbols
        self._back = [level.backwards() for level in self.levels]

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are the same from the places ``a`` and ``b`` on; the two must differ."""
        return _same_from(self.levels, a, b)

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols are the same before the places ``a`` and ``b``."""
        last = len(self.levels[0].symbols)
        return _same_from(self._back, last - a, last - b)


def _same_from(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    start, row = a, np.arange(len(a))
    # For each level, the queries that found different symbols there.
    differing: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for level, above in zip(levels, levels[1:]):
        same, up_a, up_b = level.symbols[a] == level.symbols[b], above.parent[a], above.parent[b]
        if above.of_blocks:
            # What is left of both blocks is the same up to the end of the shorter.
            left_a, left_b = above.bounds[up_a + 1] - a, above.bounds[up_b + 1] - b
            ends = ~same | (left_a != left_b)
            shared = np.where(same, np.minimum(left_a, left_b), 0)
            step = 1
        else:
            # From inside a pair one symbol leads to where both have a beginning.
            inside = (above.bounds[up_a] != a) | (above.bounds[up_b] != b)
            ends, shared = ~same & inside, 0
            step = inside
        differing.append((row[ends], (a + shared)[ends], (b + shared)[ends]))
        row, a, b = row[~ends], (up_a + step)[~ends], (up_b + step)[~ends]
    top, a, b = levels[-1].symbols, a.copy(), b.copy()
    while len(going := np.flatnonzero(top[a] == top[b])):
        a[going] += 1
        b[going] += 1
    for below, level, (rows, more_a, more_b) in zip(levels[-2::-1], levels[:0:-1], differing[::-1]):
        a, b = level.bounds[a], level.bounds[b]
        same = below.symbols[a] == below.symbols[b]
        if level.of_blocks:
            same = same * np.minimum(level.bounds[level.parent[a] + 1] - a, level.bounds[level.parent[b] + 1] - b)
        row, a, b = np.concatenate([row, rows]), np.concatenate([a + same, more_a]), np.concatenate([b + same, more_b])
    reached = np.empty(len(start), dtype=np.int64)
    reached[row] = a
    return reached - start
