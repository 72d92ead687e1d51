"""Sets of word shingles, as 64-bit hashes computed for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.  A
text's set holds its distinct runs of ``SHINGLE_WORDS`` words; a shorter text
has its whole sequence as the only member, a text without words none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: The same multiplied by _BASE gives 1, modulo 2^64.
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in ``data``, and the position where it starts."""
    raw = np.frombuffer(data, dtype=np.uint8)
    word = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, stops = edges[0::2], edges[1::2]
    # A polynomial over each word's bytes, as a difference of running sums moved to the word's start.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
    return _mixed((sums[stops] - sums[starts]) * _powers(_BASE_INVERSE, len(raw) + 1)[starts]), starts


def shingle_sets(texts: list[bytes], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each UTF-8 text."""
    hashes, starts = word_hashes(b" ".join(texts).lower())
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])).tolist()
    runs = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for i in range(words):
        runs = runs * _WORD_FACTOR + hashes[i : i + len(runs)]
    runs = _mixed(runs)
    sets, begin = [], 0
    for end in ends:
        if end - begin >= words:
            own = np.sort(runs[begin : end - words + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif end > begin:
            whole = np.uint64(end - begin)
            for one in hashes[begin:end]:
                whole = _mixed(np.array([whole]) * _WORD_FACTOR + one)[0]
            own = np.array([whole], dtype=np.uint64)
        else:
            own = hashes[:0]
        sets.append(own)
        begin = end
    return sets
