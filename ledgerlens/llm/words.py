"""The words of many texts at once, as hashes.

Words are runs of bytes other than ASCII white space, as written.  Equal words
have equal hashes; two different ones share a 64-bit hash too rarely to matter.
"""

from __future__ import annotations

import numpy as np

from ledgerlens.llm.shingles import word_hashes


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts in order, and where each text's words begin, with the end of the last."""
    hashes, starts = word_hashes(b" ".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return hashes, np.concatenate([[0], np.searchsorted(starts, ends)])


def marked(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in at least one of the ranges."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(stops, minlength=size + 1)[: size + 1]
    return np.cumsum(change)[:size] > 0


def kept_texts(texts: list[bytes], bounds: np.ndarray, removed: np.ndarray) -> list[bytes]:
    """Each text's words but the ``removed`` ones, joined by single spaces."""
    out = []
    for text, begin, end in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist()):
        gone = removed[begin:end]
        words = text.split()
        if gone.any():
            words = [words[i] for i in np.flatnonzero(~gone).tolist()]
        out.append(b" ".join(words))
    return out


_FACTOR = 0x9E3779B97F4A7C15


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; none where the words end before."""
    if len(hashes) < length:
        return hashes[:0]
    whole, have = np.zeros(len(hashes) + 1, dtype=np.uint64), 0
    power, size = hashes, 1
    while True:
        # ``power`` has the hashes of ``size`` words; those that make up ``length`` are put together.
        if length & size:
            after = power[have : have + len(whole)]
            whole = whole[: len(after)] * np.uint64(pow(_FACTOR, size, 1 << 64)) + after
            have += size
        if have == length:
            break
        power = power[:-size] * np.uint64(pow(_FACTOR, size, 1 << 64)) + power[size:]
        size *= 2
    whole = (whole ^ (whole >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return whole ^ (whole >> np.uint64(29))
