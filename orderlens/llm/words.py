"""Words of a text as 64-bit hashes, computed for the whole text at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Odd multipliers that spread bits.
ODD, _FAR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _FAR
    return x ^ (x >> np.uint64(29))


#: What each byte adds to its word; blanks add nothing.
_LETTERS = np.where(_BLANK, np.uint64(0), mix((_LOWER.astype(np.uint64) + np.uint64(1)) * _FAR))
_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ODD from the first, and of its inverse from the zeroth."""
    ones = np.ones(n, np.uint64)
    inverse = ones * _INVERSE
    inverse[:1] = 1
    return np.multiply.accumulate(ones * ODD), np.multiply.accumulate(inverse)


_SHORT = _powers(1 << 16)


def hashed_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each word of all texts, and how many words each text has.

    Words lie between spaces and control characters 9 to 13; A-Z are lower-cased.
    The ending is a number made of the last two bytes. Short texts are hashed
    faster together.
    """
    data = np.frombuffer(b" ".join(texts), np.uint8)
    inside = np.concatenate([[False], ~_BLANK.take(data), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    powers, inverse = _SHORT if len(data) <= len(_SHORT[0]) else _powers(len(data))
    # Letters are weighted by their place in the data, then each word is moved to the front.
    sums = np.add.reduceat(_LETTERS.take(data) * powers[: len(data)], starts) * inverse[starts]
    endings = _LOWER[data[ends - 1]].astype(np.int64) * 256 + _LOWER[data[np.maximum(ends - 2, starts)]]
    until = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    return mix(sums + (ends - starts).astype(np.uint64)), endings, np.diff(until, prepend=0)


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and ending of each word of one text, as ``hashed_texts`` makes them."""
    return hashed_texts([text])[:2]
