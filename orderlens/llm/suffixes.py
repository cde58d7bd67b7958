"""Suffix arrays by induced sorting, in numpy, for the text of one shard.

Every character is smaller or larger than what follows it. The positions where
a smaller one begins after a larger one are sorted first; one sweep up and one
sweep down the 256 first bytes then place all other suffixes behind them, each
sweep handling a whole bucket at a time. Only the first ``depth`` bytes of a
suffix count: suffixes that agree so far may come in any order.
"""

from __future__ import annotations

import numpy as np


def classify(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the end is smallest."""
    n = len(text)
    rises = np.zeros(n, bool)
    if n < 2:
        return rises
    differs = np.flatnonzero(text[:-1] != text[1:])
    # Equal neighbours take the answer of the next place where bytes differ.
    following = np.searchsorted(differs, np.arange(n - 1))
    known = following < len(differs)
    at = differs[following[known]]
    rises[:-1][known] = text[at] < text[at + 1]
    return rises


def _sweep(text, rises, sorted_starts, up: bool, seeds: np.ndarray, sizes: np.ndarray):
    """Place larger suffixes going up, or smaller ones going down.

    ``seeds`` lists the suffixes already in order, grouped by first byte;
    returns those placed, in order, with the number for each first byte.
    """
    want = ~rises if up else rises
    counts = np.bincount(text[want], minlength=256)
    ends = np.concatenate([[0], np.cumsum(counts)])
    placed = np.empty(ends[-1], np.int64)
    free = ends[:-1].copy() if up else ends[1:].copy()
    seed_ends = np.concatenate([[0], np.cumsum(sizes)])

    def push(batch):
        before = batch[batch > 0] - 1
        before = before[want[before]]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            first, before = first[order], before[order]
            many = np.bincount(first, minlength=256)
            rank = np.arange(len(before)) - (np.cumsum(many) - many)[first]
            if up:
                placed[free[first] + rank] = before
                free[:] += many
            else:
                placed[free[first] - 1 - rank] = before
                free[:] -= many

    if up and len(text):
        placed[free[text[-1]]] = len(text) - 1
        free[text[-1]] += 1
    for c in range(256) if up else range(255, -1, -1):
        done = ends[c] if up else ends[c + 1]
        while done != free[c]:
            batch = placed[done : free[c]] if up else placed[free[c] : done][::-1]
            done = free[c]
            push(batch)
        seed = seeds[seed_ends[c] : seed_ends[c + 1]]
        if len(seed):
            push(seed if up else seed[::-1])
    return placed, counts


def induce(text: np.ndarray, rises: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in order."""
    larger, n_larger = _sweep(text, rises, starts, True, starts, np.bincount(text[starts], minlength=256))
    smaller, n_smaller = _sweep(text, rises, starts, False, larger, n_larger)
    out = np.empty(len(text), np.int64)
    at_larger = np.repeat(np.cumsum(n_smaller) - n_smaller, n_larger) + np.arange(len(larger))
    at_smaller = np.repeat(np.cumsum(n_larger), n_smaller) + np.arange(len(smaller))
    out[at_larger], out[at_smaller] = larger, smaller
    return out


def _names(text: np.ndarray, starts: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Ranks of the substrings between leftmost smaller positions; equal ones share a rank."""
    length = np.diff(np.append(starts, len(text) - 1)) + 1
    size = np.zeros(len(text), np.int64)
    size[starts] = length
    a, b = ordered[:-1], ordered[1:]
    same = size[a] == size[b]
    a, b = a[same], b[same]
    many = size[a]
    if len(many):
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        unequal = text[np.repeat(a, many) + within] != text[np.repeat(b, many) + within]
        # The last substring ends with the text, which no other one does.
        equal = (np.add.reduceat(unequal, np.cumsum(many) - many) == 0) & (a != starts[-1]) & (b != starts[-1])
        same[same] = equal
    ranks = np.zeros(len(text), np.int64)
    ranks[ordered] = np.concatenate([[0], np.cumsum(~same)])
    return ranks[starts]


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of a string of ranks by their first ``depth`` ranks.

    Each pass ranks twice as many places, from the ranks of two halves.
    """
    rank, width, order = names, 1, np.argsort(names)
    while True:
        top = int(rank[order[-1]]) + 1
        if width >= depth or top == len(rank):
            return order
        after = np.zeros(len(rank), np.int64)
        after[: max(0, len(rank) - width)] = rank[width:] + 1
        pair = rank * (top + 1) + after
        order = np.argsort(pair)
        pair = pair[order]
        step = np.concatenate([[0], np.cumsum(pair[1:] != pair[:-1])])
        rank = np.empty(len(pair), np.int64)
        rank[order] = step
        width *= 2


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, ordered by their first ``depth`` bytes."""
    if not len(text):
        return np.empty(0, np.int64)
    rises = classify(text)
    starts = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if len(starts) > 1:
        # Any order within a first byte sorts the substrings between the starts ...
        rough = induce(text, rises, starts[np.argsort(text[starts], kind="stable")])
        is_start = np.zeros(len(text), bool)
        is_start[starts] = True
        names = _names(text, starts, rough[is_start[rough]])
        # ... and their ranks, in text order, are a shorter string to sort.
        starts = starts[_order_names(names, depth // 2 + 1)]
    return induce(text, rises, starts)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, in text order, the bytes it shares with its predecessor in ``order``.

    Counted up to ``depth``; the first suffix of the order shares none.
    """
    n = len(text)
    shared = np.zeros(n, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    wide = np.ascontiguousarray(words[: n + 1]).view("<u8").ravel()
    live = np.flatnonzero(before >= 0)
    far = before[live]
    left = n - np.maximum(live, far)
    shared[live] = np.minimum(left, depth)
    for done in range(0, depth, 8):
        inside = left > done
        live, far, left = live[inside], far[inside], left[inside]
        unlike = wide[live + done] ^ wide[far + done]
        ends = unlike != 0
        lowest = unlike[ends] & (~unlike[ends] + np.uint64(1))
        equal = np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        shared[live[ends]] = np.minimum(np.minimum(done + equal, left[ends]), depth)
        live, far, left = live[~ends], far[~ends], left[~ends]
    return shared
