"""The suffixes of many short texts in order, by a few array operations a round."""

from __future__ import annotations

import numpy as np


def suffix_order(keys: np.ndarray, ends: np.ndarray, step: int = 1) -> np.ndarray:
    """Positions in the order of the symbols from there to the end of their text.

    ``keys`` stand for the first ``step`` symbols of each suffix, ``ends`` tells where its text ends.
    Ends come before all symbols, that of an earlier text first. Suffixes are sorted by ``step`` symbols,
    then by twice as many each time; only ties are sorted again.
    """
    n = len(keys)
    order = np.argsort(keys, kind="stable")
    slots, key = np.arange(n), keys[order]
    rank = np.zeros(n + 1, np.int64)
    while len(slots):
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        rank[order[slots]] = np.maximum.accumulate(np.where(new[:-1], slots + 1, 0))
        slots = slots[~(new[:-1] & new[1:])]
        at = order[slots]
        after, end = at + step, ends[at]
        key = rank[at] * (2 * n + 2) + np.where(after < end, n + rank[np.minimum(after, n)], end)
        by = np.argsort(key, kind="stable")
        order[slots], key = at[by], key[by]
        step *= 2
    return order
