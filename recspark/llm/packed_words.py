"""Simple-8b coding: small integers packed into 64-bit words.

The low four bits of a word are its selector: how many values it holds and how
wide they are. A word takes as many of the next values as fit. The last
selector is the escape: one value of up to 60 bits.
"""

from __future__ import annotations

import numpy as np

# Values per word and their bits, by selector.
LANES = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
_COUNTS = np.zeros(16, np.int64)
_COUNTS[: len(LANES)] = [count for count, _ in LANES]
_LIMITS = np.array([1 << width for _, width in LANES], np.uint64)
# The first selector wide enough for each value of up to 16 bits, which most are.
_NEEDED = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.int8)


def _needed(values: np.ndarray) -> np.ndarray:
    """The first selector wide enough for each value."""
    if values.max() < len(_NEEDED):
        return _NEEDED[values]
    return np.searchsorted(_LIMITS, values, side="right").astype(np.int8)


def _lane_choices(values: np.ndarray) -> np.ndarray:
    """At each place, the first selector whose count of values from there all fit."""
    n = len(values)
    # Beyond the end anything fits.
    needed = np.concatenate([_needed(values), np.zeros(LANES[0][0], np.int8)])
    chosen = np.full(n, len(LANES) - 1, np.int8)
    widest, length = needed, 1  # the widest need of so many values from each place
    for selector in range(len(LANES) - 2, -1, -1):
        count = LANES[selector][0]
        while length < count:
            step = min(length, count - length)
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
            length += step
        fits = widest[:n] <= selector
        if not fits.any():
            break  # nor do more values fit anywhere
        chosen[: len(fits)][fits] = selector
    return chosen


def pack(values: np.ndarray) -> np.ndarray:
    """The words of some unsigned values below 2 to the 60."""
    values = np.asarray(values, np.uint64)
    if not len(values):
        return np.empty(0, np.uint64)
    if values.max() >= _LIMITS[-1]:
        raise ValueError("a value has more than 60 bits")
    choices = _lane_choices(values)
    steps, starts, at, n = _COUNTS.astype(np.uint8)[choices].tobytes(), [], 0, len(values)
    while at < n:
        starts.append(at)
        at += steps[at]
    firsts = np.array(starts)
    selectors = choices[firsts]
    words = selectors.astype(np.uint64)
    padded = np.concatenate([values, np.zeros(LANES[0][0], np.uint64)])
    for selector in np.unique(selectors):
        count, width = LANES[selector]
        own = np.flatnonzero(selectors == selector)
        for lane in range(count):
            words[own] |= padded[firsts[own] + lane] << np.uint64(4 + lane * width)
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first n values of some words."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selectors])
    firsts = ends - _COUNTS[selectors]
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        count, width = LANES[selector]
        own = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << width) - 1)
        for lane in range(count):
            out[firsts[own] + lane] = (words[own] >> np.uint64(4 + lane * width)) & mask
    return out[:n]
