"""Where to put pieces of given lengths so that few sequences are needed.

The plan works on how many pieces each length has, not on pieces. There are no
more lengths than a sequence has tokens, so it stays small whatever the corpus.

Large lengths come first, by linear grouping: sorted, cut into groups of equal
cardinality, each rounded up to its largest. For these few sizes the best
fillings of a sequence are searched one by one, each taken as often as its
pieces allow. Then the true lengths take the places of the rounded ones, and
what they leave free takes the small pieces, each into the tightest gap.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

# Pieces above this share of a sequence are large.
LARGE = 1 / 8
# Numbers of groups tried; the plan with the fewest sequences wins.
GROUPS = (32, 128, 2048)


@dataclass(frozen=True)
class Run:
    """Pieces first, first + 1, ... of a length go to sequences from sequence on, each taking per of them from offset on."""

    length: int
    first: int
    n: int
    sequence: int
    offset: int
    per: int


def group_sizes(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """The lengths in groups of nearly equal numbers of pieces, largest first: (rounded size, [[length, pieces], ...])."""
    share = math.ceil(sum(counts.values()) / groups)
    out, room = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = share
            taken = min(left, room)
            out[-1][1].append([length, taken])
            left, room = left - taken, room - taken
    merged: dict[int, list[list[int]]] = defaultdict(list)
    for size, members in out:
        merged[size] += members
    return sorted(merged.items(), reverse=True)


def best_filling(sizes: list[int], left: list[int], capacity: int) -> list[tuple[int, int]]:
    """(group, how many) of a sequence that holds the largest size left and wastes least."""
    first = next(g for g, n in enumerate(left) if n)
    # Bit s of a number says that the sizes so far can sum to s.
    reached, full = [1], (1 << (capacity - sizes[first] + 1)) - 1
    usable = [g for g in range(first, len(sizes)) if left[g] - (g == first) and sizes[g] <= capacity - sizes[first]]
    for g in usable:
        sums = reached[-1]
        for _ in range(min(left[g] - (g == first), (capacity - sizes[first]) // sizes[g])):
            sums |= (sums << sizes[g]) & full
        reached.append(sums)
        if sums >> (capacity - sizes[first]) & 1:
            break
    total, chosen = reached[-1].bit_length() - 1, defaultdict(int)
    chosen[first] = 1
    for k in range(len(reached) - 1, 0, -1):
        while not reached[k - 1] >> total & 1:
            chosen[usable[k - 1]] += 1
            total -= sizes[usable[k - 1]]
    return sorted(chosen.items())


def _place_large(counts: dict[int, int], capacity: int, groups: int, taken: dict[int, int]) -> tuple[list[Run], dict[int, list], int]:
    """Runs of the large pieces, free places by size, and the number of sequences."""
    grouped = group_sizes(counts, groups)
    sizes = [size for size, _ in grouped]
    members = [list(reversed(m)) for _, m in grouped]  # taken from the end, largest first
    left = [sum(n for _, n in m) for _, m in grouped]
    runs, gaps, sequence = [], defaultdict(list), 0
    while any(left):
        filling = best_filling(sizes, left, capacity)
        times = min(left[g] // n for g, n in filling)
        slots = [g for g, n in filling for _ in range(n)]
        for g, n in filling:
            left[g] -= n * times
        # Give each slot its true lengths; where one changes, a new stretch of sequences begins.
        queues = []
        for g in slots:
            own, need = [], times
            while need:
                length, n = members[g][-1]
                used = min(n, need)
                own.append([length, used])
                need -= used
                members[g][-1][1] -= used
                if not members[g][-1][1]:
                    members[g].pop()
            queues.append(own[::-1])
        while times:
            stretch = min(q[-1][1] for q in queues)
            offset = 0
            for q in queues:
                length = q[-1][0]
                runs.append(Run(length, taken[length], stretch, sequence, offset, 1))
                taken[length] += stretch
                offset += length
                q[-1][1] -= stretch
                if not q[-1][1]:
                    q.pop()
            gaps[capacity - offset].append((sequence, stretch))
            sequence += stretch
            times -= stretch
    return runs, gaps, sequence


def _plan(counts: dict[int, int], capacity: int, groups: int) -> tuple[list[Run], int]:
    taken: dict[int, int] = defaultdict(int)
    large = {length: n for length, n in counts.items() if length > LARGE * capacity}
    runs, gaps, n_sequences = _place_large(large, capacity, groups, taken)
    open_gaps = sum(1 << gap for gap in gaps)  # bit g: there is a gap of g
    for length in sorted(counts.keys() - large.keys(), reverse=True):
        left = counts[length]
        while left:
            fitting = open_gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps &= ~(1 << gap)
            else:
                gap, sequence, n = capacity, n_sequences, math.ceil(left / (capacity // length))
                n_sequences += n
            per = min(gap // length, left)
            used = min(n, left // per)
            runs.append(Run(length, taken[length], used * per, sequence, capacity - gap, per))
            taken[length] += used * per
            left -= used * per
            for rest, (at, m) in ((gap - per * length, (sequence, used)), (gap, (sequence + used, n - used))):
                if m:
                    gaps[rest].append((at, m))
                    open_gaps |= 1 << rest
    return runs, n_sequences


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every piece, given how many there are of each length from 1 to the capacity."""
    counts = {length: n for length, n in counts.items() if n}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"a piece has to have 1 to {capacity} tokens")
    return min((_plan(counts, capacity, groups) for groups in GROUPS), key=lambda plan: plan[1])[0]
