"""Passages that repeat themselves: runs of words with a short period, found and collapsed.

A run is a stretch of words in which each word equals the one a period before
it, and which can't be extended. The words of a text are appended one by one to
a suffix automaton. The suffixes of what has been read form a path to the
root of its link tree, and each state on it remembers where its strings ended
last. An append gives the whole path a new end, as the access operation of a
link-cut tree does with preferred paths, so stretches of the path with one
common last end are met, few on average. Where the new end lies no farther from the last
one than the strings are long, two copies touch: a square, whose distance is
the period of a run around it.

Most words lie in no run that is long enough. Words whose next few have not
occurred shortly before are told by hash, and left out before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recspark.llm.common import per_text

MIN_WORDS = 6
MIN_COPIES = 4
RUNS = "runs array<struct<start: long, length: long, period: long>>, n_words long, collapsed string"


def suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """A suffix automaton's longest string length and link per state, and the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    link, size, prefixes, last = [-1], [0], [], 0
    for word in words:
        new = len(size)
        steps.append({})
        size.append(size[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            old = steps[at][word]
            if size[old] > size[at] + 1:  # only its shorter strings are suffixes now
                short = len(size)
                steps.append(dict(steps[old]))
                size.append(size[at] + 1)
                link.append(link[old])
                link[old] = short
                while at >= 0 and steps[at].get(word) == old:
                    steps[at][word] = short
                    at = link[at]
                old = short
            link[new] = old
        prefixes.append(new)
        last = new
    return size, link, prefixes


def path_tops(size: list[int], link: list[int]) -> list[int]:
    """The top of each state's heavy path: the states that hold most of the tree below their parent continue its path."""
    deepest_first = np.argsort(size, kind="stable")[::-1].tolist()[:-1]  # all but the root
    below, heavy = [1] * len(size), [0] * len(size)
    for state in deepest_first:
        above = link[state]
        below[above] += below[state]
        if not heavy[above] or below[state] > below[heavy[above]]:
            heavy[above] = state
    top = list(range(len(size)))
    for state in reversed(deepest_first):
        above = link[state]
        if above and heavy[above] == state:
            top[state] = top[above]
    return top


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(last place, period) of squares: at least one wherever a run's first two periods, or more of it, end."""
    size, link, prefixes = suffix_tree(words)
    top = path_tops(size, link)
    # For each path, from its top state down at the end of the list: (length down to which it holds, last end).
    ends: dict[int, list[tuple[int, int]]] = {}
    for place, state in enumerate(prefixes):
        while state:
            length, held, longest = size[state], ends.setdefault(top[state], []), 0
            while held and longest < length:
                longest, last = held[-1]
                if place - last <= min(longest, length):
                    yield place, place - last
                if longest <= length:
                    held.pop()
            held.append((length, place))
            state = link[top[state]]


def repetitive_parts(words: np.ndarray, min_words: int, min_copies: int) -> list[tuple[int, int]]:
    """Ranges of places that hold every run of so many words and copies of its period."""
    # A run has at least so many places whose word equals the one a period before.
    gram = min(max(min_words, min_copies * q) - q for q in range(1, min_words + 1))
    n = len(words) - gram + 1
    if n < 2:
        return []
    mixed = words.astype(np.uint64) + np.uint64(1)
    grams = np.zeros(n, np.uint64)
    for k in range(gram):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + mixed[k : k + n]
        grams ^= grams >> np.uint64(31)
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    places, back = order[again + 1], order[again + 1] - order[again]
    order = np.argsort(places)
    places, back = places[order], back[order]
    while len(places):
        # Neighbouring places form a stretch. A run fills one, so its period is bounded by the stretch's length.
        first = np.flatnonzero(np.diff(places, prepend=-2) > 1)
        length = np.diff(np.r_[first, len(places)])
        longest = (length + gram - 1) // (min_copies - 1)
        near = back <= np.repeat(longest, length)
        if near.all():
            starts, stops = places[first] - longest, places[first] + length + gram - 1
            break
        places, back = places[near], back[near]
    else:
        return []
    parts: list[tuple[int, int]] = []
    for start, stop in zip(np.maximum(starts, 0).tolist(), stops.tolist()):
        while parts and start <= parts[-1][1]:
            before = parts.pop()
            start, stop = min(start, before[0]), max(stop, before[1])
        parts.append((start, stop))
    return parts


def find_runs(words: list, min_words: int = MIN_WORDS, min_copies: int = MIN_COPIES) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run with so many words and copies of its period, by start, then period."""
    numbers: dict = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    found = []
    for start, stop in repetitive_parts(np.array(ids, np.int64), min_words, min_copies):
        known: dict[int, int] = {}  # by period, where the last run ends
        for place, period in squares(ids[start:stop]):
            place += start
            if place < known.get(period, 0):
                continue
            low, high = place - 2 * period + 1, place + 1
            while low and ids[low - 1] == ids[low - 1 + period]:
                low -= 1
            while high < len(ids) and ids[high] == ids[high - period]:
                high += 1
            known[period] = high
            if high - low >= max(min_words, min_copies * period):
                found.append((low, high - low, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without what a run holds after its first period."""
    kept, at = [], 0
    for low, high in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at : max(at, low)]
        at = max(at, high)
    return kept + words[at:]


def word_runs(docs: DataFrame, text: str = "text", into: str = "repetition", min_words: int = MIN_WORDS, min_copies: int = MIN_COPIES) -> DataFrame:
    """Add a struct: the runs of each whole text by start and period, its number of words, and the text without their later copies.

    Words are parted by ASCII white space and numbered from 0; the collapsed
    text has one space between them. min_copies is 2 or more. Null and empty texts
    have no words. All rows and columns stay; a column that has the result's name is replaced.
    """
    names = "start", "length", "period"

    def compute(texts: list) -> dict:
        words = [(t or "").encode().split() for t in texts]
        runs = [find_runs(w, min_words, min_copies) for w in words]
        return {
            "runs": [[dict(zip(names, r)) for r in of] for of in runs],
            "n_words": list(map(len, words)),
            "collapsed": [b" ".join(collapse(w, r) if r else w).decode() for w, r in zip(words, runs)],
        }

    return docs.withColumn(into, per_text(RUNS, compute)(text))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of runs, the one with most copies, and digests of all runs and of the collapsed text."""
    runs = F.col("repetition.runs")
    # Exponents are compared exactly: two fractions by their cross products.
    most = F.expr("""aggregate(repetition.runs, cast(null as struct<start: long, length: long, period: long>), (best, r) ->
        if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return word_runs(docs).withColumn("most", most).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("repetition.collapsed", 256).alias("collapsed_sha256"),
    )
