"""Find benchmark items in training documents, edited copies included.

Every n-gram of an item is a seed. A copy that scores high enough keeps a known
number of them, close to one diagonal: changed and missing words break at
most N each. Only where a document has so many seeds of an item close together, its
passage around that place is aligned with the item (Smith-Waterman over
words), and the score says what share of the item the passage keeps. So
common n-grams alone start no alignment, and no rare one is needed, which an edited
copy may have lost.

Words are cut at white space and ASCII marks; A-Z count as lower case. Items
are sent to the tasks in blocks of bounded size, one pass over the documents
for each. Items of fewer than N words can't be told from chance and match
nothing, like null texts. Repeated items each match.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.common import per_text

N = 3
# An aligned word counts 1, a changed, added or missing one costs this.
COST = 0.5
# Share of an item's words that a passage has to score.
MIN_SCORE = 0.6
# Words of the benchmark items that are sent out at once.
BLOCK_WORDS = 1_000_000
# Words of a text whose seeds are compared at once.
TEXT_WORDS = 20_000
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + MARKS, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(MARKS))


def words_of(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(_PLAIN).split()


@dataclass
class Items:
    """Some benchmark items as numbers: words by vocabulary, n-grams by code."""

    names: list
    words: list[np.ndarray]
    vocabulary: dict[bytes, int]
    least: float
    # Sorted seeds; those of code k have the items and places from first[k] to first[k + 1].
    codes: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)
    item: np.ndarray = field(init=False)
    place: np.ndarray = field(init=False)

    @classmethod
    def read(cls, rows: list[tuple], least: float) -> Items:
        vocabulary: dict[bytes, int] = {}
        names, words = [], []
        for name, data in rows:
            found = words_of(data)
            if len(found) >= N:
                names.append(name)
                words.append(np.array([vocabulary.setdefault(w, 1 + len(vocabulary)) for w in found]))
        return cls(names, words, vocabulary, least)

    def __post_init__(self):
        grams = [self.grams(w) for w in self.words] or [self.grams(np.empty(0, np.int64))]
        codes = np.concatenate([codes for _, codes in grams])
        order = np.argsort(codes, kind="stable")
        self.codes, first = np.unique(codes[order], return_index=True)
        self.first = np.append(first, len(codes))
        self.item = np.repeat(np.arange(len(grams)), [len(codes) for _, codes in grams])[order]
        self.place = np.concatenate([at for at, _ in grams])[order]
        lengths = np.array([len(w) for w in self.words], np.int64)
        # More words than this can't be left out or added.
        self.slack = np.ceil(lengths * (1 - self.least) / COST).astype(np.int64) + 1
        # With e words changed or missing, a copy scores at most its length less (1 + COST) e, and keeps all n-grams but N (e + 1) - 1.
        errors = lengths * (1 - self.least) / (1 + COST)
        self.needed = np.maximum(1, np.floor(lengths - N * errors - N + 1)).astype(np.int64)
        # Words that all seeds of a copy lie within.
        self.reach = int((lengths + self.slack).max(initial=0))
        self.marked = np.zeros(len(self.vocabulary) + 1, bool)

    def numbers(self, data: bytes | None) -> np.ndarray:
        """The words of a text as numbers, 0 for words of no item."""
        words = words_of(data)
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))

    def grams(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of the n-grams that have only words of items."""
        known = numbers > 0
        last = len(numbers) - N + 1
        if last < 1:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.flatnonzero(np.logical_and.reduce([known[k : last + k] for k in range(N)]))
        code = np.zeros(len(at), np.int64)
        for k in range(N):  # three numbers of up to 21 bits; others may share a code, which alignment then tells apart
            code = code * (1 << 21) + numbers[at + k]
        return at, code

    def near(self, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """(item, begin) where a text, by its n-grams, has enough seeds of an item for a copy that begins about there."""
        if not len(self.codes) or not len(codes):
            return np.empty((0, 2), np.int64)
        seed = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        hit = self.codes[seed] == codes
        at, seed = at[hit], seed[hit]
        times = self.first[seed + 1] - self.first[seed]
        rows = np.arange(times.sum()) + np.repeat(self.first[seed] - np.cumsum(times) + times, times)
        item, begin = self.item[rows], np.repeat(at, times) - self.place[rows]
        order = np.lexsort((begin, item))
        item, begin = item[order], begin[order]
        last = np.arange(len(item)) + self.needed[item] - 1
        inside = np.flatnonzero(last < len(item))
        last = last[inside]
        close = (item[last] == item[inside]) & (begin[last] - begin[inside] <= self.slack[item[inside]])
        return np.stack([item[inside][close], begin[inside][close]], axis=1)

    def candidates(self, numbers: np.ndarray) -> dict[int, set[int]]:
        """By item, the places in a text where copies may begin. Long texts are taken in parts that overlap by a copy's length."""
        at, codes = self.grams(numbers)
        found = defaultdict(set)
        for low in range(0, len(numbers), TEXT_WORDS):
            part = slice(*np.searchsorted(at, (low, low + TEXT_WORDS + self.reach)))
            for item, begin in self.near(at[part], codes[part]).tolist():
                found[item].add(begin)
        return found

    def shared(self, words: np.ndarray, passage: np.ndarray) -> int:
        """How many words of an item a passage has somewhere."""
        self.marked[passage] = True
        found = np.count_nonzero(self.marked[words])
        self.marked[passage] = False
        return found


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment of an item with a passage: its score and where it ends in the passage."""
    slope = COST * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        # Aligned with a word, or the item's word left out.
        new = np.maximum(row - COST, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, 1.0, -COST), out=new[1:])
        # Words of the passage left out: the best start to the left, less its distance.
        row = np.maximum.accumulate(new + slope) - slope
        at = int(row.argmax())
        if row[at] > best:
            best, end = float(row[at]), at
    return best, end


def find_items(items: Items, data: bytes | None) -> list[tuple]:
    """(item, score, end) for each item of which a passage of a text keeps enough; end counts words."""
    numbers, least = items.numbers(data), items.least
    out = []
    for item, begins in sorted(items.candidates(numbers).items()):
        words, slack = items.words[item], int(items.slack[item])
        whole = [begin for begin in begins if begin >= 0 and np.array_equal(numbers[begin : begin + len(words)], words)]
        if whole:  # no passage scores more
            out.append((items.names[item], 1.0, min(whole) + len(words)))
            continue
        regions: list[list[int]] = []
        for begin in sorted(begins):
            low, high = max(0, begin - slack), min(len(numbers), begin + len(words) + slack)
            if regions and low <= regions[-1][1] and high - regions[-1][0] <= 4 * (len(words) + 2 * slack):
                regions[-1][1] = high
            else:
                regions.append([low, high])
        best = (0.0, 0)
        for low, high in regions:
            passage = numbers[low:high]
            # No alignment scores more than the words both have.
            if items.shared(words, passage) >= least * len(words):
                score, end = align(words, passage)
                best = max(best, (score / len(words), low + end))
        if best[0] >= least:
            out.append((items.names[item], round(best[0], 4), best[1]))
    return out


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", least: float = MIN_SCORE, into: str = "leaks"
) -> DataFrame:
    """Add an array of structs (item, score, end): the benchmark items each document holds.

    Columns of the documents stay; one that has the result's name is replaced.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (4 * BLOCK_WORDS)
    kind = f"found array<struct<item: {benchmark.schema[item].dataType.simpleString()}, score: double, end: long>>"
    found = []
    for k in range(blocks):
        own = Items.read([tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()], least)

        def compute(texts: list, own: Items = own) -> dict:
            return {"found": [[dict(zip(("item", "score", "end"), x)) for x in find_items(own, t)] for t in texts]}

        found.append(per_text(kind, compute)(F.col(text).cast("binary"))["found"])
    return docs.withColumn(into, F.concat(*found))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")
