"""Near-duplicates by SimHash: fingerprints that differ in few bits.

A fingerprint has a bit set where most of a document's word shingles have it
set in their hash, so edited copies keep nearly all bits. Pairs within the
distance are found by walking a binary trie against itself: pairs of nodes go
down together, differing bits add up, and a pair is left as soon as they exceed
the budget.

One trie of everything would have to stay in one place. If two fingerprints
differ in at most d bits, then one of d + 1 slices of their bits is equal. So
there is a trie for each slice, with that slice turned to the top, and a task
gets a subtree below one value of the slice. Subtrees too large for a task are
cut again by the same rule applied to their other bits.

Exact copies and equal fingerprints are one leaf. A subtree returns links that
connect what is close, not all close pairs, so a group of n copies costs n
links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.common import per_text, written
from recspark.llm.components import connected_components

SHINGLE = 3
DISTANCE = 3
SEED = 42
BITS = 64
# Fingerprints in a subtree that one task walks at once.
SUBTREE = 20_000
# Pairs of nodes, or links, that it holds at once.
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text, 0 without words. Only A-Z are lower-cased; words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[k : k + n] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, n)
    total = np.zeros(BITS, np.int64)
    for at in range(0, n, 65536):  # a very long text in bounded memory
        total += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a long (its 64 bits, signed)."""

    def compute(texts: list) -> dict:
        return {"f": np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)}

    return docs.withColumn(into, per_text("f long", compute)(F.col(text))["f"])


def slices(bits: list[int], parts: int) -> list[list[int]]:
    """The bits in so many runs of nearly equal length."""
    return [list(map(int, part)) for part in np.array_split(bits, parts)]


def _one_level_down(pairs: np.ndarray, ones: np.ndarray, distance: int) -> np.ndarray:
    """The pairs of children of each pair of nodes, without those beyond the budget.

    A node is a range of the sorted fingerprints. A pair is a column: begin and
    end of both ranges, and the bits in which their paths differ. ones counts
    the fingerprints before each place that have this level's bit set.
    """
    alo, ahi, blo, bhi, spent = pairs
    amid, bmid = ahi - (ones[ahi] - ones[alo]), bhi - (ones[bhi] - ones[blo])
    apart = (alo != blo) | (ahi != bhi)
    below = np.concatenate([
        [alo, amid, blo, bmid, spent], [amid, ahi, bmid, bhi, spent], [alo, amid, bmid, bhi, spent + 1],
        # A node against itself meets its two children once, not twice.
        np.array([amid, ahi, blo, bmid, spent + 1])[:, apart],
    ], axis=1)
    alo, ahi, blo, bhi, spent = below
    # A single leaf against itself has nothing left to find.
    lone = (alo == blo) & (ahi - alo == 1) & (bhi - blo == 1)
    return below[:, (alo < ahi) & (blo < bhi) & (spent <= distance) & ~lone]


def trie_links(prints: np.ndarray, roots: np.ndarray, distance: int) -> np.ndarray:
    """Links (row, row) that connect all fingerprints within the distance under the same root.

    prints are distinct within a root. The pairs of all roots go down together,
    one bit at a time; too many pairs at once are taken in turns.
    """
    order = np.lexsort((prints, roots))
    keys, roots = prints[order], roots[order]
    starts = np.flatnonzero(np.r_[True, roots[1:] != roots[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    ones = [np.r_[0, np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)] for bit in range(BITS)]
    todo = [(BITS - 1, np.array([starts, ends, starts, ends, np.zeros_like(starts)]))]
    links = np.empty((0, 2), np.int64)
    while todo:
        bit, pairs = todo.pop()
        pairs = _one_level_down(pairs, ones[bit], distance)
        # Two single leaves need no more steps.
        leaf = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, leaf], pairs[2, leaf]
        close = np.bitwise_count(keys[a] ^ keys[b]) <= distance
        links = np.concatenate([links, np.stack([order[a[close]], order[b[close]]], axis=1)])
        if len(links) > PAIRS_AT_ONCE:
            links = spanning(links, len(keys))
        pairs = pairs[:, ~leaf]
        if pairs.shape[1]:
            todo += [(bit - 1, pairs[:, at : at + PAIRS_AT_ONCE]) for at in range(0, pairs.shape[1], PAIRS_AT_ONCE)]
    return links


def spanning(links: np.ndarray, n: int) -> np.ndarray:
    """Links from each linked row to the least row it is connected with."""
    label = np.arange(n)
    while len(links):
        least = np.minimum(label[links[:, 0]], label[links[:, 1]])
        new = label.copy()
        for side in (0, 1):
            np.minimum.at(new, links[:, side], least)
            np.minimum.at(new, label[links[:, side]], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(n))
    return np.stack([moved, label[moved]], axis=1)


def _walk(distance: int):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(prints: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
            links = spanning(trie_links(prints.view(np.uint64), roots, distance), len(prints))
            return pa.RecordBatch.from_arrays([pa.array(prints[links[:, 0]]), pa.array(prints[links[:, 1]])], names=["a", "b"])

        held: list = []
        for batch in rows:
            held.append([np.asarray(batch.column(k)) for k in (0, 1)])
            prints, roots = (np.concatenate(x) for x in zip(*held))
            if len(prints) >= SUBTREE:
                # The last subtree may go on in the next batch.
                done = int(np.searchsorted(roots, roots[-1]))
                if done:
                    yield found(prints[:done], roots[:done])
                held = [[prints[done:], roots[done:]]]
        if held:
            yield found(*(np.concatenate(x) for x in zip(*held)))

    return batches


def close_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints (a column f) within the distance."""
    # used: bits that the members of a subtree share, by choice of slice.
    todo = prints.select("f", F.lit(0).cast("long").alias("root"), F.array().cast("array<int>").alias("used"))
    links = None
    while True:
        cut = []
        # Every subtree at this depth has used up slices of the same sizes, but not the same ones.
        for (used,) in todo.select("used").distinct().collect():
            free = [b for b in range(BITS) if b not in set(used)]
            for part in slices(free, min(distance + 1, len(free))):
                mask = sum(1 << b for b in part)
                mask -= (1 << BITS) if mask >> (BITS - 1) else 0
                value = F.xxhash64("root", F.lit(mask), F.col("f").bitwiseAND(F.lit(mask)))
                same = F.col("used") == F.array(*map(F.lit, used)).cast("array<int>")
                cut.append(F.when(same, F.struct(value.alias("root"), F.array(*map(F.lit, [*used, *part])).alias("used"))))
        if not cut:  # no fingerprints at all
            return prints.select(F.col("f").alias("a"), F.col("f").alias("b"))
        pieces = todo.select("f", F.explode(F.array_compact(F.array(*cut))).alias("s")).select("f", "s.root", "s.used")
        pieces = written(pieces, "simhash_subtrees")
        sizes = pieces.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
        large = sizes.where(F.col("n") > SUBTREE).select("root")
        # With few free bits left, distinct fingerprints can't fill a subtree.
        last = large.isEmpty()
        small = pieces if last else pieces.join(large, "root", "left_anti")
        found = (
            small.select("f", "root").repartition("root").sortWithinPartitions("root")
            .mapInArrow(_walk(distance), "a long, b long")
        )
        links = found if links is None else links.unionByName(found)
        if last:
            return links.distinct()
        todo = pieces.join(large, "root", "left_semi")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(key, fingerprint, component_id) per row: the least key that a chain of close fingerprints reaches.

    Null and empty texts have fingerprint 0, linked like any other. Repeated
    rows each stay. Rows without a key count as members but name no group; a
    group of such rows only has a null id.
    """
    marked = written(fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle=shingle).drop("text"), "simhash_prints")
    least = marked.groupBy("fingerprint").agg(F.min("key").alias("least"))
    roots = connected_components(close_links(least.select(F.col("fingerprint").alias("f")), distance))
    grouped = least.join(roots, F.col("fingerprint") == F.col("vertex"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select(F.col("fingerprint").alias("f"), "component_id")
    return marked.join(named, F.col("fingerprint") == F.col("f")).select(F.col("key").alias(key), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    found = simhash_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
