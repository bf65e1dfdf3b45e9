"""Hard negatives: for each anchor vector and each of its nearest rows of the same label, other labels' rows that score almost as high.

A score is an inner product of whole numbers, so it is exact and ties are real.
Both searches (the nearest rows of the anchor's label, then the best rows of
other labels at or below a positive's score) send blocks of anchors to blocks of rows.
A block of rows is cut into buckets of similar length, longest first, and each
bucket keeps its rows' directions sorted by every coordinate. An anchor has a
least score that can still matter. In a bucket, that score bounds the angle to
the anchor, so it leaves a range of values for each coordinate. The rows in
the ranges of the anchor's largest coordinates are scored exactly; a bucket
too short for the score ends the search.

Each task returns a few rows per anchor. Blocks have bounded sizes, and a
common label has many of them, so only the number of tasks grows with the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recspark.llm.common import written

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in hundredths of its positive's.
LEAST_PERCENT = 80
# Rows and anchors that meet in a task.
BLOCK_ROWS = 65_536
BLOCK_ANCHORS = 8_192
# Rows in a bucket, and the share of the longest row's length that the others have at least.
BUCKET_ROWS = 4_096
BUCKET_LENGTH = 0.9
# Coordinates by which a bucket is searched.
FOCUS = 4
# Room for rounding where bounds are computed.
SLACK = 1e-9


class Bucket:
    """Rows of similar length, findable by the coordinates of their directions."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.vectors, self.longest = rows, vectors, lengths[0]
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def within(self, direction: np.ndarray, focus: np.ndarray, least_cosine: float) -> np.ndarray:
        """Places of the rows that may reach a cosine with a direction."""
        if least_cosine <= 0:
            return np.arange(len(self.rows))
        # Angles between the direction and each axis, give or take the widest allowed, hold those of the rows.
        angle, widest = np.arccos(np.clip(direction[focus], -1, 1)), math.acos(min(least_cosine, 1.0))
        lows = np.cos(np.minimum(angle + widest, math.pi)) - SLACK
        highs = np.cos(np.maximum(angle - widest, 0)) + SLACK
        spans = [np.searchsorted(self.sorted[:, f], (low, high)) for f, low, high in zip(focus, lows, highs)]
        shortest = min(range(len(focus)), key=lambda k: spans[k][1] - spans[k][0])
        found = self.order[slice(*spans[shortest]), focus[shortest]]
        for k, f in enumerate(focus):
            if k != shortest:
                values = self.directions[found, f]
                found = found[(values >= lows[k]) & (values <= highs[k])]
        return found


def length_buckets(vectors: np.ndarray) -> list[Bucket]:
    """Rows in buckets, the longest first."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    falling, buckets, at = -lengths[order], [], 0
    while at < len(order):
        end = min(at + BUCKET_ROWS, int(np.searchsorted(falling, falling[at] * BUCKET_LENGTH, side="right")))
        rows = order[at:end]
        buckets.append(Bucket(rows, vectors[rows], lengths[rows]))
        at = end
    return buckets


@dataclass
class Band:
    """The best rows so far with a score between two bounds: higher scores first, ties by smaller id."""

    least: float
    most: float
    wanted: int
    ids: np.ndarray
    scores: np.ndarray

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.bound()) & (scores <= self.most)
        ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
        best = np.lexsort((ids, -scores))[: self.wanted]
        self.ids, self.scores = ids[best], scores[best]

    def bound(self) -> float:
        """A lower score can't matter any more."""
        return self.least if len(self.ids) < self.wanted else max(self.least, self.scores[-1])


def search(buckets: list[Bucket], anchor: np.ndarray, bands: list[Band], ids: np.ndarray, allowed: np.ndarray) -> None:
    """Fill the bands of an anchor with the rows that are allowed."""
    length = math.sqrt(anchor @ anchor)
    direction = anchor / max(length, 1)
    focus = np.argsort(-np.abs(direction))[:FOCUS]
    for bucket in buckets:
        least = min(band.bound() for band in bands)
        reach = length * bucket.longest
        if least > reach * (1 + SLACK):
            return  # all later rows are shorter still
        found = bucket.within(direction, focus, least / reach - SLACK if reach else 0)
        found = found[allowed[bucket.rows[found]]]
        if len(found):
            scores = bucket.vectors[found] @ anchor
            for band in bands:
                band.offer(ids[bucket.rows[found]], scores)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing last components are zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors.to_pylist()):
        row[: len(vector)] = vector
    return out


def _found(same_label: bool, wanted: int):
    """Blocks (id, label, vector) of rows and (id, label, vector, bands) of anchors to (anchor, most, id, score)."""

    def task(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor": [], "most": [], "id": [], "score": []}
        if len(rows) and len(anchors):
            width = max(len(v) for side in (rows, anchors) for v in side["vector"])
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            buckets = length_buckets(_matrix(rows["vector"], width))
            others = {label: labels != label for label in set(anchors["label"].to_pylist())}
            for key, label, vector, bounds in zip(
                anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors["vector"], width), anchors["bands"].to_pylist()
            ):
                bands = [Band(b["least"], b["most"], wanted, ids[:0], np.empty(0)) for b in bounds]
                search(buckets, vector, bands, ids, ids != key if same_label else others[label])
                for band in bands:
                    out["anchor"] += [key] * len(band.ids)
                    out["most"] += [band.most] * len(band.ids)
                    out["id"] += band.ids.tolist()
                    out["score"] += band.scores.astype(np.int64).tolist()
        return pa.table({k: pa.array(v, pa.float64() if k == "most" else pa.int64()) for k, v in out.items()})

    return task


def _meet(rows: DataFrame, anchors: DataFrame, label: Column, row_blocks: Column, anchor_blocks: Column, same_label: bool, wanted: int) -> DataFrame:
    """Search every block of rows for every block of anchors, and keep an anchor's best of each band."""
    own = lambda blocks: F.pmod(F.xxhash64("id"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    # Both sides come from one table; Spark tells their columns apart by new names.
    fresh = lambda *names: [F.col(name).alias(name) for name in names]
    rows = rows.select(*fresh("id", "label", "vector"), label.alias("part"), own(row_blocks).alias("r"), every(anchor_blocks).alias("a"))
    anchors = anchors.select(*fresh("id", "label", "vector", "bands"), label.alias("part"), own(anchor_blocks).alias("a"), every(row_blocks).alias("r"))
    found = rows.groupBy("part", "r", "a").cogroup(anchors.groupBy("part", "r", "a")).applyInArrow(
        _found(same_label, wanted), "anchor long, most double, id long, score long"
    )
    best = Window.partitionBy("anchor", "most").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)


def usable_vectors(vectors: DataFrame, key: str, label: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) with components times scale rounded down; rows with a null or a component that isn't finite are left out.

    Of rows that share an id, the one with the smallest label, then vector, stays.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(sound)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of hard negatives.

    is_anchor is a condition on the column id. An anchor's positives are its
    best other rows of its label. A negative has another label, at most the
    positive's score and at least least_percent hundredths of it. Higher scores come
    first, ties by smaller id. See usable_vectors for nulls and repeated ids; a
    vector shorter than others counts as ending in zeros.
    """
    rows = written(usable_vectors(vectors, key, label, vector), "negative_rows")
    anchors = rows.where(is_anchor)
    blocks = lambda n, size: F.ceil(n / size).cast("long")
    sizes = rows.groupBy(F.col("label").alias("size_label")).agg(
        blocks(F.count(F.lit(1)), BLOCK_ROWS).alias("row_blocks"), F.greatest(blocks(F.count_if(is_anchor), BLOCK_ANCHORS), F.lit(1).cast("long")).alias("anchor_blocks")
    )
    sized = lambda side: side.join(sizes, F.col("label") == F.col("size_label"))
    all_scores = F.array(F.struct(F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    near = _meet(
        sized(rows), sized(anchors.withColumn("bands", all_scores)), F.col("label"), F.col("row_blocks"), F.col("anchor_blocks"), True, positives
    )
    near = written(near.select("anchor", F.col("id").alias("positive"), F.col("score").alias("most")), "negative_positives")
    # A negative score can't have a share of itself at or below it.
    band = F.struct((F.col("most") * least_percent / 100).alias("least"), F.col("most").cast("double").alias("most"))
    bands = near.where("most >= 0").groupBy(F.col("anchor").alias("id")).agg(F.collect_set(band).alias("bands"))
    count = rows.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    row_blocks, anchor_blocks = (F.lit(max(1, math.ceil(n / size))).cast("long") for n, size in zip(count, (BLOCK_ROWS, BLOCK_ANCHORS)))
    far = _meet(rows, anchors.join(bands, "id"), F.lit(0).cast("long"), row_blocks, anchor_blocks, False, negatives)
    far = far.select("anchor", F.col("most").cast("long").alias("most"), "rank", F.col("id").alias("negative"), "score")
    return near.join(far, ["anchor", "most"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("negative").alias("negative_id"), F.col("most").alias("positive_score"), F.col("score").alias("negative_score"),
    )
