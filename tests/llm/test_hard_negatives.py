"""Hard negatives against a full ranking, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recspark.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, id string"


def full_ranking(rows, anchors, wanted=5, percent=80):
    """The same rule by ranking all rows for each anchor."""
    known = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and all(x is not None and np.isfinite(x) for x in vector):
            row = label, tuple(np.floor(np.float32(vector).astype(float) * 256))
            known[key] = min(known.get(key, row), row)
    score = lambda a, b: int(np.dot(known[a][1], known[b][1]))
    found = set()
    for a in filter(anchors, known):
        ranked = sorted((k for k in known if k != a), key=lambda k: (-score(a, k), k))
        for p in [k for k in ranked if known[k][0] == known[a][0]][:wanted]:
            most = score(a, p)
            fits = [k for k in ranked if known[k][0] != known[a][0] and percent * most <= 100 * score(a, k) <= 100 * most]
            found |= {(a, p, rank + 1, k, most, score(a, k)) for rank, k in enumerate(fits[:wanted])}
    return found


@pytest.fixture(scope="module")
def vectors():
    """Vectors of several lengths in loose groups; some equal, some null, endless or repeated."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 8))
    rows = [(i, (rng.choice([0.2, 1, 3]) * (centres[i % 4] + 0.4 * rng.normal(size=8))).astype(np.float32).tolist(), int(rng.integers(3)), "x", "y") for i in range(300)]
    rows += [(i, rows[0][1], i % 3, "x", "y") for i in range(300, 340)]
    odd = [(400, None, 1), (None, rows[1][1], 1), (401, rows[1][1], None), (402, [None] * 8, 1), (403, [float("inf")] * 8, 1), (404, [float("nan")] * 8, 1), (10, rows[2][1], 2), (405, [0.0] * 8, 1)]
    return rows + [(*r, "x", "y") for r in odd] + rows[:3]


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_full_ranking(spark, vectors, monkeypatch, small):
    if small:  # many blocks and buckets
        for name, value in {"BLOCK_ROWS": 100, "BLOCK_ANCHORS": 30, "BUCKET_ROWS": 8}.items():
            monkeypatch.setattr(mining, name, value)
    found = mining.hard_negatives(spark.createDataFrame(vectors, SCHEMA), F.col("id") % 5 == 0).collect()
    want = full_ranking(vectors, lambda k: k % 5 == 0)
    assert len(found) == len(want) > 100
    assert set(map(tuple, found)) == want


def test_no_rows_and_no_anchors(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA)
    assert mining.hard_negatives(table.where("false"), F.col("id") % 5 == 0).count() == 0
    assert mining.hard_negatives(table, F.lit(False)).count() == 0


def test_buckets_leave_rows_out_but_none_that_counts():
    rng = np.random.default_rng(8)
    rows = np.floor(256 * rng.normal(size=(3000, 6)))
    anchor, scored = rows[0], 0
    least = np.sort(rows @ anchor)[-10]
    for bucket in mining.length_buckets(rows):
        length = np.sqrt(anchor @ anchor)
        found = bucket.within(anchor / length, np.argsort(-np.abs(anchor))[:4], least / (length * bucket.longest) - mining.SLACK)
        scored += len(found)
        assert set(np.flatnonzero(bucket.vectors @ anchor >= least)) <= set(found.tolist())
    assert scored < 1000
