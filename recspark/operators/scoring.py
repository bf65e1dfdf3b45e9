"""Exact top-k scoring of every query vector against every candidate vector.

Scoring all users against all items is a matrix product. It is computed in
blocks: query rows are hashed into ``qb`` blocks and candidate rows into
``cb`` blocks, each query row is sent to every candidate block and each
candidate row to every query block. One task per (query block, candidate
block) holds both as matrices and scores a few queries at a time with NumPy,
so blocks can be large (few copies of each row) while the scores held at once
stay few. The task emits only its best k candidates per query, so no all-pairs
table is ever materialized; a per-query window then keeps the best k of the
``cb`` partial lists. Block sizes are bounded, so task memory does not grow
with the data; only the number of tasks does.

A few queries without excluded pairs go to the candidates instead, which are
then scored where they are read, without a shuffle.

Where every candidate is to be ranked, the result has all pairs. They aren't
shuffled either: each task gets all candidates and some of the queries, and
returns one query's whole list after the other.

The returned scores, and all comparisons, add up a pair's products in one
fixed order. A pair scores the same in any block, and equal vectors tie.

Excluded pairs (items a user has already seen) are routed to the same block
task and masked there, which removes exactly those pairs with no
over-fetching.

``grouped_scores`` is the same block task with caller-chosen groups (the
approximate neighbour search groups by cluster), and ``pair_ranks`` reuses
the blocks to count, for given pairs, how many candidates score above them,
which gives full-list ranks without full lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recspark.functions.vectors import dot

METRICS = ("dot", "cosine", "legacy_cosine")


# Rows of one side in a block, and scores that a task holds at once.
BLOCK_ROWS = 32_768
SCORES_AT_ONCE = 2_000_000
# Candidates whose best score is compared first.
GROUP = 64
# Up to so many candidates (about 200 MB of single-precision vectors of 50 values) are ranked whole by a task.
RANKED_WHOLE = 1_000_000
# Rows of one side in a block that returns all its pairs.
ALL_PAIRS_ROWS = 1024
# Up to so many queries are sent to the candidates.
FEW_QUERIES = 1024
# Given pairs of one query that are ranked together.
PAIRS_PER_QUERY = 2000
# Queries, or parts of them, in a block that ranks given pairs.
QUERIES_RANKED = 1024
NO_PAIRS = np.empty(0, np.int64), np.empty(0, np.int64)


def _vectors(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(np.float64)


def ordered_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products over the last axis, added up from the first value to the last as ``dot`` does."""
    total = np.zeros(np.broadcast_shapes(a.shape, b.shape)[:-1])
    for d in range(a.shape[-1]):
        total += a[..., d] * b[..., d]
    return total


def _scores(metric: str, dots: np.ndarray, qn: np.ndarray, cn: np.ndarray) -> np.ndarray:
    """Scores from dot products and lengths; NaN where a cosine has a vector of zeros."""
    if metric == "dot":
        return dots
    with np.errstate(divide="ignore", invalid="ignore"):
        scores = dots / (qn * cn) if metric == "cosine" else dots / cn * qn
    return np.where((qn == 0) | (cn == 0), np.nan, scores)


def _near_best(k: int, qmat: np.ndarray, cmat: np.ndarray, skip: tuple[np.ndarray, np.ndarray]):
    """Yield (query rows, candidate rows) of all pairs whose dot product may be among the k highest of its query.

    Vectors of at most unit length are multiplied in single precision. The
    k-th highest of the best scores of whole groups of candidates is a bound
    that k candidates reach, so only groups with a score near it are looked into.
    """
    n, width = len(cmat), qmat.shape[1]
    unit = lambda m, length: (m / np.where(length > 0, length, 1)).astype(np.float32)
    q = unit(qmat, np.linalg.norm(qmat, axis=1, keepdims=True))
    c = np.zeros((-(-n // GROUP) * GROUP, width), np.float32)
    c[:n] = unit(cmat, np.linalg.norm(cmat, axis=1).max())
    slack = np.float32(4 * (width + 4) * np.finfo(np.float32).eps)
    step = max(1, SCORES_AT_ONCE // len(c))
    for at in range(0, len(q), step):
        value = q[at : at + step] @ c.T
        value[:, n:] = -np.inf
        lo, hi = np.searchsorted(skip[0], [at, at + step])
        value[skip[0][lo:hi] - at, skip[1][lo:hi]] = -np.inf
        value = value.reshape(len(value), -1, GROUP)
        tops = value.max(axis=2)
        least = np.partition(tops, -k, axis=1)[:, -k] - slack
        rows, groups = np.nonzero((tops >= least[:, None]) & (tops > -np.inf))
        inside = value[rows, groups]
        found, place = np.nonzero((inside >= least[rows, None]) & (inside > -np.inf))
        yield rows[found] + at, groups[found] * GROUP + place


def _best_dots(k: int, qmat: np.ndarray, cmat: np.ndarray, skip: tuple[np.ndarray, np.ndarray]):
    """As _best for dot products of finite vectors and far more than k candidates."""
    for rows, cols in _near_best(k, qmat, cmat, skip):
        scores = np.empty(len(rows))
        for i in range(0, len(rows), SCORES_AT_ONCE // 16):
            part = slice(i, i + SCORES_AT_ONCE // 16)
            scores[part] = ordered_dot(qmat[rows[part]], cmat[cols[part]])
        yield _first_k(k, rows, cols, scores)


def _first_k(k: int, rows: np.ndarray, cols: np.ndarray, scores: np.ndarray):
    order = np.lexsort((cols, np.where(np.isnan(scores), np.inf, -scores), rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], cols[place < k], scores[place < k]


def _best(metric: str, k: int | None, qmat: np.ndarray, cmat: np.ndarray, skip: tuple[np.ndarray, np.ndarray]):
    """Yield (query rows, candidate rows, scores) of the k best per query; candidates are in key order.

    skip holds the excluded pairs as two arrays of rows, sorted by query row.
    The fast matrix product only narrows the candidates down; those within its
    rounding error of the k-th are scored again in fixed order.
    """
    qn, cn = np.sqrt(ordered_dot(qmat, qmat)), np.sqrt(ordered_dot(cmat, cmat))
    take = len(cmat) if k is None else min(k, len(cmat))
    if metric == "dot" and take * GROUP < len(cmat) and np.isfinite(qn).all() and np.isfinite(cn).all():
        yield from _best_dots(take, qmat, cmat, skip)
        return
    largest = {"dot": qn * cn.max(), "cosine": np.ones_like(qn), "legacy_cosine": qn * qn}[metric]
    step = max(1, SCORES_AT_ONCE // len(cmat))
    for at in range(0, len(qmat), step):
        part = slice(at, at + step)
        # Smallest first: real scores, then null scores, then excluded pairs.
        value = -_scores(metric, qmat[part] @ cmat.T, qn[part, None], cn[None, :])
        value[np.isnan(value)] = np.inf
        lo, hi = np.searchsorted(skip[0], [at, at + step])
        value[skip[0][lo:hi] - at, skip[1][lo:hi]] = np.nan
        near = ~np.isnan(value)
        if take < len(cmat):
            last = np.partition(value, take - 1, axis=1)[:, take - 1]
            near &= ~(value > (last + 1e-12 * largest[part])[:, None])
        rows, cols = np.nonzero(near)
        rows += at
        scores = np.empty(len(rows))
        for i in range(0, len(rows), SCORES_AT_ONCE // 16):
            r, c = rows[i : i + SCORES_AT_ONCE // 16], cols[i : i + SCORES_AT_ONCE // 16]
            scores[i : i + len(r)] = _scores(metric, ordered_dot(qmat[r], cmat[c]), qn[r], cn[c])
        yield _first_k(take, rows, cols, scores)


def _scored_rows(qkeys, ckeys, found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
    for rows, cols, scores in found:
        yield pd.DataFrame({"q": qkeys[rows], "c": ckeys[cols], "score": pd.Series(scores).where(~np.isnan(scores), None)})


def _block_scores(metric: str, k: int | None):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        kind = pdf["kind"].to_numpy()
        qs, cs, xs = pdf[kind == "q"], pdf[kind == "c"].sort_values("c", kind="stable"), pdf[kind == "x"]
        if len(qs) == 0 or len(cs) == 0:
            return pd.DataFrame({"q": pd.Series([], dtype=object), "c": pd.Series([], dtype=object),
                                 "score": pd.Series([], dtype="float64")})
        skip = NO_PAIRS
        if len(xs):
            qi, ci = pd.Index(qs["q"]).get_indexer(xs["q"]), pd.Index(cs["c"]).get_indexer(xs["c"])
            known = np.flatnonzero((qi >= 0) & (ci >= 0))
            known = known[np.argsort(qi[known], kind="stable")]
            skip = qi[known], ci[known]
        found = _best(metric, k, _vectors(qs["f"]), _vectors(cs["f"]), skip)
        return pd.concat(_scored_rows(qs["q"].to_numpy(), cs["c"].to_numpy(), found), ignore_index=True)

    return score


def _scores_in_place(queries: DataFrame, candidates: DataFrame, k: int | None, metric: str) -> DataFrame:
    """Score a few queries (q, f) where the candidates (c, f) are read; each batch keeps its best k per query."""
    few = queries.toPandas()
    schema = f"q {queries.schema['q'].dataType.simpleString()}, c {candidates.schema['c'].dataType.simpleString()}, score double"
    if few.empty:
        return queries.sparkSession.createDataFrame([], schema)
    qkeys, qmat = few["q"].to_numpy(), _vectors(few["f"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch = batch.sort_values("c", kind="stable")
                yield from _scored_rows(qkeys, batch["c"].to_numpy(), _best(metric, k, qmat, _vectors(batch["f"]), NO_PAIRS))

    return candidates.mapInPandas(score, schema)


def _best_first(scores: np.ndarray) -> np.ndarray:
    """Places by falling score, then those without one; equal scores stay in order."""
    value = -scores
    order = np.argsort(value)
    found = value[order]
    if np.isnan(found[-1]) or (found[1:] == found[:-1]).any():
        order = np.argsort(value, kind="stable")  # slower
    return order


def _whole_lists(metric: str, schema: pa.Schema):
    """Rows (asks, q, c, f), all candidates in key order and then the queries in theirs, to each query's ranked candidates."""

    def matrix(vectors: pa.Array) -> np.ndarray:
        return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, vectors, cmat = [], [], None

        def ranked(query, own: list[np.ndarray]) -> pa.RecordBatch:
            # Rows with the same key share one list.
            qmat = np.array(own, np.float64)
            scores = _scores(metric, ordered_dot(qmat[None], cmat[:, None]), np.sqrt(ordered_dot(qmat, qmat)), cn[:, None]).ravel()
            order = _best_first(scores)
            columns = [pa.repeat(pa.scalar(query, schema.field(0).type), len(order)), pa.array(np.arange(1, len(order) + 1, dtype=np.int32)),
                       keys.take(pa.array(order // len(own))), pa.array(scores[order], from_pandas=True)]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        held, own = None, []
        for batch in filter(len, batches):
            n = len(batch) - pc.sum(batch.column("asks")).as_py()
            if n:
                keys.append(batch.column("c")[:n])
                vectors.append(matrix(batch.column("f")[:n]))
            if n == len(batch):
                continue
            if cmat is None:
                if not keys:
                    return
                keys, cmat = pa.concat_arrays(keys), np.asfortranarray(np.concatenate(vectors))
                vectors, cn = None, np.sqrt(ordered_dot(cmat, cmat))
            for query, vector in zip(batch.column("q")[n:].to_pylist(), matrix(batch.column("f")[n:])):
                if own and query != held:
                    yield ranked(held, own)
                    own = []
                held = query
                own.append(vector)
        if own:
            yield ranked(held, own)

    return run


def _rank_whole(q: DataFrame, c: DataFrame, nq: int, metric: str) -> DataFrame:
    """Every candidate (c, f) ranked for each query (q, f): (q, rank, c, score), with no shuffle of pairs."""
    parallelism = q.sparkSession.sparkContext.defaultParallelism
    parts = max(min(nq, 2 * parallelism), _block_count(nq, BLOCK_ROWS))
    rows = c.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(False).alias("asks"),
                    F.lit(None).cast(q.schema["q"].dataType).alias("q"), "c", "f")
    rows = rows.unionByName(q.select(F.pmod(F.xxhash64("q"), F.lit(parts)).cast("int").alias("part"), F.lit(True).alias("asks"),
                                     "q", F.lit(None).cast(c.schema["c"].dataType).alias("c"), "f"))
    dealt = rows.repartitionById(parts, F.col("part")).sortWithinPartitions("asks", "c", "q").select("asks", "q", "c", "f")
    found = StructType().add("q", q.schema["q"].dataType).add("rank", "integer").add("c", c.schema["c"].dataType).add("score", "double")
    return dealt.mapInArrow(_whole_lists(metric, to_arrow_schema(found)), found)


def _block_count(n: int, block_size: int) -> int:
    return max(1, math.ceil(n / block_size))


def _sizes(q: DataFrame, c: DataFrame) -> tuple[int, int]:
    """Row counts of both sides in one job."""
    sides = q.select(F.lit(0).alias("side")).unionByName(c.select(F.lit(1).alias("side")))
    counts = {r["side"]: r["n"] for r in sides.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    return counts.get(0, 0), counts.get(1, 0)


def top_k_scores(
    queries: DataFrame,
    candidates: DataFrame,
    query_key: str,
    cand_key: str,
    k: int | None,
    *,
    features: str = "features",
    metric: str = "dot",
    exclude: DataFrame | None = None,
    query_out: str | None = None,
    cand_out: str | None = None,
    score_out: str = "score",
    block_size: int | None = None,
) -> DataFrame:
    """For each query row, the k best candidates by ``metric``, or all of them when k is None.

    ``queries`` has (query_key, features), ``candidates`` (cand_key, features)
    and ``exclude`` optional (query_key, cand_key) pairs that must not be
    returned. Scores are computed in double precision; ``cosine`` and
    ``legacy_cosine`` (dot / |c| * |q|) are null when either vector is all
    zeros and rank after every real score. Equal scores rank by ascending
    candidate key. Returns (query_out, rank, cand_out, score_out).
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    query_out = query_out or query_key
    cand_out = cand_out or cand_key
    qtype = queries.schema[query_key].dataType.simpleString()
    ctype = candidates.schema[cand_key].dataType.simpleString()
    ftype = queries.schema[features].dataType.simpleString()
    q = queries.select(F.col(query_key).alias("q"), F.col(features).alias("f"))
    c = candidates.select(F.col(cand_key).alias("c"), F.col(features).cast(ftype).alias("f"))
    nq, nc = _sizes(q, c)
    # Fewer queries than cores share the work better if candidates are dealt out.
    if k is None and exclude is None and nc <= RANKED_WHOLE and nq >= queries.sparkSession.sparkContext.defaultParallelism:
        return _rank_whole(q, c, nq, metric).toDF(query_out, "rank", cand_out, score_out)
    if exclude is None and nq <= FEW_QUERIES:
        return best_per_query(_scores_in_place(q, c, k, metric), k, query_out, cand_out, score_out)
    spark = queries.sparkSession
    block_size = block_size or (ALL_PAIRS_ROWS if k is None else BLOCK_ROWS)
    qb = _block_count(nq, block_size)
    cb = _block_count(nc, block_size)
    # Enough groups to keep every core busy, without blocks of a handful of rows.
    parallelism = spark.sparkContext.defaultParallelism
    if qb * cb < parallelism:
        qb = max(qb, min(math.ceil(parallelism / cb), max(1, nq // 64)))

    qblock = F.pmod(F.xxhash64("q"), F.lit(qb)).cast("int")
    cblock = F.pmod(F.xxhash64("c"), F.lit(cb)).cast("int")
    q_rows = q.select(qblock.alias("qb"), F.explode(F.sequence(F.lit(0), F.lit(cb - 1))).alias("cb"), "q", "f")
    c_rows = c.select(F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("qb"), cblock.alias("cb"), "c", "f")
    x_rows = None
    if exclude is not None:
        x = exclude.select(F.col(query_key).cast(qtype).alias("q"), F.col(cand_key).cast(ctype).alias("c"))
        x_rows = x.select(qblock.alias("qb"), cblock.alias("cb"), "q", "c")
    scored = grouped_scores(q_rows, c_rows, ["qb", "cb"], k, metric=metric, exclude=x_rows)
    return best_per_query(scored, k, query_out, cand_out, score_out)


def _no_vector(ftype: str) -> F.Column:
    """What a pair has in place of a vector. It isn't null: Spark's time to send null arrays to Python grows with the square of their number."""
    return F.array().cast(ftype).alias("f")


def grouped_scores(
    q_rows: DataFrame, c_rows: DataFrame, groups: list[str], k: int | None, *, metric: str = "dot",
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Score queries against candidates of the same group; each group task keeps its best k per query.

    ``q_rows`` has (groups..., q, f), ``c_rows`` (groups..., c, f) and
    ``exclude`` optional (groups..., q, c). Returns (q, c, score) partial
    lists; a query in several groups gets one list per group.
    """
    qtype = q_rows.schema["q"].dataType.simpleString()
    ctype = c_rows.schema["c"].dataType.simpleString()
    ftype = q_rows.schema["f"].dataType.simpleString()
    parts = q_rows.select(*groups, F.lit("q").alias("kind"), "q", F.lit(None).cast(ctype).alias("c"), "f").unionByName(
        c_rows.select(*groups, F.lit("c").alias("kind"), F.lit(None).cast(qtype).alias("q"), "c", F.col("f").cast(ftype))
    )
    if exclude is not None:
        parts = parts.unionByName(exclude.select(*groups, F.lit("x").alias("kind"), "q", "c", _no_vector(ftype)))
    return parts.groupBy(*groups).applyInPandas(_block_scores(metric, k), schema=f"q {qtype}, c {ctype}, score double")


def best_per_query(scored: DataFrame, k: int | None, query_out: str, cand_out: str, score_out: str = "score") -> DataFrame:
    """Merge partial lists: rank each query's candidates by score (nulls last, then key) and keep k.

    Each (query, candidate) pair must come from one group only.
    """
    order = Window.partitionBy("q").orderBy(F.col("score").desc_nulls_last(), F.col("c").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(
        F.col("q").alias(query_out), F.col("rank").cast("int").alias("rank"),
        F.col("c").alias(cand_out), F.col("score").alias(score_out),
    )


def pair_scores(pairs: DataFrame, queries: DataFrame, candidates: DataFrame, query_key: str, cand_key: str) -> DataFrame:
    """The dot product ``prediction`` of each given pair whose query and candidate both have a vector in ``features``.

    Pairs meet the candidates last and carry a query vector by then. Hashing
    the candidates saves sorting these wide rows, which would spill.
    """
    q = queries.select(query_key, F.col("features").alias("_qf"))
    c = candidates.select(cand_key, F.col("features").alias("_cf")).hint("shuffle_hash")
    return pairs.join(q, query_key).join(c, cand_key).select(*pairs.columns, dot("_qf", "_cf").alias("prediction"))


def _above(vector: np.ndarray, cmat: np.ndarray, own: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How many candidates come before each of one query's pairs, from scores in fixed order; equal ones stay in key order."""
    value = -ordered_dot(vector, cmat)
    order = np.argsort(value, kind="stable")
    value = value[order]
    first, last = np.searchsorted(value, -own), np.searchsorted(value, -own, "right")
    above = first.copy()
    for i in np.flatnonzero(last > first):
        above[i] += np.searchsorted(order[first[i] : last[i]], before[i])
    return above


def _rank_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each pair (kind x) of a block, how many of the block's candidates come before it.

    The fast matrix product decides where no candidate but the pair's own is
    within rounding error of its score; other queries are scored again in fixed order.
    """
    kind = pdf["kind"].to_numpy()
    # Parts of one query may meet in a block.
    qs, cs = pdf[kind == "q"].drop_duplicates("q"), pdf[kind == "c"].sort_values("c", kind="stable")
    xs = pdf[kind == "x"].sort_values("q", kind="stable")
    above = np.zeros(len(xs), np.int64)
    if len(xs) and len(cs):
        cmat, qmat, own = _vectors(cs["f"]), _vectors(qs["f"]), xs["s"].to_numpy()
        by_column = np.asfortranarray(cmat)
        row = pd.Index(qs["q"]).get_indexer(xs["q"])
        # Candidates with a smaller key than the pair's, and whether its own candidate is in this block.
        before = np.searchsorted(cs["c"].to_numpy(), xs["c"].to_numpy())
        present = xs["c"].isin(cs["c"]).to_numpy()
        slack = 4 * (cmat.shape[1] + 4) * np.finfo(float).eps * np.linalg.norm(qmat, axis=1) * np.linalg.norm(cmat, axis=1).max()
        starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        ends, wanted = np.r_[starts[1:], len(row)], row[starts]
        step = max(1, SCORES_AT_ONCE // len(cmat))
        for at in range(0, len(wanted), step):
            scores = np.sort(qmat[wanted[at : at + step]] @ cmat.T, axis=1)
            for value, q, lo, hi in zip(scores, wanted[at : at + step], starts[at : at + step], ends[at : at + step]):
                higher = np.searchsorted(value, own[lo:hi] + slack[q], "right")
                near = higher - np.searchsorted(value, own[lo:hi] - slack[q])
                above[lo:hi] = len(value) - higher
                if not np.array_equal(near, present[lo:hi]):
                    above[lo:hi] = _above(qmat[q], by_column, own[lo:hi], before[lo:hi])
    return pd.DataFrame({"q": xs["q"].to_numpy(), "c": xs["c"].to_numpy(), "above": above})


def pair_ranks(
    queries: DataFrame,
    candidates: DataFrame,
    pairs: DataFrame,
    query_key: str,
    cand_key: str,
    *,
    features: str = "features",
    block_size: int = BLOCK_ROWS,
) -> DataFrame:
    """The full-list rank of given (query, candidate) pairs, without ranking every candidate.

    A pair's rank is 1 + the number of candidates whose dot product with the
    query is higher, or equal with a smaller key: its position if every
    candidate were ranked for that query. Each pair's own score is computed
    once; its (query block, candidate block) tasks find its place among their
    sorted scores, and the counts are summed. A query with very many pairs is
    ranked in parts, so that no task gets them all. Output rows are the pairs,
    not queries x candidates. Returns (query_key, cand_key, rank); pairs whose
    query or candidate has no vector are dropped.
    """
    qtype = queries.schema[query_key].dataType.simpleString()
    ctype = candidates.schema[cand_key].dataType.simpleString()
    ftype = queries.schema[features].dataType.simpleString()
    q = queries.select(F.col(query_key).alias("q"), F.col(features).alias("f"))
    c = candidates.select(F.col(cand_key).alias("c"), F.col(features).cast(ftype).alias("f"))
    wanted = pairs.select(F.col(query_key).cast(qtype).alias("q"), F.col(cand_key).cast(ctype).alias("c"))
    n_parts = F.ceil(F.count(F.lit(1)) / F.lit(PAIRS_PER_QUERY)).cast("int").alias("parts")
    q = q.join(wanted.groupBy("q").agg(n_parts), "q")
    nq, nc = _sizes(q.select(F.explode(F.sequence(F.lit(1), "parts"))), c)
    qb, cb = _block_count(nq, min(block_size, QUERIES_RANKED)), _block_count(nc, block_size)
    qblock = F.pmod(F.xxhash64("q", "part"), F.lit(qb)).cast("int").alias("qb")
    cblock = F.pmod(F.xxhash64("c"), F.lit(cb)).cast("int").alias("cb")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(cb - 1))).alias("cb")
    scored = (
        wanted.join(q.withColumnRenamed("f", "qf"), "q").join(c.withColumnRenamed("f", "cf").hint("shuffle_hash"), "c")
        .select("q", "c", dot("qf", "cf").alias("s"), F.pmod(F.xxhash64("c"), "parts").cast("int").alias("part"))
    )
    none = {"q": F.lit(None).cast(qtype), "c": F.lit(None).cast(ctype), "s": F.lit(None).cast("double")}
    q_rows = q.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        qblock, every_block, F.lit("q").alias("kind"), "q", none["c"].alias("c"), none["s"].alias("s"), "f"
    )
    c_rows = c.select(
        F.explode(F.sequence(F.lit(0), F.lit(qb - 1))).alias("qb"), cblock, F.lit("c").alias("kind"), none["q"].alias("q"), "c",
        none["s"].alias("s"), "f",
    )
    x_rows = scored.select(qblock, every_block, F.lit("x").alias("kind"), "q", "c", "s", _no_vector(ftype))
    parts = q_rows.unionByName(c_rows).unionByName(x_rows)
    counts = parts.groupBy("qb", "cb").applyInPandas(_rank_counts, schema=f"q {qtype}, c {ctype}, above long")
    return counts.groupBy("q", "c").agg((F.sum("above") + 1).alias("rank")).select(
        F.col("q").alias(query_key), F.col("c").alias(cand_key), "rank"
    )


def ranking_scores_from_ranks(ranks: DataFrame, user: str, k: int = 10) -> DataFrame:
    """n_users, MAP over whole rankings and precision@k from the full-list ranks of each user's relevant items.

    For a user with relevant items at ranks r_1 < r_2 < ..., AP is the mean
    of i / r_i; precision@k counts the relevant ranks up to k, divided by k.
    """
    position = F.row_number().over(Window.partitionBy(user).orderBy("rank"))
    per_item = ranks.select(user, "rank", position.alias("i"))
    per_user = per_item.groupBy(user).agg(
        F.avg(F.col("i") / F.col("rank")).alias("ap"),
        (F.count_if(F.col("rank") <= k) / F.lit(float(k))).alias("precision"),
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("ap").alias("map"), F.avg("precision").alias(f"precision_at_{k}")
    )
