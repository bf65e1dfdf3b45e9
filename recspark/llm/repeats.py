"""Remove passages that documents share, found as repeated byte strings of a least length.

A string of LENGTH bytes counts as repeated if it also starts anywhere else.
Suffixes of the whole corpus are too many to sort, so a string is looked for
only where its copies must be too. Each string has a mark: the least hash of
its GRAM-byte parts. Neighbouring strings mostly share their mark, and such a
row of them is a segment. Copies of a string have equal marks, so

1. segments whose mark occurs once are unique, which most are;
2. equal segments are repeated as a whole;
3. different segments with equal marks are compared: their suffixes are sorted
   by their first LENGTH bytes, and of equal ones by place. Then the previous
   smaller position in suffix order is the neighbour, and it gives the earlier
   match (a longest previous factor of LENGTH or more).

A mark that very many different segments have (a common line in changing
surroundings) isn't given to one task: the hashes of its strings are sorted over
all tasks, and each string is compared with its neighbours in that order.

Hashes have 64 bits; a chance collision could remove up to a segment too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.common import per_text, written
from recspark.session import checkpoint_root

LENGTH = 200
GRAM = 32
# Different segments with one mark that are sorted together.
SORTED_AT_ONCE = 2_000
# Bytes of segments that a task sorts at once, complete marks only.
SORTED_BYTES = 4 << 20
SEGMENTS = "segments array<struct<mark: long, content: long, start: int, n: int, folds: boolean>>"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the length bytes from each place, by joining hashes of half the length."""
    powers = {1: (data.astype(np.uint64) + np.uint64(1)) * _MIX}
    size = 1
    while 2 * size <= length:
        half = powers[size]
        powers[2 * size] = _join(half[:-size], half[size:])
        size *= 2
    out = powers[size]
    if size < length:  # two overlapping parts
        out = _join(out[: len(data) - length + 1], out[length - size :])
    return out


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD + right
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    return mixed


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of so many values from each place."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def find_segments(data: bytes, length: int = LENGTH) -> list[tuple[int, int, int, int, bool]]:
    """(mark, content hash, start, number of strings, may repeat itself) of each segment of a text."""
    if len(data) < length:
        return []
    grams = window_hashes(np.frombuffer(data, np.uint8), min(GRAM, length))
    inside = length - min(GRAM, length) + 1
    marks = sliding_least(grams, inside)
    starts = np.flatnonzero(np.r_[True, marks[1:] != marks[:-1]])
    ends = np.r_[starts[1:], len(marks)]
    found = marks[starts]
    out = []
    for mark, start, end, signed in zip(found, starts.tolist(), ends.tolist(), found.view(np.int64).tolist()):
        content = xxhash.xxh3_64_intdigest(data[start : end + length - 1])
        folds = end - start > 1 and np.count_nonzero(grams[start : end + inside - 1] == mark) > 1
        out.append((signed, content - (content >> 63 << 64), start, end - start, bool(folds)))
    return out


def ranks_by_prefix(data: np.ndarray, length: int) -> np.ndarray:
    """Equal numbers for places with equal next length bytes, in the order of these bytes.

    Ranks of twice the length come from pairs of ranks, as when a suffix array is built.
    """
    rank, size = data.astype(np.int64), 1
    while size < length:
        step = min(size, length - size)
        # Places too near the end have no string of that length; they aren't asked for.
        pairs = rank[: len(rank) - step] * (int(rank.max()) + 1) + rank[step:]
        if size + step < 8 and size + step < length:  # up to seven bytes are their own number
            rank = rank[: len(rank) - step] * (1 << 8 * step) + (rank[step:] & ((1 << 8 * step) - 1))
        else:
            rank = np.unique(pairs, return_inverse=True)[1]
        size += step
    return rank


def repeated_places(contents: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the joined contents: is its string there elsewhere, and is it there earlier?"""
    data = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.array(list(map(len, contents)))
    ends = np.cumsum(sizes)
    rank = ranks_by_prefix(data, length)
    room = np.repeat(ends, sizes)[: len(rank)] - np.arange(len(rank)) >= length
    places = np.flatnonzero(room)
    order = places[np.argsort(rank[places], kind="stable")]
    same = rank[order[1:]] == rank[order[:-1]]
    earlier, elsewhere = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[order[1:][same]] = True
    elsewhere[order[1:][same]] = elsewhere[order[:-1][same]] = True
    return elsewhere, earlier


def runs_of(flags: np.ndarray) -> list[dict[str, int]]:
    """Where runs of true flags begin and end."""
    edges = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return [{"low": int(a), "high": int(b)} for a, b in zip(edges[::2], edges[1::2])]


RUNS = "array<struct<low: int, high: int>>"


def _compare(length: int):
    """Rows (mark, content, data), sorted by mark and place, to (content, elsewhere, earlier)."""
    run = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple]) -> pa.RecordBatch:
            elsewhere, earlier = repeated_places([r[2] for r in rows], length)
            cuts = np.cumsum([len(r[2]) for r in rows])[:-1]
            columns = [[runs_of(part) for part in np.split(flags, cuts)] for flags in (elsewhere, earlier)]
            return pa.RecordBatch.from_arrays([pa.array([r[1] for r in rows], pa.int64()), *(pa.array(c, run) for c in columns)], names=["content", "elsewhere", "earlier"])

        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[1] == held[-1][1]:
                    continue  # the same segment, from a repeated row
                if size > SORTED_BYTES and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield found(held)

    return compare


def _strings(length: int):
    """Rows (mark, content, data) to a row (content, at, string) for each string's hash."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, data in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                own = window_hashes(np.frombuffer(data, np.uint8), length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([content] * len(own), pa.int64()), pa.array(np.arange(len(own), dtype=np.int32)), pa.array(own)], names=["content", "at", "string"])

    return hashes


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last string of a sorted partition."""
    first = last = None
    for batch in filter(len, batches):
        first = batch.slice(0, 1) if first is None else first
        last = batch.slice(len(batch) - 1)
    if first is not None:
        yield pa.RecordBatch.from_arrays([first.column("part"), first.column("string"), last.column("string")], names=["part", "first", "last"])


def _neighbours(before: dict[int, int], after: dict[int, int]):
    """Sorted rows (content, at, string, part) to (content, at, earlier) for strings that equal the one before (then earlier) or after.

    before and after hold the strings next to each partition.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(batch: pa.RecordBatch, previous: int | None, following: int | None) -> pa.RecordBatch:
            strings = batch.column("string").to_numpy()
            same = np.r_[strings[0] == previous, strings[1:] == strings[:-1], strings[-1] == following]
            rows = np.flatnonzero(same[:-1] | same[1:])
            columns = [batch.column(name).take(pa.array(rows)) for name in ("content", "at")]
            return pa.RecordBatch.from_arrays([*columns, pa.array(same[:-1][rows])], names=["content", "at", "earlier"])

        held = previous = None
        for batch in filter(len, batches):
            if held is None:
                previous = before.get(batch.column("part")[0].as_py())
            else:
                yield found(held, previous, batch.column("string")[0].as_py())
                previous = held.column("string")[-1].as_py()
            held = batch
        if held is not None:
            yield found(held, previous, after.get(held.column("part")[0].as_py()))

    return compare


def _compare_common(rows: DataFrame, length: int) -> DataFrame:
    """As _compare, for marks with too many segments for a task: the hashes of their strings are sorted by all tasks together."""
    spark = rows.sparkSession
    once = rows.dropDuplicates(["content"]).select("mark", "content", "data")
    strings = once.mapInArrow(_strings(length), "content long, at int, string long")
    # Sorted by place too, so that a very common string can lie in several partitions.
    order = ["string", "content", "at"]
    ranged = strings.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    checkpoint_root(spark)
    ranged = ranged.withColumn("part", F.spark_partition_id()).checkpoint()
    borders = sorted(ranged.mapInArrow(_borders, "part int, first long, last long").collect())  # a row per partition
    before = {right.part: left.last for left, right in zip(borders, borders[1:])}
    after = {left.part: right.first for left, right in zip(borders, borders[1:])}
    hit = ranged.mapInArrow(_neighbours(before, after), "content long, at int, earlier boolean").groupBy("content").agg(
        F.collect_list("at").alias("elsewhere"), F.collect_list(F.when(F.col("earlier"), F.col("at"))).alias("earlier")
    )
    single = lambda name: F.transform(name, lambda at: F.struct(at.alias("low"), (at + 1).alias("high"))).alias(name)
    return hit.select("content", single("elsewhere"), single("earlier"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """(id, ranges) for texts with repeated strings, given (id long, place, data binary).

    ranges covers the bytes of repeated strings, neither merged nor sorted.
    With keep_first, the first copy by place and start isn't in it.
    """
    cut = per_text(SEGMENTS, lambda texts: {"segments": [
        [dict(zip(("mark", "content", "start", "n", "folds"), s)) for s in find_segments(t or b"", length)] for t in texts
    ]})
    segments = written(docs.select("id", "place", F.inline(cut("data")["segments"])), "repeat_segments")
    contents = segments.groupBy("mark", "content").agg(
        F.count(F.lit(1)).alias("times"), F.max("folds").alias("folds"), F.min(F.struct("place", "id", "start", "n")).alias("first")
    )
    marks = contents.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds"), F.max("times").alias("most"), F.max("folds").alias("any_folds"))
    shared = marks.where("kinds > 1 or most > 1 or any_folds").drop("most")
    known = written(contents.join(shared, "mark"), "repeat_contents")
    # One copy of each segment that has to be compared, cut from its text.
    wanted = known.where("kinds > 1 or any_folds").select("first.id", F.struct("mark", "content", "kinds", "first").alias("s"))
    wanted = wanted.groupBy("id").agg(F.collect_list("s").alias("wanted"))
    found = docs.select("id", "data").join(wanted, "id").select("data", F.explode("wanted").alias("s"))
    data = F.expr(f"substring(data, s.first.start + 1, s.first.n + {length - 1})")
    rows = written(found.select("s.mark", "s.content", "s.kinds", "s.first", data.alias("data")), "repeat_strings")
    few = rows.where(F.col("kinds") <= SORTED_AT_ONCE).repartition("mark").sortWithinPartitions("mark", "first", "content")
    compared = few.select("mark", "content", "data").mapInArrow(_compare(length), f"content long, elsewhere {RUNS}, earlier {RUNS}")
    compared = compared.unionByName(_compare_common(rows.where(F.col("kinds") > SORTED_AT_ONCE), length))
    whole = F.array(F.struct(F.lit(0).alias("low"), F.col("first.n").alias("high")))
    verdict = known.join(compared, "content", "left").select(
        F.col("content"), F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"),
        F.when(F.col("times") > 1, whole).otherwise(F.col("elsewhere")).alias("elsewhere"), "earlier", whole.alias("whole"),
    )
    hit = segments.select("id", "start", "content").join(verdict, "content")
    is_first = (F.col("id") == F.col("first_id")) & (F.col("start") == F.col("first_start"))
    runs = F.when(is_first, F.col("earlier")).otherwise(F.col("whole")) if keep_first else F.col("elsewhere")
    ranges = hit.select("id", "start", F.inline(runs)).select(
        "id", F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length - 1).alias("high")).alias("r")
    )
    return ranges.groupBy("id").agg(F.collect_list("r").alias("ranges"))


def cut_out(data: bytes, ranges: list[dict[str, int]] | None) -> tuple[bytes, int]:
    """The bytes outside the ranges, and how many runs were removed."""
    kept, at, runs = [], 0, 0
    for low, high in sorted((r["low"], r["high"]) for r in ranges or ()):
        if low > at or not runs:
            kept.append(data[at:low])
            runs += 1
        at = max(at, high)
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH, keep_first: bool = False, into: str = "repeats") -> DataFrame:
    """Add a struct: the bytes kept of each text, the number removed, and the number of runs they made.

    Bytes are of UTF-8 and a run may begin or end inside a character. Null and
    short texts lose nothing. Repeated rows are copies of each other. Columns
    of the input stay; one that has the result's name is replaced.
    """
    row_id = F.xxhash64(F.col(key), F.col(text))
    ranges = repeated_ranges(docs.select(row_id.alias("id"), F.col(key).alias("place"), F.col(text).cast("binary").alias("data")), length, keep_first)

    def compute(texts: list, found: list) -> dict:
        kept, runs = zip(*(cut_out(t or b"", r) for t, r in zip(texts, found))) if texts else ((), ())
        return {"kept": kept, "n_removed": [len(t or b"") - len(k) for t, k in zip(texts, kept)], "n_spans": runs}

    removed = per_text("kept binary, n_removed long, n_spans long", compute)
    marked = docs.withColumn("_row_id", row_id).join(ranges.toDF("_row_id", "_ranges"), "_row_id", "left")
    return marked.withColumn(into, removed(F.col(text).cast("binary"), "_ranges")).drop("_row_id", "_ranges")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that occur elsewhere?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )
