"""Token counts of documents without their token ids.

Texts repeat their words far more than they invent new ones. So each distinct
unit of text (a word with its leading space, a run of marks) is tokenized once
for the whole corpus, which gives its number of pieces. A document's count is
then the sum over its units of frequency times pieces.

The most frequent units, FREQUENT at most, are sent to every task and summed
there. That is most of the text, and it keeps hot words out of the join that
all other units go through.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.common import written
from recspark.llm.tokens import default_tokenizer, unit_encoder

FREQUENT = 400_000
# Distinct units that a task counts before it passes them on.
COUNTED_AT_ONCE = 500_000
CONTEXT_TOKENS = 1024


def _unit_frequencies(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units_of, seen = unit_encoder(tokenizer).units, Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["unit", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(units_of(text))
                if len(seen) > COUNTED_AT_ONCE:
                    yield rows()
                    seen.clear()
        yield rows()

    return count


def _count_pieces(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_encoder(tokenizer)
        for batch in batches:
            yield batch.append_column("pieces", pa.array(encoder.count(batch.column(0).to_pylist()), pa.int64()))

    return count


def unit_pieces(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """(unit, n, pieces) for each distinct unit of the corpus: its occurrences and how many ids it makes."""
    texts = docs.select(F.col(text).alias("text")).where("text is not null")
    seen = texts.mapInArrow(_unit_frequencies(tokenizer), "unit string, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    return written(seen.mapInArrow(_count_pieces(tokenizer), "unit string, n long, pieces long"), "unit_pieces")


def frequent_units(units: DataFrame, most: int) -> dict[str, int]:
    """The pieces of units above some frequency, which at most so many units reach."""
    steps = units.groupBy(F.floor(4 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    taken, least = 0, math.inf
    for step, n in steps:
        taken += n
        if taken > most:
            break
        least = step
    if math.isinf(least):
        return {}
    return {r.unit: r.pieces for r in units.where(F.floor(4 * F.log2("n")) >= least).select("unit", "pieces").collect()}


def _document_units(tokenizer: str, frequent: dict[str, int]):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units_of = unit_encoder(tokenizer).units
        for batch in batches:
            rows, keys, digests, n_bytes, units, n, sums = 0, [], [], [], [], [], []
            for at, text in enumerate(batch.column(1).to_pylist()):
                data = (text or "").encode()
                digest = xxhash.xxh3_64_intdigest(data) >> 1
                total, rest = 0, []
                for unit, times in Counter(units_of(text or "")).items():
                    pieces = frequent.get(unit)
                    if pieces is None:
                        rest.append((unit, times))
                    else:
                        total += times * pieces
                # Each document's first row has its bytes and what is known already. Without another unit, that
                # row gets a name no unit has, and its own, so that such rows don't meet in one task.
                rest = rest or [(f" \n{digest}\n ", 0)]
                keys += [at] * len(rest)
                digests += [digest] * len(rest)
                n_bytes += [len(data)] + [None] * (len(rest) - 1)
                sums += [total] + [0] * (len(rest) - 1)
                units += [u for u, _ in rest]
                n += [t for _, t in rest]
                rows += len(rest)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keys, pa.int64())), pa.array(digests, pa.int64()), pa.array(n_bytes, pa.int64()),
                 pa.array(units, pa.string()), pa.array(n, pa.int64()), pa.array(sums, pa.int64())],
                names=["key", "digest", "n_bytes", "unit", "n", "known"],
            )

    return split


def token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """(key, n_bytes, n_tokens) per row of docs, as the whole text would encode without added tokens.

    Null texts count as empty. Rows may repeat and keys may be null or shared:
    each row is counted by itself.
    """
    units = unit_pieces(docs, tokenizer, text)
    split = _document_units(tokenizer, frequent_units(units, frequent))
    kind = docs.schema[key].dataType.simpleString()
    parts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        split, f"key {kind}, digest long, n_bytes long, unit string, n long, known long"
    )
    counted = parts.join(units.select("unit", "pieces"), "unit", "left")
    per_text = counted.groupBy("key", "digest").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("known") + F.col("n") * F.coalesce("pieces", F.lit(0))).alias("tokens"),
        F.count("n_bytes").alias("copies"),
    )
    each = per_text.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return each.select(F.col("key").alias(key), "n_bytes", F.expr("tokens div copies").alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens does each document have, and does it fit the context?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = token_counts(docs, default_tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
