"""Pack whole documents into training sequences of a fixed length.

Documents are tokenized once. Only ones longer than a sequence are cut. How
many pieces there are of each length decides the plan (see packing_plan),
which is small; pieces then find their place by their rank among those of
equal length.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.llm.common import per_text, written
from recspark.llm.packing_plan import plan_sequences
from recspark.llm.tokens import default_tokenizer, unit_encoder

SEQUENCE = 2048
# Pieces of one length that are ranked together.
RANKED_AT_ONCE = 50_000
PIECES = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32): each document's ids and end id, cut only beyond the capacity."""

    def cut(texts: list) -> dict:
        encoder, out = unit_encoder(tokenizer), []
        for text in texts:
            data = memoryview(encoder.encode(text) + end_id.to_bytes(4, "little"))
            out.append([
                {"piece": k, "start": start, "length": min(capacity, len(data) // 4 - start), "ids_crc32": zlib.crc32(data[4 * start : 4 * (start + capacity)])}
                for k, start in enumerate(range(0, len(data) // 4, capacity))
            ])
        return {"pieces": out}

    found = docs.select(F.col(key), per_text(PIECES, cut)(F.col(text))["pieces"].alias("pieces"))
    return found.select(key, F.inline("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add sequence_id and offset to pieces with a length from 1 to the capacity.

    pieces has to give the same rows each time it is read. order names columns
    that tell pieces of one length apart.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    plan = [(r.length, r.first, r.first + r.n, r.sequence, r.offset, r.per) for r in plan_sequences(counts, capacity)]
    # A plan has a few runs a length, whatever the number of pieces.
    runs = pieces.sparkSession.createDataFrame(plan, "run_length long, first long, until long, sequence long, at long, per long")
    # Ranks within a length, in parts, so that a common length isn't one task's work.
    parts = 1 + max(counts.values()) // RANKED_AT_ONCE
    cut = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = cut.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy(*order)) - 1
    ranked = cut.withColumn("own", own).join(bases, ["length", "part"]).withColumn("rank", F.col("base") + F.col("own"))
    here = (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until"))
    placed = ranked.join(F.broadcast(runs), here)
    nth = F.col("rank") - F.col("first")
    return placed.select(
        *pieces.columns,
        (F.col("sequence") + F.floor(nth / F.col("per"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("per") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids_crc32, sequence_id, offset) for each piece of each document.

    A null text is empty and has its end id only. Repeated rows are packed each.
    """
    pieces = written(document_pieces(docs, tokenizer, end_id, capacity, key, text), "packing_pieces")
    return pack_pieces(pieces, capacity, [key, "piece", "ids_crc32"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """In which training sequence, and where in it, does each document go?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"))
