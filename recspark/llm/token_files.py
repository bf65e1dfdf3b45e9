"""Binary token files: the ids of whole documents, in order, packed into 64-bit words.

A file is a row of blocks. Each begins with a header of 64-bit little-endian
numbers: MAGIC, documents, ids and words in the block, and the ids that the
file has before it. Then come the documents' keys, their numbers of ids, the
packed words and TRAILER. So a reader can skip from block to block, find a
document without decoding, and decode a block in a few array operations.

Files are in the order of the numbers in their names, as documents are by key. Spark's text writer makes them,
with a block for a line, so they can go wherever Spark writes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.llm.common import written
from recspark.llm.packed_words import pack, unpack
from recspark.llm.tokens import default_tokenizer, unit_encoder
from recspark.session import work_dir

MAGIC = int.from_bytes(b"TOKBLK01", "little")
TRAILER = "TOKBLK.\n"
HEADER = 5
# Ids that close a block, and bytes of text that make a file.
BLOCK_IDS = 1 << 18
FILE_BYTES = 48 << 20
# Stands for a key that is null.
NO_KEY = np.iinfo(np.int64).min


def block(keys: list[int | None], ids: list[np.ndarray], before: int) -> bytes:
    """The bytes of a block without its trailer."""
    values = np.concatenate(ids)
    words = pack(values)
    head = np.array([MAGIC, len(keys), len(values), len(words), before], "<u8")
    named = np.array([NO_KEY if k is None else k for k in keys], "<i8")
    return b"".join([head.tobytes(), named.tobytes(), np.array(list(map(len, ids)), "<u8").tobytes(), words.astype("<u8").tobytes()])


def read_blocks(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """Keys, numbers of ids, ids before, and the ids of each block of a file."""
    at = 0
    while at < len(data):
        magic, n_docs, n_ids, n_words, before = np.frombuffer(data, "<u8", HEADER, at).tolist()
        if magic != MAGIC:
            raise ValueError(f"no block at byte {at}")
        at += 8 * HEADER
        keys = np.frombuffer(data, "<i8", n_docs, at)
        lengths = np.frombuffer(data, "<u8", n_docs, at + 8 * n_docs).astype(np.int64)
        at += 16 * n_docs
        yield keys, lengths, before, unpack(np.frombuffer(data, "<u8", n_words, at), n_ids)
        at += 8 * n_words + len(TRAILER)


def _encode(tokenizer: str, end_id: int | None):
    last = b"" if end_id is None else end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, ids, held, before = unit_encoder(tokenizer), [], [], 0, 0
        for batch in batches:
            for key, text in zip(*batch.columns):
                keys.append(key.as_py())
                ids.append(np.frombuffer(encoder.encode(text.as_py()) + last, "<u4"))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pydict({"block": [block(keys, ids, before)]})
                    before, keys, ids, held = before + held, [], [], 0
        if keys:
            yield pa.RecordBatch.from_pydict({"block": [block(keys, ids, before)]})

    return blocks


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None, key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them to a new folder in ascending order of a long key.

    A null text has no ids but the end id; null keys come first. Rows that
    share a key stay, next to each other or in neighbouring files.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranged = rows.repartitionByRange(max(1, math.ceil(size / FILE_BYTES)), F.col("key").asc_nulls_first(), F.xxhash64("text"))
    blocks = ranged.sortWithinPartitions(F.col("key").asc_nulls_first()).mapInArrow(_encode(tokenizer, end_id), "block binary")
    blocks.select(F.col("block").cast("string")).write.option("lineSep", TRAILER).text(path)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # The worker may have encoded texts before; reading whole files needs that memory.
    unit_encoder.cache_clear()
    for batch in batches:
        for path, data in zip(batch.column(0).to_pylist(), batch.column(1)):
            for keys, lengths, before, ids in read_blocks(data.as_py()):
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4").tobytes()
                crcs = [zlib.crc32(memoryview(raw)[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(keys)), pa.array(keys, mask=keys == NO_KEY), pa.array(before + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    names=["file", "key", "before", "n_tokens", "ids_crc32"],
                )


def summarize_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of a folder: (key, start, n_tokens, ids_crc32) per document.

    start counts the ids of all documents before it, across files.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    found = written(files.mapInArrow(_summaries, "file string, key long, before long, n_tokens long, ids_crc32 long"), "token_files_read")
    # One row a file, so a single running total is enough. Numbers of six and more digits don't sort as text.
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long")
    totals = found.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return found.join(F.broadcast(bases), "file").select("key", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and say where each one's ids lie, from the files."""
    path = work_dir(spark, "token_files")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    write_token_files(docs, path, default_tokenizer("byte_bpe_50k.json"), end_id=2)
    return summarize_token_files(spark, path).withColumnRenamed("key", "doc_id")
