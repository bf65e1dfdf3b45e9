"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it
kept and sf_dir holds the other tables. All stages but the last return the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.llm.common import written
from recspark.llm.decontamination import benchmark_leaks
from recspark.llm.packing import pack_documents
from recspark.llm.pii import masked_text
from recspark.llm.quality import quality_rules
from recspark.llm.simhash import simhash_groups
from recspark.llm.tokens import default_tokenizer


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    return quality_rules(docs, into="_quality").where("_quality.kept").drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the lowest id."""
    # Ids may be null or shared, so a row is told by its text too; rows alike in both are copies.
    rows = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    first = simhash_groups(rows, key="_row").where("_row = component_id").select("_row").distinct()
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return benchmark_leaks(docs, benchmark, into="_leaks").where(F.size("_leaks") == 0).drop("_leaks")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    masked = docs.withColumn("text", masked_text(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in the training sequences."""
    return pack_documents(docs, default_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
