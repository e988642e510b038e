"""From raw documents to training sequences, in five stages that each write a table.

Every stage takes (spark, docs, folder) and returns a DataFrame; all but the last keep
the columns of ``documents``.  A stage reads what the one before it has written, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import decontaminate, language, near_duplicates, packing, repeated_lines
from tablesync.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no identifiable language: those without a text or without a letter."""
    return language.drop_unidentified(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left.

    Copies of whole documents are left for the next stage, which judges them as a whole.
    """
    cut = repeated_lines.drop_repeated_runs(docs, keep_copies=True)
    cut = cut.filter("removed_runs = 0 OR text RLIKE '[\\\\p{L}\\\\p{N}]'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens at most."""
    packed = packing.pack(docs, packing.tokenizer_text("byte_bpe_50k.json"))
    return packing.sequences(packed)


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_passages", without_benchmark_passages),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the training sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
