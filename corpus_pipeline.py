"""Preparation of the documents table for training, from quality rules to packed sequences.

Each stage takes (spark, documents, folder of the tables) and returns the documents it keeps;
the last returns the pieces of the training sequences.  ``run`` writes the result of every
stage as Parquet below the shared folder and reads it back for the next one, so that a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.llm import decontamination, packing, quality, secret_scan, simhash
from pluvia.llm.queries import tokenizer_file
from pluvia.llm.storage import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or exceed a proven cutoff of their language."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = staged(quality.measured(docs, with_row=True), "measures")  # measured once, for the cutoffs and for the choice
    return quality.keep_good(rows, quality.cutoffs_from_labels(rows, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask, and correct the documents' lengths."""
    masked = secret_scan.redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of up to 2048 tokens, similar ones together, with their ids as 32-bit integers."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the whole documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
