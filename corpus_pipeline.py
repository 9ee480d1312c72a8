"""Preparing a corpus for training: from raw documents to packed token sequences.

Toxic documents go, one document of each near-duplicate group stays, passages
that repeat across documents are cut from all but the first, documents that
hold benchmark passages go, and what is left is packed into sequences of 4096
tokens. Every stage's result is written to shared storage and read back, so a
later stage never repeats an earlier one.

    run(spark, "/data/corpus")  # holds documents, labels and benchmark as .parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.llm import decontamination, near_duplicates, packing, substrings, toxicity
from lodgeframe.llm.storage import read_table, saved
from lodgeframe.llm.tokens import tokenizer_file
from lodgeframe.llm.training import labelled_sample

#: Documents with this toxicity or more are rejected.
MOST_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the labelled ones, doesn't reject."""
    sample = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", F.lit(True), toxicity.TRAINING_ROWS)
    scored = toxicity.scored(docs.select(F.struct("*").alias("_row"), "text"), toxicity.fitted(sample))
    return scored.where(F.col("toxicity") < MOST_TOXICITY).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents but those without words of their own, less the passages that an earlier one has."""
    return substrings.without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in a training sequence."""
    return packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return docs
