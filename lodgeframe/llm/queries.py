"""The corpus operators applied to the tables of one data folder.

Every function takes the session and the folder and returns a DataFrame over
the whole table. Vocabulary files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeframe.llm import alignment, decontamination, languages, merkle, near_duplicates, neighbours, packing, quality, sharding, substrings, token_counts, token_files, toxicity
from lodgeframe.llm.storage import read_table
from lodgeframe.llm.tokens import tokenizer_file
from lodgeframe.llm.training import labelled_sample

SHARDS = 24
#: A score from here on counts as the label 1.
THRESHOLD = 0.3


def _remainder(divisor: int) -> Column:
    """Decides which labelled rows are held out from training."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into training sequences of 4096 tokens."""
    return packing.packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents spread over 24 shards by their id, with the shard each would have if there were 25."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.octet_length(text).alias("bytes"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.sharded(documents, "doc_id", F.col("bytes") + 8, [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def documents_from_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents written to entropy-coded token files and read back."""
    return token_files.token_file_round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the passage's place."""
    found = decontamination.benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "item_id", "start", "words", "agreed")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id among its near-duplicates."""
    return near_duplicates.near_duplicate_classes(read_table(spark, data_dir, "documents")).select("doc_id", "class_id")


def repeating_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier documents, with the passages' byte spans."""
    found = substrings.repeated_passages(read_table(spark, data_dir, "documents"))
    return found.where(F.size("spans") > 0).select("doc_id", "spans")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth."""
    found = neighbours.nearest(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0, 5)
    return found.withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, held_out = read_table(spark, data_dir, "documents"), _remainder(5) == 0
    model = quality.fitted(labelled_sample(documents, read_table(spark, data_dir, "labels"), "quality", ~held_out, quality.TRAINING_ROWS))
    found = quality.scored(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labels."""
    documents, held_out = read_table(spark, data_dir, "documents"), _remainder(4) == 2
    model = toxicity.fitted(labelled_sample(documents, read_table(spark, data_dir, "labels"), "toxic", ~held_out, toxicity.TRAINING_ROWS))
    found = toxicity.scored(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of every document under a byte-level and a sentencepiece vocabulary."""
    return alignment.token_alignment(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents by source, tried on copies of which a fifth lost their capital letters."""
    def digest(text: Column) -> Column:
        return merkle.leaf_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    received = F.when(tampered, digest(lowered)).otherwise(digest(F.col("text")))
    return merkle.proved_records(read_table(spark, data_dir, "documents"), "doc_id", F.col("source"), digest(F.col("text")), received)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the known ones."""
    documents, held_out = read_table(spark, data_dir, "documents"), _remainder(4) == 2
    found = languages.identified(documents, languages.fitted(documents, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
