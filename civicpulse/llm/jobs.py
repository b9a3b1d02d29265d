"""Corpus jobs: functions of (spark, folder of tables) that apply one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.contamination import find_leaks
from civicpulse.llm.licences import find_licences
from civicpulse.llm.lines import drop_repeated_lines
from civicpulse.llm.neighbours import top_inner_products
from civicpulse.llm.packing import pack
from civicpulse.llm.pages import extract_main_text
from civicpulse.llm.sharding import shard_by_bytes
from civicpulse.llm.shingle_join import similar_documents
from civicpulse.llm.substrings import remove_repeated_strings
from civicpulse.llm.tables import table
from civicpulse.llm.toxicity import labelled_sample, train, with_toxicity
from civicpulse.llm.windows import pack_windows

SHARDS = 16
SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1024
TOXIC_FROM = 0.7


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_ranks() -> str:
    """The rank file of the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, shards near equal in bytes, with a checksum of its text."""
    out = shard_by_bytes(table(spark, folder, "documents"), SHARDS)
    return out.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                      F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its ids."""
    out = pack(table(spark, folder, "documents"), word_tokenizer(), SEQUENCE_TOKENS)
    return out.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = table(spark, folder, "labels").where(~held_out)
    scored = with_toxicity(docs.select("doc_id", "text"), train(*labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def whole_numbers(embeddings: DataFrame, scale: int) -> DataFrame:
    """Embeddings with ``vector``, their components times ``scale`` rounded down; rows with a null or infinite one go."""
    def usable(x):
        return F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)

    return (embeddings.where(F.forall("embedding", usable))
            .withColumn("vector", F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))).drop("embedding"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-scoring other vectors for every vector whose id is divisible by 20."""
    vectors = whole_numbers(table(spark, folder, "embeddings"), 64).select("vec_id", "vector")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its number of characters."""
    out = extract_main_text(table(spark, folder, "pages"))
    return out.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and place."""
    return find_licences(table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: at least 80% of 5-word shingles in common, over any chain."""
    return similar_documents(table(spark, folder, "documents"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier one."""
    return drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, edited copies included."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones in strings of 50 bytes, and a checksum of the rest."""
    out = remove_repeated_strings(table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the training windows and a checksum of its ids."""
    out = pack_windows(table(spark, folder, "documents"), byte_ranks(), WINDOW_TOKENS)
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
