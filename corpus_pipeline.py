"""Prepare a document collection for language-model training.

Toxic documents go, repeated lines go, one document of each group of near
copies stays, documents that hold benchmark items go, and the rest is packed
into training sequences.  Each stage works on all that the one before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.contamination import find_leaks
from civicpulse.llm.jobs import SEQUENCE_TOKENS, TOXIC_FROM, word_tokenizer
from civicpulse.llm.lines import drop_repeated_lines
from civicpulse.llm.packing import pack
from civicpulse.llm.shingle_join import similar_documents
from civicpulse.llm.tables import forget, small, stored, table
from civicpulse.llm.toxicity import labelled_sample, train, with_toxicity


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed."""
    listed = stored(ids.select("doc_id").distinct(), "dropped-documents")
    return docs.join(small(listed, listed.count(), 16), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, by a machine trained on the labelled ones."""
    model = train(*labelled_sample(docs, table(spark, folder, "labels")))
    return with_toxicity(docs, model, score="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines seen before; a document that loses all its lines goes."""
    out = drop_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return _without(docs, similar_documents(docs).where("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, find_leaks(docs, table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all remaining documents, with their token ids and place in the training sequences."""
    return pack(docs, word_tokenizer(), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``, each written to the shared folder and read again."""
    docs, written = table(spark, folder, "documents"), []
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        forget(*written)  # the stage before is read no more
        written = [docs]
    return docs
