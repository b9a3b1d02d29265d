"""Result documents: append to collections, export as JSON lines, encode.

A result document is (party, dates, values): ISO days in ascending order and
the value for each day.  ``labels`` documents carry daily means,
``predictions`` documents the tuned line's values on the same days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_FIELDS = ("party", "dates", "values")


def document_json(party: Column, dates: Column, values: Column) -> Column:
    """The document as a JSON object with keys party, dates, values; nulls kept."""
    return F.to_json(F.struct(party.alias("party"), dates.alias("dates"), values.alias("values")),
                     {"ignoreNullFields": "false"})


def encode_documents(docs: DataFrame) -> DataFrame:
    """(kind, party, json) for each document."""
    return docs.select("kind", "party", document_json(F.col("party"), F.col("dates"), F.col("values")).alias("json"))


def append_documents(docs: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append documents to a collection; no key is added, so reruns add copies."""
    docs.select(*DOCUMENT_FIELDS).write.format(fmt).options(**options).mode("append").save(path)


def collection_writer(labels_path: str, predictions_path: str, fmt: str = "parquet", **options):
    """A callback for the reputation job that appends each kind to its own collection."""
    def write(labels: DataFrame, predictions: DataFrame) -> None:
        append_documents(labels, labels_path, fmt, **options)
        append_documents(predictions, predictions_path, fmt, **options)
    return write


def read_collections(spark: SparkSession, labels_path: str, predictions_path: str,
                     fmt: str = "parquet", **options) -> DataFrame:
    """Both collections as (kind, party, dates, values)."""
    def one(kind, path):
        return spark.read.format(fmt).options(**options).load(path).select(
            F.lit(kind).alias("kind"), "party", "dates", F.col("values").cast("array<double>").alias("values"))
    return one("labels", labels_path).unionByName(one("predictions", predictions_path))


def jsonl_writer(labels_dir: str, predictions_dir: str):
    """A callback that appends one JSON line per document to the folder of its kind."""
    def write(labels: DataFrame, predictions: DataFrame) -> None:
        for docs, folder in ((labels, labels_dir), (predictions, predictions_dir)):
            docs.select(document_json(F.col("party"), F.col("dates"), F.col("values")).alias("value")) \
                .write.mode("append").text(folder)
    return write


def read_jsonl_exports(spark: SparkSession, labels_dir: str, predictions_dir: str) -> DataFrame:
    """The exported lines as (kind, party, json), kind taken from the folder."""
    def one(kind, folder):
        lines = spark.read.text(folder)
        return lines.select(F.lit(kind).alias("kind"),
                            F.get_json_object("value", "$.party").alias("party"),
                            F.col("value").alias("json"))
    return one("labels", labels_dir).unionByName(one("predictions", predictions_dir))
