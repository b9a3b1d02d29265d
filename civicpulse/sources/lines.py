"""Reading JSON-lines crawl files as a table of lines with line numbers.

Spark's text source splits big files into blocks and reads each block in its
own task, so line numbers are rebuilt without ever holding a whole file in
one task: each block counts its lines, a running sum over one file's blocks
gives every block its first line number, and each line adds its position
inside its block.  Positions come from ``monotonically_increasing_id``, which
numbers the rows of a task consecutively in the order they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.functions.lookup import broadcast_counted


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def raw_lines(spark: SparkSession, root: str, glob: str = "*.jsonl", stream: bool = False,
              max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Lines under ``root`` (recursively) with their file path and block start.

    A line ends at a line feed only, so a carriage return stays part of it.
    With ``stream`` the folder is read as a stream of arriving files, at most
    ``max_files_per_trigger`` files, or else files of about
    ``max_bytes_per_trigger``, per micro-batch when given.
    """
    reader = (spark.readStream if stream else spark.read).format("text") \
        .option("recursiveFileLookup", "true").option("pathGlobFilter", glob).option("lineSep", "\n")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif stream and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    df = reader.load(root)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value"),
    )


def number_lines(raw: DataFrame, root_uri: str) -> DataFrame:
    """file and line_no of raw lines beside their other columns; ``file`` is relative to ``root_uri``.

    ``raw`` must come straight from a scan (path, block, value), so that each
    task's rows are in file order; columns may have been added or replaced.
    The lines are read twice: once to count each block, once to number its
    lines.  Persist them before to read the files once.  Only the counts move,
    one short row per block, so the lines themselves are never shuffled.
    """
    with_rid = raw.withColumn("_rid", F.monotonically_increasing_id())
    blocks = with_rid.groupBy("path", "block").agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = broadcast_counted(blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    prefix = root_uri.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30)) \
        .otherwise(F.col("path"))
    return with_rid.join(offsets, ["path", "block"]).select(
        rel.alias("file"),
        (F.col("_offset") + F.col("_rid") - F.col("_first") + 1).alias("line_no"),
        *[c for c in raw.columns if c not in ("path", "block")],
    )


def read_lines(spark: SparkSession, root: str, glob: str = "*.jsonl") -> DataFrame:
    """All lines of the crawl files under ``root`` as (file, line_no, value)."""
    return number_lines(raw_lines(spark, root, glob), qualified(spark, root))
