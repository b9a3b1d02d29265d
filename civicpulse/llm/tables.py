"""Reading tables and writing intermediate ones that survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.session import scratch_path

#: A table up to this size may be sent whole to every executor.
BROADCAST_BYTES = 64 << 20
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that this process wrote, by the table that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def _shuffles_end_with_their_query(spark: SparkSession) -> Iterator[None]:
    """Shuffle files otherwise stay on the executors' disks until the driver collects its garbage."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the cluster's shared folder and read it back.

    What follows no longer depends on the executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    with _shuffles_end_with_their_query(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[out] = path
    return out


def forget(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`stored` returned and that nothing will read again."""
    for df in tables:
        context = df.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(df))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Mark a table of known size for broadcast if it is small enough; otherwise the join shuffles."""
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df
