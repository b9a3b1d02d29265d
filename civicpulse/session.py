"""Session settings and reliable intermediate storage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions) and UTC sessions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 << 20,
               max_shuffle_partitions: int = 20_000) -> dict:
    """Settings sized to an input of ``input_bytes``.

    Scoring is a projection, so its memory per task is one post's sentence
    array; the split size only sets the number of scan tasks.  The shuffles
    carry partial aggregates, far smaller than the input, so the initial
    shuffle partition count is set for the largest one (per-account or
    per-tag days) and adaptive execution coalesces the rest.
    """
    partitions = max(200, min(max_shuffle_partitions, input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "civicpulse", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written output.

    It lies under the checkpoint folder, or under the warehouse folder when
    the session names no checkpoint folder; both are shared by the cluster.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/civicpulse-output/{name}-{uuid.uuid4().hex[:12]}"


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate result that several outputs read.

    With a checkpoint folder the result is written there once as a Parquet
    table and read back, which cuts its lineage: a lost executor does not
    re-run the work before it, and the work runs once (``checkpoint()`` would
    compute it twice unless cached).  Without a checkpoint folder it is
    persisted, and lost blocks are recomputed from lineage.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base is not None:
        path = f"{base.rstrip('/')}/civicpulse-reuse/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
