"""A table with one row per key that takes in new copies without being rewritten.

Keys are dealt into buckets by a hash.  A merge writes only the rows it brings,
as a change file next to each bucket they fall in.  Readers take the newest copy
of every key in buckets that have changes, and all others as they are.  A bucket
is rewritten once its changes add up to a fair share of it, so the work of a
merge follows the rows merged, not the rows stored.

A small versioned list names the files that count.  It is written last: a
failed merge leaves the table as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sinks.store import VersionedStore

FILES = "bucket int, folder string, n long, whole boolean"
MOST_CHANGES = 16


class MergedStore:
    """The table in ``path``, keyed by ``key``; of several copies the one with the greatest ``order`` counts."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: str, buckets: int = 256, rewrite_share: float = 0.25):
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order
        self.buckets, self.rewrite_share = buckets, rewrite_share
        self.list = VersionedStore(spark, f"{self.path}/files")

    def files(self) -> list:
        """Rows (bucket, folder, n, whole) of the files that count: at most a few per bucket."""
        found = self.list.read()
        return [] if found is None else found.collect()

    def _load(self, files: list) -> DataFrame:
        rows = self.spark.read.option("basePath", f"{self.path}/rows").parquet(*[f"{self.path}/rows/{f['folder']}/merge_bucket={f['bucket']}" for f in files])
        return rows.drop("merge_folder", "merge_bucket")

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c != self.key]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*others), F.col(self.order)).alias("_r"))
        return newest.select(*[F.col(c) if c == self.key else F.col(f"_r.{c}").alias(c) for c in rows.columns])

    def _write(self, rows: DataFrame, whole: bool) -> list:
        """Write rows by bucket into a fresh folder and list its files."""
        folder = f"merge_folder={uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows.withColumn("merge_bucket", bucket).repartition("merge_bucket").write.partitionBy("merge_bucket").parquet(f"{self.path}/rows/{folder}")
        written = self.spark.read.schema("merge_bucket int").parquet(f"{self.path}/rows/{folder}").groupBy("merge_bucket").count().collect()
        return [(r["merge_bucket"], folder, r["count"], whole) for r in written]

    def read(self) -> DataFrame | None:
        """One row per key, or None before the first merge."""
        files = self.files()
        changed = {f["bucket"] for f in files if not f["whole"]}
        parts = [self._load(group) for group in ([f for f in files if f["bucket"] not in changed], [f for f in files if f["bucket"] in changed]) if group]
        if not parts:
            return None
        if changed:
            parts[-1] = self._newest(parts[-1])
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def merge(self, rows: DataFrame) -> None:
        """Take in new keys and newer copies; merging the same rows again changes nothing that is read.

        An empty table of rows leaves the store as it is.
        """
        files = [tuple(f) for f in self.files()]
        sizes = {bucket: n for bucket, _, n, whole in files if whole}
        added = self._write(self._newest(rows), whole=False)
        files += [(bucket, folder, n, bucket not in sizes) for bucket, folder, n, _ in added]
        changes: dict[int, list[int]] = {}
        for bucket, _, n, whole in files:
            if not whole:
                changes.setdefault(bucket, []).append(n)
        full = {b for b, ns in changes.items() if sum(ns) > self.rewrite_share * sizes[b] or len(ns) > MOST_CHANGES}
        if full:
            old = [dict(zip(("bucket", "folder"), f)) for f in files if f[0] in full]
            files = [f for f in files if f[0] not in full] + self._write(self._newest(self._load(old)), whole=True)
        if added:
            self.list.write(self.spark.createDataFrame(files, FILES).coalesce(1))
