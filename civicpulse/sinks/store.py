"""A keyed table kept as numbered, immutable versions in one folder.

Each write produces a complete new version ``v=<n>`` next to the old ones.
Spark's committer marks a finished version with ``_SUCCESS``; readers use the
newest finished version, so a failed or interrupted write leaves the previous
version readable.  Upserts read the current version, replace the rows of the
keys they bring, and write the result as the next version, which makes them
idempotent: writing the same rows again yields an equal table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedStore:
    """The store in ``path``.

    With ``keep``, versions that this object wrote itself are removed once that
    many newer ones exist; versions it found stay.
    """

    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet", keep: int | None = None):
        self.keep = keep
        self._own: list[int] = []
        self.spark = spark
        self.path = path.rstrip("/")
        self.fmt = fmt
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        found = []
        for st in self._fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                if self._fs.exists(self._Path(st.getPath(), "_SUCCESS")):
                    found.append(int(name[2:]))
        return sorted(found)

    def _all_versions(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        return sorted(int(st.getPath().getName()[2:]) for st in self._fs.listStatus(root)
                      if st.getPath().getName().startswith("v=") and st.getPath().getName()[2:].isdigit())

    def current_version(self) -> int | None:
        v = self._versions()
        return v[-1] if v else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        return self.spark.read.format(self.fmt).load(f"{self.path}/v={v:06d}")

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        existing = self._all_versions()
        nxt = (existing[-1] + 1) if existing else 1
        df.write.format(self.fmt).mode("errorifexists").save(f"{self.path}/v={nxt:06d}")
        self._own.append(nxt)
        while self.keep and len(self._own) > self.keep:
            self._fs.delete(self._Path(f"{self.path}/v={self._own.pop(0):06d}"), True)
        return nxt

    def upsert(self, rows: DataFrame, keys: list[str]) -> int:
        """Replace the stored rows of the keys in ``rows`` and add new keys."""
        current = self.read()
        if current is None:
            merged = rows
        else:
            kept = current.join(rows.select(*keys).distinct(), keys, "left_anti")
            merged = kept.unionByName(rows.select(*current.columns))
        return self.write(merged)
