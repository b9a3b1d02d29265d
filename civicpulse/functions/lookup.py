"""Small key/value tables held inside the query plan.

A lexicon or contraction table is small and fixed, so it travels with the
plan as one constant and every lookup happens in the row that needs it: no
join, no shuffle.  A Spark map constant is searched linearly, so the entries
are spread over an array of maps by a hash of the key; a lookup is one hash,
one array access and a few comparisons, whatever the table size.

Building the constant brings the table to the driver, so it is only done up
to ``max_entries`` rows; a larger table raises :class:`LookupTooLarge` and the
caller uses a join instead.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.session import reuse

DEFAULT_MAX_ENTRIES = 200_000
MAX_BROADCAST_ROWS = 1_000_000
ENTRIES_PER_BUCKET = 4


class LookupTooLarge(ValueError):
    """The table has more rows than may be held inside the plan."""


class InlineLookup:
    """A constant ``key -> value`` table with hashed lookups on string keys."""

    def __init__(self, buckets: list[dict], value_type: str):
        self.buckets = buckets
        self.n_buckets = len(buckets)
        self.size = sum(len(b) for b in buckets)
        self.value_type = value_type
        self._column = F.from_json(
            F.lit(json.dumps(buckets, ensure_ascii=False)),
            f"array<map<string,{value_type}>>",
        )

    @staticmethod
    def bucket_of(key: Column, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")

    def get(self, key: Column) -> Column:
        """The value stored for ``key``, or null."""
        bucket = F.try_element_at(self._column, InlineLookup.bucket_of(key, self.n_buckets) + 1)
        return F.try_element_at(bucket, key)

    def contains(self, key: Column) -> Column:
        return self.get(key).isNotNull()

    def map_values(self, fn, value_type: str) -> "InlineLookup":
        """The same keys in the same buckets, with each value replaced by ``fn(value)``."""
        return InlineLookup([{k: fn(v) for k, v in b.items()} for b in self.buckets], value_type)

    def entries(self) -> dict:
        """All entries as a dict (the table is small by construction)."""
        out: dict = {}
        for b in self.buckets:
            out.update(b)
        return out


class PrefixedLookup:
    """A lookup whose keys open with a text taken from the row, such as the row's language."""

    def __init__(self, inner: InlineLookup, prefix: Column):
        self.inner, self.prefix = inner, prefix

    def get(self, key: Column) -> Column:
        """The value stored for the row's prefix and ``key``, or null."""
        return self.inner.get(F.concat(self.prefix, key))


def lookup_from_dict(spark, entries: dict, value_type: str) -> InlineLookup:
    """An in-plan lookup from a table written in code (string keys).

    Spark's own key hashes are taken from one constant expression, so the
    buckets match the lookups exactly.
    """
    keys = list(entries)
    if not keys:
        return InlineLookup([{}], value_type)
    hashes = spark.range(1).select(*[F.xxhash64(F.lit(k)).alias(f"h{i}") for i, k in enumerate(keys)]).first()
    n_buckets = max(1, math.ceil(len(keys) / ENTRIES_PER_BUCKET))
    buckets: list[dict] = [{} for _ in range(n_buckets)]
    for i, k in enumerate(keys):
        buckets[hashes[i] % n_buckets][k] = entries[k]
    return InlineLookup(buckets, value_type)


def collect_bounded_values(df: DataFrame, max_entries: int) -> list:
    """The single column of a small table, refusing more than ``max_entries`` rows."""
    rows = df.limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        raise LookupTooLarge(f"table has more than {max_entries} rows")
    return [r[0] for r in rows]


def inline_lookups(specs: list[tuple], max_entries: int = DEFAULT_MAX_ENTRIES) -> list:
    """Hold several two-column tables inside the plan, read in one bounded job.

    ``specs`` lists ``(df, key, value, value_type, combine)``.  The tables are
    read together, each row with Spark's hash of its key and its value as
    JSON text, at most ``max_entries`` rows per table; the buckets are then
    laid out with the same hash Spark uses for lookups.  Null keys are
    ignored.  Keys must be unique unless ``combine(old, new)`` says how to
    merge repeats.  The result holds one :class:`InlineLookup` per table, or
    None where a table has more than ``max_entries`` rows.
    """
    parts = []
    for i, (df, key, value, _, _) in enumerate(specs):
        parts.append(
            df.where(F.col(key).isNotNull())
            .select(F.lit(i).alias("_t"), F.col(key).cast("string").alias("_k"),
                    F.to_json(F.array(F.col(value))).alias("_v"), F.xxhash64(F.col(key)).alias("_h"))
            .limit(max_entries + 1)
        )
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    rows = union.collect()
    out = []
    for i, (_, _, _, value_type, combine) in enumerate(specs):
        mine = [r for r in rows if r["_t"] == i]
        if len(mine) > max_entries:
            out.append(None)
            continue
        merged: dict = {}
        hashes: dict = {}
        for r in mine:
            k, v = r["_k"], json.loads(r["_v"])[0]
            if k in merged:
                if combine is None:
                    raise ValueError(f"repeated lookup key {k!r}")
                v = combine(merged[k], v)
            merged[k] = v
            hashes[k] = r["_h"]
        n_buckets = max(1, math.ceil(len(merged) / ENTRIES_PER_BUCKET))
        buckets: list[dict] = [{} for _ in range(n_buckets)]
        for k, v in merged.items():
            buckets[hashes[k] % n_buckets][k] = v
        out.append(InlineLookup(buckets, value_type))
    return out


def inline_lookup(df: DataFrame, key: str, value: str, value_type: str,
                  max_entries: int = DEFAULT_MAX_ENTRIES, combine=None) -> InlineLookup:
    """Hold one two-column table inside the plan (see :func:`inline_lookups`)."""
    found = inline_lookups([(df, key, value, value_type, combine)], max_entries)[0]
    if found is None:
        raise LookupTooLarge(f"lookup table has more than {max_entries} rows")
    return found


def broadcast_counted(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A table of short rows for a join: computed once, counted, and broadcast if it has at most ``max_rows`` rows."""
    held = reuse(df)
    return F.broadcast(held) if held.count() <= max_rows else held
