"""Shards of near-equal bytes, cut by a histogram sort.

Rows are ordered by a key made from a hash of the text and, below it, a hash
of the id.  Each pass counts the exact bytes below candidate boundaries and
narrows every splitter to one cell of the histogram, until the bytes below it
are within the tolerance.  Then the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.tables import small, stored

KEY_BITS = 63
CELL_BITS = 10


def _key(text: str, id_: str) -> Column:
    """Equal texts are neighbours; the last 24 bits tell their copies apart."""
    low = (1 << 24) - 1
    high = (1 << KEY_BITS) - 1 - low
    return F.xxhash64(text).bitwiseAND(F.lit(high)).bitwiseOR(F.xxhash64(id_).bitwiseAND(F.lit(low)))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that start shards 1, 2, ... so that each shard holds its share of ``size``.

    ``keys`` has columns key (below 2**63) and size.  A pass brings at most
    ``shards * 2**CELL_BITS`` counts to the driver, whatever the table size.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    splitters = [0] * (shards - 1)
    # Per open splitter: the cell it lies in and the bytes below that cell.
    open_: dict[int, tuple[int, int]] = {i: (0, 0) for i in range(shards - 1)} if total else {}
    shift = KEY_BITS
    while open_:
        finer = max(0, shift - CELL_BITS)
        inside = keys if shift == KEY_BITS else keys.where(
            F.shiftright("key", shift).isin(sorted({cell for cell, _ in open_.values()})))
        counted = inside.groupBy(F.shiftright("key", finer).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
        cells = sorted((r["cell"], r["bytes"]) for r in counted)
        for i, (parent, below) in list(open_.items()):
            target = total * (i + 1) / shards
            for cell, size in cells:
                if cell >> (shift - finer) != parent:
                    continue
                if below + size >= target:
                    before, after = target - below, below + size - target
                    if min(before, after) <= slack or finer == 0:
                        splitters[i] = (cell if before <= after else cell + 1) << finer
                        del open_[i]
                    else:
                        open_[i] = (cell, below)
                    break
                below += size
        shift = finer
    return splitters


def _shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Binary search for the shard of a key, as one nested expression."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    if splitters[mid] > (1 << KEY_BITS) - 1:
        return _shard_of(key, splitters[:mid], first)
    return F.when(key < splitters[mid], _shard_of(key, splitters[:mid], first)).otherwise(
        _shard_of(key, splitters[mid + 1:], first + mid + 1))


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.01,
                   text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Put every row into one of ``shards`` shards of near-equal size.

    Adds size (UTF-8 bytes of the text plus 1; a null text counts 0 bytes),
    shard, and slot (gapless from 0 in each shard).  Existing columns of these
    names are replaced, all others stay.  Shard sizes differ from the mean by
    ``tolerance`` of it at most, or by one row where a row is larger than that.
    Equal texts share a shard unless their group is larger than the tolerance
    allows; then it is split by id.  Rows equal in text and id stay together.
    An empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    keys = stored(docs.select(_key(text, id_).alias("key"), size.alias("size")), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    # Slots are numbered in several independent parts of each shard.
    parts = -(-4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    place = [_shard_of(F.col("key"), splitters).cast("int").alias("shard"),
             F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("_part")]
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keys.select(*place).groupBy("shard", "_part").count()
              .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("size", "shard", "slot")]).alias("_row"),
                       _key(text, id_).alias("key"), size.alias("size"))
    order = Window.partitionBy("shard", "_part").orderBy("key")
    return (rows.select("_row", "key", "size", *place)
            .withColumn("_nth", F.row_number().over(order))
            .join(small(starts, parts * shards, 32), ["shard", "_part"])
            .select("_row.*", "size", "shard", (F.col("_start") + F.col("_nth") - 1).alias("slot")))
