"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Candidates are stored along a Hilbert curve, so that neighbours in space share
a Parquet block.  A zone map holds the smallest and largest value of every
dimension in each block.  Interval arithmetic on it bounds the scores that an
anchor can have in a block, and only blocks whose bounds meet one of the
anchors' score windows are read.  The same bounds, taken of the rows at hand,
spare most scores within a block where the data are clustered.

Anchors are searched for in portions that fit in every executor's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.tables import stored
from civicpulse.session import scratch_path

CURVE_BITS = 3
BLOCK_ROWS = 4096
#: There are never more blocks than this, so their zone map is small; blocks grow instead.
MOST_BLOCKS = 4096
#: Bytes of anchors searched for in one pass over the blocks.
PORTION_BYTES = 16 << 20
RUN_ROWS, RUN_ANCHORS = 1024, 512
NOTHING, ANYTHING = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place of each row of ``points`` (whole numbers below ``2**bits``) along a Hilbert curve, as bytes that sort alike."""
    x = points.astype(np.uint32).T.copy()
    for shift in range(bits - 1, 0, -1):  # turn and mirror each cell into the pose of its parent
        low = np.uint32((1 << shift) - 1)
        for axis in x:
            high = (axis >> np.uint32(shift)) & np.uint32(1) == 1
            swap = np.where(high, np.uint32(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)  # Gray code over the dimensions
    flip = np.zeros(x.shape[1], dtype=np.uint32)
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint32(shift)) & np.uint32(1) == 1, np.uint32((1 << shift) - 1), np.uint32(0))
    x ^= flip
    planes = [(x >> np.uint32(shift)) & np.uint32(1) for shift in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def bounds(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each point with any vector between ``low`` and ``high`` (one box a row)."""
    up, down = np.maximum(points, 0), np.minimum(points, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    slack = 1e-9 * (np.abs(points) @ np.maximum(np.abs(low), np.abs(high)).T)  # for sums that doubles can't hold exactly
    return least - slack, most + slack


@dataclass
class Search:
    """Anchors with score windows; each window asks for the ``k`` best rows in it.

    ``same`` asks for rows of the anchor's label, otherwise for those of others.
    With ``home``, an anchor only looks at rows of its own block.
    """

    ids: np.ndarray
    labels: np.ndarray
    blocks: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    k: int
    same: bool
    home: bool = False

    def wanted(self, low: np.ndarray, high: np.ndarray, part: slice = slice(None)) -> np.ndarray:
        """For each anchor and box: whether a score in the box can lie in one of the anchor's windows."""
        least, most = bounds(self.points[part].astype(np.float64), low.astype(np.float64), high.astype(np.float64))
        meets = (most[:, None, :] >= self.low[part, :, None]) & (least[:, None, :] <= self.high[part, :, None])
        return np.any(meets & (self.low <= self.high)[part, :, None], axis=1)

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of one task's blocks: (anchor, window, id, score), anchors by position."""
        n, windows = self.low.shape
        score = np.full((n * windows, self.k), NOTHING, dtype=np.int64)
        who = np.zeros((n * windows, self.k), dtype=np.int64)
        floor = self.low.copy()  # rises to the worst of the k best scores found
        largest = float(np.abs(self.points).max(initial=1)) * self.points.shape[1]
        for batch in batches:
            block, ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            rows = batch.column(3).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            kind = np.float64 if largest * float(np.abs(rows).max(initial=1)) < 2 ** 53 else np.int64
            for i in range(0, len(rows), RUN_ROWS):
                part = slice(i, i + RUN_ROWS)
                near = self.wanted(rows[part].min(axis=0)[None], rows[part].max(axis=0)[None])[:, 0]
                if self.home:
                    near &= np.isin(self.blocks, block[part])
                for at in np.array_split(np.flatnonzero(near), -(-int(near.sum()) // RUN_ANCHORS) or 1):
                    found = (self.points[at].astype(kind) @ rows[part].astype(kind).T).astype(np.int64)
                    a, r = np.nonzero((found >= floor[at].min(axis=1)[:, None]) & (found <= self.high[at].max(axis=1)[:, None]))
                    value, a = found[a, r], at[a]
                    ok = (self.ids[a] != ids[part][r]) & ((self.labels[a] == labels[part][r]) == self.same)
                    if self.home:
                        ok &= self.blocks[a] == block[part][r]
                    a, r, value = a[ok], r[ok], value[ok]
                    hit, w = np.nonzero((value[:, None] >= floor[a]) & (value[:, None] <= self.high[a]))
                    self._merge(score, who, a[hit] * windows + w, value[hit], ids[part][r[hit]])
                    floor[at] = np.maximum(self.low[at], score[:, -1].reshape(n, windows)[at])
        place, nth = np.nonzero(score != NOTHING)
        yield pa.RecordBatch.from_arrays([pa.array(place // windows), pa.array(place % windows), pa.array(who[place, nth]), pa.array(score[place, nth])],
                                         ["anchor", "window", "id", "score"])

    def _merge(self, score: np.ndarray, who: np.ndarray, place: np.ndarray, value: np.ndarray, ids: np.ndarray) -> None:
        """Put new rows among the k best of their window: higher scores first, then smaller ids."""
        touched = np.unique(place)
        place = np.concatenate([np.repeat(touched, self.k), place])
        value, ids = np.concatenate([score[touched].ravel(), value]), np.concatenate([who[touched].ravel(), ids])
        order = np.lexsort((ids, -np.maximum(value, NOTHING + 1), place))
        first = np.searchsorted(place[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        score[touched], who[touched] = value[best], ids[best]


def hilbert_blocks(vectors: DataFrame, dimensions: int, largest: int, n_blocks: int) -> DataFrame:
    """Write (id, label, vector, anchor) along the curve, one partition folder per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dimensions)
            cells = np.clip((points + float(largest)) * (1 << CURVE_BITS) / (2.0 * largest + 1), 0, (1 << CURVE_BITS) - 1)
            yield batch.append_column("key", pa.array([k.tobytes() for k in hilbert_keys(cells)], pa.binary()))

    path = scratch_path(vectors.sparkSession, "hilbert-blocks")
    # The id below the key spreads many equal vectors over several blocks.
    (vectors.mapInArrow(run, "id long, label long, anchor boolean, vector array<long>, key binary")
     .repartitionByRange(n_blocks, "key", "id").sortWithinPartitions("key", "id").drop("key")
     .withColumn("block", F.spark_partition_id()).write.partitionBy("block").parquet(path))
    return vectors.sparkSession.read.schema("id long, label long, anchor boolean, vector array<long>, block int").parquet(path)


def zone_map(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every block with the least and greatest value of each dimension in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zones: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            block = batch.column(0).to_numpy()
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            for b in np.unique(block).tolist():
                own = rows[block == b]
                low, high = zones.get(b, (own[0], own[0]))
                zones[b] = np.minimum(low, own.min(axis=0)), np.maximum(high, own.max(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(list(zones), pa.int64())] + [pa.array([z[i].tolist() for z in zones.values()], pa.list_(pa.int64())) for i in (0, 1)],
                                         ["block", "low", "high"])

    # One row per task and block: the number of blocks is bounded.
    found = blocks.select("block", "vector").mapInArrow(run, "block long, low array<long>, high array<long>").collect()
    at, low, high = (_array(found, name) for name in ("block", "low", "high"))
    names = np.unique(at)
    return names, np.array([low[at == b].min(axis=0) for b in names]), np.array([high[at == b].max(axis=0) for b in names])


def _array(rows: list, name: str) -> np.ndarray:
    return np.array([r[name] for r in rows], dtype=np.int64)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """The hardest negatives for every anchor and each of its positives.

    ``vector`` holds whole numbers, and a row's score is its inner product with
    the anchor; ties go to the smaller id.  Anchors are the rows for which
    ``anchor`` holds.  An anchor's positives are its best other rows of the same
    label; a positive's negatives are the best rows of other labels that score
    at least ``least_percent`` of the positive's score and no more than it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null id, label, vector or component take no
    part; a shorter vector counts as if filled up with zeros.  A row is never
    paired with its own id; an anchor row that occurs twice gives its rows twice.
    Positives without negatives, and an empty table, give no rows.
    """
    usable = F.col(id_).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    rows = stored(vectors.where(usable).select(
        F.col(id_).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.transform(vector, lambda x: x.cast("long")).alias("vector")), "usable-vectors")
    total, width, largest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    spark, none = vectors.sparkSession, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width:
        return spark.createDataFrame([], none)
    filled = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    blocks = hilbert_blocks(filled, width, largest, min(MOST_BLOCKS, -(-total // BLOCK_ROWS)))
    zones, low, high = zone_map(blocks)

    def search(asked: Search) -> DataFrame:
        """The k best rows of every window, from the blocks whose bounds meet one."""
        if asked.home:
            chosen = np.unique(asked.blocks)
        else:
            parts = range(0, len(asked.ids), RUN_ANCHORS)
            chosen = zones[np.any([asked.wanted(low, high, slice(i, i + RUN_ANCHORS)).any(axis=0) for i in parts], axis=0)]
        shared = spark.sparkContext.broadcast(asked)
        found = (blocks.where(F.col("block").isin(chosen.tolist())).select("block", "id", "label", "vector")
                 .mapInArrow(lambda batches: shared.value.run(batches), "anchor long, window long, id long, score long"))
        best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= asked.k)

    anchors = stored(blocks.where("anchor").select("id", "label", "block", "vector"), "anchors")
    portions = -(-anchors.count() * width * 8 // PORTION_BYTES)
    if portions > 1:  # neighbours on the curve want the same blocks
        anchors = stored(anchors.repartitionByRange(portions, "block", "id").withColumn("portion", F.spark_partition_id()), "anchor-portions")
    else:
        anchors = anchors.withColumn("portion", F.lit(0))
    out = spark.createDataFrame([], none)
    for (portion,) in anchors.select("portion").distinct().orderBy("portion").collect():
        asked = anchors.where(F.col("portion") == portion).collect()
        n = len(asked)
        of = [_array(asked, name) for name in ("id", "label", "block", "vector")]
        least, most = np.full((n, 1), NOTHING + 1), np.full((n, 1), ANYTHING)
        first = search(Search(*of, least, most, positives, True, home=True)).where(F.col("rank") == positives).collect()
        least[_array(first, "anchor"), 0] = _array(first, "score")
        found = search(Search(*of, least, most, positives, True)).collect()
        at, nth, score, who = (_array(found, name) for name in ("anchor", "rank", "score", "id"))
        nth -= 1
        least, most = np.full((n, positives), ANYTHING), np.full((n, positives), NOTHING)  # empty windows
        share = -(-score * least_percent // 100)
        some = share <= score
        least[at[some], nth[some]], most[at[some], nth[some]] = share[some], score[some]
        hard = search(Search(*of, least, most, negatives, False))
        pairs = spark.createDataFrame(pa.table({"anchor": at, "window": nth, "anchor_id": of[0][at], "positive_id": who, "positive_score": score}))
        out = out.union(stored(hard.join(F.broadcast(pairs), ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    return out
