"""Documents that share most of their word shingles, joined exactly.

Two sets can only reach the wanted similarity if, under any order of all
shingles, they share one of their first few (their prefix).  That holds for
every order at once, so candidates must meet in the prefixes of several
orders before their texts are compared.

Shingles of passages that very many documents hold would make huge groups.
A counting sketch over all documents finds them, and every order puts them
last.  Documents made up mostly of such shingles are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.components import components
from civicpulse.llm.tables import small, stored
from civicpulse.llm.words import mix, runs, word_hashes

WORDS = 5
SKETCH_BITS = 23
SLICES = 64
COMMON = 20
BLOCK = 1500
_ORDERS = [np.uint64(n) for n in (0, 0xA5A5A5A5A5A5A5A5, 0x3C3C3C3C3C3C3C3C)]


def shingles(text: bytes) -> np.ndarray:
    """A text's distinct shingles as sorted 64-bit hashes."""
    return np.unique(runs(word_hashes(text), WORDS))


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` of their union in common."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(a) + len(b) - both)


def _batches(function: Callable[[pa.RecordBatch], pa.RecordBatch | None]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out
    return run


def _texts(batch: pa.RecordBatch, column: str | int) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def common_counters(docs: DataFrame, text: str) -> np.ndarray:
    """Marks the sketch cells that hold a shingle of unusually many documents.

    Every shingle of every document counts.  The sketch has a fixed size; a
    cell stands out when it is above the mean of all cells by ``COMMON``, or
    by six standard deviations where chance alone makes large counts.
    """
    cells = 1 << SKETCH_BITS
    width = cells // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(cells, dtype=np.uint16)
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                found = np.concatenate([shingles(t) for t in _texts(batch.slice(start, 2000), 0)]) & np.uint64(cells - 1)
                cell, times = np.unique(found, return_counts=True)
                counts[cell] = np.minimum(counts[cell] + times, 60_000)
        used = [i for i in range(SLICES) if counts[i * width:(i + 1) * width].any()]
        # Few cells of a task exceed a byte; larger counts are passed on as 255, which is common enough.
        parts = [np.minimum(counts[i * width:(i + 1) * width], 255).astype(np.uint8).tobytes() for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(key: tuple, group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=np.uint32)
        for batch in group:
            for c in batch.column("counts").to_pylist():
                total += np.frombuffer(c, dtype=np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "counts"])

    parts = docs.select(text).mapInArrow(count, "slice int, counts binary").groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()
    counts = np.zeros(cells, dtype=np.uint32)
    for r in parts:
        counts[r["slice"] * width:(r["slice"] + 1) * width] = np.frombuffer(r["counts"], dtype=np.uint32)
    return counts > counts.mean() + max(COMMON, 6 * counts.mean() ** 0.5)


def _prefix(found: np.ndarray, common: np.ndarray, order: np.uint64, percent: int) -> np.ndarray:
    """First shingles under one order, as many as a linked set must meet."""
    length = len(found) - -(-percent * len(found) // 100) + 1
    rare = found[~common[(found & np.uint64(len(common) - 1)).astype(np.int64)]]
    keys = mix(rare ^ order)
    return np.partition(keys, length - 1)[:length] if len(keys) > length else keys


def _meet(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of documents with a prefix shingle in common, from rows sorted by (order, key)."""
    rest: list[np.ndarray] | None = None

    def pairs(order: np.ndarray, key: np.ndarray, id_: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        found, step, rows = [], 1, np.arange(len(key))
        while len(rows := rows[rows + step < len(key)]):
            rows = rows[(key[rows] == key[rows + step]) & (order[rows] == order[rows + step])]
            other = rows + step
            fits = 100 * np.minimum(n[rows], n[other]) >= percent * np.maximum(n[rows], n[other])
            i, j = rows[fits], other[fits]
            found.append(np.stack([np.minimum(id_[i], id_[j]), np.maximum(id_[i], id_[j]), order[i]]))
            step += 1
        a, b, o = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((3, 0), dtype=np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(o, pa.int64())], ["a", "b", "order"])

    for batch in batches:
        now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            now = [np.concatenate(x) for x in zip(rest, now)]
        last = int(np.searchsorted(now[1], now[1][-1])) if len(now[1]) and (now[0] == now[0][-1]).all() else len(now[1]) - int(
            ((now[1][::-1] == now[1][-1]) & (now[0][::-1] == now[0][-1])).cumprod().sum()) if len(now[1]) else 0
        yield pairs(*(c[:last] for c in now))
        rest = [c[last:] for c in now]
    if rest is not None:
        yield pairs(*rest)


def _candidates(tokens: DataFrame, percent: int) -> DataFrame:
    """(a, b, order) for documents that meet under an order; ``tokens`` has (order, key, id, n)."""
    return (tokens.repartition(int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")), "order", "key")
            .sortWithinPartitions("order", "key").mapInArrow(lambda b: _meet(b, percent), "a long, b long, order long"))


def _mostly_common(docs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Links among documents made up mostly of common shingles, compared block by block.

    Sizes of linked sets differ little, so a document meets its own size class
    and the next; large classes are split into blocks that meet pairwise.
    """
    classes = {r["level"]: r["n"] for r in sizes.groupBy("level").agg(F.count("*").alias("n")).collect()}
    if not classes:
        return docs.sparkSession.createDataFrame([], "a long, b long")
    # A level is a power of 1.25, so this is a short list whatever the table size.
    blocks = {level: -(-(n + classes.get(level + 1, 0)) // BLOCK) for level, n in classes.items()} | {
        level - 1: -(-(n + classes.get(level - 1, 0)) // BLOCK) for level, n in classes.items()}
    split = F.create_map(*[F.lit(x) for item in blocks.items() for x in item])
    at = sizes.withColumn("meeting", F.explode(F.array("level", F.col("level") - 1))).withColumn("blocks", split[F.col("meeting")])
    at = at.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    at = at.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = at.select("id", "meeting", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [shingles(t or b"") for t in table["text"].cast(pa.binary()).to_pylist()]
        n = np.array([len(s) for s in sets])
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), n)
        both = np.zeros((len(sets), len(sets)), dtype=np.float32)
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        # Shingles of few documents count pair by pair, those of many as matrix products.
        often = np.bincount(column)[column] > 48
        rare, of = column[~often], row[~often]
        left, step = np.arange(len(rare)), 1
        while len(left := left[left + step < len(rare)]):
            left = left[rare[left] == rare[left + step]]
            np.add.at(both, (of[left], of[left + step]), 1)
            step += 1
        both += both.T
        column, row = np.unique(column[often], return_inverse=True)[1], row[often]
        for start in range(0, int(column.max(initial=-1)) + 1, 2000):
            part = slice(*np.searchsorted(column, [start, start + 2000]))
            held = np.zeros((len(sets), 2000), dtype=np.float32)
            held[row[part], column[part] - start] = 1
            both += held @ held.T
        near = 100 * both >= percent * (n[:, None] + n[None, :] - both)
        near &= both > 0
        # One link per document to the smallest one it reaches here keeps all that is connected.
        least = ids.copy()
        while True:
            new = np.minimum(least, np.where(near, least[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (new == least).all():
                break
            least = new
        return pa.table({"a": least, "b": ids})

    # The same document may meet several blocks; its text moves once for each.
    return (docs.join(small(cells, sum(classes.values()) * 2 * max(blocks.values()), 40), "id")
            .groupBy("meeting", "x", "y").applyInArrow(compare, "a long, b long").where("a <> b").distinct())


def similar_documents(docs: DataFrame, percent: int = 80, text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Group documents whose sets of 5-word shingles are at least ``percent`` alike.

    Returns the id, n_shingles (size of its set; a text of fewer words is one
    shingle) and component_id: the smallest id reachable over links.  Null and
    empty texts have no shingles and no links.  Ids are whole numbers without
    nulls; rows with the same id get the same component.  The result holds
    every link, however many copies a text has: equal sets are compared once.
    """
    whole = docs.select(F.col(id_).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    context = docs.sparkSession.sparkContext
    common = context.broadcast(common_counters(whole, "text"))

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, print_, heavy, tokens = [], [], [], []
        for t in _texts(batch, 1):
            s = shingles(t)
            frequent = int(common.value[(s & np.uint64(len(common.value) - 1)).astype(np.int64)].sum())
            length = len(s) - -(-percent * len(s) // 100) + 1
            n.append(len(s))
            print_.append(xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63))
            # Two prefixes bound the rare shingles of any set linked to one whose own prefix runs out of them.
            heavy.append(len(s) > 0 and len(s) - frequent <= (1 + 100 / percent) * length + 2)
            tokens.append(_prefix(s, common.value, _ORDERS[0], percent).view(np.int64) if len(s) else None)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int32()), pa.array(print_, pa.int64()), pa.array(heavy),
                                           pa.array(tokens, pa.list_(pa.int64()))], ["id", "n", "print", "heavy", "tokens"])

    sets = stored(whole.mapInArrow(_batches(describe), "id long, n int, print long, heavy boolean, tokens array<long>"), "shingle-sets")
    groups = stored(sets.where("n > 0").groupBy("print", "n").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
                    .drop("copies"), "equal-sets")
    equal = small(groups, groups.count(), 40)
    first = F.coalesce("first", "id")
    distinct = sets.where("n > 0").join(equal, ["print", "n"], "left").where(first == F.col("id"))

    tokens = distinct.select(F.lit(0).alias("order"), F.explode("tokens").alias("key"), "id", "n")
    pairs = stored(_candidates(tokens, percent).select("a", "b").distinct(), "candidates")
    asked = stored(pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct(), "candidate-ids")
    wanted = small(asked, asked.count(), 16)

    def other_orders(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(i, k, len(s), _prefix(s, common.value, _ORDERS[k], percent).view(np.int64))
                for i, t in zip(batch.column(0).to_pylist(), _texts(batch, 1)) for s in [shingles(t)] for k in (1, 2)]
        i, k, n, keys = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(i, pa.int64()), pa.array(k, pa.int32()), pa.array(n, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
                                          ["id", "order", "n", "keys"])

    more = (whole.join(wanted, "id").mapInArrow(_batches(other_orders), "id long, order int, n int, keys array<long>")
            .select("order", F.explode("keys").alias("key"), "id", "n"))
    met = _candidates(more, percent).distinct().groupBy("a", "b").count().where("count = 2").drop("count")
    meeting = stored(met.join(pairs, ["a", "b"], "left_semi"), "filtered-candidates")

    def verify(batch: pa.RecordBatch) -> pa.RecordBatch:
        near = [linked(shingles(a), shingles(b), percent) for a, b in zip(_texts(batch, 2), _texts(batch, 3))]
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))

    ends = stored(meeting.select(F.col("a").alias("id")).union(meeting.select(F.col("b").alias("id"))).distinct(), "compared-ids")
    texts = whole.join(small(ends, ends.count(), 16), "id")
    side = meeting.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    links = side.select("a", "b", "text_a", "text_b").mapInArrow(_batches(verify), "a long, b long")

    heavy = distinct.where("heavy").select("id", F.floor(F.log(F.col("n")) / np.log(100 / percent)).cast("int").alias("level"))
    heavy_links = _mostly_common(whole, stored(heavy, "mostly-common"), percent)
    joined = components(links.union(heavy_links)).withColumnRenamed("id", "first")
    known = stored(joined, "components")
    return (sets.join(equal, ["print", "n"], "left").select("id", "n", first.alias("first"))
            .join(small(known, known.count(), 24), "first", "left")
            .select(F.col("id").alias(id_), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")))
