"""Best-fit packing of tokenised documents into fixed-length sequences.

Only lengths matter for packing, and there are at most ``capacity`` of them.
So the plan is made from the number of pieces of each length: pieces above a
third of the capacity meet at most one partner of that kind, the largest that
fits; all smaller ones go, longest first, where they leave the smallest gap.
The plan is a short list of runs (the pieces numbered from..to of one length
go to consecutive sequences), and every piece finds its run by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicpulse.llm.tables import small, stored

CACHED_WORDS = 900_000
MARKS = b".,:;!?|*%$#&)"
PLAN_FIELDS = "length int, first long, last long, sequence long, each long, at long"


class WordIds(dict):
    """Token ids of a word as little-endian 32-bit numbers, kept for the next time it occurs.

    For tokenizers that ignore letter case and whose tokens never cross white
    space: a text's ids are then those of its lower-cased words in turn.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        names = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, dtype=bool)
        self.ends[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def __missing__(self, word: bytes) -> bytes:
        data = np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = data
        return data

    def learn(self, words: set[bytes]) -> None:
        """Encode many new words in one call.

        Letters and the marks that follow them are separate tokens, so only
        runs of letters are encoded; each ends with a word-end token.  All
        other words are left to be encoded when they are asked for.
        """
        if len(self) > CACHED_WORDS:
            self.clear()
        stems = {w: w.rstrip(MARKS) for w in words if len(w) <= 64}
        plain = [s for s in {s.decode() for s in set(stems.values()) - self.keys()} if s.isalpha()]
        if plain:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, dtype="<u4")
            stops = (np.flatnonzero(self.ends[ids]) * 4 + 4).tolist()
            if len(stops) == len(plain):
                data, start = ids.tobytes(), 0
                for word, stop in zip(plain, stops):
                    self[word.encode()] = data[start:stop]
                    start = stop
        for word, stem in stems.items():
            if len(stem) < len(word) and stem in self and stem.decode()[-1].isalpha():
                self[word] = self[stem] + self[word[len(stem):]]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Letter case doesn't matter but in the names of special tokens.
        split = [(t if b"<" in t else t.lower()).split() for t in texts]
        found = [list(map(self.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(row) if ids is None] if None in row else () for row in found]
        self.learn({words[i] for words, gap in zip(split, gaps) for i in gap})
        for words, row, gap in zip(split, found, gaps):
            for i in gap:
                row[i] = self[words[i]]
        return [b"".join(row) for row in found]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Tokenise every text, close it with ``end_id`` and cut what is longer than ``capacity``.

    ``chunk`` and ``nth`` number the pieces of one length within each task.
    """
    kind = docs.schema[id_].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, chunk, seen = _word_ids(tokenizer), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
                rows = []
                for row, ids in enumerate(words.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at:at + 4 * capacity]
                        n = len(cut) // 4
                        rows.append((row, piece, at // 4, n, cut, seen[n]))
                        seen[n] += 1
                row, piece, at, n, cut, nth = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(at, pa.int64()), pa.array(n, pa.int32()),
                     pa.array(cut, pa.binary()), pa.array([chunk] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                    [id_, "piece", "start", "length", "ids", "chunk", "nth"])

    return docs.select(id_, text).mapInArrow(
        run, f"`{id_}` {kind}, piece int, start long, length int, ids binary, chunk int, nth long")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first, last, sequence, each, at) that pack ``counts`` pieces of each length.

    Piece ``first + i`` of a length goes to sequence ``sequence + i // each``,
    at offset ``at + (i % each) * length``.
    """
    runs, left, opened = [], dict(counts), 0
    done = dict.fromkeys(counts, 0)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: (first sequence, how many)

    def put(length: int, many: int, sequence: int, each: int, at: int) -> None:
        runs.append((length, done[length], done[length] + many - 1, sequence, each, at))
        done[length] += many
        left[length] -= many

    large = [n for n in sorted(counts, reverse=True) if 3 * n > capacity]
    for n in large:
        for partner in [p for p in large if p <= min(n, capacity - n)]:
            pairs = left[n] // 2 if partner == n else min(left[n], left[partner])
            if pairs:
                if partner == n:
                    put(n, 2 * pairs, opened, 2, 0)
                else:
                    put(n, pairs, opened, 1, 0)
                    put(partner, pairs, opened, 1, n)
                gaps[capacity - n - partner].append((opened, pairs))
                opened += pairs
        if left[n]:
            gaps[capacity - n].append((opened, left[n]))
            opened += left[n]
            put(n, left[n], opened - left[n], 1, 0)
    for n in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        gap = n
        while left[n]:
            while gap < capacity and not gaps[gap]:
                gap += 1
            if not gaps[gap]:  # nothing open fits: new sequences
                many = -(-left[n] // (capacity // n))
                gaps[capacity].append((opened, many))
                opened += many
            sequence, many = gaps[gap].pop()
            each = min(gap // n, left[n])
            used = min(many, left[n] // each)
            put(n, used * each, sequence, each, capacity - gap)
            gaps[gap - each * n].append((sequence, used))
            if used < many:
                gaps[gap].append((sequence + used, many - used))
    return runs


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
         text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Pack all texts into as few sequences of ``capacity`` tokens as best fit finds.

    One row per piece: the id, piece (from 0), start (tokens of the document
    before it), length, ids (little-endian unsigned 32-bit numbers),
    sequence_id and offset (place in the sequence, gapless from 0).  A null or
    empty text is the closing token alone.  Rows with a null or repeated id are
    packed like all others.  Other columns of ``docs`` are not carried along.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, text, id_), "token-pieces")
    counted = stored(pieces.groupBy("length", "chunk").count(), "piece-counts")
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    runs = plan(totals, capacity)
    spark = docs.sparkSession
    planned = spark.createDataFrame(runs, PLAN_FIELDS)
    numbered = (pieces.join(small(starts, counted.count(), 24), ["length", "chunk"])
                .withColumn("_n", F.col("before") + F.col("nth")))
    # The plan has a few runs per length: its size depends on the capacity alone.
    found = numbered.join(F.broadcast(planned.withColumnRenamed("length", "_length")),
                          (F.col("length") == F.col("_length")) & F.col("_n").between(F.col("first"), F.col("last")))
    step = F.col("_n") - F.col("first")
    return found.select(
        id_, "piece", "start", F.col("length").cast("long").alias("length"), "ids",
        (F.col("sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + step % F.col("each") * F.col("length")).cast("long").alias("offset"))
