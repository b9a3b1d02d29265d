"""Best-fit decreasing: documents in fixed-length training windows, with little padding.

A document longer than a window is first cut into full windows; what is left
of it, and every shorter document, stays whole.  Pieces are then placed longest
first, each into the open window that it fills most tightly.  A segment tree
over the remaining capacities finds that window.

Windows with equally much room are alike, so the tree counts them instead of
listing them, and pieces of one length are placed together.  The plan thus
depends on how many pieces there are of each length, not on the corpus: it is
a short list of runs, and every piece finds its place by a join.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.tables import small, stored

#: How byte-level BPE vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
ROWS = 200


@lru_cache(maxsize=1)
def byte_encoding(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file (a token in base64 and its id on each line); the next free id ends a text."""
    with open(ranks, "rb") as lines:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def token_windows(docs: DataFrame, ranks: str, capacity: int, end_id: int = 0,
                  text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Token ids of every text, closed with ``end_id`` and cut into full windows and a rest.

    ``chunk`` and ``nth`` number the pieces of one length within each task.
    """
    kind = docs.schema[id_].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, chunk, seen = byte_encoding(ranks), TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                rows = []
                for row, value in enumerate(part.column(1).to_pylist()):
                    ids = np.append(encoding.encode_to_numpy(value or "", allowed_special="all"), end_id).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        cut = ids[start:start + capacity]
                        rows.append((row, start, len(cut), len(ids), cut.tobytes(), seen[len(cut)]))
                        seen[len(cut)] += 1
                row, start, length, total, data, nth = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(total, pa.int64()),
                     pa.array(data, pa.binary()), pa.array([chunk] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                    [id_, "start", "length", "doc_tokens", "ids", "chunk", "nth"])

    return docs.select(id_, text).mapInArrow(
        run, f"`{id_}` {kind}, start long, length long, doc_tokens long, ids binary, chunk int, nth long")


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)  # how many runs of windows lie below each node
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node //= 2

    def push(self, room: int, first: int, many: int) -> None:
        """``many`` windows from number ``first`` on have ``room`` left."""
        if room and many:
            self.runs[room].append((first, many))
            self._add(room, 1)

    def pop(self, room: int) -> tuple[int, int]:
        self._add(room, -1)
        return self.runs[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length``, or None if no open window has it."""
        node = length + self.leaves
        if self.count[node]:
            return length
        while node > 1:  # climb until a subtree to the right holds windows
            if node % 2 == 0 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.count[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (length, first, last, window, each, at) that place ``counts`` pieces of each length.

    Piece ``first + i`` of a length goes to window ``window + i // each``, at
    offset ``at + (i % each) * length``.  The result is that of placing pieces
    one by one: the tightest window stays the tightest until it is too full.
    """
    windows, opened, runs = OpenWindows(capacity), 0, []
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = windows.tightest(length)
            if room is None:
                room, first = capacity, opened
                many = -(-(total - placed) // (capacity // length))
                opened += many
            else:
                first, many = windows.pop(room)
            each = min(room // length, total - placed)
            used = min(many, (total - placed) // each)
            runs.append((length, placed, placed + used * each - 1, first, each, capacity - room))
            placed += used * each
            windows.push(room - each * length, first, used)
            windows.push(room, first + used, many - used)
    return runs


def pack_windows(docs: DataFrame, ranks: str, capacity: int = 1024, end_id: int = 0,
                 text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Place all texts in windows of ``capacity`` tokens by best-fit decreasing.

    One row per piece: the id, start (tokens of the document before it),
    length, doc_tokens (tokens of the whole document), ids (little-endian
    unsigned 32-bit numbers), sequence_id and offset (place in the window,
    gapless from 0).  A null or empty text is the closing token alone.  Rows
    with a null or repeated id are packed like all others; an empty table gives
    an empty result.  Other columns of ``docs`` are not carried along.
    """
    pieces = stored(token_windows(docs, ranks, capacity, end_id, text, id_), "token-windows")
    counted = stored(pieces.groupBy("length", "chunk").count(), "window-counts")
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    runs = docs.sparkSession.createDataFrame(plan(totals, capacity), "_length long, first long, last long, window long, each long, at long")
    numbered = pieces.join(small(starts, counted.count(), 24), ["length", "chunk"]).withColumn("_n", F.col("before") + F.col("nth"))
    # The plan has a few runs per length: its size depends on the capacity alone.
    placed = numbered.join(F.broadcast(runs), (F.col("length") == F.col("_length")) & F.col("_n").between(F.col("first"), F.col("last")))
    step = F.col("_n") - F.col("first")
    return placed.select(id_, "start", "length", "doc_tokens", "ids",
                         (F.col("window") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
                         (F.col("at") + step % F.col("each") * F.col("length")).cast("long").alias("offset"))


def training_sequences(pieces: DataFrame, capacity: int = 1024, pad_id: int = 0) -> DataFrame:
    """The windows themselves: sequence_id, n_tokens and ids, padded with ``pad_id`` to ``capacity``.

    A window filled to a power of two keeps its length, as such shapes need no
    padding.  A window holds at most ``capacity`` tokens, so no group is large.
    """
    held = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"), F.sum("length").alias("n_tokens"))
    hexed = F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")
    width = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(F.lit(capacity)).cast("int")
    pad = pad_id.to_bytes(4, "little").hex().upper()
    return held.select("sequence_id", "n_tokens", F.unhex(F.rpad(hexed, width * 8, pad)).alias("ids"))
