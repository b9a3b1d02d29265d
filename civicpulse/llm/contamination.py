"""Benchmark items inside documents, even when slightly edited.

An item may have up to ``n // 20`` edits.  It is cut into one piece more than
that, so every edited copy holds at least one piece unchanged.  Where a piece
occurs in a document, the exact edit distance of the whole item decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 16
SLICE_BYTES = 16 << 20
_BLANKS = bytes(32 if c in b"\t\n\x0b\x0c\r" else c for c in range(256))
_ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def plain(text: str) -> bytes:
    """Text as compared: lower-cased character by character, every white space a blank."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lower.encode().translate(_BLANKS)


def _grams(data: bytes, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from every position; widths are powers of two up to 16."""
    n = len(data) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    if width == GRAM:
        eight = np.ndarray(n + 8, dtype="<u8", buffer=data, strides=(1,))
        x = eight[:n] * _ODD[0] + eight[8:] * _ODD[1]
    else:
        x = np.ndarray(n, dtype=f"<u{width}", buffer=data, strides=(1,)).astype(np.uint64) * _ODD[0]
    return x ^ (x >> np.uint64(29))


def nearest(item: bytes, window: bytes) -> tuple[int, int]:
    """Fewest edits that turn the item into some part of the window, and where that part ends."""
    size = len(item)
    full, top = (1 << size) - 1, size - 1
    where: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    up, down, edits = full, 0, size
    best = (size, 0)
    for end, c in enumerate(window, 1):
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | (full & ~(across | up)), up & across
        edits += (more >> top & 1) - (less >> top & 1)
        more, less = more << 1 & full, less << 1 & full
        same |= down
        up, down = less | (full & ~(same | more)), more & same
        best = min(best, (edits, end))
    return best


class Pieces:
    """Pieces of items, found by their first ``width`` bytes."""

    def __init__(self, texts: list[bytes], places: list[tuple[int, int, int]], width: int):
        self.width = width
        grams = _grams(b"".join(texts[n][start:start + width] for n, start, _ in places), width)[::width]
        order = np.argsort(grams, kind="stable")
        self.grams, self.places = grams[order], np.array(places, dtype=np.int64)[order]
        self.maybe = np.zeros(1 << 22, dtype=bool)
        self.maybe[self.grams >> np.uint64(42)] = True

    def hits(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """(position, item, start, end) of the pieces that may begin at a position of the data."""
        grams = _grams(data, self.width)
        at = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        left, right = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        for i in np.flatnonzero(right > left):
            for n, start, end in self.places[left[i]:right[i]].tolist():
                yield int(at[i]), n, start, end


class Items:
    """Benchmark items with the index of their pieces."""

    def __init__(self, items: list[tuple[int, str]]):
        self.names = [i for i, _ in items]
        self.texts = [plain(t) for _, t in items]
        places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for n, text in enumerate(self.texts):
            count = len(text) // 20 + 1
            width = min(GRAM, 1 << (len(text) // count).bit_length() - 1)
            places[width] += [(n, *cut) for cut in pairwise(len(text) * i // count for i in range(count + 1))]
        self.pieces = [Pieces(self.texts, p, width) for width, p in places.items()]

    def starts(self, data: bytes) -> list[tuple[int, int]]:
        """(item, start) wherever a piece of an item occurs; the start is that of the item if nothing moved."""
        return sorted({(n, at - start) for pieces in self.pieces for at, n, start, end in pieces.hits(data)
                       if data.startswith(self.texts[n][start:end], at)})


def _inside_word(data: bytes, start: int, end: int) -> bool:
    """Whether the part from start to end begins or ends between two letters or digits."""
    return any(0 < at < len(data) and data[at - 1:at + 1].isalnum() for at in (start, end))


def _may_match(item: bytes, window: bytes, slack: int) -> bool:
    """False if more 4-byte runs of the item are missing in the window than ``slack`` edits can change."""
    if slack == 0:
        return True
    own = _grams(item, 4)
    return np.isin(own, _grams(window, 4)).sum() >= len(own) - 4 * slack


def _places(data: bytes, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(item, edits, start, end) for every item in the data, of overlapping places the best."""
    best: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    item, upto = -1, 0
    for n, start in items.starts(data):
        text, slack = items.texts[n], len(items.texts[n]) // 20
        if n == item and start <= upto:
            continue
        if len(text) < GRAM and _inside_word(data, start, start + len(text)):
            continue
        # One window serves all starts that are at most ``slack`` further on.
        item, upto = n, start + slack
        low = max(0, start - slack)
        window = data[low:upto + len(text) + slack]
        if not _may_match(text, window, slack):
            continue
        edits, end = nearest(text, window)
        if edits <= slack:
            length = nearest(text[::-1], window[:end][::-1])[1]
            found = best[n]
            if not found or found[-1][2] <= low + end - length:
                found.append((edits, low + end - length, low + end))
            elif edits < found[-1][0]:
                found[-1] = (edits, low + end - length, low + end)
    for n, places in best.items():
        for place in places:
            yield n, *place


def _matches(texts: list[str | None], items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item, edits, start, end) for every item in every text; places in characters."""
    for row, text in enumerate(texts):
        data = plain(text or "")
        for n, edits, start, end in _places(data, items):
            yield row, items.names[n], edits, *(len(data[:at].decode(errors="ignore")) for at in (start, end))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", id_: str = "doc_id", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """One row per benchmark item found in a document: ids, edits, start and end (characters).

    An item is found when at most a twentieth of its length must be edited;
    one under 20 bytes must occur unchanged, and one under 16 bytes must not
    begin or end inside a word.  Letter case and the kind of white space don't
    matter.  Null and blank items are not looked for; null and empty texts
    hold none.  Repeated items and rows each report theirs.  Items are
    held in memory in slices of bounded size, so a benchmark may be large.
    """
    kind = docs.schema[id_].dataType.simpleString()
    usable = benchmark.select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t")).where(F.col("t").rlike(r"\S"))
    size = usable.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0]
    slices = -(-size // SLICE_BYTES)
    out = None
    for n in range(max(1, slices)):
        held = [(r["i"], r["t"]) for r in usable.where(F.pmod(F.xxhash64("i", "t"), F.lit(max(1, slices))) == n).collect()]
        shared = docs.sparkSession.sparkContext.broadcast(held)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(shared.value) if shared.value else None
            for batch in batches:
                if items and (rows := list(_matches(batch.column(1).to_pylist(), items))):
                    row, item, edits, start, end = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(edits, pa.int32()),
                                                      pa.array(start, pa.int64()), pa.array(end, pa.int64())], [id_, "item_id", "edits", "start", "end"])

        part = docs.select(id_, text).mapInArrow(run, f"`{id_}` {kind}, item_id long, edits int, start long, end long")
        out = part if out is None else out.union(part)
    return out
