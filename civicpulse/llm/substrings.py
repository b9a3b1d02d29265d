"""Exact removal of long byte strings that an earlier document already holds.

Equal strings hold equal anchors: of all short runs of bytes in a string, the
one with the smallest hash.  So only anchors travel, about one for 17 bytes
of text, each with a hash of its surroundings (all strings that can hold it).
They travel in sorted runs, one per range of anchor hashes, and every range
is merged on its own:

* Surroundings that an earlier document has too are repeats as a whole.
* An anchor with several different surroundings sits at the edge of a copied
  passage.  The bytes around these few are fetched and compared string by
  string.

Repeats return to their documents as spans, and every document is cut once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.tables import stored
from civicpulse.llm.words import mix

RANGE_ANCHORS = 250_000
RUN_ANCHORS = 500_000
CHUNK_BYTES = 250_000
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)
_OUTSIDE = 255  # stands for what lies outside a text; no UTF-8 text holds this byte
_ANCHORS = {"grams": np.uint32, "around": np.uint64, "docs": np.int64, "places": np.int32}
_KNOWN = {"known_docs": np.int64, "known_places": np.int32}


def _levels(data: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of the 1, 2, 4, ... bytes from every position, up to ``longest`` bytes."""
    out = [data.astype(np.uint64) + np.uint64(1)]
    while 2 << (len(out) - 1) <= longest:
        half = 1 << (len(out) - 1)
        out.append(mix(out[-1][:-half] * _ODD + out[-1][half:]))
    return out


def _hashes(levels: list[np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each position in ``at``."""
    out = np.zeros(at.shape, dtype=np.uint64)
    for i, level in enumerate(levels):
        if length >> i & 1:
            out = mix(out * _ODD + level[at])
            at = at + (1 << i)
    return out


def _slide(values: np.ndarray, width: int, least_or_most: np.ufunc) -> np.ndarray:
    """The least or most of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = least_or_most(values[:-size], values[size:]), 2 * size
    rest = width - size
    return least_or_most(values[:-rest], values[rest:]) if rest else values


def _pack(values: np.ndarray) -> bytes:
    """The numbers' bytes, those of one rank side by side: the many zero bytes then compress away."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(p, dtype=np.uint8).reshape(size, -1).T for p in parts if p]
    return np.ascontiguousarray(np.concatenate(rows)).view(kind).ravel() if rows else np.zeros(0, dtype=kind)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes], list]]:
    """Ids, texts and the last column of a few hundred rows at a time."""
    for start in range(0, batch.num_rows, 500):
        part = batch.slice(start, 500)
        yield part.column(0).to_numpy(), part.column(1).cast(pa.binary()).to_pylist(), part.column(batch.num_columns - 1)


def _by_document(doc: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The distinct ids and, for each array, the bytes of its values per id."""
    order = np.argsort(doc, kind="stable")
    ids, first = np.unique(doc[order], return_index=True)
    ends = np.r_[first[1:], len(doc)]
    return ids, [[v[a:b].tobytes() for a, b in zip(first, ends)] for v in (v[order] for v in values)]


class _Strings:
    """Anchors and surroundings of strings of ``length`` bytes."""

    def __init__(self, length: int):
        self.length = length
        self.gram = 1 << max(0, (length // 3).bit_length() - 1)
        self.side = length - self.gram
        self.width = length + self.side

    def pieces(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """A text in pieces of bounded size, each with its first string's place and the bytes around its strings."""
        strings = len(text) - self.length + 1
        if strings > 0:
            edge = bytes([_OUTSIDE]) * self.side
            padded = edge + text + edge
            for start in range(0, strings, CHUNK_BYTES):
                yield start, padded[start:start + min(CHUNK_BYTES, strings - start) - 1 + self.side + self.width]

    def anchors(self, pieces: list[tuple[int, int, bytes]]) -> list[np.ndarray]:
        """Anchor hashes, hashes of their surroundings, ids and places for pieces given as (id, place, bytes)."""
        ids, places, parts = zip(*pieces)
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        ends = np.cumsum([len(p) for p in parts])
        starts = np.r_[0, ends[:-1]]
        levels = _levels(data, self.width)
        grams = levels[self.gram.bit_length() - 1]
        own = np.zeros(len(data) - self.length + 1, dtype=bool)
        for start, end in zip(starts.tolist(), ends.tolist()):
            own[start + self.side:end - self.side - self.length + 1] = True
        least = np.where(own, _slide(grams, self.side + 1, np.minimum), np.uint64(0))
        none = np.zeros(self.side, dtype=np.uint64)
        at = np.flatnonzero(_slide(np.r_[none, least, none], self.side + 1, np.maximum) == grams)
        row = np.searchsorted(starts, at, side="right") - 1
        place = np.array(places)[row] + at - starts[row] - self.side
        return [grams[at], _hashes(levels, at - self.side, self.width), np.array(ids, dtype=np.int64)[row], place.astype(np.int32)]

    def surroundings(self, text: bytes, places: np.ndarray) -> np.ndarray:
        """The bytes around each place, one row each."""
        edge = bytes([_OUTSIDE]) * self.side
        return np.lib.stride_tricks.sliding_window_view(np.frombuffer(edge + text + edge, dtype=np.uint8), self.width)[places]

    def spans(self, places: np.ndarray) -> np.ndarray:
        """First and last-but-one byte of the surroundings of anchors."""
        return np.c_[places - self.side, places + self.length].astype(np.int32)

    def repeats(self, around: np.ndarray, doc: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and spans of the strings in ``around`` that a smaller id has too."""
        hashes = np.empty((len(around), self.side + 1), dtype=np.uint64)
        for i in range(0, len(around), 2000):
            part = around[i:i + 2000]
            at = np.arange(len(part))[:, None] * self.width + np.arange(self.side + 1)
            hashes[i:i + 2000] = _hashes(_levels(part.ravel(), self.length), at, self.length)
        inside = (around[:, :self.side + 1] != _OUTSIDE) & (around[:, self.length - 1:] != _OUTSIDE)
        _, group = np.unique(hashes, return_inverse=True)
        group = group.reshape(hashes.shape)
        least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, np.broadcast_to(doc[:, None], group.shape))
        gone = np.zeros((len(doc), self.side + 3), dtype=np.int8)
        gone[:, 1:-1] = inside & (least[group] < doc[:, None])
        step = np.diff(gone, axis=1)
        row, first = np.nonzero(step == 1)
        last = np.nonzero(step == -1)[1] - 1
        start = places[row] - self.side
        return doc[row], np.c_[start + first, start + last + self.length].astype(np.int32)


def _first_of_run(parts: list[list[np.ndarray]], bits: int) -> pa.RecordBatch:
    """One sorted run of anchors per range of hashes.

    Of equal surroundings only the smallest id's travel with their hashes: the
    others are known to be repeats.  They are dealt evenly over the ranges, so
    a passage in very many documents makes no range large.
    """
    gram, around, doc, place = (np.concatenate(p) for p in zip(*parts))
    order = np.lexsort((doc, around, gram))
    gram, around, doc, place = gram[order], around[order], doc[order], place[order]
    later = doc > _first_docs(gram, around, doc)
    known = np.array_split(np.flatnonzero(later), 1 << bits)
    gram, around, first_doc, first_place = (a[~later] for a in (gram, around, doc, place))
    edges = np.searchsorted(gram >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    short = (gram << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
    full = [r for r in range(1 << bits) if edges[r] < edges[r + 1] or len(known[r])]
    columns = [[_pack(a[edges[r]:edges[r + 1]]) for r in full] for a in (short, around, first_doc, first_place)]
    columns += [[_pack(a[known[r]]) for r in full] for a in (doc, place)]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["range", *_ANCHORS, *_KNOWN])


def _first_docs(gram: np.ndarray, around: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For sorted anchors, the smallest id with the same surroundings."""
    first = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])][:len(doc)])
    return np.repeat(doc[first], np.diff(np.r_[first, len(doc)]))


def remove_repeated_strings(docs: DataFrame, length: int = 50, text: str = "text", id_: str = "doc_id") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Returns the id, kept (the remaining UTF-8 bytes), n_bytes, n_removed and
    n_spans (runs of removed bytes).  Strings are judged on the input and never
    cross documents.  A null text counts as empty.  Ids are unique whole numbers;
    one null id is allowed and counts as the smallest.
    """
    strings = _Strings(length)
    # An id that is never null keeps both joins below from filtering the texts differently.
    whole = docs.select(F.coalesce(F.col(id_).cast("long"), F.lit(-1 << 63)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = whole.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(1, int(2 * total // (RANGE_ANCHORS * (strings.side + 2))).bit_length())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, pieces, size = [], 0, [], 0
        for ids, texts, _ in (part for batch in batches for part in _slices(batch)):
            for id_, (place, piece) in ((i, p) for i, t in zip(ids.tolist(), texts) for p in strings.pieces(t)):
                pieces.append((id_, place, piece))
                size += len(piece)
                if size >= CHUNK_BYTES:
                    held.append(strings.anchors(pieces))
                    count, pieces, size = count + len(held[-1][0]), [], 0
                if count >= RUN_ANCHORS:
                    yield _first_of_run(held, bits)
                    held, count = [], 0
        if pieces:
            held.append(strings.anchors(pieces))
        if held:
            yield _first_of_run(held, bits)
        pa.default_memory_pool().release_unused()

    def merge(table: pa.Table) -> pa.Table:
        gram, around, doc, place, known_doc, known_place = (
            _unpack(table[c].to_pylist(), kind) for c, kind in {**_ANCHORS, **_KNOWN}.items())
        order = np.lexsort((doc, around, gram))
        gram, around, doc, place = gram[order], around[order], doc[order], place[order]
        later = doc > _first_docs(gram, around, doc)
        # Anchors whose surroundings differ between their first and last entry have several.
        first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]][:len(gram)])
        ends = np.r_[first[1:], len(gram)][:len(first)]
        several = np.repeat(around[first] != around[ends - 1], ends - first) & ~later
        ids, (spans,) = _by_document(np.r_[doc[later], known_doc], strings.spans(np.r_[place[later], known_place]))
        open_ids, (places,) = _by_document(doc[several], place[several])
        pa.default_memory_pool().release_unused()
        return pa.table({"id": np.r_[ids, open_ids], "spans": pa.array(spans + [None] * len(open_ids), pa.binary()),
                         "places": pa.array([None] * len(ids) + places, pa.binary())})

    packed = ", ".join(f"{c} binary" for c in (*_ANCHORS, *_KNOWN))
    found = stored(whole.mapInArrow(runs, f"range int, {packed}").groupBy("range")
                   .applyInArrow(merge, "id long, spans binary, places binary"), "repeated-anchors")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = []
            for ids, texts, found_at in _slices(batch):
                places = [np.frombuffer(b"".join(p), dtype=np.int32) for p in found_at.to_pylist()]
                around = np.concatenate([strings.surroundings(t, p) for t, p in zip(texts, places)])
                middle = np.ascontiguousarray(around[:, strings.side:strings.length])
                gram = _levels(middle.ravel(), strings.gram)[-1][::strings.gram]
                rows.append((around, gram >> np.uint64(64 - bits - 2), np.repeat(ids, [len(p) for p in places]), np.concatenate(places)))
            around, part, doc, place = (np.concatenate(r) for r in zip(*rows))
            order = np.argsort(part, kind="stable")
            full, first = np.unique(part[order], return_index=True)
            cuts = np.split(order, first[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(full.astype(np.int32)), *(pa.array(c, pa.binary()) for c in (
                    [around[c].tobytes() for c in cuts], [_pack(doc[c]) for c in cuts], [_pack(place[c]) for c in cuts]))],
                ["range", "around", "docs", "places"])

    def compare(table: pa.Table) -> pa.Table:
        around = np.frombuffer(b"".join(table["around"].to_pylist()), dtype=np.uint8).reshape(-1, strings.width)
        doc, spans = strings.repeats(around, _unpack(table["docs"].to_pylist(), np.int64), _unpack(table["places"].to_pylist(), np.int32))
        ids, (spans,) = _by_document(doc, spans)
        return pa.table({"id": ids, "spans": pa.array(spans, pa.binary())})

    # Both joins deal the texts by id, which Spark does once.
    places = found.where("places is not null").groupBy("id").agg(F.collect_list("places").alias("places"))
    edges = (whole.join(places.hint("shuffle_hash"), "id").select("id", "text", "places")
             .mapInArrow(fetch, "range int, around binary, docs binary, places binary")
             .groupBy("range").applyInArrow(compare, "id long, spans binary"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, gone in (part for batch in batches for part in _slices(batch)):
            kept, removed, spans = zip(*[_cut(t, b"".join(s or ())) for t, s in zip(texts, gone.to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in ([len(t) for t in texts], removed, spans))],
                [id_, "kept", "n_bytes", "n_removed", "n_spans"])

    spans = (found.where("spans is not null").select("id", "spans").union(edges)
             .groupBy("id").agg(F.collect_list("spans").alias("spans")))
    return (whole.join(spans.hint("shuffle_hash"), "id", "left").select("id", "text", "spans")
            .mapInArrow(cut, f"`{id_}` long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumn(id_, F.nullif(F.col(id_), F.lit(-1 << 63))))


def _cut(data: bytes, spans: bytes) -> tuple[bytes, int, int]:
    """What is left without the spans, the bytes removed, and the runs they form."""
    if not spans:
        return data, 0, 0
    span = np.frombuffer(spans, dtype=np.int32).reshape(-1, 2).clip(0, len(data))
    start, end = span[np.argsort(span[:, 0])].T
    end = np.maximum.accumulate(end)
    apart = np.flatnonzero(start[1:] > end[:-1])
    first, last = start[np.r_[0, apart + 1]].tolist(), end[np.r_[apart, len(end) - 1]].tolist()
    kept = b"".join(data[a:b] for a, b in zip([0, *last], [*first, len(data)]))
    return kept, len(data) - len(kept), len(first)
