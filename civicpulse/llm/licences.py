"""Licence notices inside texts: winnowed fingerprints propose, banded alignment measures.

Templates and texts are cut into runs of words; of every few neighbouring
runs only the one with the smallest hash is kept (winnowing), so any shared
stretch of ``RUN + WINDOW - 1`` words has a fingerprint in common.  An
inverted index from fingerprint to template position names candidates and
their alignment offset; only a band around that offset is aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicpulse.llm.words import PUNCTUATION, runs, word_numbers

RUN = 3
WINDOW = 2

# Standard notices as projects print them: (SPDX identifier, wording).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def fingerprints(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed word runs of a text: their hashes and word positions."""
    if len(numbers) < RUN:
        return numbers[:0], np.zeros(0, dtype=np.int64)
    hashes = runs(numbers, RUN)
    if len(hashes) <= WINDOW:
        return hashes, np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    at = np.unique(np.arange(len(windows)) + WINDOW - 1 - windows[:, ::-1].argmin(axis=1))
    return hashes[at], at


class Templates:
    """Notices as word numbers, with the index from fingerprint to (notice, position)."""

    def __init__(self, notices: list[tuple[str, str]]):
        numbers = word_numbers(PUNCTUATION)
        self.names = [name for name, _ in notices]
        self.words = [numbers.of(text.encode()) for _, text in notices]
        entries = sorted((int(h), n, int(p)) for n, words in enumerate(self.words) for h, p in zip(*fingerprints(words)))
        self.hashes = np.array([e[0] for e in entries], dtype=np.uint64)
        self.places = [e[1:] for e in entries]

    def candidates(self, numbers: np.ndarray) -> set[tuple[int, int]]:
        """(notice, offset) pairs worth aligning; offsets within a band count once."""
        hashes, at = fingerprints(numbers)
        left = np.searchsorted(self.hashes, hashes, "left")
        right = np.searchsorted(self.hashes, hashes, "right")
        found = sorted({(self.places[j][0], int(at[i]) - self.places[j][1])
                        for i in np.flatnonzero(right > left) for j in range(left[i], right[i])})
        out: list[tuple[int, int]] = []
        for notice, offset in found:
            if not out or out[-1][0] != notice or offset - out[-1][1] > self.band(notice):
                out.append((notice, offset))
        return set(out)

    def band(self, notice: int) -> int:
        return 2 + len(self.words[notice]) // 10

    def align(self, numbers: np.ndarray, notice: int, offset: int) -> tuple[int, int, int]:
        """Most notice words matched in order within the band: (count, first word, last word) in the text."""
        words, band = self.words[notice].tolist(), 2 * self.band(notice)
        low = max(0, offset - band)
        text = numbers[low:max(low, offset + len(words) + band)].tolist()
        # best[j]: (matched words, minus the extent, first, last) using the text up to word j
        best: list[tuple[int, int, int, int]] = [(0, 0, -1, -1)] * (len(text) + 1)
        for i, word in enumerate(words):
            first = max(0, offset + i - band - low)
            last = min(len(text), offset + i + band + 1 - low)
            row = best[:]
            for j in range(first, last):
                if text[j] == word:
                    count, _, start, _ = best[j]
                    start = j if count == 0 else start
                    row[j + 1] = max(row[j + 1], (count + 1, start - j, start, j))
                row[j + 1] = max(row[j + 1], row[j])
            for j in range(last, len(text)):
                row[j + 1] = max(row[j + 1], row[j])
            best = row
        count, _, first, last = best[-1]
        return count, low + first, low + last


def notices_in(text: str, templates: Templates, least: float) -> list[tuple[str, float, int, int]]:
    """Notices in a text as (licence, share of the notice's words, first and end character), none overlapping."""
    numbers = word_numbers(PUNCTUATION).of(text.encode())
    places = templates.candidates(numbers)
    if not places:
        return []
    found = []
    for notice, offset in places:
        count, first, last = templates.align(numbers, notice, offset)
        share = count / len(templates.words[notice])
        if share >= least:
            found.append((count, share, -notice, first, last))
    # The longest notice wins where several match; kept ones are ordered by place.
    kept: list[tuple[int, int, float, int]] = []
    for count, share, notice, first, last in sorted(found, reverse=True):
        i = bisect_left(kept, (first,))
        if (i == 0 or kept[i - 1][1] < first) and (i == len(kept) or kept[i][0] > last):
            kept.insert(i, (first, last, share, -notice))
    spans = [(m.start(), m.end()) for m in re.finditer(r"[^ \t\n\r\x0b\x0c]+", text)] if kept else []
    return [(templates.names[n], share, spans[first][0], spans[last][1]) for first, last, share, n in kept]


def find_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8,
                  text: str = "text", id_: str = "doc_id") -> DataFrame:
    """One row per licence notice found: id, licence, coverage, start and end (characters, end excluded).

    ``coverage`` is the share of the notice's words that occur in order; at
    least ``least`` of them must.  Letter case and punctuation around words
    don't matter.  Null and empty texts have no notices.  Repeated rows each
    report theirs.  Where notices overlap, the one with more words is reported.
    """
    kind = docs.schema[id_].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            rows = [(i, *found) for i, t in enumerate(batch.column(1).to_pylist()) if t for found in notices_in(t, templates, least)]
            if rows:
                row, name, share, start, end = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(name), pa.array(share, pa.float64()),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64())], [id_, "licence", "coverage", "start", "end"])

    return docs.select(id_, text).mapInArrow(run, f"`{id_}` {kind}, licence string, coverage double, start long, end long")
