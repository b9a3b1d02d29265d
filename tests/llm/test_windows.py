"""Best-fit decreasing: exact ids, whole documents, and the same result as placing pieces one by one."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicpulse.llm.windows import pack_windows, plan, training_sequences

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, length string"


def one_by_one(counts, capacity):
    """Room left in every window when pieces are placed singly, longest first."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_decreasing(seed):
    rng = np.random.default_rng(seed)
    counts = {int(n): int(rng.integers(1, 30)) for n in rng.integers(1, 65, 25)}
    windows, seen = {}, {n: [] for n in counts}
    for length, first, last, window, each, at in plan(counts, 64):
        for i in range(last - first + 1):
            seen[length].append(first + i)
            windows.setdefault(window + i // each, []).append((at + i % each * length, length))
    assert all(sorted(seen[n]) == list(range(counts[n])) for n in counts)
    for pieces in windows.values():
        ends = [0] + [at + n for at, n in sorted(pieces)]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert sorted(64 - sum(n for _, n in p) for p in windows.values()) == one_by_one(counts, 64)


def test_ids_windows_and_odd_texts(spark):
    # Made-up texts: null, empty, blank, a special token's name, several alphabets, a repeated row and a long text.
    texts = [None, "", " ", "a<|endoftext|>b", "Grüße, 世界! 😀 \r\n\t x", "same", "same", "word salad " * 400, *[f"text {i} " * i for i in range(40)]]
    rows = [(i if i != 1 else None, t, "clash") for i, t in enumerate(texts)]
    packed = pack_windows(spark.createDataFrame(rows, SCHEMA), RANKS, 100)
    got = packed.collect()
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted((r for r in got if r["doc_id"] == rows[i][0]), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == ids
        assert [r["start"] for r in pieces] == list(range(0, len(ids), 100)) and {r["doc_tokens"] for r in pieces} == {len(ids)}
    windows = {r["sequence_id"]: r for r in training_sequences(packed, 100, pad_id=7).collect()}
    for window, sequence in windows.items():
        held = sorted((r for r in got if r["sequence_id"] == window), key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == np.cumsum([0] + [r["length"] for r in held])[:-1].tolist()
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        n = sequence["n_tokens"]
        assert len(ids) == (n if n & (n - 1) == 0 else 100) and set(ids[n:]) <= {7}
        assert ids[:n] == np.frombuffer(b"".join(r["ids"] for r in held), "<u4").tolist()


def test_no_documents(spark):
    assert pack_windows(spark.createDataFrame([], SCHEMA), RANKS).collect() == []
