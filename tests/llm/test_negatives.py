"""Hard negatives equal those of a search through all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpulse.llm import negatives as N

SCHEMA = "vec_id long, label int, vector array<long>, rank string"


def all_pairs(rows, positives, negatives, percent):
    """Expected rows, from every anchor's full ranking (ids divisible by 10 are anchors)."""
    usable = [(i, y, v) for i, y, v, _ in rows if None not in (i, y, v) and None not in v]
    width, out = max(len(v) for _, _, v in usable), []
    points = np.array([[*v, *[0] * (width - len(v))] for _, _, v in usable])
    for (i, y, _), point in zip(usable, points):
        if i % 10:
            continue
        ranked = sorted((-int(s), j, z) for (j, z, _), s in zip(usable, points @ point) if j != i)
        for s, p, _ in [r for r in ranked if r[2] == y][:positives]:
            hard = [r for r in ranked if r[2] != y and percent * -s <= 100 * -r[0] <= 100 * -s][:negatives]
            out += [(i, p, rank, j, -s, -t) for rank, (t, j, _) in enumerate(hard, 1)]
    return sorted(out)


def clustered(rng, n, width):
    """Made-up vectors around a few centres, with ties, repeated vectors and rows that take no part."""
    centres = rng.integers(-60, 60, (5, width))
    rows = [(i, int(rng.integers(3)), (centres[i % 5] + rng.integers(-6, 7, width)).tolist(), "clash") for i in range(n)]
    rows += [(n + i, i % 3, rows[7][2], "x") for i in range(n // 3)]
    return rows + [(None, 1, rows[0][2], ""), (n + 990, None, rows[0][2], ""), (n + 980, 1, None, ""), (n + 970, 1, [None] * width, ""),
                   (n + 960, 2, rows[3][2][:2], ""), (10, 0, rows[10][2], ""), (10, 1, rows[10][2], "")]


@pytest.mark.parametrize("portion", [1 << 20, 600])
def test_equals_search_through_all_pairs(spark, monkeypatch, portion):
    monkeypatch.setattr(N, "PORTION_BYTES", portion)  # a small one makes several passes
    monkeypatch.setattr(N, "BLOCK_ROWS", 40)
    rows = clustered(np.random.default_rng(portion), 240, 6)
    got = N.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=4, least_percent=90)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows, 3, 4, 90)


def test_bounds_choose_blocks():
    rng = np.random.default_rng(3)
    rows, points = rng.integers(-50, 50, (300, 8)), rng.integers(-50, 50, (40, 8))
    low, high = rows.reshape(30, 10, 8).min(axis=1), rows.reshape(30, 10, 8).max(axis=1)
    scores = (points @ rows.T).reshape(40, 30, 10)
    least, most = N.bounds(points, low, high)
    assert (least <= scores.min(axis=2)).all() and (scores.max(axis=2) <= most).all()


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.indices((8, 8, 8)).reshape(3, -1).T
    order = np.argsort([key.tobytes() for key in N.hilbert_keys(cells)])
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("rows", [[], [(0, 1, [5, 5], "")], [(0, 1, [], ""), (10, 2, [], "")], [(0, None, [1], "")]])
def test_nothing_to_find(spark, rows):
    assert N.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
