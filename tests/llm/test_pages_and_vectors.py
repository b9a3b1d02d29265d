"""Page text and vector search against plain Python."""

import numpy as np
import pytest

from civicpulse.llm.neighbours import LEAF, NOTHING, cover_tree, leaves, search, top_inner_products
from civicpulse.llm.pages import extract_main_text


def test_main_text(spark):
    def page(body):
        return f"<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body>{body}</body></html>"

    rows = [
        (1, "http://a.example/x/1", page("<nav>Menu</nav><article><h1>Head &amp; more</h1><p>One  <b>two</b><br>three</p></article><footer>F</footer>")),
        (2, "http://b.example/x/1", page("<div>Site motto</div><div>First story</div><div>All rights</div>")),
        (3, "http://b.example/x/2", page("<div>Site motto</div><div>Second story</div><div>All rights</div>")),
        (4, None, None), (5, "http://c.example", ""), (6, "http://c.example/p", "<nav>never closed<p>kept</p><div class='comments'>c</div>")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {1: "Head & more\nOne two three", 2: "First story", 3: "Second story", 4: "", 5: "", 6: "never closed\nkept"}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_top_inner_products_are_exact(spark):
    rng = np.random.default_rng(2)
    points = rng.integers(-9, 10, (1500, 8))
    points[200:700] = points[200]
    table = spark.createDataFrame([(i, [int(x) for x in p]) for i, p in enumerate(points)], "vec_id long, vector array<long>")
    got = top_inner_products(table, table.where("vec_id % 50 = 0"), 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 1500, 50):
        scores = points @ points[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:7]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected
    assert top_inner_products(table.limit(0), table.limit(0), 3).count() == 0
    assert top_inner_products(table.limit(2), table.limit(1), 3).count() == 1


def test_scattered_vectors_are_not_read_again_for_every_centre():
    class Watched(np.ndarray):
        reads = 0

        def __getitem__(self, key):
            Watched.reads += 1
            return np.asarray(self)[key]

    rng = np.random.default_rng(3)
    scattered = rng.integers(-90, 91, (1200, 24)).astype(float)
    groups = np.repeat(scattered[:3], 300, axis=0) + rng.integers(0, 2, (900, 24))
    far = np.full((400, 24), 1e8) + np.eye(24)[np.arange(400) % 24]
    for points, split in ((scattered, False), (groups, True), (np.repeat(scattered[:1], 900, axis=0), False), (far, False)):
        Watched.reads = 0
        found = list(leaves(cover_tree(points.view(Watched))))
        assert sorted(np.concatenate([x.rows for x in found])) == list(range(len(points)))
        assert Watched.reads < len(points) / 8
        for x in found:
            assert np.sqrt(((points[x.rows] - x.centre) ** 2).sum(axis=1)).max() <= x.radius * (1 + 1e-9)
            assert len(x.rows) <= LEAF
        if split:
            assert all(len({*(x.rows // 300)}) == 1 for x in found)


@pytest.mark.parametrize("kind", ["scattered", "one common vector", "all equal", "few values", "large numbers", "fewer rows than asked for"])
def test_search_breaks_ties_by_id(kind):
    rng = np.random.default_rng(4)
    points = rng.integers(-9, 10, (12 if kind.startswith("fewer") else 1500, 6))
    if kind == "one common vector":
        points[rng.random(len(points)) < 0.3] = 0
    elif kind == "all equal":
        points[:] = points[0]
    elif kind == "few values":
        points = rng.integers(0, 2, points.shape)
    elif kind == "large numbers":
        points = points * 200_000_003
    ids = rng.permutation(len(points)) // 2  # every id comes twice
    asked = ids % 7 == 0
    who, best = search(ids[asked], points[asked], ids, points, 15)
    for x, v, names, scores in zip(ids[asked], points[asked], who, best):
        expected = sorted((-int(s), int(i)) for i, s in zip(ids, points @ v) if i != x)[:15]
        assert [(-int(s), int(i)) for i, s in zip(names, scores) if s != NOTHING] == expected
