"""Document operators against plain Python on small made-up rows."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicpulse.llm import lines, substrings, tables
from civicpulse.llm.components import components
from civicpulse.llm.contamination import find_leaks, nearest
from civicpulse.llm.licences import find_licences
from civicpulse.llm.lines import drop_repeated_lines
from civicpulse.llm.packing import pack, plan
from civicpulse.llm.sharding import shard_by_bytes
from civicpulse.llm.shingle_join import similar_documents
from civicpulse.llm.substrings import remove_repeated_strings
from civicpulse.llm.toxicity import train, with_toxicity

FIELDS = "doc_id long, text string, size string, score string, piece string"


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(n))


# Made-up rows: null, empty and blank texts, repeats, a long text, non-ASCII letters.
BASE = words(60, 1)
TEXTS = [BASE, None, "", "  \n ", BASE, BASE + " one two", words(9000, 2), "Ünïcode ß " * 20, "short", "x" * 3000,
         words(30, 3) + "\n" + BASE, BASE]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(TEXTS)], FIELDS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], FIELDS)


def test_shards_are_gapless_and_even(spark, docs, none):
    rows = shard_by_bytes(docs, 3).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode()) + 1 for i, t in enumerate(TEXTS)}
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert shard_by_bytes(none, 3).count() == 0
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    sizes = [r[0] for r in shard_by_bytes(many, 8).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.03 * np.mean(sizes)


def test_packing_keeps_every_token(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = Tokenizer.from_file(path), pack(docs, path, 256).collect()
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], dtype="<u4") for r in mine]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in mine] == list(range(0, len(ids), 256))
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256
    assert pack(none, path, 256).count() == 0


def test_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 101, 5000)
    counts = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True))}
    runs = plan(counts, 100)
    assert sum(last - first + 1 for _, first, last, *_ in runs) == 5000
    used = {seq + i // each for _, first, last, seq, each, _ in runs for i in range(last - first + 1)}
    assert len(used) <= 1.03 * lengths.sum() / 100 + 1


def without_repeats(texts):
    """What is left of every text, and the number of removed runs, found string by string."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {p + k for p, s in enumerate(own) if s in seen for k in range(50)}
        seen.update(own)
        out.append((bytes(b for p, b in enumerate(data) if p not in gone), sum(p - 1 not in gone for p in gone)))
    return out


def test_repeated_strings_go(docs, none):
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in remove_repeated_strings(docs).collect()}
    assert got == dict(enumerate(without_repeats(TEXTS)))
    assert remove_repeated_strings(none).count() == 0


def test_anchors_of_a_long_text_do_not_depend_on_its_pieces(monkeypatch):
    text, strings, found = (words(300, 77) + "ab" * 200).encode(), substrings._Strings(50), []
    for size in (10_000, 130):
        monkeypatch.setattr(substrings, "CHUNK_BYTES", size)
        parts = strings.anchors([(5, *piece) for piece in strings.pieces(text)])
        found.append(set(zip(*(p.tolist() for p in parts))))
    assert found[0] == found[1]


def test_copied_passages_are_cut_at_their_exact_edges(spark):
    rng = np.random.default_rng(11)
    sources, texts = [words(40, 900 + i) for i in range(6)] + ["ab" * 90, "é" * 60], []
    for _ in range(300):
        parts = []
        for _ in range(int(rng.integers(0, 5))):
            source = sources[int(rng.integers(len(sources)))]
            start = int(rng.integers(len(source)))
            parts += [source[start:start + int(rng.integers(1, 130))], "-x"[int(rng.integers(2))] * int(rng.integers(0, 3))]
        texts.append("".join(parts))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_spans"]) for r in remove_repeated_strings(table).collect()}
    assert got == dict(enumerate(without_repeats(texts)))


def test_near_copies_share_a_component(docs, none):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert {i for i, (_, c) in got.items() if c == 0} == {0, 4, 5, 11}
    assert got[1] == (0, 1) and got[2] == (0, 2) and got[3] == (0, 3) and got[8] == (1, 8)
    assert similar_documents(none).count() == 0


def test_a_large_group_of_near_copies_is_compared_exactly(spark):
    rng = np.random.default_rng(8)
    base = words(100, 4).split()
    texts = []
    for _ in range(150):
        own = list(base)
        for at in rng.integers(0, 100, int(rng.integers(1, 6))):
            own[at] = words(1, int(rng.integers(1 << 30)))
        texts.append(own)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    least = list(range(len(sets)))
    for _ in range(6):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in similar_documents(table).collect()} == dict(enumerate(least))


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (7, 7)], "a long, b long")
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys((50, 55, 60), 50)}


def test_repeated_lines_stay_once(spark, none):
    line = "The quick brown fox jumps over the lazy dog while the cat sleeps on the warm mat."
    rows = [(1, f"{line}\nown line of one"), (2, f"another text here\n  {line.upper()}\n\nend of two"),
            (3, "a line of its own"), (4, None), (5, ""), (6, "same same\nsame same")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("another text here\n\nend of two", 1), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0), 6: ("same same", 1)}
    assert drop_repeated_lines(none).count() == 0


def test_space_around_a_line_does_not_matter(spark):
    rows = [(1, "Read more\nshort"), (2, "\tshort\n\t\nRead more\r\nown words"), (3, "read MORE ")]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 2, 0), 2: ("\t\nown words", 3, 2), 3: ("", 1, 1)}


def test_line_deduplication_runs_without_python(spark, docs, capsys):
    drop_repeated_lines(docs).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "Python" not in plan and "Arrow" not in plan


def test_one_changed_word_in_a_line_of_thirty(spark):
    rows = []
    for i in range(60):
        own = words(30, 500 + i).split()
        rows.append((2 * i, " ".join(own)))
        own[i % 30] = "changed"
        rows.append((2 * i + 1, " ".join(own)))
    got = {r["doc_id"]: r["n_removed"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[2 * i] for i in range(60)) == 0
    assert sum(got[2 * i + 1] for i in range(60)) >= 54


def test_leaks_are_found_after_small_edits(spark, docs, none):
    items = [(i, words(25, 100 + i)) for i in range(30)]
    hosts = []
    for i, text in items:
        edited = text[:40] + text[41:90] + "q" + text[90:] if i % 2 else text.upper()
        hosts.append((i, f"{words(50, 200 + i)} {edited} {words(20, 300 + i)}"))
    benchmark = spark.createDataFrame([*items, (98, None), (99, "tiny")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_leaks(spark.createDataFrame(hosts, "doc_id long, text string"), benchmark).collect()}
    assert all(d == i for d, i in found) and len(found) >= 27
    assert {(i, i) for i in range(0, 30, 2)} <= {k for k, edits in found.items() if edits == 0}
    assert find_leaks(docs, benchmark).count() == 0 and find_leaks(none, benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert nearest(b"abcdef", b"xxabdefyy") == (1, 7)


def test_lines_of_one_template_are_all_compared(spark):
    # Made-up lines from one template: many are just under the limit to each other, and each has a closer copy.
    template, texts = words(60, 31).split(), []
    for i in range(150):
        own = list(template)
        own[20:27] = words(7, 7000 + i).split()
        texts += [" ".join(own), " ".join([*own[:20], "changed", *own[21:]])]
    sets, first = [{t[i:i + 5] for i in range(len(t) - 4)} for t in texts], {}
    for start in range(len(texts)):
        reached = [] if start in first else [start]
        for i in reached:
            first[i] = start
            near = [j for j in range(len(texts)) if j not in first and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
            first.update(dict.fromkeys(near, start))
            reached += near
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    removed = {r["doc_id"] for r in drop_repeated_lines(table).where("n_removed > 0").collect()}
    assert removed == {i for i, of in first.items() if of != i}


def test_every_leak_within_the_edit_limit_is_found(spark):
    rng = np.random.default_rng(21)
    items, hosts = [], []
    for i, size in enumerate([20, 31, 39, 40, 47, 60, 63, 80, 100, 233, 400, 1500] * 12):
        text = words(size // 7 + 1, 2000 + i)[:size - 1] + "z"
        items.append((i, text))
        # Corrupted on purpose: as many edits as allowed, evenly placed or at random places.
        count = size // 20
        places = [size * (j + 1) // (count + 1) for j in range(count)] if i % 2 else rng.choice(size, count, replace=False)
        for at in sorted(map(int, places), reverse=True):
            kind = int(rng.integers(3)) if i % 3 else 0
            text = text[:at] + ["#", "", "#" + text[at]][kind] + text[at + 1:]
        hosts.append((i, f"{words(30, 4000 + i)} {text} {words(20, 6000 + i)}"))
    leaks = find_leaks(spark.createDataFrame(hosts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks) == [(i, i) for i in range(len(items))]
    assert all(r["edits"] <= len(items[r["item_id"]][1]) // 20 for r in leaks)


def test_short_items_are_found_unchanged(spark):
    items = [(1, "tiny"), (2, "Is it 7?"), (3, "fifteen letters"), (4, " \n"), (5, "é"), (6, "eighteen letters..")]
    texts = [(1, "A TINY, tiny one"), (2, "destiny tinyest"), (3, "so:is it 7?"), (4, "xfifteen letters"), (5, "fifteen\nletters"),
             (6, "caf é"), (7, "eighteen letters.."), (8, "eighteen letter..")]
    leaks = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["start"], r["end"]) for r in leaks) == [
        (1, 1, 2, 6), (1, 1, 8, 12), (3, 2, 3, 11), (5, 3, 0, 15), (6, 5, 4, 5), (7, 6, 0, 18)]


def test_licence_notices(spark, docs, none):
    rows = [(1, "Intro. Released under the MIT License. More."), (2, "licensed UNDER the Apache License, version 2.0!"), (3, "the license of the driver"), (4, None)]
    got = {(r["doc_id"], r["licence"], rows[r["doc_id"] - 1][1][r["start"]:r["end"]]) for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT", "Released under the MIT License."), (2, "Apache-2.0", rows[1][1])}
    assert find_licences(docs).count() == 0 and find_licences(none).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, none):
    # Made-up insults, so that no real ones are needed.
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for i in range(500):
        own, toxic = words(30, 1000 + i).split(), i % 5 == 0
        if toxic:
            own[int(rng.integers(30))] = ["blorkhead", "snizzlewit", "grumpfool"][i % 3]
        texts.append(" ".join(own))
        labels.append(int(toxic))
    model = train(texts[:350], labels[:350])
    extra = [("so b l o r k h e a d it is", 1), ("a sni.zzle.wit", 1), ("a grumpffool", 1), ("", 0), (None, 0), (words(5000, 6), 0)]
    rows = [*zip(texts[350:], labels[350:]), *extra]
    scored = with_toxicity(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, label int"), model).collect()
    assert np.mean([(r["score"] >= 0.7) == (r["label"] == 1) for r in scored]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert with_toxicity(docs, model).columns == ["doc_id", "text", "size", "piece", "score"]
    assert with_toxicity(none, model).count() == 0 and train([], []).probability([]) < 0.01


def test_most_lines_with_one_changed_word_are_found(spark):
    # Made-up pairs of lines that are alike and differ in one word, short and longer ones.
    rows, alike = [], {12: [], 24: []}
    for i in range(600):
        n = (12, 24)[i % 2]
        line = words(n, 50_000 + i).split()
        pair = [" ".join(line), " ".join([*line[:i % n], "changed", *line[i % n + 1:]])]
        a, b = ({t[j:j + 5] for j in range(len(t) - 4)} for t in pair)
        if 100 * len(a & b) >= 80 * len(a | b):
            alike[n].append(len(rows) + 1)
        rows += [(len(rows) + j, t) for j, t in enumerate(pair)]
    gone = {r["doc_id"] for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()}
    found = {n: (sum(i in gone for i in ids), len(ids)) for n, ids in alike.items()}
    assert all(total >= 50 and hits >= 0.9 * total for hits, total in found.values()), found


def test_line_deduplication_leaves_little_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "scratch_path", lambda _, name: f"{tmp_path}/{name}-{len(list(tmp_path.iterdir()))}-{next(number)}")
    number = itertools.count()
    rows = [(i, f"{words(20, i % 40)}\n{words(20, 900 + i)}") for i in range(80)]
    out = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    left = {p.name.split("-")[0] + "-" + p.name.split("-")[1] for p in tmp_path.iterdir()}
    assert "removed-lines" in left and not left & {"line-signatures", "line-texts", "compared-signatures", "band-members"}
    assert out.where("n_removed = 1").count() == 40


def test_a_large_group_of_near_lines_needs_few_comparisons(spark, monkeypatch):
    # Made-up versions of one line, each with two or three words of its own: any two are near the limit.
    rng = np.random.default_rng(8)
    base, texts = words(60, 77).split(), []
    for i in range(600):
        own = list(base)
        for at, word in zip(rng.choice(60, 2 + i % 2, replace=False), words(3, 90_000 + i).split()):
            own[at] = word
        texts.append(" ".join(own))
    compared, links = [], lines._links
    monkeypatch.setattr(lines, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 0 < sum(compared) < 8 * len(texts), compared
