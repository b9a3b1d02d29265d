"""The manifest equals one built step by step, and proofs reject changed rows."""

import hashlib

import pytest

from civicpulse.llm import manifest as M

SCHEMA = "doc_id long, lang string, text string, root int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(items):
    """Root of [(digest, rows)]; every row's siblings are added to it on the way."""
    while len(items) > 1:
        runs = [items[i:i + 8] for i in range(0, len(items), 8)]
        for run in runs:
            for i, (_, rows) in enumerate(run):
                for row in rows:
                    row["proof"].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
        items = [(digest(*[d for d, _ in run]), [r for _, rows in run for r in rows]) for run in runs]
    return items[0][0]


def step_by_step(rows):
    def part(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    found = [{"id": i, "lang": lang, "leaf": digest(part(i), part(lang), part(text)), "proof": []} for i, lang, text, _ in rows]
    tops = []
    for lang in sorted({r["lang"] for r in found}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in found if r["lang"] == lang), key=lambda r: (r["id"] is not None, r["id"] or 0, r["leaf"]))
        top = climb([(r["leaf"], [r]) for r in own])
        for r in own:
            r["subroot"] = top
        tops.append((top, own))
    root = climb(tops)
    return sorted((str(r["id"]), r["leaf"], r["subroot"], root, str(r["proof"])) for r in found)


def rows_of(sizes):
    rows = [(i, lang, f"text {i} é", 0) for lang, n in sizes.items() for i in range(n)]
    return [*rows[:-1], (None, *rows[-1][1:])]


# Runs of 8 leaves make several rounds of exchange out of a few hundred rows.
@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("sizes", [{"de": 593, None: 9, "en": 1, "": 65, "é": 8}, {"de": 1}, {None: 64, "a": 2}])
def test_manifest_equals_one_built_step_by_step(spark, monkeypatch, levels, sizes):
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "RUN", 8 ** levels)
    rows = rows_of(sizes)
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", M.record_digest("doc_id", "lang", "text"))
    proven = M.with_proofs(leaves).withColumn("folded", M.folded_root("leaf")).collect()
    got = sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], str([tuple(s) for s in r["proof"]])) for r in proven)
    assert got == step_by_step(rows)
    assert all(r["folded"] == r["root"] for r in proven)


def test_changed_rows_and_repeated_rows(spark):
    # Made-up rows: one null text, two equal rows; every second text is changed after the manifest was made.
    rows = [(i // 2 if i < 4 else i, "de", None if i == 5 else "Text", 0) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = M.F.when(M.F.col("doc_id") % 2 == 0, M.F.lower("text")).otherwise(M.F.col("text"))
    leaves = docs.select("doc_id", "lang", M.record_digest("doc_id", "text").alias("leaf"), M.record_digest("doc_id", changed).alias("now"))
    got = M.with_proofs(leaves).select("doc_id", (M.folded_root("now") == M.F.col("root")).alias("ok")).collect()
    assert len(got) == 20 and all(r["ok"] == (r["doc_id"] % 2 == 1) for r in got)


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn("leaf", M.record_digest("doc_id"))
    assert M.with_proofs(empty).collect() == []
