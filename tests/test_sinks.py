"""Result documents, versioned stores and merges."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from civicpulse.sinks import documents as D
from civicpulse.sinks.merged import MergedStore
from civicpulse.sinks.store import VersionedStore
from tests.helpers import make_posts


def docs(spark, party_values: dict):
    rows = []
    for party, vals in party_values.items():
        rows.append(("labels", party, ["2021-01-01", "2021-01-02"][: len(vals)], vals))
    return spark.createDataFrame(rows, "kind string, party string, dates array<string>, values array<double>")


def as_set(df):
    return sorted((r["kind"], r["party"], tuple(r["dates"]), tuple(r["values"])) for r in df.collect())


def test_upsert_is_idempotent_and_keeps_other_keys(spark, scratch):
    store = VersionedStore(spark, os.path.join(scratch, "store"))
    store.upsert(docs(spark, {"A": [1.0, 2.0], "B": [3.0]}), ["kind", "party"])
    store.upsert(docs(spark, {"B": [4.0, 5.0]}), ["kind", "party"])
    once = as_set(store.read())
    store.upsert(docs(spark, {"B": [4.0, 5.0]}), ["kind", "party"])
    assert as_set(store.read()) == once
    assert once == [("labels", "A", ("2021-01-01", "2021-01-02"), (1.0, 2.0)),
                    ("labels", "B", ("2021-01-01", "2021-01-02"), (4.0, 5.0))]


def test_unfinished_version_is_not_read(spark, scratch):
    path = os.path.join(scratch, "store")
    store = VersionedStore(spark, path)
    store.upsert(docs(spark, {"A": [1.0]}), ["kind", "party"])
    os.makedirs(os.path.join(path, "v=000002"))  # an interrupted write: no _SUCCESS marker
    assert store.current_version() == 1
    assert as_set(store.read()) == [("labels", "A", ("2021-01-01",), (1.0,))]
    assert store.upsert(docs(spark, {"C": [2.0]}), ["kind", "party"]) == 3


def test_merged_copies_do_not_depend_on_batches(spark, scratch):
    t = dt.datetime(2021, 5, 1, 12, 0)
    rows = [
        {"id": 1, "likes_count": 1, "ingested_at": t},
        {"id": 1, "likes_count": 5, "ingested_at": t + dt.timedelta(days=3)},
        {"id": 1, "likes_count": 5, "ingested_at": t + dt.timedelta(days=3)},
        {"id": 2, "likes_count": 0, "ingested_at": t},
        {"id": 3, "likes_count": 9, "ingested_at": t + dt.timedelta(hours=1)},
    ]
    all_at_once = MergedStore(spark, os.path.join(scratch, "a"), "id", "ingested_at")
    all_at_once.merge(make_posts(spark, rows))
    batched = MergedStore(spark, os.path.join(scratch, "b"), "id", "ingested_at")
    for part in (rows[3:], rows[1:2], rows[:1], rows[1:2]):
        batched.merge(make_posts(spark, part))

    def latest(store):
        return sorted((r["id"], r["likes_count"]) for r in store.read().collect())

    assert latest(all_at_once) == latest(batched) == [(1, 5), (2, 0), (3, 9)]


def test_append_adds_copies_and_jsonl_round_trips(spark, scratch):
    d = docs(spark, {"A": [1.5, None]})
    labels, preds = os.path.join(scratch, "l"), os.path.join(scratch, "p")
    write = D.collection_writer(labels, preds)
    write(d, d.withColumn("kind", F.lit("predictions")))
    write(d, d.withColumn("kind", F.lit("predictions")))
    assert D.read_collections(spark, labels, preds).count() == 4
    jl, jp = os.path.join(scratch, "jl"), os.path.join(scratch, "jp")
    D.jsonl_writer(jl, jp)(d, d)
    lines = D.read_jsonl_exports(spark, jl, jp).collect()
    assert len(lines) == 2
    obj = json.loads(lines[0]["json"])
    assert list(obj) == ["party", "dates", "values"] and obj["values"] == [1.5, None]


def test_encode_keeps_nulls(spark):
    enc = D.encode_documents(docs(spark, {"A": [None]})).first()["json"]
    assert enc == '{"party":"A","dates":["2021-01-01"],"values":[null]}'


def test_small_merges_leave_most_files_alone(spark, scratch):
    def rows(ids, at):
        return spark.createDataFrame([(i, f"v{at}", at) for i in ids], "id long, text string, at int")

    store = MergedStore(spark, scratch, "id", "at", buckets=32)
    assert store.read() is None
    store.merge(rows(range(2000), 1))
    first = {tuple(f) for f in store.files()}
    store.merge(rows([5, 5, 3000], 2))
    store.merge(rows([5], 0))  # an older copy comes late
    assert first <= {tuple(f) for f in store.files()} and len(first) == 32
    assert len(store.files()) <= 35
    want = {i: "v1" for i in range(2000)} | {5: "v2", 3000: "v2"}
    assert {r["id"]: r["text"] for r in store.read().collect()} == want and store.read().count() == 2001
    store.merge(rows(range(1000), 3))  # many changes: their buckets are rewritten
    assert all(f["whole"] for f in store.files())
    assert {r["id"]: r["text"] for r in store.read().collect()} == want | {i: "v3" for i in range(1000)}
    before = store.files()
    store.merge(rows([], 4))
    assert store.files() == before
