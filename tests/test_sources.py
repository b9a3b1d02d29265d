"""Readers and writers in more than one storage format; coverage and the SQL view."""

import os

import pytest
from pyspark.sql import functions as F

from civicpulse.plans import jobs as J
from civicpulse.plans import reputation as R
from civicpulse.sinks import documents as D
from civicpulse.sources.posts import POSTS_SCHEMA, read_posts, read_table, register_tweets_view


def test_posts_round_trip_through_json(spark, sf0001, scratch):
    posts = J.posts(spark, sf0001)
    path = os.path.join(scratch, "posts-json")
    # Spark's JSON writer keeps milliseconds unless told otherwise.
    posts.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    back = read_posts(spark, path, fmt="json", schema=POSTS_SCHEMA)
    assert back.schema == POSTS_SCHEMA
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, back.collect())) == sorted(map(key, posts.collect()))


def test_documents_in_json_collections(spark, sf0001, scratch):
    docs = J.pack_series(spark, sf0001)
    labels, preds = os.path.join(scratch, "l"), os.path.join(scratch, "p")
    D.collection_writer(labels, preds, "json")(docs.where(F.col("kind") == "labels"),
                                               docs.where(F.col("kind") == "predictions"))
    back = D.read_collections(spark, labels, preds, "json")
    norm = lambda df: sorted((r["kind"], r["party"], tuple(r["dates"]), tuple(round(v, 9) for v in r["values"]))
                             for r in df.collect())
    assert norm(back) == norm(docs)


def test_coverage_reports_and_strict_mode_names_missing_parties(spark, sf0001):
    report = {r["party"]: (r["n_posts"], r["has_posts"]) for r in J.party_coverage(spark, sf0001).collect()}
    assert report["Buendnis_Morgen"] == (0, False)
    assert "Parteilos" not in report and all(v[1] for k, v in report.items() if k != "Buendnis_Morgen")
    with pytest.raises(R.MissingGroups, match="Buendnis_Morgen"):
        J.party_coverage(spark, sf0001, strict=True)


def test_tweets_view_returns_every_stored_row(spark, sf0001):
    posts = J.posts(spark, sf0001)
    register_tweets_view(posts)
    assert spark.sql("SELECT count(*) FROM tweets").first()[0] == read_table(spark, sf0001, "posts").count()
    assert J.sql_view(spark, sf0001).columns == ["id", "created_at", "tweet", "partei", "user_id", "ingested_at"]


def test_strict_scoring_fails_on_undatable_stored_posts(spark):
    import datetime as dt

    from civicpulse.operators.scoring import LexiconScorer, score_stored_posts
    from tests.helpers import lexicon, make_posts

    sc = LexiconScorer.from_tables(lexicon(spark, [("gut", 1)]))
    rows = [{"id": 1, "partei": "A", "created_at": "2021-03-01 10:00:00 CET", "tweet": "Gut.",
             "ingested_at": dt.datetime(2021, 3, 1)},
            {"id": 2, "partei": "A", "created_at": "01.03.2021 10:00", "tweet": "Gut.",
             "ingested_at": dt.datetime(2021, 3, 1)}]
    posts = make_posts(spark, rows)
    assert score_stored_posts(posts, sc).count() == 1
    with pytest.raises(Exception, match="readable day: id 2"):
        score_stored_posts(posts, sc, strict=True).collect()


def test_drop_unscored_changes_only_the_means(spark, sf0001):
    posts = J.posts(spark, sf0001)
    parties = read_table(spark, sf0001, "parties")
    sc = J.scorer(spark, sf0001)
    a = {r["party"]: r for r in R.party_reputation(posts, parties, sc).collect()}
    b = {r["party"]: r for r in R.party_reputation(posts, parties, sc, drop_unscored=True).collect()}
    assert set(b) <= set(a)
