"""Reports: accounts, tags, top lists, crawls, audits, approximate aggregates."""

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.operators import analytics as A


def scored(spark, rows, cols="user_id long, date date, party string, sentiment double"):
    return spark.createDataFrame(rows, cols)


def test_account_party_is_most_frequent_with_ties_to_smaller(spark):
    d = dt.date(2021, 4, 1)
    rows = [(1, d, "SPD", 1.0), (1, d, "CDU", 2.0), (1, d, None, 3.0), (1, d, None, 3.0),
            (2, d, None, -1.0), (3, d, "FDP", 0.0), (3, d, "AfD", 0.0), (3, d, "FDP", 0.0)]
    got = {r["user_id"]: (r["party"], r["n_posts"], r["sentiment"]) for r in A.account_daily(scored(spark, rows)).collect()}
    assert got == {1: ("CDU", 4, 2.25), 2: (None, 1, -1.0), 3: ("FDP", 3, 0.0)}


def test_most_negative_uses_latest_copy_and_skips_unscored(spark):
    t = dt.datetime(2021, 5, 1)
    rows = [("A", 1, 0.5, "alt", t), ("A", 1, 3.0, "neu", t + dt.timedelta(days=1)), ("A", 2, -1.0, "", t),
            ("A", 3, 1.0, "x", t), ("A", 4, 1.0, "y", t), ("B", 9, 2.0, "z", t)]
    df = spark.createDataFrame(rows, "party string, id long, sentiment double, tweet string, ingested_at timestamp_ntz")
    got = [(r["party"], r["rank"], r["id"], r["text"]) for r in A.most_negative(df, 2).orderBy("party", "rank").collect()]
    assert got == [("A", 1, 3, "x"), ("A", 2, 4, "y"), ("B", 1, 9, "z")]


def test_tags_are_cleaned_and_counted_once_per_post(spark):
    df = spark.createDataFrame([("A", [" Wahl", "wahl", "", "Klima"]), ("A", ["klima"]), (None, ["x"]), ("B", None)],
                               "partei string, hashtags array<string>")
    got = [(r["party"], r["rank"], r["tag"], r["est_count"]) for r in A.top_tags(df).orderBy("party", "rank").collect()]
    assert got == [("A", 1, "klima", 2), ("A", 2, "wahl", 1)]


def test_party_name_audit(spark):
    posts = spark.createDataFrame([(p,) for p in ["SPD", " SPD", "spd", "Die Grünen", "CDU/CSU", None, "AFD", "AFD"]],
                                  "partei string")
    parties = spark.createDataFrame([("SPD", True), ("AfD", True), ("Die_Gruenen", True), ("CDU", True)],
                                    "party string, tracked boolean")
    got = {r["partei"]: (r["n_rows"], r["candidate"]) for r in A.party_name_audit(posts, parties).collect()}
    assert got == {" SPD": (1, "SPD"), "spd": (1, "SPD"), "Die Grünen": (1, None), "CDU/CSU": (1, None),
                   None: (1, None), "AFD": (2, "AfD")}


def test_crawl_versions(spark):
    t = dt.datetime(2021, 5, 1)
    df = spark.createDataFrame([(1, t, 3), (1, t + dt.timedelta(hours=30), 8), (1, t, 3), (2, t, 0)],
                               "id long, ingested_at timestamp_ntz, likes_count long")
    got = {r["id"]: (r["n_copies"], r["likes_first"], r["likes_last"], r["lag_hours"])
           for r in A.crawl_versions(df).collect()}
    assert got == {1: (3, 3, 8, 30.0), 2: (1, 0, 0, 0.0)}


def test_approximate_aggregates_are_close(spark):
    rows = [("A", dt.date(2021, 1, 1 + i % 28), i % 3000, (i % 401) / 100.0) for i in range(20000)]
    df = scored(spark, [(u, d, p, s) for p, d, u, s in rows])
    authors = A.distinct_authors(df).first()
    assert abs(authors["authors"] - 3000) <= 0.05 * 3000 and authors["n_rows"] == 20000
    q = A.score_quantiles(df).first()
    values = sorted(s for *_, s in rows)
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
        lo, hi = values[int(0.99 * p * len(values)) - 200], values[min(len(values) - 1, int(p * len(values)) + 200)]
        assert lo <= q[name] <= hi


def test_late_impact(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2021, 3, 1), 1.0, dt.datetime(2021, 3, 3, 23, 59)),
         ("A", dt.date(2021, 3, 1), 3.0, dt.datetime(2021, 3, 4, 0, 0))],
        "party string, date date, sentiment double, ingested_at timestamp_ntz")
    r = A.late_impact(df).first()
    assert (r["sentiment_all"], r["sentiment_on_time"], r["n_late"]) == (2.0, 1.0, 1)


def test_top_k_keeps_whole_result_for_small_groups(spark):
    df = spark.range(5).select(F.lit("g").alias("g"), F.col("id"))
    assert A.top_k(df, ["g"], [F.col("id")], 10).count() == 5


def test_engagement_weights(spark):
    d = dt.date(2021, 4, 1)
    df = spark.createDataFrame([("A", d, 4.0, 2, 1), ("A", d, 0.0, None, None), ("A", d, -1.0, 0, 0)],
                               "party string, date date, sentiment double, likes_count long, retweets_count long")
    r = A.engagement_weighted(df).first()
    assert (r["sentiment"], r["n_posts"], r["weight"]) == ((16.0 + 0.0 - 1.0) / 6.0, 3, 6)


def test_mentions_are_cleaned_and_counted_once(spark):
    d = dt.date(2021, 4, 1)
    df = spark.createDataFrame([(d, 1.0, ["@Anna", "anna", " "]), (d, 3.0, ["anna", "bob"]), (d, 2.0, None)],
                               "date date, sentiment double, mentions array<string>")
    got = {r["account"]: (r["sentiment"], r["n_posts"]) for r in A.mention_daily(df).collect()}
    assert got == {"anna": (2.0, 2), "bob": (3.0, 1)}


def test_lexicon_coverage_same_for_joined_lexicon(spark, sf0001):
    from civicpulse.operators.scoring import LexiconScorer
    from civicpulse.plans import jobs as J
    from civicpulse.sources.posts import read_table

    lex, contr = read_table(spark, sf0001, "lexicon"), read_table(spark, sf0001, "contractions")
    posts = J.posts(spark, sf0001)
    a = A.lexicon_coverage(posts, LexiconScorer.from_tables(lex, contr))
    b = A.lexicon_coverage(posts, LexiconScorer.from_tables(lex, contr, max_entries=5))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_share_of_voice(spark):
    d = dt.date(2021, 4, 1)
    df = spark.createDataFrame([("A", d, 3.5), ("A", d, 1.0), ("A", d, -1.0), ("B", d, 0.0)],
                               "party string, date date, sentiment double")
    got = {r["party"]: (r["n_posts"], r["share"], r["net_sentiment"]) for r in A.share_of_voice(df).collect()}
    assert got == {"A": (3, 0.75, 0.0), "B": (1, 0.25, 0.0)}


def test_reply_threads(spark):
    t = dt.datetime(2021, 4, 1)
    d = dt.date(2021, 4, 1)
    scored = spark.createDataFrame(
        [(1, "1", d, 3.0), (2, "1", d, 1.0), (3, "1", dt.date(2021, 4, 3), 2.0), (5, "9", d, -1.0)],
        "id long, conversation_id string, date date, sentiment double")
    posts = spark.createDataFrame(
        [(1, "1", "SPD", t), (1, "1", "CDU", t + dt.timedelta(days=1)), (2, "1", "AfD", t)],
        "id long, conversation_id string, partei string, ingested_at timestamp_ntz")
    got = {r["conversation_id"]: tuple(r)[1:] for r in A.reply_threads(scored, posts).collect()}
    assert got == {"1": ("CDU", 2, 1.5, d, dt.date(2021, 4, 3)), "9": (None, 1, -1.0, d, d)}


def test_distinct_authors_are_right_for_many_small_groups(spark):
    rows = spark.range(30_000).selectExpr("CAST(id % 2000 AS STRING) AS party", "id AS user_id", "DATE'2021-03-05' AS date")
    counts = {r["authors"] for r in A.distinct_authors(rows).collect()}
    assert counts == {15}
