"""Daily means and the shapes built from them."""

import datetime as dt

from pyspark.sql import functions as F

from civicpulse.operators import series as S


def scored(spark, rows):
    return spark.createDataFrame([(p, dt.date.fromisoformat(d), float(s)) for p, d, s in rows],
                                 "party string, date date, sentiment double")


def test_daily_mean_counts_unscored_posts(spark):
    df = scored(spark, [("A", "2021-03-01", 3), ("A", "2021-03-01", 1), ("A", "2021-03-01", -1),
                        ("A", "2021-03-02", -1)])
    got = {str(r["date"]): (r["sentiment"], r["n_posts"]) for r in S.daily_mean(df).collect()}
    assert got == {"2021-03-01": (1.0, 3), "2021-03-02": (-1.0, 1)}
    dropped = {str(r["date"]): r["sentiment"] for r in S.daily_mean(df, drop_unscored=True).collect()}
    assert dropped == {"2021-03-01": 2.0}


def test_weekly_and_rolling_means_weigh_posts(spark):
    df = scored(spark, [("A", "2021-03-01", 4), ("A", "2021-03-01", 2), ("A", "2021-03-07", 0),
                        ("A", "2021-03-08", 1), ("A", "2021-03-14", 3), ("A", "2021-03-15", 2)])
    weeks = {str(r["week_start"]): (r["sentiment"], r["n_posts"], r["n_days"]) for r in S.weekly_mean(df).collect()}
    assert weeks == {"2021-03-01": (2.0, 3, 2), "2021-03-08": (2.0, 2, 2), "2021-03-15": (2.0, 1, 1)}
    roll = {str(r["date"]): (r["sentiment_7d"], r["n_posts_7d"]) for r in S.rolling_mean(df).collect()}
    assert roll["2021-03-07"] == (2.0, 3)
    assert roll["2021-03-08"] == (0.5, 2)
    assert roll["2021-03-14"] == (2.0, 2)


def test_day_numbers_skip_gaps(spark):
    df = S.daily_mean(scored(spark, [("A", "2021-03-01", 1), ("A", "2021-03-05", 2), ("B", "2021-03-03", 1)]))
    got = {(r["party"], str(r["date"])): r["day_no"] for r in S.sort_by_day(df).collect()}
    assert got == {("A", "2021-03-01"): 1, ("A", "2021-03-05"): 2, ("B", "2021-03-03"): 1}


def test_preview_blocks(spark):
    df = S.daily_mean(scored(spark, [("B", "2021-03-01", 2), ("A", "2021-03-02", 0.1), ("A", "2021-03-01", 0.0005)]))
    got = [r["block"] for r in S.preview(df, 2).orderBy("rank").collect()]
    assert got == ["party: A\ndate: 2021-03-01\nsentiment: 0.0005\n", "party: A\ndate: 2021-03-02\nsentiment: 0.1\n"]
    two = S.preview(df, 3).orderBy("rank").collect()[2]["block"]
    assert two.endswith("sentiment: 2.0\n")


def test_series_arrays_are_aligned(spark):
    df = S.daily_mean(scored(spark, [("A", "2021-03-02", 2), ("A", "2021-03-01", 1)]))
    r = S.series_arrays(df).first()
    assert r["features"] == [18.687, 18.688] and r["sentiments"] == [1.0, 2.0]


def test_training_frame_vector(spark):
    df = S.daily_mean(scored(spark, [("A", "2021-03-24", 2)]))
    r = S.training_frame(df).first()
    assert r["features"] == 18.71 and r["transformed_features"] == [18.71] and r["label"] == 2.0
    v = S.assemble_features(S.training_frame(df)).select(F.col("vector")).first()[0]
    assert list(v) == [18.71]
