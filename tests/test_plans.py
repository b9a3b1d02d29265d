"""Plan shapes that matter at scale."""

import pytest

from civicpulse.operators import analytics as A
from civicpulse.operators import series as S
from civicpulse.plans import jobs as J
from civicpulse.plans import reputation as R
from civicpulse.operators.scoring import score_stored_posts
from civicpulse.sources.posts import read_table


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture()
def scored_tracked(spark, sf0001):
    requested = R.tracked_parties(read_table(spark, sf0001, "parties"))
    return score_stored_posts(R.keep_parties(J.posts(spark, sf0001), requested), J.scorer(spark, sf0001))


def test_scoring_runs_without_python(scored_tracked):
    text = plan(S.daily_mean(scored_tracked))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text


def test_party_filter_and_columns_reach_the_scan(scored_tracked):
    text = plan(scored_tracked)
    assert "PushedFilters: [In(partei, [AfD,Buendnis_Morgen,CDU,Die_Gruenen,Die_Linke,FDP,SPD])" in text
    assert "ReadSchema: struct<id:bigint,created_at:string,tweet:string,partei:string>" in text


def test_scoring_shuffles_only_partial_aggregates(spark, sf0001, scored_tracked):
    text = plan(R.group_trends(S.daily_mean(scored_tracked)))
    assert "Join" not in text
    assert "HashAggregate" in text and "partial_avg" in text


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(A.top_tags(J.posts(spark, sf0001)))
    assert "WindowGroupLimit" in text


def test_top_texts_are_joined_without_shuffling_texts(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(J.most_negative_posts(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "BuildRight" in text and "SortMergeJoin" not in text


def test_lookup_tables_are_constants_in_the_plan(scored_tracked):
    text = plan(scored_tracked)
    assert "BroadcastExchange" not in text and "Join" not in text


def test_tag_counts_aggregate_partially(spark, sf0001):
    text = plan(A.top_tags(J.posts(spark, sf0001)))
    assert "partial_count" in text


def test_sentences_are_scored_once_for_all_rollups(spark, sf0001):
    text = plan(J.compare_scorers(spark, sf0001))
    assert text.count("regexp_extract_all(_text") == 1
