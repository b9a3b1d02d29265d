"""Results do not depend on row order, partitioning or the number of groups."""

import random

from pyspark.sql import functions as F

from civicpulse.operators import series as S
from civicpulse.operators.scoring import score_stored_posts
from civicpulse.plans import jobs as J
from civicpulse.plans import reputation as R
from civicpulse.sources.posts import read_table


def rounded(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_report_ignores_row_order_and_partitioning(spark, sf0001):
    posts = J.posts(spark, sf0001)
    parties = read_table(spark, sf0001, "parties")
    sc = J.scorer(spark, sf0001)
    base = rounded(R.party_reputation(posts, parties, sc))
    shuffled = posts.orderBy(F.rand(7)).repartition(13)
    assert rounded(R.party_reputation(shuffled, parties, sc)) == base
    one = posts.coalesce(1)
    assert rounded(R.party_reputation(one, parties, sc)) == base


def test_scores_are_unscored_or_in_range_and_documents_align(spark, sf0001):
    scored = J.scored_posts(spark, sf0001)
    bad = scored.where((F.col("sentiment") != -1.0) & ((F.col("sentiment") < 0) | (F.col("sentiment") > 4)))
    assert bad.count() == 0
    docs = J.pack_series(spark, sf0001)
    assert docs.where(F.size("dates") != F.size("values")).count() == 0
    assert docs.where(F.array_sort("dates") != F.col("dates")).count() == 0


def test_job_count_does_not_grow_with_parties(spark, sf0001):
    posts = J.posts(spark, sf0001)
    sc = J.scorer(spark, sf0001)
    tracker = spark.sparkContext.statusTracker()

    def jobs_for(parties, group):
        spark.sparkContext.setJobGroup(group, group)
        try:
            R.party_reputation(posts, parties, sc).collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(tracker.getJobIdsForGroup(group))

    all_parties = read_table(spark, sf0001, "parties")
    two = all_parties.where(F.col("party").isin("CDU", "SPD"))
    groups = f"g{random.randint(0, 10**9)}"
    n_two = jobs_for(two, groups + "a")
    n_all = jobs_for(all_parties, groups + "b")
    assert n_two == n_all


def test_adding_posts_of_one_party_leaves_others_unchanged(spark, sf0001):
    posts = J.posts(spark, sf0001)
    sc = J.scorer(spark, sf0001)
    daily = S.daily_mean(score_stored_posts(posts, sc))
    extra = posts.where(F.col("partei") == "FDP").withColumn("id", F.col("id") + 1)
    more = S.daily_mean(score_stored_posts(posts.unionByName(extra), sc))
    a = R.group_trends(daily).where(F.col("party") != "FDP")
    b = R.group_trends(more).where(F.col("party") != "FDP")
    assert rounded(a.drop("n_posts")) == rounded(b.drop("n_posts"))
