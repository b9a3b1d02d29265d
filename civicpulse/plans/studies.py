"""Jobs that look behind the reputation report: its accuracy, its causes and its variants.

Like the jobs in ``jobs``, each takes a Spark session and a folder of tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import accuracy as AC
from civicpulse.operators import authorship as AU
from civicpulse.operators.backtest import monthly_backtest
from civicpulse.operators.contributions import monthly_contributions
from civicpulse.operators.handles import party_mentions
from civicpulse.operators.influence import account_influence as influence_of_accounts
from civicpulse.operators.lexicon import contraction_lookup
from civicpulse.operators.scoring import score_stored_posts
from civicpulse.operators.series import daily_mean
from civicpulse.operators.significance import clustered_trend
from civicpulse.plans import reputation as R
from civicpulse.plans.jobs import posts, scored_posts, scorer
from civicpulse.session import reuse, scratch_path
from civicpulse.sinks.documents import collection_writer
from civicpulse.sources.posts import read_table

log = logging.getLogger(__name__)


def _tracked_scores(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Scored posts of the tracked parties, and those parties."""
    requested = R.tracked_parties(read_table(spark, folder, "parties"))
    return score_stored_posts(R.keep_parties(posts(spark, folder), requested), scorer(spark, folder)), requested


def _writer(spark: SparkSession):
    out = scratch_path(spark, "documents")
    return collection_writer(f"{out}/labels", f"{out}/predictions")


def party_reputation_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned trend on weekly means, steadier for parties that post little; writes both result documents."""
    return R.weekly_reputation_trend(*_tracked_scores(spark, folder), write_documents=_writer(spark))


def party_reputation_drop_unscored(spark: SparkSession, folder: str) -> DataFrame:
    """The report without posts that have no sentence, beside the default verdict; writes both result documents."""
    return R.compare_without_unscored(*_tracked_scores(spark, folder), write_documents=_writer(spark))


def party_reputation_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict per tracked party and language, from that language's word tables."""
    return R.reputation_by_language(posts(spark, folder), *[read_table(spark, folder, t) for t in ("parties", "lexicon", "contractions")])


def trend_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How far the tuned trend, fitted on all earlier days, misses each month's daily means."""
    return monthly_backtest(daily_mean(_tracked_scores(spark, folder)[0]))


def scorer_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Both scorers' classes for every hand-labelled sentence; the counts per class are written and the accuracy logged."""
    contractions = read_table(spark, folder, "contractions")
    judged = reuse(AC.judged_labels(read_table(spark, folder, "sentence_labels"), read_table(spark, folder, "lexicon"),
                                    contractions, contraction_lookup(contractions, "de")))
    path = scratch_path(spark, "scorer-confusion")
    AC.confusion(judged).write.parquet(path)
    for row in AC.accuracy(spark.read.parquet(path)).collect():
        log.info("%s scorer: accuracy %.3f over %d sentences", row["scorer"], row["accuracy"], row["n"])
    return judged


def _members(spark: SparkSession, folder: str) -> DataFrame:
    rows = posts(spark, folder).select("user_id", "partei", "tweet")
    return R.keep_parties(rows, R.tracked_parties(read_table(spark, folder, "parties")))


def potential_party(spark: SparkSession, folder: str) -> DataFrame:
    """The party that every account without one sounds most like; accuracy on held-out members is logged."""
    members = _members(spark, folder)
    counts = AU.held_out_accuracy(members).agg(F.sum("n_right"), F.sum("n_accounts")).first()
    log.info("accounts kept out of training: %s of %s given their own party", *counts)
    return AU.potential_parties(posts(spark, folder).select("user_id", "partei", "tweet"), members)


def potential_party_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per party: members kept out of training, and how many of them are given their own party."""
    return AU.held_out_accuracy(_members(spark, folder))


def party_to_party_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """How each party's posts speak about the accounts of every party."""
    return party_mentions(scored_posts(spark, folder, extra_cols=("mentions",)), posts(spark, folder).select("username", "partei"))


def reputation_change_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """How much each account added to its party's change in mean score from month to month."""
    return monthly_contributions(scored_posts(spark, folder, extra_cols=("user_id",)))


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by the attention they draw in the network of mentions, each with its party."""
    return influence_of_accounts(posts(spark, folder).select("id", "username", "partei", "mentions"))


def trend_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each tracked party's trend is more than chance, allowing for accounts that write many posts of one mood."""
    requested = R.tracked_parties(read_table(spark, folder, "parties"))
    return clustered_trend(score_stored_posts(R.keep_parties(posts(spark, folder), requested), scorer(spark, folder), extra_cols=("user_id",)))
