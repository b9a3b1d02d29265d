"""The reputation job: posts to a tuned daily trend and result documents per group.

Plan shape, for all groups at once::

    scan posts (pruned columns, party filter pushed to the scan)
      -> score every post in its own row          (narrow, no shuffle)
      -> mean per (group, day)                    (shuffle of partial aggregates)
      -> moments per group                        (shuffle of one row per group-day)
      -> choose, refit, assess per group          (arithmetic on one row per group)

The per-group result is materialised once (it is tiny) and feeds the report,
the coverage check and both document kinds, so posts are scored once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.lookup import LookupTooLarge, collect_bounded_values
from civicpulse.operators import series as S
from civicpulse.operators import trend as TR
from civicpulse.operators.scoring import UNSCORED, LexiconScorer, score_stored_posts
from civicpulse.session import reuse

log = logging.getLogger(__name__)

REPORT_COLUMNS = [
    "party", "grid_index", "reg_param", "fit_intercept", "elastic_net", "slope", "intercept", "tuned",
    "rmse", "increased", "ols_slope", "n_days",
]

MAX_INLINE_PARTIES = 10_000
MAX_LANGUAGES = 10_000


class MissingGroups(RuntimeError):
    """Requested groups have no scored posts."""


def tracked_parties(parties: DataFrame) -> DataFrame:
    """The parties a run reports on."""
    return parties.where(F.col("tracked")).select("party")


def keep_parties(rows: DataFrame, requested: DataFrame, col: str = "partei") -> DataFrame:
    """Rows whose party equals a requested party exactly.

    A bounded list of parties becomes a literal IN filter, which Spark pushes
    into the Parquet scan; a longer list is applied as a semi join.
    """
    try:
        names = collect_bounded_values(requested.select("party"), MAX_INLINE_PARTIES)
    except LookupTooLarge:
        return rows.join(requested.select(F.col("party").alias(col)), col, "left_semi")
    return rows.where(F.col(col).isin([n for n in names if n is not None]))


def coverage(requested: DataFrame, counts: DataFrame, strict: bool = False) -> DataFrame:
    """Scored posts per requested group; ``strict`` fails naming groups without any.

    ``counts`` holds (party, n_posts) for groups with posts.
    """
    report = (
        requested.select("party").join(counts.select("party", "n_posts"), "party", "left")
        .select("party", F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"))
        .withColumn("has_posts", F.col("n_posts") > 0)
    )
    if strict:
        names = sorted(r["party"] for r in report.where(~F.col("has_posts")).select("party").collect())
        if names:
            raise MissingGroups("no scored posts for: " + ", ".join(names))
    return report


def group_trends(daily: DataFrame, group_col: str = "party", seed: int = TR.DEFAULT_SEED,
                 with_series: bool = False) -> DataFrame:
    """Tuned trend per group from a daily series (group, date, sentiment[, n_posts])."""
    return TR.tune(TR.series_moments(daily, group_col, seed=seed, with_series=with_series), group_col)


def report_columns(model: DataFrame, group_col: str = "party") -> DataFrame:
    cols = [F.col(group_col).alias("party") if group_col != "party" else F.col("party")]
    return model.select(*cols, *REPORT_COLUMNS[1:])


def party_reputation(posts: DataFrame, parties: DataFrame, scorer: LexiconScorer,
                     strict: bool = False, seed: int = TR.DEFAULT_SEED,
                     write_documents=None, drop_unscored: bool = False) -> DataFrame:
    """The whole job over stored posts, for the tracked parties.

    ``write_documents``, when given, is called with the labels and the
    predictions documents (two DataFrames) before the report is returned.
    Requested parties without posts are logged; with ``strict`` they fail the
    job, and so does a tracked party's post without a readable day.
    ``drop_unscored`` leaves posts without sentences (score -1) out of the
    daily means instead of counting them.
    """
    requested = tracked_parties(parties)
    scored = score_stored_posts(keep_parties(posts, requested), scorer, strict=strict)
    return trend_job(scored, requested, strict=strict, seed=seed, write_documents=write_documents,
                     drop_unscored=drop_unscored)


def trend_job(scored: DataFrame, requested: DataFrame | None, strict: bool = False,
              seed: int = TR.DEFAULT_SEED, write_documents=None, drop_unscored: bool = False) -> DataFrame:
    """Scored posts (party, date, sentiment) to the per-party report.

    ``requested`` limits and checks the parties; None reports every party.
    """
    if requested is not None:
        scored = keep_parties(scored, requested, col="party")
    daily = S.daily_mean(scored, drop_unscored=drop_unscored)
    return report_columns(series_trends(daily, requested, strict, seed, write_documents))


def series_trends(series: DataFrame, requested: DataFrame | None = None, strict: bool = False,
                  seed: int = TR.DEFAULT_SEED, write_documents=None) -> DataFrame:
    """The tuned trend of every party in a series (party, date, sentiment, n_posts), materialised.

    Checks that the requested parties have posts and writes the result
    documents, as :func:`party_reputation` says.
    """
    model = reuse(group_trends(series, "party", seed, with_series=write_documents is not None))
    if requested is not None:
        cov = coverage(requested, model.select("party", "n_posts"), strict=strict)
        missing = [r["party"] for r in cov.where(~F.col("has_posts")).collect()]
        if missing:  # reported here; strict mode has already failed in coverage()
            log.warning("requested parties without scored posts: %s", ", ".join(sorted(missing)))
    if write_documents is not None:
        docs = S.pack_documents(model)
        write_documents(docs.where(F.col("kind") == "labels"), docs.where(F.col("kind") == "predictions"))
    return model


def weekly_reputation_trend(scored: DataFrame, requested: DataFrame, strict: bool = False, write_documents=None) -> DataFrame:
    """The report with one value per ISO week, dated by its Monday, in place of daily means."""
    weeks = S.weekly_mean(keep_parties(scored, requested, col="party")).withColumnRenamed("week_start", "date")
    return report_columns(series_trends(weeks, requested, strict, write_documents=write_documents)).withColumnRenamed("n_days", "n_weeks")


def compare_without_unscored(scored: DataFrame, requested: DataFrame, strict: bool = False, write_documents=None) -> DataFrame:
    """The report without posts that have no sentence, beside the verdict that counts them as -1.

    Both series come from one pass over the scored posts.
    """
    has_text = F.col("sentiment") != UNSCORED
    days = reuse(keep_parties(scored, requested, col="party").groupBy("party", "date").agg(
        F.avg("sentiment").alias("all"), F.count(F.lit(1)).alias("n_all"),
        F.avg(F.when(has_text, F.col("sentiment"))).alias("sentiment"), F.count_if(has_text).alias("n_posts")))
    model = series_trends(days.where("n_posts > 0").select("party", "date", "sentiment", "n_posts"), requested, strict, write_documents=write_documents)
    default = group_trends(days.select("party", "date", F.col("all").alias("sentiment"))).select("party", F.col("increased").alias("increased_default"))
    left_out = days.groupBy("party").agg(F.sum(F.col("n_all") - F.col("n_posts")).alias("n_unscored"))
    return report_columns(model).join(left_out, "party").join(default, "party")


def reputation_by_language(posts: DataFrame, parties: DataFrame, lexicon: DataFrame, contractions: DataFrame,
                           default: str = "de", seed: int = TR.DEFAULT_SEED) -> DataFrame:
    """One verdict per tracked party and language, each post scored with its own language's word tables.

    A post counts as written in its stored language if the lexicon has it, and
    in ``default`` otherwise.
    """
    known = F.col("language").isin(collect_bounded_values(lexicon.select("lang").where("lang is not null").distinct(), MAX_LANGUAGES))
    language = F.when(known, F.col("language")).otherwise(F.lit(default))
    scorer = LexiconScorer.by_language(lexicon, contractions)
    own = keep_parties(posts, tracked_parties(parties)).withColumn("language", language)
    daily = S.daily_mean(score_stored_posts(own, scorer, extra_cols=("language",)), ("party", "language"))
    group = F.struct("party", "language")
    moments = TR.series_moments(daily.withColumn("group", group), "group", seed=seed, split_text=F.concat("party", F.lit("|"), "language"))
    return TR.tune(moments, "group").select("group.*", "grid_index", "slope", "intercept", "tuned", "rmse", "increased", "ols_slope", "n_days", "n_posts")
