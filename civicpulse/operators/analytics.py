"""Reports over scored posts: volumes, bands, top lists, tags, crawls, audits.

Every grouping here either aggregates with partial (map-side) aggregation,
so a key holding a third of all rows only moves one partial row per task, or
ranks with a row-number limit, which Spark turns into a per-task top-k before
the shuffle (``WindowGroupLimit``).  No group's rows are ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import text as T
from civicpulse.operators.scoring import UNSCORED, LexiconScorer, band, expand_words, spread
from civicpulse.session import reuse

# Largest row count of a small side that is broadcast after it was counted.
MAX_BROADCAST_ROWS = 1_000_000


def account_daily(scored: DataFrame) -> DataFrame:
    """Per (user_id, date): mean score, row count and the most frequent party.

    Ties in the party go to the smaller value in code-point order; the party
    is null only when all of the day's rows have none.  Rows are first
    aggregated per (user, date, party), which absorbs a prolific account.
    """
    per_party = scored.groupBy("user_id", "date", "party").agg(
        F.sum("sentiment").alias("s"), F.count(F.lit(1)).alias("c"))
    order = F.when(F.col("party").isNotNull(), F.struct((-F.col("c")).alias("neg_c"), F.col("party").alias("p")))
    return per_party.groupBy("user_id", "date").agg(
        (F.sum("s") / F.sum("c")).alias("sentiment"),
        F.sum("c").alias("n_posts"),
        F.min_by(F.col("party"), order).alias("party"),
    )


def compare_rollups(scored: DataFrame) -> DataFrame:
    """Daily means of the weighted, mean and longest post scores side by side."""
    return scored.groupBy("party", "date").agg(
        F.avg("sentiment").alias("weighted"),
        F.avg("mean").alias("mean"),
        F.avg(F.col("longest").cast("double")).alias("longest"),
        F.count(F.lit(1)).alias("n_posts"),
    )


def late_impact(scored: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per party and day: mean of all posts, of on-time posts, and the late count.

    On time means stored before midnight ending ``date + lag_days``.
    """
    cutoff = F.date_add(F.col("date"), 1 + lag_days).cast("timestamp_ntz")
    on_time = F.col("ingested_at") < cutoff
    return scored.groupBy("party", "date").agg(
        F.avg("sentiment").alias("sentiment_all"),
        F.avg(F.when(on_time, F.col("sentiment"))).alias("sentiment_on_time"),
        F.count_if(~on_time).alias("n_late"),
    )


def daily_volume(scored: DataFrame) -> DataFrame:
    """Per party and day: rows, distinct ids, distinct authors, unscored rows."""
    return scored.groupBy("party", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("user_id").alias("n_authors"),
        F.count_if(F.col("sentiment") == F.lit(UNSCORED)).alias("n_unscored"),
    )


def band_counts(scored: DataFrame) -> DataFrame:
    """Posts per party and band, with the share of the party's scored rows."""
    counts = scored.groupBy("party", band(F.col("sentiment")).alias("band")).agg(
        F.count(F.lit(1)).alias("n_posts"))
    total = F.sum("n_posts").over(Window.partitionBy("party"))
    return counts.withColumn("share", F.col("n_posts") / total)


def top_k(df: DataFrame, group_cols, order_cols, k: int) -> DataFrame:
    """The first ``k`` rows per group with a 1-based ``rank``.

    The row-number filter lets Spark keep only the first ``k`` rows per group
    in every task before shuffling, so a huge group stays cheap.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def most_negative(scored: DataFrame, k: int = 10, texts: DataFrame | None = None) -> DataFrame:
    """Each party's ``k`` lowest-scoring posts that have sentences.

    One row per (party, id) first: the copy with the latest ``ingested_at``.
    The ranking moves only (party, id, score, time); the text of the at most
    ``k`` winners per party is then looked up in ``texts`` (rows of id,
    ingested_at, party, tweet), so post texts never cross a shuffle.
    Without ``texts`` the scored rows must carry ``tweet`` themselves.
    """
    latest = scored.groupBy("party", "id").agg(
        F.max_by(F.struct("sentiment", "ingested_at"), F.col("ingested_at")).alias("p"))
    rows = latest.select("party", "id", F.col("p.sentiment").alias("sentiment"),
                         F.col("p.ingested_at").alias("ingested_at"))
    rows = rows.where(F.col("sentiment") != F.lit(UNSCORED))
    winners = reuse(top_k(rows, ["party"], [F.col("sentiment").asc(), F.col("id").asc()], k))
    source = (texts if texts is not None else scored).select(
        "id", "ingested_at", "party", F.col("tweet").alias("text"))
    # The winners are written once and counted: under the bound they are
    # broadcast, so the texts are matched where they are read and never
    # shuffled; above it the join strategy is left to adaptive execution.
    if winners.count() <= MAX_BROADCAST_ROWS:
        winners = F.broadcast(winners)
    # Every winner has a stored text, so an inner join is complete, and only that lets Spark
    # broadcast the winners.  Copies with equal id and ingested_at are identical: any one gives the text.
    found = source.alias("s").join(
        winners.alias("w"), F.expr("s.id = w.id AND s.ingested_at = w.ingested_at AND s.party <=> w.party")
    ).select("w.*", "s.text")
    return found.groupBy("party", "rank").agg(
        F.first("id").alias("id"), F.first("sentiment").alias("sentiment"), F.first("text").alias("text")
    ).select("party", "rank", "id", "sentiment", "text")


def clean_tags(hashtags: Column) -> Column:
    """Distinct tags of a post, lower-cased and trimmed, empty ones dropped."""
    tags = F.transform(F.coalesce(hashtags, F.array().cast("array<string>")), lambda t: F.lower(F.trim(t)))
    return F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != "")))


def tag_rows(scored: DataFrame) -> DataFrame:
    """One row per scored post and distinct tag."""
    return scored.select("*", F.explode(clean_tags(F.col("hashtags"))).alias("tag"))


def tag_daily(scored: DataFrame) -> DataFrame:
    """Mean post score per tag and day."""
    return tag_rows(scored).groupBy("tag", "date").agg(
        F.avg("sentiment").alias("sentiment"), F.count(F.lit(1)).alias("n_posts"))


def top_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Each party's ``k`` most used tags with their counts (counts are exact).

    Counting per (party, tag) is a partially aggregated group-by; ties go to
    the smaller tag.
    """
    rows = posts.where(F.col("partei").isNotNull()).select(
        F.col("partei").alias("party"), F.explode(clean_tags(F.col("hashtags"))).alias("tag"))
    counts = rows.groupBy("party", "tag").agg(F.count(F.lit(1)).alias("est_count"))
    return top_k(counts, ["party"], [F.col("est_count").desc(), F.col("tag").asc()], k).select(
        "party", "rank", "tag", "est_count")


def crawl_versions(posts: DataFrame) -> DataFrame:
    """Per post id: copies, first and last crawl time, likes then, hours between."""
    agg = posts.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
        F.min_by("likes_count", "ingested_at").alias("likes_first"),
        F.max_by("likes_count", "ingested_at").alias("likes_last"),
    )
    micros = F.expr("timestampdiff(MICROSECOND, first_ingested, last_ingested)")
    return agg.withColumn("lag_hours", micros.cast("double") / F.lit(3.6e9))


def distinct_authors(scored: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors per party and month (HyperLogLog sketch), exact rows."""
    month = F.trunc(F.col("date"), "month")
    return scored.groupBy("party", month.alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("authors"), F.count(F.lit(1)).alias("n_rows"))


def score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of scored posts per party."""
    rows = scored.where(F.col("sentiment") != F.lit(UNSCORED))
    q = F.percentile_approx("sentiment", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("party").agg(q.alias("q"), F.count(F.lit(1)).alias("n_posts"))
    return agg.select("party", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])],
                      "n_posts")


def _fold_name(c: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(c)), r"[^\p{L}]", "")


def party_name_audit(posts: DataFrame, parties: DataFrame) -> DataFrame:
    """Party values that match no known party exactly, with a likely intended party."""
    counts = posts.groupBy("partei").agg(F.count(F.lit(1)).alias("n_rows"))
    known = parties.select(F.col("party"))
    unknown = counts.join(known.withColumnRenamed("party", "partei"), "partei", "left_anti")
    folded = known.select(_fold_name(F.col("party")).alias("_k"), F.col("party").alias("candidate"))
    folded = folded.groupBy("_k").agg(F.min("candidate").alias("candidate"))
    return (
        unknown.withColumn("_k", _fold_name(F.col("partei")))
        .join(folded, "_k", "left")
        .select("partei", "n_rows", "candidate")
    )


def lexicon_coverage(posts: DataFrame, scorer: LexiconScorer) -> DataFrame:
    """Per language: posts, tokens after expansion, tokens the lexicon scores, share."""
    read = scorer.words if scorer.inline else scorer.raw_tokens
    words = F.flatten(F.transform(scorer.sentences(F.col("tweet")), lambda s: read(s)))
    staged = spread(posts.select("language", "tweet")).select("language", words.alias("_w"))
    if scorer.inline:
        per_post = staged.select("language", F.size("_w").alias("t"),
                                 T.matched_count(F.col("_w"), scorer.lexicon).alias("m"))
    else:
        rows = staged.withColumn("_row", F.monotonically_increasing_id())
        exploded = expand_words(rows.select("_row", "language", F.explode_outer("_w").alias("_word")), scorer)
        lex = scorer.lexicon_table.select(F.col("token").alias("_token"), F.lit(1).alias("_hit"))
        joined = exploded.join(lex, F.lower(F.col("_word")) == F.col("_token"), "left")
        per_post = joined.groupBy("_row").agg(
            F.first("language").alias("language"), F.count("_word").alias("t"), F.count("_hit").alias("m"))
    agg = per_post.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("t").cast("long").alias("n_tokens"),
        F.sum("m").cast("long").alias("n_matched"))
    return agg.withColumn("share", F.try_divide(F.col("n_matched").cast("double"), F.col("n_tokens").cast("double")))


def engagement_weighted(scored: DataFrame) -> DataFrame:
    """Per party and day: post scores weighted by 1 + likes + retweets.

    A post nobody saw counts once; a widely shared one counts as often as it
    was liked and shared.  Missing counts are taken as 0.
    """
    w = (F.lit(1) + F.coalesce(F.col("likes_count"), F.lit(0)) + F.coalesce(F.col("retweets_count"), F.lit(0))) \
        .cast("double")
    return scored.groupBy("party", "date").agg(
        (F.sum(w * F.col("sentiment")) / F.sum(w)).alias("sentiment"),
        F.count(F.lit(1)).alias("n_posts"),
        F.sum(w).cast("long").alias("weight"),
    )


def clean_handles(mentions: Column) -> Column:
    """Distinct mentioned handles, lower-cased and trimmed, without '@' and empties."""
    handles = F.transform(F.coalesce(mentions, F.array().cast("array<string>")),
                          lambda t: F.regexp_replace(F.lower(F.trim(t)), "^@", ""))
    return F.array_distinct(F.filter(handles, lambda t: t.isNotNull() & (t != "")))


def mention_daily(scored: DataFrame) -> DataFrame:
    """Mean score of the posts mentioning each account, per account and day."""
    rows = scored.select("date", "sentiment", F.explode(clean_handles(F.col("mentions"))).alias("account"))
    return rows.groupBy("account", "date").agg(F.avg("sentiment").alias("sentiment"),
                                               F.count(F.lit(1)).alias("n_posts"))


def share_of_voice(scored: DataFrame) -> DataFrame:
    """Per party and day: the party's share of the day's scored posts and its net sentiment.

    Net sentiment is (positive - negative posts) / posts, with positive meaning
    a score of 3 or more and negative a score above 0 and below 2 (the
    POSITIVE/VERY_POSITIVE and NEGATIVE/VERY_NEGATIVE bands).  The day total
    is a window over one day's parties, which the party list bounds.
    """
    s = F.col("sentiment")
    per = scored.groupBy("party", "date").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(s >= 3).alias("n_positive"),
        F.count_if((s > 0) & (s < 2)).alias("n_negative"),
    )
    day_total = F.sum("n_posts").over(Window.partitionBy("date"))
    return per.select(
        "party", "date", "n_posts", (F.col("n_posts") / day_total).alias("share"),
        ((F.col("n_positive") - F.col("n_negative")) / F.col("n_posts")).alias("net_sentiment"),
    )


def reply_threads(scored: DataFrame, posts: DataFrame) -> DataFrame:
    """Per conversation thread with replies: the root post's party and how replies score.

    A reply is a scored row whose conversation_id differs from its own id.
    The root party is the partei of the thread's first post (the row whose id
    is the conversation id), from its latest copy; null when the root is not
    stored.  Both sides are aggregated per thread before they are joined, and
    every aggregate is partial, so a thread with a huge number of replies
    costs one partial row per task.
    """
    replies = scored.where(F.col("conversation_id") != F.col("id").cast("string"))
    per_thread = replies.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.avg("sentiment").alias("reply_sentiment"),
        F.min("date").alias("first_reply_date"),
        F.max("date").alias("last_reply_date"),
    )
    roots = posts.where(F.col("conversation_id") == F.col("id").cast("string")).groupBy("conversation_id").agg(
        F.max_by("partei", "ingested_at").alias("root_party"))
    return per_thread.join(roots, "conversation_id", "left").select(
        "conversation_id", "root_party", "n_replies", "reply_sentiment", "first_reply_date", "last_reply_date")
