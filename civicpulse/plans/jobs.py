"""Ready-to-run jobs over a folder of tables (``<folder>/<table>.parquet``).

Each function takes a Spark session and the folder, reads the tables it
needs, and returns the job's result as a DataFrame.  Jobs that write (result
documents, stores, model files) write into a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read
back.  These are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions import text as T
from civicpulse.functions.dates import day_feature, parse_day
from civicpulse.operators import analytics as A
from civicpulse.operators import ingest as I
from civicpulse.operators import model as MD
from civicpulse.operators import series as S
from civicpulse.operators import trend as TR
from civicpulse.operators.lexicon import contraction_lookup, expanded_sentences
from civicpulse.operators.scoring import (
    LexiconScorer, band, posts_with_days, score_stored_posts, sentence_rows, spread, with_scores,
)
from civicpulse.plans import reputation as R
from civicpulse.session import reuse, scratch_path
from civicpulse.sinks import documents as D
from civicpulse.sinks.merged import MergedStore
from civicpulse.sinks.store import VersionedStore
from civicpulse.sources.posts import POSTS_SCHEMA, read_posts, read_table, register_tweets_view


# --- inputs -----------------------------------------------------------------------------------

def posts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored posts with their explicit schema."""
    return read_posts(spark, f"{folder.rstrip('/')}/posts.parquet", "parquet", POSTS_SCHEMA)


def scorer(spark: SparkSession, folder: str, lang: str = "de") -> LexiconScorer:
    """The lexicon scorer built from the folder's lexicon and contraction tables."""
    return LexiconScorer.from_tables(read_table(spark, folder, "lexicon"),
                                     read_table(spark, folder, "contractions"), lang)


def scored_posts(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Scored posts (id, party, date, sentiment); see ``score_stored_posts``."""
    return score_stored_posts(posts(spark, folder), scorer(spark, folder), **kw)


def daily(spark: SparkSession, folder: str) -> DataFrame:
    """Mean post score per party and day over all stored posts."""
    return S.daily_mean(scored_posts(spark, folder))


def all_party_moments(spark: SparkSession, folder: str, with_series: bool = False) -> DataFrame:
    """Series moments of every party with posts, written once for reuse."""
    return reuse(TR.series_moments(daily(spark, folder), "party", with_series=with_series))


def all_party_model(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned line of every party with posts."""
    return TR.tune(all_party_moments(spark, folder), "party")


# --- the whole job ------------------------------------------------------------------------------

def party_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Report per tracked party; labels and predictions documents appended to two collections."""
    out = scratch_path(spark, "documents")
    writer = D.collection_writer(f"{out}/labels", f"{out}/predictions")
    return R.party_reputation(posts(spark, folder), read_table(spark, folder, "parties"),
                              scorer(spark, folder), write_documents=writer)


def _tracked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both document kinds of the tracked parties, as the whole job produces them."""
    captured = {}

    def keep(labels, predictions):
        captured["docs"] = labels.unionByName(predictions)

    R.party_reputation(posts(spark, folder), read_table(spark, folder, "parties"), scorer(spark, folder),
                       write_documents=keep)
    return captured["docs"]


def write_result_documents(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Append both document kinds to their own collections, return the collections."""
    out = scratch_path(spark, "collections")
    labels, preds = f"{out}/labels", f"{out}/predictions"
    R.party_reputation(posts(spark, folder), read_table(spark, folder, "parties"), scorer(spark, folder),
                       write_documents=D.collection_writer(labels, preds, fmt))
    return D.read_collections(spark, labels, preds, fmt)


def upsert_result_documents(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Replace each produced party's documents in a (kind, party)-keyed store."""
    store = VersionedStore(spark, store_path or scratch_path(spark, "document-store"))
    store.upsert(_tracked_documents(spark, folder), ["kind", "party"])
    return store.read()


def export_series_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON line per party in a labels folder and a predictions folder, read back."""
    out = scratch_path(spark, "jsonl")
    labels, preds = f"{out}/labels", f"{out}/predictions"
    R.party_reputation(posts(spark, folder), read_table(spark, folder, "parties"), scorer(spark, folder),
                       write_documents=D.jsonl_writer(labels, preds))
    return D.read_jsonl_exports(spark, labels, preds)


def pack_series(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and predictions documents of every tracked party."""
    return _tracked_documents(spark, folder)


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """Both document kinds of all tracked parties as one collection, duplicates kept."""
    docs = _tracked_documents(spark, folder)
    return S.union_documents(docs.where(F.col("kind") == "labels"), docs.where(F.col("kind") == "predictions"))


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each result document as JSON text (party, dates, values; nulls kept)."""
    return D.encode_documents(_tracked_documents(spark, folder))


def party_coverage(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Scored posts per tracked party; ``strict`` fails naming the parties without any."""
    requested = R.tracked_parties(read_table(spark, folder, "parties"))
    scored = score_stored_posts(R.keep_parties(posts(spark, folder), requested), scorer(spark, folder))
    counts = scored.groupBy("party").agg(F.count(F.lit(1)).alias("n_posts"))
    return R.coverage(requested, counts, strict=strict)


def forecast_reputation(spark: SparkSession, folder: str, start: str = "2021-01-01",
                        end: str = "2021-12-31") -> DataFrame:
    """Each tracked party's line on every day of [start, end], observed days marked."""
    requested = R.tracked_parties(read_table(spark, folder, "parties"))
    scored = score_stored_posts(R.keep_parties(posts(spark, folder), requested), scorer(spark, folder))
    days = reuse(S.daily_mean(scored))
    model = R.group_trends(days)
    span = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))
    grid = model.select("party", "slope", "intercept", F.explode(span).alias("date"))
    seen = days.select("party", "date", F.lit(True).alias("observed"))
    return grid.join(seen, ["party", "date"], "left").select(
        "party", "date", (F.col("slope") * day_feature(F.col("date")) + F.col("intercept")).alias("prediction"),
        F.coalesce(F.col("observed"), F.lit(False)).alias("observed"))


def model_scorer(spark: SparkSession, folder: str) -> MD.ModelScorer:
    """A scorer trained on the labelled sentences; the fitted model is saved."""
    contr = contraction_lookup(read_table(spark, folder, "contractions"), "de")
    return MD.ModelScorer.fit(MD.training_rows(read_table(spark, folder, "sentence_labels"), contractions=contr), contr,
                              path=scratch_path(spark, "sentence-model"))


def party_reputation_model(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job with sentence classes from a model trained on labelled sentences."""
    out = scratch_path(spark, "documents")
    report = R.party_reputation(posts(spark, folder), read_table(spark, folder, "parties"), model_scorer(spark, folder),
                                write_documents=D.collection_writer(f"{out}/labels", f"{out}/predictions"))
    return report.select("party", "grid_index", "slope", "rmse", "increased", "n_days")


def sentence_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled sentences, save the model, classify every post sentence."""
    rows = sentence_rows(posts(spark, folder).select("id", "tweet"), model_scorer(spark, folder), "tweet", ["id"])
    return rows.select("id", "sentence_idx", "sentiment_class")


# --- scoring and its parts -----------------------------------------------------------------------

def score_stored_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    """One scored post per kept row of posts: party, day from created_at, weighted score."""
    return scored_posts(spark, folder)


def sentence_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every post sentence with its class, party and date; return the written table.

    Sentences of rows the scoring job drops keep a null party and date.
    """
    p = posts(spark, folder).select("id", "partei", "created_at", "tweet")
    keyed = p.withColumns({
        "party": F.when(parse_day(F.col("created_at")).isNotNull(), F.col("partei")),
        "date": F.when(F.col("partei").isNotNull(), parse_day(F.col("created_at"))),
    })
    rows = sentence_rows(keyed, scorer(spark, folder), "tweet", ["id", "party", "date"])
    target = out or scratch_path(spark, "sentences")
    # Partitioned by day, so later jobs over a date range read only those days.
    rows.write.mode("errorifexists").partitionBy("date").parquet(target)
    stored = spark.read.parquet(target).withColumn("date", F.col("date").cast("date"))
    return stored.select(*rows.columns)


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence of every post row, with its position and UTF-16 length."""
    p = spread(posts(spark, folder).select("id", "tweet")).withColumn("post_row", F.monotonically_increasing_id())
    exploded = p.select("post_row", "id", F.posexplode(T.sentences(F.col("tweet"))).alias("sentence_idx", "sentence"))
    return exploded.select("post_row", "id", F.col("sentence_idx").cast("int").alias("sentence_idx"), "sentence",
                           T.utf16_length(F.col("sentence")).alias("n_chars"))


def _sentences(spark: SparkSession, folder: str) -> DataFrame:
    p = spread(posts(spark, folder).select("id", "tweet"))
    return p.select("id", F.posexplode(T.sentences(F.col("tweet"))).alias("sentence_idx", "sentence")) \
        .withColumn("sentence_idx", F.col("sentence_idx").cast("int"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every sentence, in order, case kept."""
    s = _sentences(spark, folder)
    t = s.select("id", "sentence_idx", F.posexplode(T.tokens(F.col("sentence"))).alias("token_idx", "token"))
    return t.withColumn("token_idx", F.col("token_idx").cast("int"))


def expand_contractions(spark: SparkSession, folder: str, lang: str = "de") -> DataFrame:
    """Each sentence's tokens after contraction expansion, with the number replaced."""
    return expanded_sentences(_sentences(spark, folder), read_table(spark, folder, "contractions"), lang)


def sentence_class_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon class (0..4) of every sentence of every post row."""
    rows = sentence_rows(posts(spark, folder).select("id", "tweet"), scorer(spark, folder), "tweet", ["id"])
    return rows.select("id", "sentence_idx", "n_chars", "sentiment_class")


def _rollup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    p = spread(posts(spark, folder).select("id", "tweet"))
    return with_scores(p, scorer(spark, folder), "tweet", (name,)).select(
        "id", "n_sentences", F.col(name).alias("sentiment"))


def sentiment_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Length-weighted mean sentence class of every post row (-1 without sentences)."""
    return _rollup(spark, folder, "weighted")


def sentiment_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean sentence class of every post row (-1 without sentences)."""
    return _rollup(spark, folder, "mean")


def sentiment_longest(spark: SparkSession, folder: str) -> DataFrame:
    """Class of each post row's longest sentence, earliest on ties (-1 without sentences)."""
    return _rollup(spark, folder, "longest")


def sentiment_band(spark: SparkSession, folder: str) -> DataFrame:
    """Band name of every post row's weighted score."""
    w = sentiment_weighted(spark, folder)
    return w.select("id", "sentiment", band(F.col("sentiment")).alias("band"))


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per post language and how many of them the lexicon scores."""
    return A.lexicon_coverage(posts(spark, folder), scorer(spark, folder))


# --- projections and filters ----------------------------------------------------------------------

def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Text and party of every stored post, unchanged."""
    return posts(spark, folder).select("id", F.col("tweet").alias("text"), F.col("partei").alias("party"))


def parse_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar day in the first ten characters of created_at, per post row."""
    return posts(spark, folder).select("id", "created_at", parse_day(F.col("created_at")).alias("day"))


def filter_party(spark: SparkSession, folder: str) -> DataFrame:
    """Post rows whose party equals a tracked party exactly."""
    requested = R.tracked_parties(read_table(spark, folder, "parties"))
    return R.keep_parties(posts(spark, folder).select("id", "partei"), requested)


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """The stored posts exposed to SQL as the view ``tweets``, queried back."""
    name = register_tweets_view(posts(spark, folder))
    return spark.sql(f"SELECT id, created_at, tweet, partei, user_id, ingested_at FROM {name}")


# --- daily series and its shapes ------------------------------------------------------------------

def daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean post score per party and day, -1 scores included."""
    return daily(spark, folder)


def day_feature_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model's day feature (days since 1970-01-01 / 1000) per party and day."""
    return daily(spark, folder).select("party", "date", day_feature(F.col("date")).alias("features"))


def sort_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's days numbered in date order."""
    return S.sort_by_day(daily(spark, folder))


def training_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Model rows per party and day: feature, day, label and feature vector."""
    return S.training_frame(daily(spark, folder))


def series_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's day features and daily means as two aligned arrays, for plotting."""
    return S.series_arrays(daily(spark, folder))


def preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first daily rows by party and date as labelled text blocks."""
    return S.preview(daily(spark, folder), n)


def weekly_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean post score per party and ISO week."""
    return S.weekly_mean(scored_posts(spark, folder))


def rolling_reputation_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Mean post score per party over the seven days ending each day with posts."""
    return S.rolling_mean(scored_posts(spark, folder), 7)


# --- fitting and tuning ----------------------------------------------------------------------------

def fit_linear(spark: SparkSession, folder: str, reg_param: float = 0.1, elastic_net: float = 0.0,
               fit_intercept: bool = True) -> DataFrame:
    """One elastic-net line per party with the given settings, fitted on all days."""
    return TR.single_fit(all_party_moments(spark, folder), reg_param, elastic_net, fit_intercept)


def fit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """All twelve grid candidates per party, fitted on all days."""
    return TR.grid_fits(all_party_moments(spark, folder))


def train_validation_split(spark: SparkSession, folder: str, seed: int = TR.DEFAULT_SEED) -> DataFrame:
    """Whether each party-day is a training day (seeded hash, about 80%)."""
    d = daily(spark, folder)
    return d.select("party", "date", TR.split_flag(F.col("party"), F.col("date"), seed).alias("is_train"))


def select_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's chosen candidate, its validation error and the refitted line."""
    return all_party_model(spark, folder).select(
        "party", "grid_index", "validation_rmse", "slope", "intercept", "tuned")


def candidate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of every candidate for every party, the chosen one marked."""
    return TR.candidate_table(all_party_moments(spark, folder))


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned line's value on every observed party-day."""
    d = reuse(daily(spark, folder))
    model = TR.tune(TR.series_moments(d, "party"))
    return TR.predict(d.select("party", "date", F.col("sentiment").alias("label")), model)


def evaluate_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample root mean squared error of each party's tuned line."""
    return all_party_model(spark, folder).select("party", "rmse")


def trend_direction(spark: SparkSession, folder: str) -> DataFrame:
    """First and last fitted values per party and whether reputation rose."""
    return all_party_model(spark, folder).select("party", "first_prediction", "last_prediction", "increased")


def ols_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope of each party's daily means, and whether it is positive."""
    m = all_party_model(spark, folder)
    return m.select("party", "ols_slope", (F.col("ols_slope") > 0).alias("rising"), "n_days")


def account_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned trend per author account, every account in one plan."""
    scored = scored_posts(spark, folder, keep_null_party=True, extra_cols=("user_id",))
    d = S.daily_mean(scored, ("user_id",))
    model = TR.tune(TR.series_moments(d, "user_id"), "user_id")
    return model.select("user_id", "grid_index", "slope", "rmse", "increased", "n_days")


def hashtag_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned trend per hashtag."""
    scored = scored_posts(spark, folder, keep_null_party=True, extra_cols=("hashtags",))
    d = S.daily_mean(A.tag_rows(scored), ("tag",))
    model = TR.tune(TR.series_moments(d, "tag"), "tag")
    return model.select("tag", "grid_index", "slope", "rmse", "increased", "n_days")


# --- reports ---------------------------------------------------------------------------------------

def account_daily_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per author account and day, with the account's usual party."""
    return A.account_daily(scored_posts(spark, folder, keep_null_party=True, extra_cols=("user_id",)))


def compare_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily means of the weighted, mean and longest post scores side by side."""
    return A.compare_rollups(scored_posts(spark, folder, rollups=("weighted", "mean", "longest")))


def late_post_impact(spark: SparkSession, folder: str, lag_days: int = 2) -> DataFrame:
    """Per party and day: mean of all posts, of posts stored on time, and late count."""
    return A.late_impact(scored_posts(spark, folder, extra_cols=("ingested_at",)), lag_days)


def daily_post_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct posts, distinct authors and unscored rows per party and day."""
    return A.daily_volume(scored_posts(spark, folder, extra_cols=("user_id",)))


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per party and sentiment band, with each band's share."""
    return A.band_counts(scored_posts(spark, folder))


def most_negative_posts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each party's lowest-scoring posts with sentences, latest copy of each."""
    p = posts(spark, folder)
    rows = score_stored_posts(p, scorer(spark, folder), extra_cols=("ingested_at",))
    texts = p.select("id", "ingested_at", F.col("partei").alias("party"), "tweet")
    return A.most_negative(rows, k, texts)


def engagement_weighted_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean score per party weighted by 1 + likes + shares."""
    return A.engagement_weighted(scored_posts(spark, folder, extra_cols=("likes_count", "retweets_count")))


def share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's share of the day's scored posts and its net sentiment."""
    return A.share_of_voice(scored_posts(spark, folder))


def reply_thread_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """How replies to each conversation thread score, with the party of the thread's root post."""
    p = posts(spark, folder)
    scored = score_stored_posts(p, scorer(spark, folder), keep_null_party=True, extra_cols=("conversation_id",))
    return A.reply_threads(scored, p.select("id", "conversation_id", "partei", "ingested_at"))


def mention_daily_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score of posts mentioning each account, per account and day."""
    return A.mention_daily(scored_posts(spark, folder, keep_null_party=True, extra_cols=("mentions",)))


def hashtag_daily_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean post score per hashtag and day."""
    return A.tag_daily(scored_posts(spark, folder, keep_null_party=True, extra_cols=("hashtags",)))


def crawl_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per post id: copies, first and last crawl, likes then, hours between."""
    return A.crawl_versions(posts(spark, folder).select("id", "ingested_at", "likes_count"))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per party and month."""
    return A.distinct_authors(scored_posts(spark, folder, extra_cols=("user_id",)))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of scored posts per party."""
    return A.score_quantiles(scored_posts(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's most used hashtags with their counts."""
    return A.top_tags(posts(spark, folder).select("partei", "hashtags"))


def party_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Party values matching no known party, with the party they likely mean."""
    return A.party_name_audit(posts(spark, folder).select("partei"), read_table(spark, folder, "parties"))


def merge_post_recrawls(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge all stored copies into a current-posts store keyed by id; return the store."""
    store = MergedStore(spark, store_path or scratch_path(spark, "current-posts"), "id", "ingested_at")
    rows = posts(spark, folder)
    store.merge(rows)
    merged = store.read()
    return rows.limit(0) if merged is None else merged.select(*rows.columns)


# --- crawl lines ---------------------------------------------------------------------------------------

def post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl-line table (file, line_no, value)."""
    return read_table(spark, folder, "post_lines")


def json_parse_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys of every line that is a JSON object; other lines dropped."""
    return I.json_parse_lenient(post_lines(spark, folder))


def json_decode_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Object lines decoded to typed fields; fails naming the first bad line."""
    return I.decode_typed(post_lines(spark, folder))


def filter_has_id(spark: SparkSession, folder: str) -> DataFrame:
    """Object lines that carry an id key, with the JSON kind of the id."""
    return I.filter_has_id(post_lines(spark, folder))


def field_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Text, party and date of each line with an id, defaults applied."""
    return I.field_defaults(post_lines(spark, folder))


def score_json_lines(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Zero or one scored post per crawl line, day from the date field."""
    return I.score_json_lines(post_lines(spark, folder), scorer(spark, folder), strict)


def ingest_post_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the typed posts and the quarantine; return the typed posts."""
    return ingest_lines(post_lines(spark, folder), out or scratch_path(spark, "ingest"))


def ingest_lines(lines: DataFrame, target: str) -> DataFrame:
    """Write the typed posts to ``target/posts`` and the rest to ``target/quarantine``.

    The typed lines are persisted for the two writes, so each is parsed once.
    """
    spark = lines.sparkSession
    lines = I.typed(lines).persist()
    try:
        good, bad = I.split(lines)
        good.write.mode("errorifexists").parquet(f"{target}/posts")
        bad.write.mode("errorifexists").parquet(f"{target}/quarantine")
    finally:
        lines.unpersist()
    return spark.read.parquet(f"{target}/posts")


def invalid_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected crawl lines per file and reason."""
    return I.invalid_lines(post_lines(spark, folder))


def party_reputation_from_lines(lines: DataFrame, parties: DataFrame, sc: LexiconScorer,
                                strict: bool = False) -> DataFrame:
    """The file-based job: crawl lines to the per-party report for tracked parties."""
    scored = I.score_json_lines(lines, sc, strict).select("party", "date", "sentiment")
    return R.trend_job(scored, R.tracked_parties(parties), strict=False)
