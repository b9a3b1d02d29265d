"""Sentence classes and post scores.

A post's text is split into sentences, each sentence into tokens, contracted
tokens are expanded, and the sentence class is 2 plus the summed polarity of
its lower-cased tokens, clamped to 0..4.  All of it is one expression over the
post's own row (``scored_sentences``), so scoring is a narrow projection that
Spark pipelines straight after the scan: it never shuffles posts or sentences.

Three roll-ups turn a post's sentences into one score:

* weighted: sum(class * n_chars) / sum(n_chars), the post score of the job;
* mean: the plain mean class;
* longest: the class of the longest sentence, the earliest one on ties.

Each gives -1 for a post without sentences.  Lengths are UTF-16 code units.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import text as T
from civicpulse.functions.dates import parse_day
from civicpulse.functions.lookup import DEFAULT_MAX_ENTRIES, InlineLookup, PrefixedLookup, inline_lookups
from civicpulse.operators.lexicon import LANGUAGE_END, clean_lexicon, cleaned_tokens, contraction_table, language_key

UNSCORED = -1.0

# Band names of a weighted score, from the lowest band to the highest.
BAND_NOT_UNDERSTOOD = "NOT_UNDERSTOOD"
BAND_LABELS = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]


@dataclass
class LexiconScorer:
    """Sentence classes from a token polarity table.

    Lexicon and contractions of up to ``max_entries`` rows each are held inside
    the plan, and scoring stays within each post's row.  If either is larger,
    both are kept as tables (``lexicon_table``, ``contraction_table``) and
    joined to the words instead; the join strategy is then left to Spark's
    adaptive execution.

    ``prefix`` is set where each row chooses its tables by language: it is the
    text that the row's keys open with in both tables.
    """

    lexicon: InlineLookup | PrefixedLookup | None
    contractions: InlineLookup | PrefixedLookup | None = None
    sentence_pattern: str = T.SENTENCE_PATTERN
    token_pattern: str = T.TOKEN_PATTERN
    lexicon_table: DataFrame | None = None
    contraction_table: DataFrame | None = None
    contraction_polarity: InlineLookup | PrefixedLookup | None = None
    prefix: Column | None = None

    def __post_init__(self):
        if self.lexicon is not None and self.contractions is not None and self.contraction_polarity is None:
            # Each contraction's polarity is the sum over the words it stands for,
            # held in the same buckets as the contraction table itself.
            lex = self.lexicon.entries()
            self.contraction_polarity = self.contractions.map_values(
                lambda words: int(sum(lex.get(w.lower(), 0) for w in words)), "int")

    @classmethod
    def from_tables(cls, lexicon: DataFrame, contractions: DataFrame | None = None,
                    lang: str | None = "de", max_entries: int = DEFAULT_MAX_ENTRIES,
                    **patterns) -> "LexiconScorer":
        expansions = None if contractions is None else contraction_table(contractions, lang)
        found = inline_lookups([(cleaned_tokens(lexicon), "token", "polarity", "int", min)]
                               + ([(expansions, "token", "expansion", "array<string>", None)] if expansions is not None else []), max_entries)
        if any(lookup is None for lookup in found):
            return cls(None, lexicon_table=clean_lexicon(lexicon), contraction_table=expansions, **patterns)
        return cls(*found, **patterns)

    @classmethod
    def by_language(cls, lexicon: DataFrame, contractions: DataFrame, language: str = "language",
                    max_entries: int = DEFAULT_MAX_ENTRIES, **patterns) -> "LexiconScorer":
        """A scorer that reads each row with the tables of the language named in its column ``language``."""
        words = cleaned_tokens(lexicon, by_language=True)
        expansions = contraction_table(contractions, None, by_language=True)
        prefix = language_key(F.col(language), F.lit(""))
        lex, contr = inline_lookups([(words, "token", "polarity", "int", min), (expansions, "token", "expansion", "array<string>", None)], max_entries)
        if lex is None or contr is None:
            return cls(None, lexicon_table=clean_lexicon(lexicon, by_language=True), contraction_table=expansions, prefix=prefix, **patterns)
        known = lex.entries()

        def total(key: str, words: list[str]) -> int:
            lang = key.split(LANGUAGE_END)[0]
            return sum(known.get(lang + LANGUAGE_END + w.lower(), 0) for w in words)

        polarity = InlineLookup([{k: total(k, words) for k, words in b.items()} for b in contr.buckets], "int")
        return cls(PrefixedLookup(lex, prefix), PrefixedLookup(contr, prefix), contraction_polarity=PrefixedLookup(polarity, prefix), prefix=prefix, **patterns)

    @property
    def inline(self) -> bool:
        return self.lexicon is not None

    def sentences(self, text: Column) -> Column:
        return T.sentences(text, self.sentence_pattern)

    def raw_tokens(self, sentence: Column) -> Column:
        return T.tokens(sentence, self.token_pattern)

    def words(self, sentence: Column) -> Column:
        """Tokens of a sentence after contraction expansion, case kept."""
        return T.expand_tokens(self.raw_tokens(sentence), self.contractions)

    def key(self, token: Column) -> Column:
        """The key of a token in the row's tables."""
        return token if self.prefix is None else F.concat(self.prefix, token)

    def sentence_class(self, sentence: Column) -> Column:
        total = T.token_polarity_sum(self.raw_tokens(sentence), self.lexicon, self.contraction_polarity)
        return T.class_from_polarity(total)

    def scored_sentences(self, text: Column) -> Column:
        """array<struct<sentence, n_chars, sentiment_class>> in text order."""
        return F.transform(
            self.sentences(text),
            lambda s: F.struct(
                s.alias("sentence"),
                T.utf16_length(s).alias("n_chars"),
                self.sentence_class(s).alias("sentiment_class"),
            ),
        )


# --- roll-ups over an array of scored sentences -------------------------------------------

def weighted_score(ss: Column) -> Column:
    num = F.aggregate(ss, F.lit(0).cast("long"),
                      lambda a, e: a + (e["sentiment_class"] * e["n_chars"]).cast("long"))
    den = F.aggregate(ss, F.lit(0).cast("long"), lambda a, e: a + e["n_chars"].cast("long"))
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(UNSCORED))


def mean_score(ss: Column) -> Column:
    total = F.aggregate(ss, F.lit(0).cast("long"), lambda a, e: a + e["sentiment_class"].cast("long"))
    return F.coalesce(F.try_divide(total.cast("double"), F.size(ss).cast("double")), F.lit(UNSCORED))


def longest_class(ss: Column) -> Column:
    ranked = F.transform(
        ss,
        lambda e, i: F.struct(e["n_chars"].alias("n"), (-i).alias("neg_idx"), e["sentiment_class"].alias("c")),
    )
    return F.coalesce(F.array_max(ranked)["c"], F.lit(-1)).cast("int")


def band(score: Column) -> Column:
    """Band name of a weighted score; <= 0 and >= 5 are NOT_UNDERSTOOD."""
    expr = F.when(score.isNull() | (score <= 0), F.lit(BAND_NOT_UNDERSTOOD))
    for upper, label in enumerate(BAND_LABELS, start=1):
        expr = expr.when(score < upper, F.lit(label))
    return expr.otherwise(F.lit(BAND_NOT_UNDERSTOOD))


# --- DataFrame steps ----------------------------------------------------------------------

_SHUFFLING_NODES = ("Join", "Aggregate", "Window", "Repartition", "Sort ", "Deduplicate", "Distinct")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over all task slots before text work.

    Only plain scans are considered: a large input already has many file
    splits and is left alone (no shuffle), while a few big row groups would
    otherwise leave cores idle.  Plans that already shuffle are parallel
    enough and are not inspected, since counting their partitions would run
    their shuffles early.
    """
    if df.isStreaming:
        return df
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    if any(node in plan for node in _SHUFFLING_NODES):
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def expand_words(words: DataFrame, scorer: LexiconScorer, col: str = "_word") -> DataFrame:
    """One row per token to one row per word: tokens in the contraction table give the words they stand for."""
    if scorer.contraction_table is None:
        return words
    expansions = scorer.contraction_table.select(F.col("token").alias("_token"), F.col("expansion").alias("_expansion"))
    return (words.join(expansions, scorer.key(F.col(col)) == F.col("_token"), "left")
            .withColumn(col, F.explode_outer(F.coalesce("_expansion", F.array(col)))).drop("_token", "_expansion"))


def _joined_sentences(df: DataFrame, scorer: LexiconScorer, text_col: str, carry: list[str]) -> DataFrame:
    """Sentence classes through a join with a lexicon table; one row per sentence.

    Posts without sentences keep one row with a null ``sentence_idx``.  Words
    are summed per sentence with partial aggregation, so only sentence rows
    cross the shuffle; a hot word is spread by adaptive skew handling.
    """
    rows = df.withColumn("_row", F.monotonically_increasing_id())
    sents = rows.select("_row", *carry, F.posexplode_outer(scorer.sentences(F.col(text_col))).alias("sentence_idx", "sentence"))
    words = expand_words(sents.select("_row", *carry, "sentence_idx", "sentence",
                                      F.explode_outer(scorer.raw_tokens(F.col("sentence"))).alias("_word")), scorer)
    lex = scorer.lexicon_table.select(F.col("token").alias("_token"), F.col("polarity").alias("_pol"))
    joined = words.join(lex, scorer.key(F.lower(F.col("_word"))) == F.col("_token"), "left")
    per_sentence = joined.groupBy("_row", "sentence_idx").agg(
        *[F.first(c).alias(c) for c in carry],
        F.first("sentence").alias("sentence"),
        F.sum(F.coalesce(F.col("_pol"), F.lit(0))).cast("long").alias("_sum"),
    )
    return per_sentence.select(
        "_row", *carry, F.col("sentence_idx").cast("int").alias("sentence_idx"), "sentence",
        T.utf16_length(F.col("sentence")).alias("n_chars"),
        F.when(F.col("sentence_idx").isNotNull(), T.class_from_polarity(F.col("_sum"))).alias("sentiment_class"),
    )


def _with_scores_joined(df: DataFrame, scorer: LexiconScorer, text_col: str,
                        rollups: tuple[str, ...]) -> DataFrame:
    carry = [c for c in df.columns if c != text_col]
    sents = _joined_sentences(df, scorer, text_col, carry)
    has = F.col("sentence_idx").isNotNull()
    c, n = F.col("sentiment_class").cast("long"), F.col("n_chars").cast("long")
    per_post = sents.groupBy("_row").agg(
        *[F.first(col).alias(col) for col in carry],
        F.count_if(has).cast("int").alias("n_sentences"),
        F.sum(F.when(has, c * n)).alias("_num"),
        F.sum(F.when(has, n)).alias("_den"),
        F.sum(F.when(has, c)).alias("_csum"),
        F.max_by(c, F.when(has, F.struct(n.alias("n"), (-F.col("sentence_idx")).alias("i")))).alias("_longest"),
    )
    extra = {
        "weighted": F.coalesce(F.try_divide(F.col("_num").cast("double"), F.col("_den").cast("double")),
                               F.lit(UNSCORED)),
        "mean": F.coalesce(F.try_divide(F.col("_csum").cast("double"), F.col("n_sentences").cast("double")),
                           F.lit(UNSCORED)),
        "longest": F.coalesce(F.col("_longest"), F.lit(-1)).cast("int"),
    }
    return per_post.withColumns({r: extra[r] for r in rollups}).select(*carry, "n_sentences", *rollups)


def with_scores(df: DataFrame, scorer: LexiconScorer, text_col: str = "tweet",
                rollups: tuple[str, ...] = ("weighted",), keep_sentences: bool = False) -> DataFrame:
    """Add ``n_sentences`` and the requested roll-ups (weighted, mean, longest).

    The scored-sentence array is computed once per row (Spark does not merge
    the two projections because the array is not cheap to recompute).  With
    a lexicon table instead of an in-plan lexicon, the text column is
    dropped and the scores come from a word-level join.
    """
    if not scorer.inline:
        return _with_scores_joined(df, scorer, text_col, rollups)
    ss = "_scored_sentences"
    staged = df.withColumn(ss, scorer.scored_sentences(F.col(text_col)))
    extra = {"n_sentences": F.size(ss).cast("int")}
    fns = {"weighted": weighted_score, "mean": mean_score, "longest": longest_class}
    for name in rollups:
        extra[name] = fns[name](F.col(ss))
    out = staged.withColumns(extra)
    return out if keep_sentences else out.drop(ss)


def posts_with_days(posts: DataFrame, keep_null_party: bool = False, strict: bool = False) -> DataFrame:
    """Stored posts with ``party`` (partei as stored) and ``date`` (from created_at).

    Rows whose created_at does not start with a real day are dropped, and so
    are rows without a party unless ``keep_null_party``.  With ``strict`` such
    rows fail the job instead, naming the post id.
    """
    out = posts.withColumns({"party": F.col("partei"), "date": parse_day(F.col("created_at"))})
    cond = F.col("date").isNotNull()
    if not keep_null_party:
        cond = cond & F.col("party").isNotNull()
    if strict:
        msg = F.concat(F.lit("stored post without a party or a readable day: id "),
                       F.coalesce(F.col("id").cast("string"), F.lit("null")))
        return out.where(F.when(~cond, F.raise_error(msg)).isNull())
    return out.where(cond)


def score_stored_posts(posts: DataFrame, scorer: LexiconScorer, keep_null_party: bool = False,
                       extra_cols: tuple[str, ...] = (), rollups: tuple[str, ...] = ("weighted",),
                       strict: bool = False) -> DataFrame:
    """One scored post per kept row of posts: id, party, date, sentiment (+ extras).

    ``strict`` fails on rows without a party or a readable day instead of
    dropping them.
    """
    extras = [c for c in dict.fromkeys(extra_cols) if c not in ("id", "partei", "created_at")]
    picked = posts.select("id", "partei", "created_at", F.col("tweet").alias("_text"), *extras)
    base = posts_with_days(picked, keep_null_party, strict).drop("created_at", "partei")
    scored = with_scores(spread(base), scorer, "_text", rollups)
    cols = [F.col("id"), F.col("party"), F.col("date"), F.col("weighted").alias("sentiment")]
    cols += [F.col(r) for r in rollups if r != "weighted"]
    cols += [F.col(c) for c in extra_cols]
    return scored.select(*cols)


def sentence_rows(df: DataFrame, scorer: LexiconScorer, text_col: str, keys: list[str]) -> DataFrame:
    """One row per sentence: keys, sentence_idx, sentence, n_chars, sentiment_class."""
    if not scorer.inline:
        rows = _joined_sentences(spread(df.select(*keys, text_col)), scorer, text_col, list(keys))
        return rows.where(F.col("sentence_idx").isNotNull()).drop("_row")
    exploded = spread(df).select(*keys, F.posexplode(scorer.scored_sentences(F.col(text_col))).alias("sentence_idx", "s"))
    return exploded.select(
        *keys,
        F.col("sentence_idx").cast("int").alias("sentence_idx"),
        F.col("s.sentence").alias("sentence"),
        F.col("s.n_chars").alias("n_chars"),
        F.col("s.sentiment_class").alias("sentiment_class"),
    )
