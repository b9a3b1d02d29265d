"""Preparing the lexicon and contraction tables for scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import text as T
from civicpulse.functions.lookup import DEFAULT_MAX_ENTRIES, InlineLookup, inline_lookup, inline_lookups

#: Ends the language in a key; no word holds this control character.
LANGUAGE_END = "\x1f"


def language_key(lang: Column, token: Column) -> Column:
    """The key of a token in a table that holds several languages."""
    return F.concat(lang, F.lit(LANGUAGE_END), token)


def cleaned_tokens(lexicon: DataFrame, by_language: bool = False) -> DataFrame:
    """Lexicon rows with trimmed, lower-cased tokens; null polarities and empty tokens dropped.

    ``by_language`` gives tokens that differ between languages (see ``language_key``).
    """
    token = F.lower(F.trim(F.col("token")))
    return (
        lexicon.select((language_key(F.col("lang"), token) if by_language else token).alias("token"),
                       F.col("polarity").cast("int").alias("polarity"), token.alias("_plain"))
        .where(F.col("polarity").isNotNull() & F.col("token").isNotNull() & (F.col("_plain") != "")).drop("_plain")
    )


def clean_lexicon(lexicon: DataFrame, by_language: bool = False) -> DataFrame:
    """One polarity per token: trimmed, lower-cased, non-empty, smallest on conflict.

    Rows with a null polarity or an empty token are ignored.  A token listed
    for two languages counts once, unless tokens are kept apart ``by_language``.
    """
    return cleaned_tokens(lexicon, by_language).groupBy("token").agg(F.min("polarity").alias("polarity"))


def contraction_table(contractions: DataFrame, lang: str | None = "de", by_language: bool = False) -> DataFrame:
    """The contraction rows of one language (all rows when ``lang`` is None)."""
    rows = contractions if lang is None else contractions.where(F.col("lang") == F.lit(lang))
    token = language_key(F.col("lang"), F.col("token")) if by_language else F.col("token")
    return rows.where(F.col("token").isNotNull() & F.col("expansion").isNotNull()).select(token.alias("token"), "expansion")


def lexicon_lookup(lexicon: DataFrame, max_entries: int = DEFAULT_MAX_ENTRIES) -> InlineLookup:
    """The cleaned lexicon as an in-plan lookup from lower-cased token to polarity."""
    return inline_lookup(cleaned_tokens(lexicon), "token", "polarity", "int", max_entries, combine=min)


def contraction_lookup(contractions: DataFrame, lang: str | None = "de",
                       max_entries: int = DEFAULT_MAX_ENTRIES) -> InlineLookup:
    """The contraction table as an in-plan, case-sensitive lookup to expansions."""
    return inline_lookup(contraction_table(contractions, lang), "token", "expansion", "array<string>", max_entries)


def expanded_sentences(sentences: DataFrame, contractions: DataFrame, lang: str | None = "de",
                       max_entries: int = DEFAULT_MAX_ENTRIES) -> DataFrame:
    """Replace the column ``sentence`` by its tokens after contraction expansion, and n_expanded, the number replaced.

    A contraction table of up to ``max_entries`` rows is looked up in the
    sentence's own row; a larger one is joined to the tokens.
    """
    rows, others = contraction_table(contractions, lang), [c for c in sentences.columns if c != "sentence"]
    tokens = T.tokens(F.col("sentence"))
    found = inline_lookups([(rows, "token", "expansion", "array<string>", None)], max_entries)[0]
    if found is not None:
        return sentences.select(*others, T.expand_tokens(tokens, found).alias("tokens"), T.count_expanded(tokens, found).cast("int").alias("n_expanded"))
    numbered = (sentences.withColumn("_row", F.monotonically_increasing_id())
                .select(*others, "_row", F.posexplode_outer(tokens).alias("_at", "_token")))
    joined = numbered.join(rows.select(F.col("token").alias("_token"), "expansion"), "_token", "left")
    words = F.coalesce("expansion", F.when(F.col("_token").isNotNull(), F.array("_token")))
    return joined.groupBy("_row").agg(
        *[F.first(c).alias(c) for c in others],
        F.flatten(F.transform(F.sort_array(F.collect_list(F.when(words.isNotNull(), F.struct("_at", words.alias("words"))))), lambda w: w["words"])).alias("tokens"),
        F.count("expansion").cast("int").alias("n_expanded")).drop("_row")
