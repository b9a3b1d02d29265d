"""Text expressions: sentences, tokens, UTF-16 lengths and lexicon sums.

All of them are built-in Spark expressions (regular expressions and
higher-order array functions), so scoring a post is a projection of its own
row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence is a maximal run that starts and ends on a non-space and holds no
# '.', '!' or '?' except a closing run of them.  Every full stop therefore ends
# a sentence, also inside URLs, abbreviations and ordinals such as "22.3.".
SENTENCE_PATTERN = r"[^.!?\s](?:[^.!?]*[^.!?\s])?[.!?]*"

# A token is a run of Unicode letters, digits and underscores with an optional
# leading '@' or '#', or any single other non-space character.
TOKEN_PATTERN = r"[@#]?[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def extract_all(text: Column, pattern: str) -> Column:
    """All maximal matches of ``pattern`` in ``text``, left to right; [] for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), _empty_strings())


def sentences(text: Column, pattern: str = SENTENCE_PATTERN) -> Column:
    """The ordered sentences of ``text`` as an array of strings."""
    return extract_all(text, pattern)


def tokens(sentence: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """The ordered tokens of a sentence as an array of strings, case kept."""
    return extract_all(sentence, pattern)


def fold_case(text: Column) -> Column:
    """A text as it is compared without case.

    Upper case first: it spells out letters such as "ß" and "ﬁ", which lower
    case alone would leave different from their capitals.  The dotted capital I
    is spelt out by hand; without a step in between, Spark would drop the first
    of the two conversions.
    """
    return F.lower(F.replace(F.upper(text), F.lit("\u0130"), F.lit("I\u0307")))


def utf16_length(s: Column) -> Column:
    """Length in UTF-16 code units, as Java strings count it (an emoji is 2)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("int")


def expand_tokens(toks: Column, contractions) -> Column:
    """Replace each token found in ``contractions`` by its expansion, once."""
    if contractions is None:
        return toks
    return F.flatten(F.transform(toks, lambda t: F.coalesce(contractions.get(t), F.array(t))))


def count_expanded(toks: Column, contractions) -> Column:
    """How many tokens of ``toks`` the contraction table replaces."""
    if contractions is None:
        return F.lit(0)
    return F.size(F.filter(toks, lambda t: contractions.get(t).isNotNull()))


def lower_all(toks: Column) -> Column:
    return F.transform(toks, lambda t: F.lower(t))


def polarity_sum(words: Column, lexicon) -> Column:
    """Sum of lexicon polarities of lower-cased words; unmatched words add 0."""
    return F.aggregate(
        words,
        F.lit(0).cast("long"),
        lambda acc, t: acc + F.coalesce(lexicon.get(F.lower(t)), F.lit(0)).cast("long"),
    )


def token_polarity_sum(toks: Column, lexicon, contraction_polarity=None) -> Column:
    """Sum of polarities over raw tokens, contractions counted through their expansion.

    ``contraction_polarity`` maps a contracted token to the summed polarity of
    the words it stands for, so no expanded array is built per sentence.
    """
    def one(t: Column) -> Column:
        own = F.coalesce(lexicon.get(F.lower(t)), F.lit(0))
        if contraction_polarity is None:
            return own.cast("long")
        return F.coalesce(contraction_polarity.get(t), own).cast("long")
    return F.aggregate(toks, F.lit(0).cast("long"), lambda acc, t: acc + one(t))


def matched_count(words: Column, lexicon) -> Column:
    """Number of words whose lower-cased form is in the lexicon."""
    return F.size(F.filter(words, lambda t: lexicon.get(F.lower(t)).isNotNull()))


def class_from_polarity(total: Column, neutral: int = 2, lowest: int = 0, highest: int = 4) -> Column:
    """``neutral + total`` clamped to ``[lowest, highest]`` (total is never null)."""
    return F.least(F.greatest(F.lit(neutral) + total, F.lit(lowest)), F.lit(highest)).cast("int")
