"""Which party an account sounds like, learned from how party members write.

Posts of party members are counted into words per party.  A word speaks for a
party by how much more often its members use it than everyone does; the
account's words are added up.  Words whose spread over the parties could be
chance say nothing but noise, so they only decide where an account uses no
telling word.  All counts are grouped aggregations; the classifier itself is one
row per word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import text as T
from civicpulse.functions.lookup import broadcast_counted, collect_bounded_values
from civicpulse.operators.scoring import spread
from civicpulse.session import reuse

#: Words that every party is taken to have used at the common rates, so that rare words don't decide alone.
PRIOR_WORDS = 10.0
#: How many standard deviations beyond chance a word's spread must lie (one word in a thousand by chance).
CHANCE_Z = 3.09
MAX_PARTIES = 10_000
HELD_OUT_OF = 5


def written(text: Column) -> Column:
    """Whether a text holds anything but white space."""
    return F.coalesce(text.rlike(r"\S"), F.lit(False))


def _words(posts: DataFrame, *keys: str) -> DataFrame:
    """(keys, word, n): how often each word occurs, whatever its case."""
    words = F.explode(T.tokens(T.fold_case(F.col("tweet"))))
    return spread(posts.select(*keys, "tweet")).select(*keys, words.alias("word")).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_weights(counts: DataFrame) -> tuple[list[str], DataFrame | None]:
    """Parties, and for every word what it says for each of them, from (party, word, n)."""
    sizes = counts.groupBy("party").agg(F.sum("n").alias("n"))
    totals = sorted(collect_bounded_values(sizes.select(F.struct("party", "n")), MAX_PARTIES))
    if not totals:
        return [], None
    everything = float(sum(t["n"] for t in totals))
    known = F.array(*[F.struct(F.lit(t["party"]).alias("party"), F.lit(float(t["n"])).alias("n")) for t in totals])
    words = counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("party", "n"))).alias("used"), (F.sum("n") / everything).alias("rate"))

    def used(party: Column) -> Column:
        return F.coalesce(F.try_element_at("used", party), F.lit(0)).cast("double")

    weights = F.transform(known, lambda p: F.log((used(p["party"]) / F.col("rate") + PRIOR_WORDS) / (p["n"] + PRIOR_WORDS)))
    surprise = F.aggregate(known, F.lit(0.0), lambda total, p: total + (used(p["party"]) - p["n"] * F.col("rate")) ** 2 / (p["n"] * F.col("rate")))
    free = max(1, len(totals) - 1)
    limit = free * (1 - 2 / (9 * free) + CHANCE_Z * (2 / (9 * free)) ** 0.5) ** 3  # of the chi-squared distribution
    return [t["party"] for t in totals], words.select("word", weights.alias("weights"), (surprise >= limit).alias("telling"))


def closest_party(posts: DataFrame, counts: DataFrame) -> DataFrame:
    """(user_id, potential_party, confidence) for every account with a text, from word counts per party."""
    parties, weights = word_weights(counts)
    if weights is None:
        return posts.select("user_id", F.lit(None).cast("string").alias("potential_party"), F.lit(None).cast("double").alias("confidence")).limit(0)
    rows = (_words(posts.where(written(F.col("tweet"))), "user_id").join(broadcast_counted(weights), "word", "left")
            .select("user_id", "n", "telling", F.posexplode(F.coalesce("weights", F.array_repeat(F.lit(0.0), len(parties)))).alias("at", "weight")))
    sums = rows.groupBy("user_id", "at").agg(F.sum(F.when(F.col("telling"), F.col("n") * F.col("weight"))).alias("telling"), F.sum(F.col("n") * F.col("weight")).alias("all"),
                                             F.sum(F.when(F.col("telling"), F.col("n"))).alias("n_telling"), F.sum("n").alias("n_all"))
    # The mean word, times the root of their number: long accounts are surer, but not beyond all doubt.
    score = F.coalesce(F.col("telling") / F.sqrt("n_telling"), F.col("all") / F.sqrt("n_all"))
    ranked = sums.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct((-score).alias("against"), "at"))).alias("ranked"))
    best = F.col("ranked")[0]
    odds = F.aggregate("ranked", F.lit(0.0), lambda total, r: total + F.exp(best["against"] - r["against"]))
    return ranked.select("user_id", F.get(F.array(*[F.lit(p) for p in parties]), best["at"]).alias("potential_party"), (1 / odds).alias("confidence"))


def potential_parties(posts: DataFrame, members: DataFrame) -> DataFrame:
    """The party that every account without one sounds most like.

    ``posts`` has user_id, partei and tweet; ``members`` are the rows of posts by
    members of the parties in question.  One row per account without such rows:
    potential_party and confidence (0 to 1; both null when the account wrote no
    text), and n_posts.  Case and white space around a text don't matter, and
    accounts don't influence each other.
    """
    counts = reuse(_words(members.where(written(F.col("tweet"))).withColumnRenamed("partei", "party"), "party"))
    others = broadcast_counted(posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_posts"))
                               .join(members.select("user_id").distinct(), "user_id", "left_anti"))
    found = closest_party(posts.join(others.select("user_id"), "user_id", "left_semi"), counts)
    return others.join(found, "user_id", "left").select("user_id", "potential_party", "confidence", "n_posts")


def held_out_accuracy(members: DataFrame) -> DataFrame:
    """Per party: accounts kept out of training and how many of them are given their own party.

    One account in ``HELD_OUT_OF`` is held out, by a hash of its id; the party
    it posts for most often counts as its own.
    """
    held = F.pmod(F.xxhash64("user_id"), F.lit(HELD_OUT_OF)) == 0
    texts = members.where(written(F.col("tweet")))
    counts = reuse(_words(texts.where(~held).withColumnRenamed("partei", "party"), "party"))
    own = texts.where(held).groupBy("user_id", "partei").count().groupBy("user_id").agg(
        F.min(F.struct((-F.col("count")).alias("rank"), "partei")).alias("own")).select("user_id", F.col("own.partei").alias("party"))
    return (own.join(closest_party(texts.where(held), counts), "user_id").groupBy("party")
            .agg(F.count(F.lit(1)).alias("n_accounts"), F.count_if(F.col("party") == F.col("potential_party")).alias("n_right")))
