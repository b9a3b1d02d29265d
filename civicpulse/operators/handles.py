"""Accounts that posts mention: whose they are, and how parties speak about each other.

Handles are user names and mentions, trimmed and lower-cased.  Mentions are
summed up per party and handle before they meet their owners, so a handle
that a third of all posts mention is a few rows in the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def handle(name: Column) -> Column:
    """A user name or mention as it is compared; null for an empty one."""
    clean = F.lower(F.trim(name))
    return F.when(clean != "", clean)


def mentioned(mentions: Column) -> Column:
    """The distinct handles in a list of mentions."""
    return F.array_distinct(F.filter(F.transform(F.coalesce(mentions, F.array().cast("array<string>")), handle), lambda h: h.isNotNull()))


def handle_parties(posts: DataFrame) -> DataFrame:
    """(handle, party): the party most rows of each account name; ties go to the smaller name."""
    counts = posts.select(handle(F.col("username")).alias("handle"), F.col("partei").alias("party")).dropna().groupBy("handle", "party").count()
    return counts.groupBy("handle").agg(F.min(F.struct((-F.col("count")).alias("rank"), "party")).alias("best")).select("handle", "best.party")


def party_mentions(scored: DataFrame, posts: DataFrame) -> DataFrame:
    """Mentions per party and the mentioned account's party, with the mean score of the posts that hold them.

    ``scored`` has party, sentiment and mentions; ``posts`` names the owners.
    Accounts without a known party are one group, with a null target_party.
    """
    per_handle = (scored.select("party", "sentiment", F.explode(mentioned(F.col("mentions"))).alias("handle"))
                  .groupBy("party", "handle").agg(F.sum("sentiment").alias("total"), F.count(F.lit(1)).alias("n")))
    owners = handle_parties(posts).withColumnRenamed("party", "target_party")
    return (per_handle.join(owners, "handle", "left").groupBy("party", "target_party")
            .agg(F.sum("n").alias("n_mentions"), (F.sum("total") / F.sum("n")).alias("sentiment")))
