"""Which accounts draw attention in the network of mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.operators.handles import handle, handle_parties, mentioned
from civicpulse.session import reuse

#: The largest total change of influence in a round at which the ranking counts as settled.
SETTLED = 1e-10
MOST_ROUNDS = 400


def mention_links(posts: DataFrame) -> DataFrame:
    """(source, target, posts): in how many different posts one handle mentions another."""
    rows = posts.select("id", handle(F.col("username")).alias("source"), F.explode(mentioned(F.col("mentions"))).alias("target"))
    return (rows.where("source is not null and source <> target").distinct()
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("posts")))


def account_influence(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Every handle's share of attention, its party, and how many others mention it.

    Attention flows from each account to those it mentions, in proportion to the
    posts that do so, and with probability ``1 - damping`` to any account.
    Accounts that mention nobody pass theirs to all.  Each round is one join on
    the source and one sum per target; rounds go on until nothing moves.
    Repeated copies of a post count once.
    """
    names = posts.select(F.explode(F.array_append(mentioned(F.col("mentions")), handle(F.col("username")))).alias("handle"))
    links = reuse(mention_links(posts))
    sent = links.groupBy("source").agg(F.sum("posts").alias("sent"))
    shares = reuse(links.join(sent, "source").select("source", "target", (F.col("posts") / F.col("sent")).alias("share")))
    seen = names.where("handle is not null").distinct().join(sent.select(F.col("source").alias("handle"), F.lit(True).alias("speaks")), "handle", "left")
    handles = reuse(seen.select("handle", F.col("speaks").isNull().alias("silent")))
    n = handles.count()
    now = handles.select("handle", "silent", F.lit(1.0 / max(n, 1)).alias("influence"))
    idle, moved = now.where("silent").count() / max(n, 1), 1.0
    for _ in range(MOST_ROUNDS if n else 0):
        passed = (shares.join(now.select(F.col("handle").alias("source"), "influence"), "source")
                  .groupBy(F.col("target").alias("handle")).agg(F.sum(F.col("share") * F.col("influence")).alias("got")))
        after = reuse(now.join(passed, "handle", "left").select(
            "handle", "silent", F.col("influence").alias("before"),
            (F.lit((1 - damping + damping * idle) / n) + damping * F.coalesce("got", F.lit(0.0))).alias("influence")))
        moved, idle = after.agg(F.sum(F.abs(F.col("influence") - F.col("before"))), F.coalesce(F.sum(F.when(F.col("silent"), F.col("influence"))), F.lit(0.0))).first()
        now = after.drop("before")
        if moved < SETTLED:
            break
    by = links.groupBy(F.col("target").alias("handle")).agg(F.count(F.lit(1)).alias("n_mentioned_by"))
    return (now.join(handle_parties(posts), "handle", "left").join(by, "handle", "left")
            .select("handle", "party", "influence", F.coalesce("n_mentioned_by", F.lit(0)).alias("n_mentioned_by")))
