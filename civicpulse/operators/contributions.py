"""Which accounts moved a party's mean score from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.lookup import broadcast_counted
from civicpulse.session import reuse

NEGLIGIBLE = 1e-12


def _month_pairs(sums: DataFrame, *keys: str) -> DataFrame:
    """Per key and month: count and total of that month and of the month before (0 where there are none).

    Every row counts for its own month and, as the earlier one, for the next.
    """
    sides = F.array(F.struct(F.col("month"), F.lit(0).alias("earlier")),
                    F.struct(F.add_months("month", 1).alias("month"), F.lit(1).alias("earlier")))
    rows = sums.select(*keys, "n", "total", F.inline(sides).alias("to", "earlier"))

    def side(column: str, earlier: int) -> Column:
        return F.sum(F.when(F.col("earlier") == earlier, F.col(column)).otherwise(0))

    return rows.groupBy(*keys, F.col("to").alias("month")).agg(
        side("n", 0).alias("n"), side("total", 0).alias("total"), side("n", 1).alias("n_before"), side("total", 1).alias("total_before"))


def monthly_contributions(scored: DataFrame) -> DataFrame:
    """How much each account added to its party's change in mean score since the month before.

    ``scored`` has party, date, sentiment and user_id.  An account adds what its
    posts lie above or below the earlier month's mean, by their share of the
    party's posts, less the same for the earlier month; over all accounts this
    sums to the change.  Months whose predecessor has no posts are left out.
    """
    accounts = reuse(scored.groupBy("party", F.trunc("date", "month").alias("month"), "user_id")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("sentiment").alias("total")))
    parties = _month_pairs(accounts.groupBy("party", "month").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "party")
    mean = F.col("total_before") / F.col("n_before")
    months = parties.where("n > 0 and n_before > 0").select(
        "party", "month", F.col("n").alias("_n"), F.col("n_before").alias("_n0"), mean.alias("_mean"), (F.col("total") / F.col("n") - mean).alias("_change"))

    def settled(x: Column) -> Column:
        return F.when(F.abs(x) < NEGLIGIBLE, 0.0).otherwise(x)

    # A third of all rows may belong to one party; the months are few, so they travel instead.
    joined = _month_pairs(accounts, "party", "user_id").join(broadcast_counted(months), ["party", "month"])
    now = (F.col("total") - F.col("_mean") * F.col("n")) / F.col("_n")
    before = (F.col("total_before") - F.col("_mean") * F.col("n_before")) / F.col("_n0")
    return joined.select("party", "month", "user_id", F.col("n").alias("n_posts"), F.col("n_before").alias("n_posts_before"),
                         settled(now - before).alias("contribution"), settled(F.col("_change")).alias("party_change"))
