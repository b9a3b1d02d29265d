"""Whether a party's trend is more than chance, when some accounts write many posts of one mood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.dates import day_feature
from civicpulse.functions.lookup import broadcast_counted
from civicpulse.operators.series import daily_mean
from civicpulse.session import reuse

#: Standard errors beyond which a slope counts as a trend (5% level, two-sided).
CRITICAL = 1.96
NEGLIGIBLE = 1e-6


def clustered_trend(scored: DataFrame) -> DataFrame:
    """Slope of each party's daily means with a standard error that treats an account's posts as one voice.

    ``scored`` has party, date, sentiment and user_id.  Returns party,
    ols_slope, std_error (null with fewer than three days or two accounts), trend
    (rising, falling or unclear), n_days and n_accounts.  Posts are summed per
    party, day and account first, so a prolific account is one row a day.
    """
    sums = reuse(scored.groupBy("party", "date", "user_id").agg(F.sum("sentiment").alias("total"), F.count(F.lit(1)).alias("n")))
    x = day_feature(F.col("date"))
    days = reuse(sums.groupBy("party", "date").agg((F.sum("total") / F.sum("n")).alias("sentiment"), F.sum("n").alias("posts")))
    lines = days.groupBy("party").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg(x).alias("mx"), F.avg("sentiment").alias("my"),
        (F.var_pop(x) * F.count(F.lit(1))).alias("spread"), F.covar_pop(x, F.col("sentiment")).alias("cxy"), F.var_pop(x).alias("vx"))
    slope = F.when(F.col("n_days") > 1, F.try_divide("cxy", "vx"))
    lines = lines.select("party", "n_days", "mx", "my", "spread", slope.alias("slope"))
    # One row per party and day: few enough to travel to the accounts' sums.
    placed = broadcast_counted(days.select("party", "date", "posts").join(lines, "party"))
    line = F.col("my") + F.coalesce("slope", F.lit(0.0)) * (x - F.col("mx"))
    pull = (x - F.col("mx")) / F.col("posts") * (F.col("total") - F.col("n") * line)
    voices = sums.join(placed, ["party", "date"]).groupBy("party", "user_id").agg(F.sum(pull).alias("g"), F.first(F.struct("slope", "spread", "n_days")).alias("of"))
    parties = voices.groupBy("party").agg(F.first("of").alias("of"), F.count(F.lit(1)).alias("n_accounts"), F.sum(F.col("g") ** 2).alias("squares"))

    def settled(value: Column) -> Column:
        return F.when(F.abs(value) < NEGLIGIBLE, 0.0).otherwise(value)

    error = F.when((F.col("of.n_days") >= 3) & (F.col("n_accounts") >= 2),
                   F.sqrt(F.try_divide("n_accounts", F.col("n_accounts") - 1) * F.col("squares")) / F.col("of.spread"))
    out = parties.select("party", settled(F.col("of.slope")).alias("ols_slope"), settled(error).alias("std_error"), F.col("of.n_days").alias("n_days"), "n_accounts")
    trend = (F.when(F.col("ols_slope") > CRITICAL * F.col("std_error"), "rising")
             .when(-F.col("ols_slope") > CRITICAL * F.col("std_error"), "falling").otherwise("unclear"))
    return out.select("party", "ols_slope", "std_error", trend.alias("trend"), "n_days", "n_accounts")
