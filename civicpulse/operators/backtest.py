"""How well the tuned trend predicts: one model per month, fitted on all days before it.

Refitting from scratch every month would read the series once per month.
Instead each month's days become moments (count, means, variances,
covariance), and moments of disjoint sets of days merge.  A running window
over one row per group and month therefore gives the moments of all earlier
days, for every month at once, and tuning works on moments alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import day_feature
from civicpulse.operators import trend as TR

SETS = ("all", "tr", "va")


def _distances(prefix: str, so_far: Window) -> dict[str, Column]:
    """Each month's means as distances from the first month's, so that sums stay precise however far a series lies from zero."""
    out = {}
    for axis in ("x", "y"):
        mean = F.col(f"{prefix}_m{axis}")
        out[f"{prefix}_{axis}0"] = F.first(mean, ignorenulls=True).over(so_far)
        out[f"{prefix}_d{axis}"] = mean - out[f"{prefix}_{axis}0"]
    return out


def _merged(prefix: str, before: Window) -> dict[str, Column]:
    """Moments of the days of all earlier months, from the monthly moments."""
    def col(name: str) -> Column:
        return F.col(f"{prefix}_{name}")

    total = F.coalesce(F.sum(col("n")).over(before), F.lit(0))

    def mean(value: Column) -> Column:
        return F.try_divide(F.sum(col("n") * value).over(before), total)

    dx, dy = mean(col("dx")), mean(col("dy"))
    low = F.min(col("low")).over(before)
    flat = low == F.max(col("high")).over(before)
    one_day = F.min(col("first")).over(before) == F.max(col("last")).over(before)
    return {
        "n": total,
        "mx": col("x0") + dx,
        "my": F.when(flat, low).otherwise(col("y0") + dy),
        "vx": F.when(one_day, 0.0).otherwise(F.greatest(mean(col("vx") + col("dx") ** 2) - dx * dx, F.lit(0.0))),
        "vy": F.when(flat, 0.0).otherwise(F.greatest(mean(col("vy") + col("dy") ** 2) - dy * dy, F.lit(0.0))),
        "cxy": F.when(flat, 0.0).otherwise(mean(col("cxy") + col("dx") * col("dy")) - dx * dy),
    }


def monthly_backtest(daily: DataFrame, group_col: str = "party", seed: int = TR.DEFAULT_SEED) -> DataFrame:
    """Error of the tuned trend, and of a constant mean, on every month's days.

    ``daily`` holds (group, date, sentiment).  One row per group and month that
    has days and follows at least one earlier day: grid_index, tuned,
    rmse_model, rmse_mean, n_train (earlier days) and n_test (the month's).
    Later days never change a row.
    """
    x, y = day_feature(F.col("date")), F.col("sentiment").cast("double")
    train = TR.split_flag(F.col(group_col).cast("string"), F.col("date"), seed)
    aggs = []
    for prefix, cond in zip(SETS, (F.lit(True), train, ~train)):
        xs, ys = F.when(cond, x), F.when(cond, y)
        aggs += TR.moment_aggs(x, y, prefix, cond)
        aggs += [F.min(ys).alias(f"{prefix}_low"), F.max(ys).alias(f"{prefix}_high"),
                 F.min(xs).alias(f"{prefix}_first"), F.max(xs).alias(f"{prefix}_last")]
    months = daily.groupBy(group_col, F.trunc("date", "month").alias("month")).agg(*aggs)
    # One row per month: a group's window is bounded by the calendar.
    order = Window.partitionBy(group_col).orderBy("month")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    placed = months.withColumns({name: c for prefix in SETS for name, c in _distances(prefix, so_far).items()})
    merged = placed.select(
        F.struct(group_col, "month", *[f"all_{m}" for m in TR.MOMENTS]).alias("test"),
        F.min("all_first").over(before).alias("x_first"), F.max("all_last").over(before).alias("x_last"),
        *[c.alias(f"{prefix}_{name}") for prefix in SETS for name, c in _merged(prefix, before).items()])
    earlier = merged.where("all_n > 0").withColumn("n_days", F.col("all_n"))
    keyed = earlier.withColumn("test", F.struct("test.*", F.col("all_my").alias("mean")))
    model = TR.tune(keyed, "test")
    test = {m: F.col(f"test.all_{m}") for m in TR.MOMENTS}
    return model.select(
        F.col(f"test.{group_col}").alias(group_col), "test.month", "grid_index", "tuned",
        F.sqrt(TR.mean_squared_error(test, F.col("slope"), F.col("intercept"))).alias("rmse_model"),
        F.sqrt(TR.mean_squared_error(test, F.lit(0.0), F.col("test.mean"))).alias("rmse_mean"),
        F.col("n_days").alias("n_train"), F.col("test.all_n").alias("n_test"))
