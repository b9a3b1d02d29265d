"""Daily series: means per group and day, and the shapes built from them.

The daily mean is one grouped aggregation with partial (map-side)
aggregation, so a group holding a third of all posts costs no more than any
other: only one partial row per task and key crosses the shuffle.  Everything
after it works on one row per group and day, which is bounded by the number
of days a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.dates import day_feature, iso_day
from civicpulse.operators.scoring import UNSCORED


def daily_mean(scored: DataFrame, group_cols=("party",), drop_unscored: bool = False,
               score_col: str = "sentiment") -> DataFrame:
    """Mean post score per group and date, -1 scores included unless ``drop_unscored``."""
    rows = scored.where(F.col(score_col) != F.lit(UNSCORED)) if drop_unscored else scored
    return rows.groupBy(*group_cols, "date").agg(
        F.avg(score_col).alias("sentiment"), F.count(F.lit(1)).alias("n_posts"))


def with_day_feature(daily: DataFrame) -> DataFrame:
    return daily.withColumn("features", day_feature(F.col("date")))


def sort_by_day(daily: DataFrame, group_cols=("party",)) -> DataFrame:
    """Number each group's days 1, 2, ... in ascending date order.

    The window holds one group's days, which is bounded by the calendar.
    """
    w = Window.partitionBy(*group_cols).orderBy("date")
    return daily.select(*group_cols, "date", F.row_number().over(w).cast("int").alias("day_no"), "sentiment")


def training_frame(daily: DataFrame, group_cols=("party",)) -> DataFrame:
    """Model rows: features, dateformats, label and a one-element feature vector."""
    x = day_feature(F.col("date"))
    return daily.select(
        *group_cols,
        x.alias("features"),
        F.col("date").alias("dateformats"),
        F.col("sentiment").alias("label"),
        F.array(x).alias("transformed_features"),
    )


def assemble_features(frame: DataFrame) -> DataFrame:
    """Add the MLlib feature vector that a fitted MLlib model reads."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=["features"], outputCol="vector").transform(frame)


def series_arrays(daily: DataFrame, group_cols=("party",)) -> DataFrame:
    """Each group's day features and daily means as two aligned arrays."""
    packed = daily.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("date", "sentiment"))).alias("s"))
    return packed.select(
        *group_cols,
        F.transform("s", lambda e: day_feature(e["date"])).alias("features"),
        F.transform("s", lambda e: e["sentiment"]).alias("sentiments"),
    )


def shortest_decimal(x: Column) -> Column:
    """A double as its shortest round-trip decimal, always with a digit after the point.

    Spark prints very small or large doubles in scientific notation; those
    are rewritten as plain decimals from the same shortest digits.
    """
    text = x.cast("string")
    plain = F.regexp_replace(x.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(text.contains("E") & plain.isNotNull(), plain).otherwise(text)


def preview(daily: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` daily rows by party then date as labelled text blocks.

    The ordering is a top-n (each task keeps its n smallest rows), so only
    ``n`` rows per task move.
    """
    top = daily.orderBy("party", "date").limit(n)
    w = Window.orderBy("party", "date")
    ranked = top.select("party", "date", "sentiment", F.row_number().over(w).cast("int").alias("rank"))
    block = F.concat(
        F.lit("party: "), F.col("party"), F.lit("\n"),
        F.lit("date: "), iso_day(F.col("date")), F.lit("\n"),
        F.lit("sentiment: "), shortest_decimal(F.col("sentiment")), F.lit("\n"),
    )
    return ranked.select("rank", block.alias("block"))


def weekly_mean(scored: DataFrame, group_cols=("party",)) -> DataFrame:
    """Mean post score per group and ISO week (Monday start), each post once.

    Days are aggregated first (partial aggregation), then weeks from days.
    """
    day = scored.groupBy(*group_cols, "date").agg(
        F.sum("sentiment").alias("s"), F.count(F.lit(1)).alias("c"))
    monday = F.date_sub(F.col("date"), ((F.dayofweek(F.col("date")) + 5) % 7).cast("int"))
    return (
        day.groupBy(*group_cols, monday.alias("week_start"))
        .agg((F.sum("s") / F.sum("c")).alias("sentiment"), F.sum("c").alias("n_posts"),
             F.count(F.lit(1)).alias("n_days"))
    )


def rolling_mean(scored: DataFrame, days: int = 7, group_cols=("party",)) -> DataFrame:
    """Per group and day with posts: mean post score over the ``days`` days ending that day.

    Posts are summed per day first; the range window then runs over one
    group's days, which the calendar bounds.
    """
    day = scored.groupBy(*group_cols, "date").agg(
        F.sum("sentiment").alias("s"), F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*group_cols).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return day.select(
        *group_cols, "date",
        (F.sum("s").over(w) / F.sum("c").over(w)).alias(f"sentiment_{days}d"),
        F.sum("c").over(w).alias(f"n_posts_{days}d"),
    )


def pack_documents(model: DataFrame, group_col: str = "party") -> DataFrame:
    """Result documents (kind, party, dates, values) from a tuned model with its series.

    ``labels`` holds the daily means, ``predictions`` the line's value on the
    same days; dates are ISO strings in ascending order.
    """
    dates = F.transform("series", lambda e: iso_day(e["date"]))
    labels = F.transform("series", lambda e: e["label"])
    preds = F.transform("series", lambda e: e["features"] * F.col("slope") + F.col("intercept"))
    docs = F.array(
        F.struct(F.lit("labels").alias("kind"), dates.alias("dates"), labels.alias("values")),
        F.struct(F.lit("predictions").alias("kind"), dates.alias("dates"), preds.alias("values")),
    )
    return model.select(F.col(group_col).alias("party"), F.inline(docs)).select(
        "kind", "party", "dates", F.col("values").cast("array<double>").alias("values"))


def union_documents(*frames: DataFrame) -> DataFrame:
    """All documents of the given frames, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


