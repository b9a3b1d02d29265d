"""Tuned linear trend per group, for any number of groups in one plan.

The model is ``label = w * x + b`` with ``x`` the day feature, fitted with
an elastic-net penalty on standardised coefficients, every day weighing the
same.  With one feature the optimum has a closed form (one soft-threshold
step) in the group's means ``mx, my``, population variances ``vx, vy`` and
population covariance ``cxy``::

    with intercept      C = cxy            V = vx
    without intercept   C = cxy + mx*my    V = vx + mx*mx
    w = sign(C) * max(|C| - lam*alpha*sqrt(vx), 0) / (V + lam*(1-alpha)*vx/sqrt(vy))
    b = my - w*mx with an intercept, else 0

Degenerate series: a constant label or a single day gives ``w = 0, b = my``
with an intercept; all labels zero gives ``w = 0, b = 0``; without intercept a
constant non-zero label or a single day cannot be fitted.

Tuning splits each group's days 80/20 by a seeded hash of (group, day), fits
the twelve grid candidates on the training days, scores each on the
validation days and refits the best on all days.  Squared errors of a line
over a set of days also follow from that set's moments::

    mean((y - w*x - b)^2) = vy - 2*w*cxy + w^2*vx + (my - w*mx - b)^2

so the whole tuning is ONE grouped aggregation (moments of all, training and
validation days, computed with Spark's numerically stable central-moment
aggregates) followed by arithmetic on one row per group.  No join, no
per-group Python, no driver loop; partial aggregation keeps hot groups cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.dates import day_feature, iso_day

# The tuning grid: regularisation strengths, intercept settings and
# elastic-net mixes.  The grid index counts reg_param outermost, then
# fit_intercept, then elastic_net, each in the order listed here.
REG_PARAMS = (0.1, 0.01)
FIT_INTERCEPTS = (True, False)
ELASTIC_NETS = (0.0, 0.5, 1.0)
GRID = [(r, fi, a) for r in REG_PARAMS for fi in FIT_INTERCEPTS for a in ELASTIC_NETS]

DEFAULT_SEED = 42
TRAIN_PERCENT = 80
RMSE_DECIMALS = 9

MOMENTS = ("n", "mx", "my", "vx", "vy", "cxy")


def grid_column() -> Column:
    """The grid as a constant array of structs, indexed by grid_index."""
    return F.array(*[
        F.struct(F.lit(i).alias("grid_index"), F.lit(r).alias("reg_param"),
                 F.lit(fi).alias("fit_intercept"), F.lit(a).alias("elastic_net"))
        for i, (r, fi, a) in enumerate(GRID)
    ])


def split_flag(group_text: Column, date: Column, seed: int = DEFAULT_SEED,
               train_percent: int = TRAIN_PERCENT) -> Column:
    """True for a training day: first 8 hex digits of md5('seed|group|yyyy-MM-dd') mod 100 < 80."""
    key = F.concat(F.lit(f"{seed}|"), group_text, F.lit("|"), iso_day(date))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (h % 100) < train_percent


def moment_aggs(x: Column, y: Column, prefix: str, cond: Column | None = None) -> list[Column]:
    """Count, means, population variances and covariance of the days for which ``cond`` holds."""
    if cond is not None:
        x, y = F.when(cond, x), F.when(cond, y)
    # Merged partial variances of equal values can come out as 1e-32: a constant series is told by its extremes.
    constant = F.min(y) == F.max(y)
    return [
        F.count(x).alias(f"{prefix}_n"),
        F.avg(x).alias(f"{prefix}_mx"),
        F.when(constant, F.min(y)).otherwise(F.avg(y)).alias(f"{prefix}_my"),
        F.when(F.min(x) == F.max(x), 0.0).otherwise(F.var_pop(x)).alias(f"{prefix}_vx"),
        F.when(constant, 0.0).otherwise(F.var_pop(y)).alias(f"{prefix}_vy"),
        F.when(constant, 0.0).otherwise(F.covar_pop(x, y)).alias(f"{prefix}_cxy"),
    ]


def series_moments(daily: DataFrame, group_col: str = "party", label_col: str = "sentiment",
                   seed: int = DEFAULT_SEED, with_series: bool = False, split_text: Column | None = None) -> DataFrame:
    """One row per group with the moments of all, training and validation days.

    ``daily`` holds one row per (group, date).  With ``with_series`` the
    group's days are also kept as a sorted array (bounded by the calendar),
    for result documents.  ``split_text`` names the group in the split's hash
    where the group column itself is not a text.
    """
    x = day_feature(F.col("date"))
    y = F.col(label_col).cast("double")
    t = split_flag(F.col(group_col).cast("string") if split_text is None else split_text, F.col("date"), seed)
    aggs = [
        F.count(F.lit(1)).alias("n_days"),
        F.min(x).alias("x_first"),
        F.max(x).alias("x_last"),
        *moment_aggs(x, y, "all"),
        *moment_aggs(x, y, "tr", t),
        *moment_aggs(x, y, "va", ~t),
    ]
    if "n_posts" in daily.columns:
        aggs.append(F.sum("n_posts").alias("n_posts"))
    if with_series:
        aggs.append(F.sort_array(F.collect_list(F.struct(
            F.col("date").alias("date"), x.alias("features"), y.alias("label"), t.alias("is_train"),
        ))).alias("series"))
    return daily.groupBy(group_col).agg(*aggs)


def _m(prefix: str) -> dict[str, Column]:
    return {k: F.col(f"{prefix}_{k}") for k in MOMENTS}


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def fit_line(m: dict[str, Column], reg_param, fit_intercept, elastic_net) -> tuple[Column, Column, Column]:
    """(fittable, slope, intercept) of one candidate on a set of days' moments."""
    lam, fi, alpha = _lit(reg_param), _lit(fit_intercept), _lit(elastic_net)
    c = F.when(fi, m["cxy"]).otherwise(m["cxy"] + m["mx"] * m["my"])
    v = F.when(fi, m["vx"]).otherwise(m["vx"] + m["mx"] * m["mx"])
    all_zero = (m["vy"] == 0) & (m["my"] == 0)
    flat = (m["vy"] == 0) | (m["vx"] == 0)
    shrunk = F.greatest(F.abs(c) - lam * alpha * F.sqrt(m["vx"]), F.lit(0.0))
    denom = v + F.try_divide(lam * (F.lit(1.0) - alpha) * m["vx"], F.sqrt(m["vy"]))
    w_core = F.signum(c) * F.try_divide(shrunk, denom)
    w = F.when(all_zero | flat, F.lit(0.0)).otherwise(w_core) + F.lit(0.0)
    b = F.when(fi, m["my"] - w * m["mx"]).otherwise(F.lit(0.0))
    ok = (m["n"] > 0) & (fi | all_zero | ~flat)
    return ok, w, b


def mean_squared_error(m: dict[str, Column], w: Column, b: Column) -> Column:
    """Mean of (y - w*x - b)^2 over a set of days, from that set's moments."""
    resid = m["my"] - w * m["mx"] - b
    mse = m["vy"] - F.lit(2.0) * w * m["cxy"] + w * w * m["vx"] + resid * resid
    return F.when(m["n"] > 0, F.greatest(mse, F.lit(0.0)))


def candidates(train: dict[str, Column], valid: dict[str, Column]) -> Column:
    """All grid candidates fitted on ``train`` and scored on ``valid``, as an array.

    One lambda over the constant grid keeps the generated code small; it runs
    on one row per group.
    """
    def one(g: Column) -> Column:
        ok, w, b = fit_line(train, g["reg_param"], g["fit_intercept"], g["elastic_net"])
        return F.struct(
            g["grid_index"].alias("grid_index"), g["reg_param"].alias("reg_param"),
            g["fit_intercept"].alias("fit_intercept"), g["elastic_net"].alias("elastic_net"),
            ok.alias("ok"), w.alias("slope"), b.alias("intercept"),
            F.sqrt(mean_squared_error(valid, w, b)).alias("validation_rmse"),
        )
    return F.transform(grid_column(), one)


def tune(moments: DataFrame, group_col: str = "party") -> DataFrame:
    """Choose, refit and assess each group's line from its moments.

    The chosen candidate has the lowest (validation RMSE rounded to 9
    decimals, grid index) among candidates fittable on the training days.
    Without training or validation days candidate 0 is fitted on all days and
    ``tuned`` is false.  Columns: the group, grid_index, reg_param,
    fit_intercept, elastic_net, slope, intercept, tuned, validation_rmse,
    rmse, first_prediction, last_prediction, increased, ols_slope, n_days,
    plus n_posts and series when present.
    """
    allm, tr, va = _m("all"), _m("tr"), _m("va")
    tuned = (F.col("tr_n") > 0) & (F.col("va_n") > 0)
    cands = candidates(tr, va)
    keyed = F.transform(cands, lambda c: F.when(c["ok"], F.struct(
        F.round(c["validation_rmse"], RMSE_DECIMALS).alias("key"), c["grid_index"].alias("grid_index"),
        c["validation_rmse"].alias("validation_rmse"))))
    best = F.array_min(keyed)
    staged = moments.withColumns({
        "tuned": tuned,
        "_best": best,
    }).withColumns({
        "grid_index": F.when(F.col("tuned"), F.col("_best.grid_index")).otherwise(F.lit(0)).cast("int"),
        "validation_rmse": F.when(F.col("tuned"), F.col("_best.validation_rmse")),
    })
    chosen = F.element_at(grid_column(), F.col("grid_index") + 1)
    staged = staged.withColumns({
        "reg_param": chosen["reg_param"],
        "fit_intercept": chosen["fit_intercept"],
        "elastic_net": chosen["elastic_net"],
    })
    ok, w, b = fit_line(allm, F.col("reg_param"), F.col("fit_intercept"), F.col("elastic_net"))
    staged = staged.withColumns({"slope": w, "intercept": b})
    s, i = F.col("slope"), F.col("intercept")
    first = s * F.col("x_first") + i
    last = s * F.col("x_last") + i
    cols = [
        F.col(group_col), "grid_index", "reg_param", "fit_intercept", "elastic_net", "slope", "intercept",
        "tuned", "validation_rmse",
        F.sqrt(mean_squared_error(allm, s, i)).alias("rmse"),
        first.alias("first_prediction"), last.alias("last_prediction"), (first < last).alias("increased"),
        F.when(F.col("n_days") > 1, F.try_divide(F.col("all_cxy"), F.col("all_vx"))).alias("ols_slope"),
        "n_days",
    ]
    cols += [c for c in ("n_posts", "series") if c in moments.columns]
    return staged.select(*cols)


def candidate_table(moments: DataFrame, group_col: str = "party") -> DataFrame:
    """Every candidate fittable on a group's training days, with its validation RMSE.

    ``chosen`` marks the candidate :func:`tune` picks; all false for an
    untuned group.
    """
    model = tune(moments.drop("series"), group_col).select(group_col, F.col("grid_index").alias("_gi"), "tuned")
    rows = moments.select(group_col, "tr_n", "va_n", F.inline(candidates(_m("tr"), _m("va"))))
    return (
        rows.where(F.col("ok"))
        .join(model, group_col)
        .select(
            group_col, F.col("grid_index").cast("int").alias("grid_index"), "slope",
            F.col("validation_rmse"), F.col("tr_n").alias("n_train"), F.col("va_n").alias("n_valid"),
            (F.col("tuned") & (F.col("grid_index") == F.col("_gi"))).alias("chosen"),
        )
    )


def grid_fits(moments: DataFrame, group_col: str = "party") -> DataFrame:
    """All twelve candidates fitted on all of each group's days (fittable ones only)."""
    rows = moments.select(group_col, F.inline(candidates(_m("all"), _m("all"))))
    return rows.where(F.col("ok")).select(
        group_col, F.col("grid_index").cast("int").alias("grid_index"), "reg_param", "fit_intercept",
        "elastic_net", "slope", "intercept")


def single_fit(moments: DataFrame, reg_param: float = 0.1, elastic_net: float = 0.0,
               fit_intercept: bool = True, group_col: str = "party") -> DataFrame:
    """One candidate fitted on all of each group's days."""
    ok, w, b = fit_line(_m("all"), reg_param, fit_intercept, elastic_net)
    return moments.where(ok).select(group_col, w.alias("slope"), b.alias("intercept"), "n_days")


def predict(days: DataFrame, model: DataFrame, group_col: str = "party") -> DataFrame:
    """Add ``prediction = slope * day_feature(date) + intercept`` to (group, date) rows.

    Rows of groups without a model get no row.  The model has one row per
    group; the join strategy is left to adaptive execution.
    """
    lines = model.select(group_col, "slope", "intercept")
    joined = days.join(lines, group_col)
    return joined.withColumn("prediction", F.col("slope") * day_feature(F.col("date")) + F.col("intercept")) \
        .drop("slope", "intercept")
