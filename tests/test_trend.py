"""The closed-form fit, the grid, the split, selection and verdicts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.operators import trend as TR
from civicpulse.plans.reputation import group_trends
from tests.helpers import approx


def daily_frame(spark, series: dict):
    rows = []
    for party, values in series.items():
        for i, v in enumerate(values):
            rows.append((party, dt.date(2021, 1, 1) + dt.timedelta(days=i), float(v)))
    return spark.createDataFrame(rows, "party string, date date, sentiment double")


FALLING = [3.0, 2.5, 2.0, 1.5, 1.0]


def grid_by_index(spark, series):
    fits = TR.grid_fits(TR.series_moments(daily_frame(spark, series)))
    return {(r["party"], r["grid_index"]): r for r in fits.collect()}


def test_falling_series_candidates(spark):
    fits = grid_by_index(spark, {"P": FALLING})
    x1 = 18628 / 1000.0  # 2021-01-01
    x5 = 18632 / 1000.0
    expected = {0: (-438.0504, 2.87610, 1.12390), 2: (-429.2893, 2.85858, 1.14142),
                3: (0.1074, 1.99973, 2.00016), 6: (-493.0276, 2.98606, 1.01394)}
    for gi, (slope, first, last) in expected.items():
        r = fits[("P", gi)]
        assert abs(r["slope"] - slope) < 1e-4
        assert abs(r["slope"] * x1 + r["intercept"] - first) < 1e-5
        assert abs(r["slope"] * x5 + r["intercept"] - last) < 1e-5


def test_degenerate_series(spark):
    fits = grid_by_index(spark, {"const": [2.0, 2.0, 2.0], "zero": [0.0, 0.0], "single": [3.0]})
    for gi in range(12):
        fi = TR.GRID[gi][1]
        c = fits.get(("const", gi))
        if fi:
            assert c["slope"] == 0.0 and c["intercept"] == 2.0
        else:
            assert c is None
        z = fits[("zero", gi)]
        assert z["slope"] == 0.0 and z["intercept"] == 0.0
        s = fits.get(("single", gi))
        assert (s is not None) == fi
        if fi:
            assert s["slope"] == 0.0 and s["intercept"] == 3.0


def test_split_hash(spark):
    row = spark.range(1).select(TR.split_flag(F.lit("FDP"), F.lit("2021-03-24").cast("date")).alias("t")).first()
    assert row["t"] == (547032836 % 100 < 80)


def test_single_day_and_untuned_groups(spark):
    model = {r["party"]: r for r in group_trends(daily_frame(spark, {"one": [2.5]})).collect()}
    one = model["one"]
    assert one["tuned"] is False and one["grid_index"] == 0
    assert one["slope"] == 0.0 and one["increased"] is False and one["ols_slope"] is None
    assert one["n_days"] == 1


def test_adding_a_group_leaves_others_unchanged(spark):
    a = {r["party"]: r.asDict() for r in group_trends(daily_frame(spark, {"A": FALLING + [1.2, 0.7]})).collect()}
    b = {r["party"]: r.asDict() for r in group_trends(
        daily_frame(spark, {"A": FALLING + [1.2, 0.7], "B": [1, 2, 3, 2, 1, 4]})).collect()}
    for k, v in a["A"].items():
        if isinstance(v, float):
            assert approx(v, b["A"][k], 1e-9), k
        else:
            assert v == b["A"][k], k


def test_rising_verdict_for_falling_series_without_intercept(spark):
    fits = grid_by_index(spark, {"P": FALLING})
    r = fits[("P", 3)]
    x1, x5 = 18.628, 18.632
    assert r["slope"] * x1 + r["intercept"] < r["slope"] * x5 + r["intercept"]


@pytest.mark.parametrize("n_days", [5, 30])
def test_matches_mllib_on_every_candidate(spark, n_days):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    values = [2.0 + 0.6 * ((i * 7919) % 13) / 13.0 - 0.01 * i for i in range(n_days)]
    daily = daily_frame(spark, {"P": values})
    ours = grid_by_index(spark, {"P": values})
    frame = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        daily.select((F.unix_date("date") / 1000.0).alias("x"), F.col("sentiment").alias("label")))
    xs = [r["x"] for r in frame.select("x").collect()]
    for gi, (reg, fi, a) in enumerate(TR.GRID):
        lr = LinearRegression(regParam=reg, elasticNetParam=a, fitIntercept=fi, standardization=True)
        m = lr.fit(frame)
        mine = ours[("P", gi)]
        for x in xs:
            theirs = m.coefficients[0] * x + m.intercept
            assert abs(mine["slope"] * x + mine["intercept"] - theirs) < 1e-6, (gi, x)


def test_validation_rmse_matches_direct_computation(spark):
    values = [1.0, 1.4, 0.9, 2.2, 1.7, 2.5, 2.0, 2.9, 2.4, 3.1, 2.8, 3.3]
    daily = daily_frame(spark, {"P": values})
    m = TR.series_moments(daily)
    cands = TR.candidate_table(m).collect()
    rows = daily.select("date", "sentiment", TR.split_flag(F.col("party"), F.col("date")).alias("t"),
                        (F.unix_date("date") / 1000.0).alias("x")).collect()
    moments = m.first()
    for c in cands:
        valid = [r for r in rows if not r["t"]]
        assert c["n_valid"] == len(valid) and c["n_train"] == len(rows) - len(valid)
        train = [r for r in rows if r["t"]]
        # refit the candidate on training rows the long way
        n = len(train)
        mx = sum(r["x"] for r in train) / n
        my = sum(r["sentiment"] for r in train) / n
        vx = sum((r["x"] - mx) ** 2 for r in train) / n
        vy = sum((r["sentiment"] - my) ** 2 for r in train) / n
        cxy = sum((r["x"] - mx) * (r["sentiment"] - my) for r in train) / n
        lam, fi, a = TR.GRID[c["grid_index"]]
        cc = cxy if fi else cxy + mx * my
        v = vx if fi else vx + mx * mx
        w = 0.0 if vy == 0 else (1 if cc > 0 else -1) * max(abs(cc) - lam * a * vx ** 0.5, 0) / (
            v + lam * (1 - a) * vx / vy ** 0.5)
        b = my - w * mx if fi else 0.0
        assert approx(c["slope"], w, 1e-9)
        mse = sum((r["sentiment"] - (w * r["x"] + b)) ** 2 for r in valid) / len(valid)
        assert approx(c["validation_rmse"], mse ** 0.5, 1e-7)
    assert moments["n_days"] == len(values)
    assert sum(1 for c in cands if c["chosen"]) == 1


def test_random_series_match_mllib(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.floats(min_value=-1.0, max_value=4.0, allow_nan=False), min_size=3, max_size=40)
           .filter(lambda v: max(v) - min(v) > 1e-3))
    def check(values):
        daily = daily_frame(spark, {"P": values})
        ours = grid_by_index(spark, {"P": values})
        frame = VectorAssembler(inputCols=["x"], outputCol="features").transform(
            daily.select((F.unix_date("date") / 1000.0).alias("x"), F.col("sentiment").alias("label")))
        xs = [r["x"] for r in frame.select("x").collect()]
        for gi, (reg, fi, a) in enumerate(TR.GRID):
            m = LinearRegression(regParam=reg, elasticNetParam=a, fitIntercept=fi).fit(frame)
            mine = ours[("P", gi)]
            for x in (xs[0], xs[-1]):
                theirs = m.coefficients[0] * x + m.intercept
                assert abs(mine["slope"] * x + mine["intercept"] - theirs) < 1e-5, (gi, values)

    check()


def test_constant_series_over_several_partitions(spark):
    days = spark.range(60).repartition(4).selectExpr("'p' AS party", "date_add(DATE'2021-01-01', CAST(id AS INT)) AS date", "1.7D AS sentiment")
    moments = TR.series_moments(days)
    rows = TR.candidate_table(moments).collect()
    assert len(rows) == 6 and all(r["slope"] == 0.0 for r in rows)
    assert TR.tune(moments).first()["slope"] == 0.0
