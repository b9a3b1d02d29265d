"""Study jobs: agreement with reference SQL, and the laws that hold for any posts."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpulse.operators import accuracy as AC
from civicpulse.operators import authorship as AU
from civicpulse.operators.backtest import monthly_backtest
from civicpulse.operators.contributions import monthly_contributions
from civicpulse.operators.handles import party_mentions
from civicpulse.operators.influence import account_influence
from civicpulse.operators.trend import series_moments, tune
from civicpulse.plans import reputation as R
from civicpulse.plans import studies
from tests.helpers import approx, contractions, make_posts


def series(spark, days=150):
    start = datetime.date(2021, 1, 20)
    rows = [(p, start + datetime.timedelta(days=i), 0.0 if p == "flat" else (i * k % 11) / 3 + i / 100)
            for k, p in ((3, "a"), (7, "b"), (1, "flat")) for i in range(0, days, k)]
    return spark.createDataFrame(rows, "party string, date date, sentiment double")


def test_backtest_equals_a_fit_per_month_and_ignores_later_days(spark):
    daily = series(spark)
    got = {(r["party"], r["month"]): r for r in monthly_backtest(daily).collect()}
    assert {m for _, m in got} == {datetime.date(2021, m, 1) for m in range(2, 7)}
    for month in (datetime.date(2021, 3, 1), datetime.date(2021, 5, 1)):
        for fit in tune(series_moments(daily.where(F.col("date") < F.lit(month)), "party")).collect():
            row = got[(fit["party"], month)]
            assert (row["grid_index"], row["tuned"], row["n_train"]) == (fit["grid_index"], fit["tuned"], fit["n_days"])
            days = daily.where((F.col("party") == fit["party"]) & (F.trunc("date", "month") == F.lit(month))).collect()
            errors = [(d["sentiment"] - fit["slope"] * (d["date"] - datetime.date(1970, 1, 1)).days / 1000 - fit["intercept"]) ** 2 for d in days]
            assert approx(row["rmse_model"], (sum(errors) / len(errors)) ** 0.5) and row["n_test"] == len(days)
    early = {(r["party"], r["month"]): r for r in monthly_backtest(daily.where("date < '2021-04-01'")).collect()}
    assert early and all(got[key] == row for key, row in early.items())


def test_mentions_add_up(spark):
    # Made-up posts: a handle in several spellings, one without an owner, one whose posts name two parties equally often.
    posts = make_posts(spark, [{"username": " Anna ", "partei": "B"}, {"username": "anna", "partei": "A"}, {"username": "x", "partei": None}])
    rows = [("A", 1.0, ["anna", "ANNA ", "nobody"]), ("A", 3.0, ["Anna", "", None]), ("C", -1.0, ["x"]), ("C", 2.0, None)]
    scored = spark.createDataFrame(rows, "party string, sentiment double, mentions array<string>")
    got = {tuple(r) for r in party_mentions(scored, posts).collect()}
    assert got == {("A", "A", 2, 2.0), ("A", None, 1, 1.0), ("C", None, 1, -1.0)}


def test_contributions_sum_to_the_change(spark, sf001):
    scored = studies.scored_posts(spark, sf001, extra_cols=("user_id",))
    months = monthly_contributions(scored).groupBy("party", "month").agg(
        F.sum("contribution").alias("sum"), F.min("party_change").alias("low"), F.max("party_change").alias("high")).collect()
    assert len(months) > 60 and all(r["low"] == r["high"] and abs(r["sum"] - r["low"]) < 1e-9 for r in months)


def words(spark, *rows):
    return spark.createDataFrame(list(rows), "user_id long, partei string, tweet string")


def test_one_word_per_party_and_independent_accounts(spark):
    members = [(i, p, w) for i, (p, w) in enumerate([("A", "ja"), ("B", "nein"), ("C", "straße")])]
    # Made-up accounts without a party: each uses one of the words, in another case or with white space around it.
    others = [(10, None, " JA\n"), (11, "", "nein"), (12, None, "STRASSE"), (12, None, None), (13, None, "  "), (14, None, "unbekannt")]
    posts = words(spark, *members, *others)

    def judged(rows):
        return {r["user_id"]: tuple(r)[1:] for r in AU.potential_parties(rows, rows.where("partei in ('A', 'B', 'C')")).collect()}

    got = judged(posts)
    assert {u: v[0] for u, v in got.items() if u < 14} == {10: "A", 11: "B", 12: "C", 13: None}
    assert got[14][0] in ("A", "B", "C") and got[12][2] == 2 and got[13][1] is None
    assert all(0 < v[1] <= 1 for u, v in got.items() if u != 13)
    fewer = judged(posts.where("user_id <> 11"))
    assert fewer == {u: v for u, v in got.items() if u != 11}
    assert {v[0] for v in judged(posts.where("partei is null or partei = ''")).values()} == {None}


def test_held_out_accounts_are_recognised_where_parties_differ(spark):
    # Made-up posts: two telling words a party among words that everyone uses.
    rows = [(u, "ABC"[u % 3], f"wir alle sagen {['rot', 'blau', 'grün'][u % 3]} und {i}") for u in range(120) for i in range(3)]
    counts = AU.held_out_accuracy(words(spark, *rows)).agg(F.sum("n_right"), F.sum("n_accounts")).first()
    assert counts[1] > 10 and counts[0] == counts[1]


def test_no_text_is_judged_by_a_model_that_saw_it(spark, monkeypatch):
    # Made-up labels: every text occurs twice in different spelling, with another label.
    rows = [(i, f" Text {i % 12} " if i < 12 else f"TEXT {i % 12}", i % 5) for i in range(24)]
    labelled = spark.createDataFrame(rows, "sentence_id long, text string, label int")
    trained, real = [], AC.MD.training_rows
    monkeypatch.setattr(AC.MD, "training_rows", lambda rest, **kw: trained.append({r["text"].strip().lower() for r in rest.collect()}) or real(rest, **kw))
    got = AC.out_of_fold_classes(labelled, folds=3).collect()
    classes = {}
    for r in got:
        classes.setdefault(r["text"].strip().lower(), set()).add(r["model_class"])
    assert len(got) == 24 and all(len(c) == 1 and None not in c for c in classes.values())
    assert len(trained) > 1 and not set.intersection(*trained)
    lone = AC.out_of_fold_classes(labelled.where("sentence_id in (3, 15)")).collect()
    assert [r["model_class"] for r in lone] == [None, None]


def test_scorer_accuracy_beats_the_most_common_label(spark, sf001):
    rows = studies.scorer_accuracy(spark, sf001.replace("sf0.01", "sf0.1")).collect()
    common = max(sum(r["label"] == c for r in rows) for c in range(5))
    assert sum(r["label"] == r["model_class"] for r in rows) > 1.5 * common
    assert sum(r["label"] == r["lexicon_class"] for r in rows) > 1.5 * common


def test_languages_do_not_influence_each_other(spark):
    # Made-up posts and word tables: "gift" differs between languages, "im" is a contraction in one of them.
    texts = [("de", "Gift im Haus."), ("en", "Gift im Haus."), ("und", "Gift."), (None, "Gut."), ("fr", "im im")]
    posts = make_posts(spark, [{"id": i, "partei": "A", "created_at": f"2021-03-0{i + 1}", "language": lang, "tweet": t} for i, (lang, t) in enumerate(texts)])
    parties = spark.createDataFrame([("A", True)], "party string, tracked boolean")
    entries = [("gift", -2, "de"), ("gut", 1, "de"), ("gift", 2, "en"), ("dem", 1, "de"), ("im", 1, "fr")]

    def report(extra=()):
        lex = spark.createDataFrame([(*e, "manual") for e in [*entries, *extra]], "token string, polarity int, lang string, source string")
        rows = R.reputation_by_language(posts, parties, lex, contractions(spark, {"im": ["in", "dem"]})).collect()
        return {r["language"]: r for r in rows}

    got = report()
    assert {lang: r["n_posts"] for lang, r in got.items()} == {"de": 3, "en": 1, "fr": 1}
    assert got["en"]["intercept"] == 4.0 and got["fr"]["intercept"] == 4.0 and got["de"]["n_days"] == 3
    more = report([("haus", -2, "en")])
    assert more["de"] == got["de"] and more["fr"] == got["fr"] and more["en"]["intercept"] == 2.0


def test_influence_solves_its_equation_and_ignores_copies(spark):
    # Made-up posts: a hub, an account that mentions itself, one that mentions nobody, one that only others name.
    rows = [{"id": i, "username": u, "partei": "A", "mentions": m} for i, (u, m) in enumerate(
        [("a", ["hub", "b"]), ("A ", ["hub"]), ("b", ["Hub ", "b"]), ("hub", ["a"]), ("quiet", []), ("c", ["hub", "named", "", None])])]
    got = {r["handle"]: r for r in account_influence(make_posts(spark, rows)).collect()}
    names = sorted(got)
    assert names == ["a", "b", "c", "hub", "named", "quiet"]
    weights = {("a", "hub"): 2, ("a", "b"): 1, ("b", "hub"): 1, ("hub", "a"): 1, ("c", "hub"): 1, ("c", "named"): 1}
    flow = np.array([[weights.get((a, b), 0) for a in names] for b in names], dtype=float)
    flow = np.where(flow.sum(axis=0) > 0, flow / np.maximum(flow.sum(axis=0), 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(6) - 0.85 * flow, np.full(6, 0.15 / 6))
    assert np.allclose([got[n]["influence"] for n in names], exact, atol=1e-9)
    assert got["hub"]["n_mentioned_by"] == 3 and got["named"]["party"] is None and got["a"]["party"] == "A"
    again = {r["handle"]: r["influence"] for r in account_influence(make_posts(spark, rows + rows[:3])).collect()}
    assert all(abs(again[n] - got[n]["influence"]) < 1e-12 for n in names)
