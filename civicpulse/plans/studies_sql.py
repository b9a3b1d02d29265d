"""Reference SQL (DuckDB) for the study jobs, over the same tables as views."""

from civicpulse.plans.sql import REPORT_COLUMNS, SCORING_CTE, TRACKED_CTE, TREND_CTE, scoring_cte, BASE_FROM_POSTS

_TRACKED = f"WITH {SCORING_CTE}{TRACKED_CTE},\nown AS (SELECT * FROM scored WHERE party IN (SELECT party FROM tracked))"

PARTY_REPUTATION_WEEKLY = _TRACKED + """,
daily AS (SELECT party, CAST(date_trunc('week', date) AS DATE) AS date, avg(sentiment) AS sentiment FROM own GROUP BY ALL)""" + TREND_CTE + f"""
SELECT {REPORT_COLUMNS.replace("n_days", "n_days AS n_weeks")} FROM report"""

_INCREASED = _TRACKED + """,
daily AS (SELECT party, date, avg(sentiment) AS sentiment FROM own GROUP BY ALL)""" + TREND_CTE + """
SELECT party, increased FROM report"""

PARTY_REPUTATION_DROP_UNSCORED = _TRACKED + """,
daily AS (SELECT party, date, avg(sentiment) AS sentiment FROM own WHERE sentiment <> -1 GROUP BY ALL)""" + TREND_CTE + f"""
SELECT {REPORT_COLUMNS}, (SELECT count(*) FROM own WHERE own.party = report.party AND sentiment = -1) AS n_unscored,
       (SELECT d.increased FROM ({_INCREASED}) d WHERE d.party = report.party) AS increased_default
FROM report"""

# One group per party and month, holding all days before the month; the split still names the party alone.
_BY_MONTH = TREND_CTE.replace("'42|' || party", "'42|' || split_part(party, chr(31), 1)")
assert _BY_MONTH != TREND_CTE

TREND_BACKTEST = _TRACKED + """,
series AS (SELECT party, date, avg(sentiment) AS sentiment FROM own GROUP BY ALL),
months AS (SELECT DISTINCT party, date_trunc('month', date) AS month FROM series),
daily AS (
  SELECT m.party || chr(31) || strftime(m.month, '%Y-%m-%d') AS party, s.date, s.sentiment
  FROM months m JOIN series s ON s.party = m.party AND s.date < m.month
)""" + _BY_MONTH + """,
mean AS (SELECT party, avg(sentiment) AS sentiment FROM daily GROUP BY party)
SELECT s.party, CAST(date_trunc('month', s.date) AS DATE) AS month, r.grid_index, r.tuned,
       sqrt(avg(power(s.sentiment - (r.slope * (s.date - DATE '1970-01-01') / 1000e0 + r.intercept), 2))) AS rmse_model,
       sqrt(avg(power(s.sentiment - mean.sentiment, 2))) AS rmse_mean, any_value(r.n_days) AS n_train, count(*) AS n_test
FROM series s
JOIN report r ON r.party = s.party || chr(31) || strftime(date_trunc('month', s.date), '%Y-%m-%d')
JOIN mean ON mean.party = r.party
GROUP BY ALL"""

# Tokens keep their language in front, so the common scoring reads each post with its own tables.
_OWN_LANGUAGE = "CASE WHEN language IN (SELECT lang FROM lexicon) THEN language ELSE 'de' END"
_LANGUAGE_TABLES = """
lex AS (
  SELECT lang || chr(31) || lower(trim(token)) AS token, min(polarity) AS polarity
  FROM lexicon WHERE polarity IS NOT NULL AND lower(trim(token)) <> '' GROUP BY 1
),
contr AS (SELECT lang || chr(31) || token AS token, expansion FROM contractions)"""
_LANGUAGE_SCORING = scoring_cte(f"SELECT *, {_OWN_LANGUAGE} AS own_language FROM ({BASE_FROM_POSTS})", _LANGUAGE_TABLES)
for _plain, _keyed in [
    ("LEFT JOIN contr ON tok.token = contr.token", "JOIN base USING (post_row) LEFT JOIN contr ON own_language || chr(31) || tok.token = contr.token"),
    ("LEFT JOIN lex ON lower(word.word) = lex.token", "JOIN base USING (post_row) LEFT JOIN lex ON own_language || chr(31) || lower(word.word) = lex.token"),
]:
    assert _plain in _LANGUAGE_SCORING
    _LANGUAGE_SCORING = _LANGUAGE_SCORING.replace(_plain, _keyed)

PARTY_REPUTATION_BY_LANGUAGE = f"WITH {_LANGUAGE_SCORING}{TRACKED_CTE}" + """,
own AS (SELECT partei || '|' || own_language AS party, day AS date, weighted AS sentiment FROM post
        WHERE day IS NOT NULL AND partei IN (SELECT party FROM tracked)),
daily AS (SELECT party, date, avg(sentiment) AS sentiment FROM own GROUP BY ALL)""" + TREND_CTE + """
SELECT split_part(party, '|', 1) AS party, split_part(party, '|', 2) AS language, grid_index, slope, intercept, tuned, rmse, increased,
       ols_slope, n_days, (SELECT count(*) FROM own WHERE own.party = report.party) AS n_posts
FROM report"""

_HANDLES = "list_distinct(list_filter(list_transform(mentions, lambda h: lower(trim(h))), lambda h: h <> ''))"

PARTY_TO_PARTY_SENTIMENT = f"WITH {SCORING_CTE}" + f""",
owner AS (
  SELECT lower(trim(username)) AS handle, arg_min(partei, (-n, partei)) AS target_party
  FROM (SELECT username, partei, count(*) OVER (PARTITION BY lower(trim(username)), partei) AS n FROM posts WHERE partei IS NOT NULL)
  GROUP BY 1
),
mention AS (SELECT partei AS party, weighted AS sentiment, unnest({_HANDLES}) AS handle FROM post WHERE partei IS NOT NULL AND day IS NOT NULL)
SELECT party, target_party, count(*) AS n_mentions, avg(sentiment) AS sentiment FROM mention LEFT JOIN owner USING (handle) GROUP BY ALL"""

REPUTATION_CHANGE_BY_ACCOUNT = f"WITH {SCORING_CTE}" + """,
month AS (SELECT party, date_trunc('month', date) AS month, avg(sentiment) AS mean, count(*) AS n FROM scored GROUP BY ALL),
pair AS (SELECT a.party, a.month, a.mean, a.n, b.month AS month0, b.mean AS mean0, b.n AS n0
         FROM month a JOIN month b ON a.party = b.party AND b.month = a.month - INTERVAL 1 MONTH),
part AS (
  SELECT p.party, p.month, s.user_id, (s.sentiment - p.mean0) / p.n AS part, 1 AS now, 0 AS before
  FROM pair p JOIN scored s ON s.party = p.party AND date_trunc('month', s.date) = p.month
  UNION ALL
  SELECT p.party, p.month, s.user_id, -(s.sentiment - p.mean0) / p.n0, 0, 1
  FROM pair p JOIN scored s ON s.party = p.party AND date_trunc('month', s.date) = p.month0
)
SELECT part.party, CAST(part.month AS DATE) AS month, user_id, CAST(sum(now) AS BIGINT) AS n_posts, CAST(sum(before) AS BIGINT) AS n_posts_before,
       sum(part) AS contribution, any_value(pair.mean - pair.mean0) AS party_change
FROM part JOIN pair USING (party, month) GROUP BY 1, 2, 3"""


TREND_SIGNIFICANCE = _TRACKED + """,
day AS (SELECT party, date, (date - DATE '1970-01-01') / 1000e0 AS x, avg(sentiment) AS y, count(*) AS n FROM own GROUP BY ALL),
line AS (SELECT party, avg(x) AS mx, avg(y) AS my, var_pop(x) * count(*) AS s, CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS w, count(*) AS n_days
         FROM day GROUP BY party),
voice AS (
  SELECT o.party, o.user_id, sum((d.x - l.mx) / d.n * (o.sentiment - (l.my + coalesce(l.w, 0) * (d.x - l.mx)))) AS g
  FROM own o JOIN day d ON d.party = o.party AND d.date = o.date JOIN line l ON l.party = o.party GROUP BY ALL
),
result AS (
  SELECT party, any_value(w) AS ols_slope, any_value(n_days) AS n_days, count(*) AS n_accounts,
         CASE WHEN any_value(n_days) >= 3 AND count(*) >= 2 THEN sqrt(count(*) / (count(*) - 1) * sum(g * g)) / any_value(s) END AS std_error
  FROM voice JOIN line USING (party) GROUP BY party
)
SELECT party, ols_slope, std_error,
       CASE WHEN ols_slope > 1.96 * std_error THEN 'rising' WHEN -ols_slope > 1.96 * std_error THEN 'falling' ELSE 'unclear' END AS trend,
       n_days, n_accounts
FROM result"""

QUERIES = {
    "trend_significance": TREND_SIGNIFICANCE,
    "trend_backtest": TREND_BACKTEST,
    "party_reputation_by_language": PARTY_REPUTATION_BY_LANGUAGE,
    "party_to_party_sentiment": PARTY_TO_PARTY_SENTIMENT,
    "reputation_change_by_account": REPUTATION_CHANGE_BY_ACCOUNT,
    "party_reputation_weekly": PARTY_REPUTATION_WEEKLY,
    "party_reputation_drop_unscored": PARTY_REPUTATION_DROP_UNSCORED,
}
