r"""Reference SQL for the queries whose result plain SQL can state.

Each constant is a complete query over the tables registered as views under
their own names (posts, parties, lexicon, contractions, post_lines).  It is
written independently of the Spark jobs: text is split with regular
expressions and unnested row by row, and the tuning computes validation and
in-sample errors directly from the day rows rather than from moments.  The
tests run these queries with DuckDB and compare them with the jobs.
"""

from __future__ import annotations

SENTENCE_RE = r"[^.!?\s](?:[^.!?]*[^.!?\s])?[.!?]*"
TOKEN_RE = r"[@#]?[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]"

_DAY = ("CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        "THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END")

# Cleaned lexicon and German contractions.
LEXICON_CTE = """
lex AS (
  SELECT lower(trim(token)) AS token, min(polarity) AS polarity
  FROM lexicon
  WHERE polarity IS NOT NULL AND token IS NOT NULL AND lower(trim(token)) <> ''
  GROUP BY 1
),
contr AS (SELECT token, expansion FROM contractions WHERE lang = 'de')"""

# Every post row numbered, its day, its sentences with classes, and its roll-ups.
BASE_FROM_POSTS = f"SELECT row_number() OVER () AS post_row, *, {_DAY.format(c='created_at')} AS day FROM posts"


def scoring_cte(base_select: str, lexicon_cte: str = LEXICON_CTE) -> str:
    """Sentences, classes and roll-ups for the rows of ``base_select`` (needs post_row and tweet).

    ``lexicon_cte`` defines ``lex(token, polarity)`` and ``contr(token, expansion)``.
    """
    return lexicon_cte + f""",
base AS ({base_select}),
sent AS (
  SELECT post_row, unnest(s) AS sentence, generate_subscripts(s, 1) - 1 AS sentence_idx
  FROM (SELECT post_row, regexp_extract_all(coalesce(tweet, ''), '{SENTENCE_RE}') AS s FROM base)
),
tok AS (
  SELECT post_row, sentence_idx, unnest(t) AS token, generate_subscripts(t, 1) - 1 AS token_idx
  FROM (SELECT post_row, sentence_idx, regexp_extract_all(sentence, '{TOKEN_RE}') AS t FROM sent)
),
word AS (
  SELECT tok.post_row, tok.sentence_idx, unnest(CASE WHEN contr.token IS NULL THEN [tok.token] ELSE contr.expansion END) AS word
  FROM tok LEFT JOIN contr ON tok.token = contr.token
),
wpol AS (
  SELECT word.post_row, word.sentence_idx, CAST(sum(coalesce(lex.polarity, 0)) AS BIGINT) AS pol,
         count(*) AS n_words, count(lex.token) AS n_matched
  FROM word LEFT JOIN lex ON lower(word.word) = lex.token
  GROUP BY 1, 2
),
cls AS (
  SELECT sent.post_row, sent.sentence_idx, sent.sentence,
         CAST(length(sent.sentence) + len(regexp_extract_all(sent.sentence, '[\\x{{10000}}-\\x{{10FFFF}}]')) AS INTEGER) AS n_chars,
         CAST(least(greatest(2 + coalesce(wpol.pol, 0), 0), 4) AS INTEGER) AS sentiment_class,
         coalesce(wpol.n_words, 0) AS n_words, coalesce(wpol.n_matched, 0) AS n_matched
  FROM sent LEFT JOIN wpol USING (post_row, sentence_idx)
),
roll AS (
  SELECT post_row, CAST(count(*) AS INTEGER) AS n_sentences,
         CAST(sum(sentiment_class * n_chars) AS DOUBLE) / CAST(sum(n_chars) AS DOUBLE) AS weighted,
         avg(sentiment_class) AS mean,
         arg_max(sentiment_class, n_chars * 1000000 - sentence_idx) AS longest,
         sum(n_words) AS n_words, sum(n_matched) AS n_matched
  FROM cls GROUP BY post_row
),
post AS (
  SELECT base.*, coalesce(roll.n_sentences, 0) AS n_sentences,
         coalesce(roll.weighted, -1.0) AS weighted, coalesce(roll.mean, -1.0) AS mean,
         CAST(coalesce(roll.longest, -1) AS INTEGER) AS longest,
         coalesce(roll.n_words, 0) AS n_words, coalesce(roll.n_matched, 0) AS n_matched
  FROM base LEFT JOIN roll USING (post_row)
)"""


SCORING_CTE = scoring_cte(BASE_FROM_POSTS) + """,
scored AS (
  SELECT id, partei AS party, day AS date, weighted AS sentiment, mean, longest, user_id, hashtags, ingested_at, tweet,
         likes_count, retweets_count
  FROM post WHERE partei IS NOT NULL AND day IS NOT NULL
)"""

SCORED_POSTS = f"WITH {SCORING_CTE}\nSELECT id, party, date, sentiment FROM scored"

DAILY_CTE = """,
daily AS (
  SELECT party, date, avg(sentiment) AS sentiment, count(*) AS n_posts FROM scored GROUP BY party, date
)"""

DAILY_MEAN = f"WITH {SCORING_CTE}{DAILY_CTE}\nSELECT party, date, sentiment, n_posts FROM daily"

# Tuning over a table ``daily`` (party, date, sentiment): the twelve candidates,
# fitted on training days, scored on validation days, refitted on all days.
TREND_CTE = """,
d AS (
  SELECT party, date, sentiment AS y, (date - DATE '1970-01-01') / 1000e0 AS x,
         (CAST('0x' || substr(md5('42|' || party || '|' || strftime(date, '%Y-%m-%d')), 1, 8) AS BIGINT) % 100) < 80 AS t
  FROM daily
),
grid(gi, lam, fi, a) AS (VALUES
  (0, 0.1e0, true, 0e0), (1, 0.1e0, true, 0.5e0), (2, 0.1e0, true, 1e0),
  (3, 0.1e0, false, 0e0), (4, 0.1e0, false, 0.5e0), (5, 0.1e0, false, 1e0),
  (6, 0.01e0, true, 0e0), (7, 0.01e0, true, 0.5e0), (8, 0.01e0, true, 1e0),
  (9, 0.01e0, false, 0e0), (10, 0.01e0, false, 0.5e0), (11, 0.01e0, false, 1e0)
),
mom AS (
  SELECT party, 'all' AS subset, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(y, x) AS cxy
  FROM d GROUP BY party
  UNION ALL
  SELECT party, 'tr', avg(x), avg(y), var_pop(x), var_pop(y), covar_pop(y, x) FROM d WHERE t GROUP BY party
),
fit AS (
  SELECT m.*, g.gi, g.lam, g.fi, g.a,
         CASE WHEN g.fi THEN cxy ELSE cxy + mx * my END AS c,
         CASE WHEN g.fi THEN vx ELSE vx + mx * mx END AS v
  FROM mom m, grid g
),
fit2 AS (
  SELECT party, subset, gi, lam, fi, a, mx, my,
         CASE WHEN vy = 0 OR vx = 0 THEN 0e0
              ELSE sign(c) * greatest(abs(c) - lam * a * sqrt(vx), 0e0) / (v + lam * (1 - a) * vx / sqrt(vy)) END AS w,
         (fi OR (vy = 0 AND my = 0) OR NOT (vy = 0 OR vx = 0)) AS ok
  FROM fit
),
line AS (SELECT *, CASE WHEN fi THEN my - w * mx ELSE 0e0 END AS b FROM fit2 WHERE ok),
val AS (
  SELECT l.party, l.gi, sqrt(avg(power(d.y - (l.w * d.x + l.b), 2))) AS vrmse
  FROM line l JOIN d ON d.party = l.party AND NOT d.t
  WHERE l.subset = 'tr' GROUP BY l.party, l.gi
),
cnt AS (
  SELECT party, count(*) AS n_days, count(*) FILTER (WHERE t) AS n_tr, count(*) FILTER (WHERE NOT t) AS n_va
  FROM d GROUP BY party
),
choice AS (
  SELECT c.party, c.n_days, c.n_tr > 0 AND c.n_va > 0 AS tuned,
         CASE WHEN c.n_tr > 0 AND c.n_va > 0
              THEN (SELECT v.gi FROM val v WHERE v.party = c.party ORDER BY round(v.vrmse, 9), v.gi LIMIT 1)
              ELSE 0 END AS gi
  FROM cnt c
),
final AS (
  SELECT ch.party, ch.gi, l.lam, l.fi, l.a, l.w + 0e0 AS w, l.b, ch.tuned, ch.n_days,
         CASE WHEN ch.tuned THEN (SELECT v.vrmse FROM val v WHERE v.party = ch.party AND v.gi = ch.gi) END AS vrmse
  FROM choice ch JOIN line l ON l.party = ch.party AND l.gi = ch.gi AND l.subset = 'all'
),
ev AS (
  SELECT f.party, sqrt(avg(power(d.y - (f.w * d.x + f.b), 2))) AS rmse,
         arg_min(f.w * d.x + f.b, d.date) AS first_p, arg_max(f.w * d.x + f.b, d.date) AS last_p,
         CASE WHEN count(*) > 1 THEN regr_slope(d.y, d.x) END AS ols
  FROM final f JOIN d ON d.party = f.party GROUP BY f.party
),
report AS (
  SELECT f.party, CAST(f.gi AS INTEGER) AS grid_index, f.lam AS reg_param, f.fi AS fit_intercept,
         f.a AS elastic_net, f.w AS slope, f.b AS intercept, f.tuned, ev.rmse, ev.first_p < ev.last_p AS increased,
         ev.ols AS ols_slope, f.n_days, f.vrmse AS validation_rmse, ev.first_p, ev.last_p
  FROM final f JOIN ev ON ev.party = f.party
)"""

REPORT_COLUMNS = ("party, grid_index, reg_param, fit_intercept, elastic_net, slope, intercept, tuned, rmse, "
                  "increased, ols_slope, n_days")

TRACKED_CTE = """,
tracked AS (SELECT party FROM parties WHERE tracked)"""

PARTY_REPUTATION = (
    f"WITH {SCORING_CTE}{TRACKED_CTE},\n"
    "daily AS (SELECT party, date, avg(sentiment) AS sentiment, count(*) AS n_posts FROM scored "
    "WHERE party IN (SELECT party FROM tracked) GROUP BY party, date)"
    f"{TREND_CTE}\nSELECT {REPORT_COLUMNS} FROM report"
)

ALL_PARTY_TREND = f"WITH {SCORING_CTE}{DAILY_CTE}{TREND_CTE}\n"

SELECT_MODEL = ALL_PARTY_TREND + "SELECT party, grid_index, validation_rmse, slope, intercept, tuned FROM report"
EVALUATE_RMSE = ALL_PARTY_TREND + "SELECT party, rmse FROM report"
TREND_DIRECTION = ALL_PARTY_TREND + (
    "SELECT party, first_p AS first_prediction, last_p AS last_prediction, increased FROM report")
OLS_TREND = ALL_PARTY_TREND + "SELECT party, ols_slope, ols_slope > 0 AS rising, n_days FROM report"
PREDICT = ALL_PARTY_TREND + (
    "SELECT d.party, d.date, d.y AS label, r.slope * d.x + r.intercept AS prediction "
    "FROM d JOIN report r ON r.party = d.party")
FIT_GRID = ALL_PARTY_TREND + (
    "SELECT party, CAST(gi AS INTEGER) AS grid_index, lam AS reg_param, fi AS fit_intercept, a AS elastic_net, "
    "w + 0e0 AS slope, b AS intercept FROM line WHERE subset = 'all'")
FIT_LINEAR = ALL_PARTY_TREND + (
    "SELECT l.party, l.w + 0e0 AS slope, l.b AS intercept, c.n_days FROM line l JOIN cnt c ON c.party = l.party "
    "WHERE l.subset = 'all' AND l.gi = 0")
TRAIN_VALIDATION_SPLIT = ALL_PARTY_TREND + "SELECT party, date, t AS is_train FROM d"
CANDIDATE_SCORES = ALL_PARTY_TREND + (
    "SELECT l.party, CAST(l.gi AS INTEGER) AS grid_index, l.w + 0e0 AS slope, v.vrmse AS validation_rmse, "
    "c.n_tr AS n_train, c.n_va AS n_valid, (r.tuned AND r.grid_index = l.gi) AS chosen "
    "FROM line l JOIN cnt c ON c.party = l.party JOIN report r ON r.party = l.party "
    "LEFT JOIN val v ON v.party = l.party AND v.gi = l.gi WHERE l.subset = 'tr'")

SCORE_STORED_POSTS = SCORED_POSTS

SENTIMENT_WEIGHTED = f"WITH {SCORING_CTE}\nSELECT id, n_sentences, weighted AS sentiment FROM post"
SENTIMENT_MEAN = f"WITH {SCORING_CTE}\nSELECT id, n_sentences, mean AS sentiment FROM post"
SENTIMENT_LONGEST = f"WITH {SCORING_CTE}\nSELECT id, n_sentences, longest AS sentiment FROM post"
SENTIMENT_BAND = f"""WITH {SCORING_CTE}
SELECT id, weighted AS sentiment,
       CASE WHEN weighted <= 0 THEN 'NOT_UNDERSTOOD' WHEN weighted < 1 THEN 'VERY_NEGATIVE'
            WHEN weighted < 2 THEN 'NEGATIVE' WHEN weighted < 3 THEN 'NEUTRAL' WHEN weighted < 4 THEN 'POSITIVE'
            WHEN weighted < 5 THEN 'VERY_POSITIVE' ELSE 'NOT_UNDERSTOOD' END AS band
FROM post"""
SENTENCE_CLASS_LEXICON = f"""WITH {SCORING_CTE}
SELECT base.id, CAST(cls.sentence_idx AS INTEGER) AS sentence_idx, cls.n_chars, cls.sentiment_class
FROM cls JOIN base USING (post_row)"""
TOKENIZE = f"""WITH {SCORING_CTE}
SELECT base.id, CAST(tok.sentence_idx AS INTEGER) AS sentence_idx, CAST(tok.token_idx AS INTEGER) AS token_idx, tok.token
FROM tok JOIN base USING (post_row)"""
LEXICON_COVERAGE = f"""WITH {SCORING_CTE}
SELECT language, count(*) AS n_posts, CAST(sum(n_words) AS BIGINT) AS n_tokens, CAST(sum(n_matched) AS BIGINT) AS n_matched,
       CASE WHEN sum(n_words) > 0 THEN CAST(sum(n_matched) AS DOUBLE) / CAST(sum(n_words) AS DOUBLE) END AS share
FROM post GROUP BY language"""

PARSE_DAY = f"SELECT id, created_at, {_DAY.format(c='created_at')} AS day FROM posts"
PROJECT_FIELDS = "SELECT id, tweet AS text, partei AS party FROM posts"
FILTER_PARTY = "SELECT id, partei FROM posts WHERE partei IN (SELECT party FROM parties WHERE tracked)"
SQL_VIEW = "SELECT id, created_at, tweet, partei, user_id, ingested_at FROM posts"

DAY_FEATURE = (f"WITH {SCORING_CTE}{DAILY_CTE}\n"
               "SELECT party, date, (date - DATE '1970-01-01') / 1000e0 AS features FROM daily")
SORT_BY_DAY = (f"WITH {SCORING_CTE}{DAILY_CTE}\n"
               "SELECT party, date, CAST(row_number() OVER (PARTITION BY party ORDER BY date) AS INTEGER) AS day_no, "
               "sentiment FROM daily")
WEEKLY_REPUTATION = f"""WITH {SCORING_CTE}
SELECT party, CAST(date_trunc('week', date) AS DATE) AS week_start, avg(sentiment) AS sentiment,
       count(*) AS n_posts, count(DISTINCT date) AS n_days
FROM scored GROUP BY ALL"""
ROLLING_REPUTATION_7D = f"""WITH {SCORING_CTE}{DAILY_CTE}
SELECT d.party, d.date, avg(s.sentiment) AS sentiment_7d, count(*) AS n_posts_7d
FROM daily d JOIN scored s ON s.party = d.party AND s.date BETWEEN d.date - 6 AND d.date
GROUP BY d.party, d.date"""

ACCOUNT_DAILY_REPUTATION = f"""WITH {SCORING_CTE},
kept AS (SELECT user_id, day AS date, weighted AS sentiment, partei FROM post WHERE day IS NOT NULL),
pc AS (SELECT user_id, date, partei, count(*) AS c FROM kept WHERE partei IS NOT NULL GROUP BY ALL),
best AS (SELECT user_id, date, partei FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, date ORDER BY c DESC, partei) AS rn FROM pc) WHERE rn = 1)
SELECT k.user_id, k.date, avg(k.sentiment) AS sentiment, count(*) AS n_posts, any_value(b.partei) AS party
FROM kept k LEFT JOIN best b ON b.user_id = k.user_id AND b.date = k.date
GROUP BY k.user_id, k.date"""

COMPARE_SCORERS = f"""WITH {SCORING_CTE}
SELECT party, date, avg(sentiment) AS weighted, avg(mean) AS mean, avg(longest) AS longest, count(*) AS n_posts
FROM scored GROUP BY party, date"""

LATE_POST_IMPACT = f"""WITH {SCORING_CTE}
SELECT party, date, avg(sentiment) AS sentiment_all,
       avg(sentiment) FILTER (WHERE ingested_at < CAST(date + 3 AS TIMESTAMP)) AS sentiment_on_time,
       count(*) FILTER (WHERE NOT (ingested_at < CAST(date + 3 AS TIMESTAMP))) AS n_late
FROM scored GROUP BY party, date"""

DAILY_POST_VOLUME = f"""WITH {SCORING_CTE}
SELECT party, date, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT user_id) AS n_authors,
       count(*) FILTER (WHERE sentiment = -1) AS n_unscored
FROM scored GROUP BY party, date"""

BAND_DISTRIBUTION = f"""WITH {SCORING_CTE},
b AS (SELECT party, CASE WHEN sentiment <= 0 THEN 'NOT_UNDERSTOOD' WHEN sentiment < 1 THEN 'VERY_NEGATIVE'
            WHEN sentiment < 2 THEN 'NEGATIVE' WHEN sentiment < 3 THEN 'NEUTRAL' WHEN sentiment < 4 THEN 'POSITIVE'
            WHEN sentiment < 5 THEN 'VERY_POSITIVE' ELSE 'NOT_UNDERSTOOD' END AS band FROM scored),
c AS (SELECT party, band, count(*) AS n_posts FROM b GROUP BY ALL)
SELECT party, band, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY party) AS share FROM c"""

MOST_NEGATIVE_POSTS = f"""WITH {SCORING_CTE},
latest AS (SELECT party, id, arg_max(sentiment, ingested_at) AS sentiment, arg_max(tweet, ingested_at) AS text
           FROM scored GROUP BY party, id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY party ORDER BY sentiment, id) AS rank
           FROM latest WHERE sentiment <> -1)
SELECT party, CAST(rank AS INTEGER) AS rank, id, sentiment, text FROM ranked WHERE rank <= 10"""

_TAGS = "list_distinct(list_filter(list_transform(coalesce(hashtags, []), lambda t: lower(trim(t))), lambda t: t <> ''))"

HASHTAG_DAILY_REPUTATION = f"""WITH {SCORING_CTE},
kept AS (SELECT day AS date, weighted AS sentiment, hashtags FROM post WHERE day IS NOT NULL),
tags AS (SELECT date, sentiment, unnest({_TAGS}) AS tag FROM kept)
SELECT tag, date, avg(sentiment) AS sentiment, count(*) AS n_posts FROM tags GROUP BY tag, date"""

CRAWL_VERSIONS = """
SELECT id, count(*) AS n_copies, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       arg_min(likes_count, ingested_at) AS likes_first, arg_max(likes_count, ingested_at) AS likes_last,
       epoch_us(max(ingested_at) - min(ingested_at)) / 3.6e9 AS lag_hours
FROM posts GROUP BY id"""

MERGE_POST_RECRAWLS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) AS rn FROM posts) WHERE rn = 1"""

PARTY_NAME_AUDIT = r"""
WITH c AS (SELECT partei, count(*) AS n_rows FROM posts GROUP BY partei),
k AS (SELECT regexp_replace(lower(trim(party)), '[^\p{L}]', '', 'g') AS key, min(party) AS candidate
      FROM parties GROUP BY 1)
SELECT c.partei, c.n_rows, k.candidate
FROM c LEFT JOIN k ON regexp_replace(lower(trim(c.partei)), '[^\p{L}]', '', 'g') = k.key
WHERE c.partei IS NULL OR c.partei NOT IN (SELECT party FROM parties)"""

APPROX_TOP_HASHTAGS = f"""
WITH t AS (SELECT partei AS party, unnest({_TAGS}) AS tag FROM posts WHERE partei IS NOT NULL),
c AS (SELECT party, tag, count(*) AS est_count FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY party ORDER BY est_count DESC, tag) AS rank FROM c)
SELECT party, CAST(rank AS INTEGER) AS rank, tag, est_count FROM r WHERE rank <= 10"""

ENGAGEMENT_WEIGHTED_REPUTATION = f"""WITH {SCORING_CTE},
w AS (SELECT party, date, sentiment, CAST(1 + coalesce(likes_count, 0) + coalesce(retweets_count, 0) AS DOUBLE) AS w
      FROM scored)
SELECT party, date, sum(w * sentiment) / sum(w) AS sentiment, count(*) AS n_posts, CAST(sum(w) AS BIGINT) AS weight
FROM w GROUP BY party, date"""

_HANDLES = ("list_distinct(list_filter(list_transform(coalesce(mentions, []), "
            "lambda t: regexp_replace(lower(trim(t)), '^@', '')), lambda t: t <> ''))")

MENTION_DAILY_REPUTATION = f"""WITH {SCORING_CTE},
kept AS (SELECT day AS date, weighted AS sentiment, mentions FROM post WHERE day IS NOT NULL),
m AS (SELECT date, sentiment, unnest({_HANDLES}) AS account FROM kept)
SELECT account, date, avg(sentiment) AS sentiment, count(*) AS n_posts FROM m GROUP BY account, date"""

# Crawl lines: validity, kinds of the fields used, and the first rejection reason.
_J = "try(json_type(value, '$.{f}'))"
_JS = "CASE WHEN " + _J + " = 'VARCHAR' THEN try(json_extract_string(value, '$.{f}')) END"
_JI = "CASE WHEN " + _J + " IN ('BIGINT', 'UBIGINT') THEN try_cast(try(json_extract_string(value, '$.{f}')) AS BIGINT) END"

LINES_CTE = f"""
l0 AS (
  SELECT file, line_no, value,
         coalesce(regexp_full_match(value, '[ \t\n\r\f\x0B]*'), true) AS blank,
         coalesce(json_valid(value), false) AS valid,
         try(json_type(value)) AS jt,
         try(json_keys(value)) AS keys
  FROM post_lines
),
l1 AS (
  SELECT *, {_JS.format(f='date')} AS date_text, {_J.format(f='id')} AS id_type
  FROM l0
),
lines AS (
  SELECT *, {_DAY.format(c='date_text')} AS day,
         CASE WHEN blank THEN 'blank'
              WHEN NOT valid OR (jt = 'OBJECT' AND len(keys) <> len(list_distinct(keys))) THEN 'malformed'
              WHEN jt <> 'OBJECT' THEN 'not_object'
              WHEN NOT list_contains(keys, 'id') THEN 'no_id'
              WHEN {_DAY.format(c='date_text')} IS NULL THEN 'bad_date' END AS reason,
         coalesce({_JS.format(f='tweet')}, '') AS tweet_d,
         coalesce({_JS.format(f='partei')}, 'Parteilos') AS partei_d
  FROM l1
)"""

_OBJECTS = "NOT blank AND valid AND jt = 'OBJECT' AND len(keys) = len(list_distinct(keys))"

JSON_PARSE_LENIENT = f"""WITH {LINES_CTE}
SELECT file, line_no, list_sort(list_distinct(keys)) AS keys, CAST(len(list_distinct(keys)) AS INTEGER) AS n_keys
FROM lines WHERE {_OBJECTS}"""

FILTER_HAS_ID = f"""WITH {LINES_CTE}
SELECT file, line_no,
       CASE WHEN id_type = 'NULL' THEN 'null' WHEN id_type = 'VARCHAR' THEN 'string'
            WHEN id_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' ELSE 'other' END AS id_kind
FROM lines WHERE {_OBJECTS} AND list_contains(keys, 'id')"""

FIELD_DEFAULTS = f"""WITH {LINES_CTE}
SELECT file, line_no, tweet_d AS tweet, partei_d AS partei, date_text AS date
FROM lines WHERE {_OBJECTS} AND list_contains(keys, 'id')"""

INVALID_POST_LINES = f"""WITH {LINES_CTE}
SELECT file, reason, count(*) AS n_lines, min(line_no) AS first_line_no
FROM lines WHERE reason IS NOT NULL GROUP BY file, reason"""

_HASHTAGS = ("coalesce(list_transform(list_filter(try(json_extract(value, '$.hashtags[*]')), "
             "lambda x: json_type(x) = 'VARCHAR'), lambda x: json_extract_string(x, '$')), [])")

INGEST_POST_LINES = f"""WITH {LINES_CTE}
SELECT file, line_no, {_JI.format(f='id')} AS id, {_JS.format(f='created_at')} AS created_at, day AS date,
       tweet_d AS tweet, partei_d AS partei, {_JI.format(f='user_id')} AS user_id,
       CASE WHEN {_J.format(f='hashtags')} = 'ARRAY' THEN {_HASHTAGS} ELSE [] END AS hashtags
FROM lines WHERE reason IS NULL"""

SCORE_JSON_LINES = (
    f"WITH {LINES_CTE},\n"
    + scoring_cte("SELECT row_number() OVER () AS post_row, file, line_no, partei_d AS party, day AS date, "
                  "tweet_d AS tweet FROM lines WHERE reason IS NULL")
    + "\nSELECT file, line_no, party, date, weighted AS sentiment FROM post"
)

EXPAND_CONTRACTIONS = f"""WITH {SCORING_CTE},
ex AS (
  SELECT tok.post_row, tok.sentence_idx, tok.token_idx,
         CASE WHEN contr.token IS NULL THEN [tok.token] ELSE contr.expansion END AS ws,
         contr.token IS NOT NULL AS hit
  FROM tok LEFT JOIN contr ON tok.token = contr.token
),
per AS (
  SELECT post_row, sentence_idx, flatten(list(ws ORDER BY token_idx)) AS tokens, count(*) FILTER (WHERE hit) AS n
  FROM ex GROUP BY post_row, sentence_idx
)
SELECT base.id, CAST(sent.sentence_idx AS INTEGER) AS sentence_idx,
       coalesce(per.tokens, []) AS tokens, CAST(coalesce(per.n, 0) AS INTEGER) AS n_expanded
FROM sent JOIN base USING (post_row) LEFT JOIN per USING (post_row, sentence_idx)"""

SENTENCE_TABLE = f"""WITH {SCORING_CTE}
SELECT base.id,
       CASE WHEN base.partei IS NOT NULL AND base.day IS NOT NULL THEN base.partei END AS party,
       CASE WHEN base.partei IS NOT NULL AND base.day IS NOT NULL THEN base.day END AS date,
       CAST(cls.sentence_idx AS INTEGER) AS sentence_idx, cls.sentence, cls.n_chars, cls.sentiment_class
FROM cls JOIN base USING (post_row)"""

TRAINING_FRAME = (f"WITH {SCORING_CTE}{DAILY_CTE}\n"
                  "SELECT party, (date - DATE '1970-01-01') / 1000e0 AS features, date AS dateformats, "
                  "sentiment AS label, [(date - DATE '1970-01-01') / 1000e0] AS transformed_features FROM daily")

SERIES_ARRAYS = (f"WITH {SCORING_CTE}{DAILY_CTE}\n"
                 "SELECT party, list((date - DATE '1970-01-01') / 1000e0 ORDER BY date) AS features, "
                 "list(sentiment ORDER BY date) AS sentiments FROM daily GROUP BY party")

PREVIEW = (f"WITH {SCORING_CTE}{DAILY_CTE},\n"
           "top AS (SELECT *, row_number() OVER (ORDER BY party, date) AS rank FROM daily)\n"
           "SELECT CAST(rank AS INTEGER) AS rank, 'party: ' || party || chr(10) || 'date: ' || strftime(date, '%Y-%m-%d') "
           "|| chr(10) || 'sentiment: ' || CAST(sentiment AS VARCHAR) || chr(10) AS block FROM top WHERE rank <= 10")

_TRACKED_TREND = (
    f"WITH {SCORING_CTE}{TRACKED_CTE},\n"
    "daily AS (SELECT party, date, avg(sentiment) AS sentiment, count(*) AS n_posts FROM scored "
    "WHERE party IN (SELECT party FROM tracked) GROUP BY party, date)"
    f"{TREND_CTE}"
)

PACK_SERIES = _TRACKED_TREND + """,
docs AS (
  SELECT 'labels' AS kind, d.party, list(strftime(d.date, '%Y-%m-%d') ORDER BY d.date) AS dates,
         list(d.y ORDER BY d.date) AS "values"
  FROM d GROUP BY d.party
  UNION ALL
  SELECT 'predictions', d.party, list(strftime(d.date, '%Y-%m-%d') ORDER BY d.date),
         list(r.slope * d.x + r.intercept ORDER BY d.date)
  FROM d JOIN report r ON r.party = d.party GROUP BY d.party
)
SELECT kind, party, dates, "values" FROM docs"""

UNION_SERIES = PACK_SERIES

FORECAST_REPUTATION = _TRACKED_TREND + """
SELECT r.party, CAST(g.day AS DATE) AS date, r.slope * ((CAST(g.day AS DATE) - DATE '1970-01-01') / 1000e0) + r.intercept AS prediction,
       d.party IS NOT NULL AS observed
FROM report r CROSS JOIN generate_series(DATE '2021-01-01', DATE '2021-12-31', INTERVAL 1 DAY) AS g(day)
LEFT JOIN daily d ON d.party = r.party AND d.date = CAST(g.day AS DATE)"""

PARTY_COVERAGE = f"""WITH {SCORING_CTE}{TRACKED_CTE}
SELECT t.party, count(s.party) AS n_posts, count(s.party) > 0 AS has_posts
FROM tracked t LEFT JOIN scored s ON s.party = t.party GROUP BY t.party"""

ACCOUNT_TREND = (
    f"WITH {SCORING_CTE},\n"
    "daily AS (SELECT CAST(user_id AS VARCHAR) AS party, day AS date, avg(weighted) AS sentiment, count(*) AS n_posts "
    "FROM post WHERE day IS NOT NULL GROUP BY 1, 2)"
    f"{TREND_CTE}\n"
    "SELECT CAST(party AS BIGINT) AS user_id, grid_index, slope, rmse, increased, n_days FROM report"
)

HASHTAG_TREND = (
    f"WITH {SCORING_CTE},\n"
    "kept AS (SELECT day AS date, weighted AS sentiment, hashtags FROM post WHERE day IS NOT NULL),\n"
    f"tags AS (SELECT date, sentiment, unnest({_TAGS}) AS tag FROM kept),\n"
    "daily AS (SELECT tag AS party, date, avg(sentiment) AS sentiment, count(*) AS n_posts FROM tags GROUP BY 1, 2)"
    f"{TREND_CTE}\n"
    "SELECT party AS tag, grid_index, slope, rmse, increased, n_days FROM report"
)

PARTY_REPUTATION_FROM_FILES = (
    f"WITH {LINES_CTE},\n"
    + scoring_cte("SELECT row_number() OVER () AS post_row, file, line_no, partei_d AS party, day AS date, "
                  "tweet_d AS tweet FROM lines WHERE reason IS NULL")
    + f"{TRACKED_CTE},\n"
    "daily AS (SELECT party, date, avg(weighted) AS sentiment, count(*) AS n_posts FROM post "
    "WHERE party IN (SELECT party FROM tracked) GROUP BY party, date)"
    f"{TREND_CTE}\nSELECT {REPORT_COLUMNS} FROM report"
)

WRITE_RESULT_DOCUMENTS = PACK_SERIES
UPSERT_RESULT_DOCUMENTS = PACK_SERIES

SHARE_OF_VOICE = f"""WITH {SCORING_CTE},
per AS (SELECT party, date, count(*) AS n_posts, count(*) FILTER (WHERE sentiment >= 3) AS n_positive,
               count(*) FILTER (WHERE sentiment > 0 AND sentiment < 2) AS n_negative
        FROM scored GROUP BY party, date)
SELECT party, date, n_posts, n_posts / sum(n_posts) OVER (PARTITION BY date) AS share,
       (n_positive - n_negative) / n_posts AS net_sentiment
FROM per"""

REPLY_THREAD_REPUTATION = f"""WITH {SCORING_CTE},
kept AS (SELECT id, conversation_id, day AS date, weighted AS sentiment FROM post WHERE day IS NOT NULL),
per AS (SELECT conversation_id, count(*) AS n_replies, avg(sentiment) AS reply_sentiment,
               min(date) AS first_reply_date, max(date) AS last_reply_date
        FROM kept WHERE conversation_id <> CAST(id AS VARCHAR) GROUP BY conversation_id),
roots AS (SELECT conversation_id, arg_max(partei, ingested_at) AS root_party
          FROM posts WHERE conversation_id = CAST(id AS VARCHAR) GROUP BY conversation_id)
SELECT per.conversation_id, roots.root_party, per.n_replies, per.reply_sentiment, per.first_reply_date,
       per.last_reply_date
FROM per LEFT JOIN roots USING (conversation_id)"""

QUERIES = {
    "score_stored_posts": SCORE_STORED_POSTS,
    "daily_mean": DAILY_MEAN,
    "party_reputation": PARTY_REPUTATION,
    "select_model": SELECT_MODEL,
    "evaluate_rmse": EVALUATE_RMSE,
    "trend_direction": TREND_DIRECTION,
    "ols_trend": OLS_TREND,
    "predict": PREDICT,
    "fit_grid": FIT_GRID,
    "fit_linear": FIT_LINEAR,
    "train_validation_split": TRAIN_VALIDATION_SPLIT,
    "candidate_scores": CANDIDATE_SCORES,
    "sentiment_weighted": SENTIMENT_WEIGHTED,
    "sentiment_mean": SENTIMENT_MEAN,
    "sentiment_longest": SENTIMENT_LONGEST,
    "sentiment_band": SENTIMENT_BAND,
    "sentence_class_lexicon": SENTENCE_CLASS_LEXICON,
    "tokenize": TOKENIZE,
    "lexicon_coverage": LEXICON_COVERAGE,
    "parse_day": PARSE_DAY,
    "project_fields": PROJECT_FIELDS,
    "filter_party": FILTER_PARTY,
    "sql_view": SQL_VIEW,
    "day_feature": DAY_FEATURE,
    "sort_by_day": SORT_BY_DAY,
    "weekly_reputation": WEEKLY_REPUTATION,
    "rolling_reputation_7d": ROLLING_REPUTATION_7D,
    "account_daily_reputation": ACCOUNT_DAILY_REPUTATION,
    "compare_scorers": COMPARE_SCORERS,
    "late_post_impact": LATE_POST_IMPACT,
    "daily_post_volume": DAILY_POST_VOLUME,
    "band_distribution": BAND_DISTRIBUTION,
    "most_negative_posts": MOST_NEGATIVE_POSTS,
    "hashtag_daily_reputation": HASHTAG_DAILY_REPUTATION,
    "crawl_versions": CRAWL_VERSIONS,
    "merge_post_recrawls": MERGE_POST_RECRAWLS,
    "party_name_audit": PARTY_NAME_AUDIT,
    "approx_top_hashtags": APPROX_TOP_HASHTAGS,
    "engagement_weighted_reputation": ENGAGEMENT_WEIGHTED_REPUTATION,
    "mention_daily_reputation": MENTION_DAILY_REPUTATION,
    "json_parse_lenient": JSON_PARSE_LENIENT,
    "filter_has_id": FILTER_HAS_ID,
    "field_defaults": FIELD_DEFAULTS,
    "invalid_post_lines": INVALID_POST_LINES,
    "ingest_post_lines": INGEST_POST_LINES,
    "expand_contractions": EXPAND_CONTRACTIONS,
    "sentence_table": SENTENCE_TABLE,
    "training_frame": TRAINING_FRAME,
    "series_arrays": SERIES_ARRAYS,
    "preview": PREVIEW,
    "pack_series": PACK_SERIES,
    "union_series": UNION_SERIES,
    "forecast_reputation": FORECAST_REPUTATION,
    "party_coverage": PARTY_COVERAGE,
    "account_trend": ACCOUNT_TREND,
    "hashtag_trend": HASHTAG_TREND,
    "write_result_documents": WRITE_RESULT_DOCUMENTS,
    "upsert_result_documents": UPSERT_RESULT_DOCUMENTS,
    "share_of_voice": SHARE_OF_VOICE,
    "reply_thread_reputation": REPLY_THREAD_REPUTATION,
}


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return dict(QUERIES)
