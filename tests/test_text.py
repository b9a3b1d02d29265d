"""Sentences, tokens, contractions, lexicon classes and post roll-ups."""

from pyspark.sql import functions as F

from civicpulse.functions import text as T
from civicpulse.operators.lexicon import clean_lexicon, expanded_sentences
from civicpulse.operators.scoring import LexiconScorer, band, longest_class, mean_score, weighted_score, with_scores
from tests.helpers import contractions, lexicon


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_sentences_split_at_every_full_stop(spark):
    got = one(spark, T.sentences(F.lit("Hallo z.B. Welt!! Neu 22.3. ok?  ")))
    assert got == ["Hallo z.", "B.", "Welt!!", "Neu 22.", "3.", "ok?"]


def test_sentences_of_null_and_blank_text_are_empty(spark):
    assert one(spark, T.sentences(F.lit(None).cast("string"))) == []
    assert one(spark, T.sentences(F.lit("   \t "))) == []


def test_tokens_keep_case_and_handles(spark):
    got = one(spark, T.tokens(F.lit("@Grünen #tag a😀, b_1 & x")))
    assert got == ["@Grünen", "#tag", "a", "😀", ",", "b_1", "&", "x"]


def test_utf16_length_counts_emoji_twice(spark):
    assert one(spark, T.utf16_length(F.lit("a😀"))) == 3
    assert one(spark, T.utf16_length(F.lit("Grün"))) == 4


def test_lexicon_cleaning_takes_smallest_polarity(spark):
    lex = lexicon(spark, [("Gut", 1), (" gut ", 2), ("schlecht", -1), ("schlecht", -2), ("toll", None), ("", -1),
                          ("  ", 1)])
    got = {r["token"]: r["polarity"] for r in clean_lexicon(lex).collect()}
    assert got == {"gut": 1, "schlecht": -2}


def scorer(spark):
    lex = lexicon(spark, [("gut", 1), ("super", 2), ("schlecht", -1), ("dem", -1), ("Lüge", -2)])
    return LexiconScorer.from_tables(lex, contractions(spark, {"im": ["in", "dem"], "Im": ["In", "dem"]}))


def test_contractions_expand_once_and_case_sensitively(spark):
    sc = scorer(spark)
    words = one(spark, sc.words(F.lit("Im Haus im IM dem")))
    assert words == ["In", "dem", "Haus", "in", "dem", "IM", "dem"]
    assert one(spark, T.count_expanded(sc.raw_tokens(F.lit("Im Haus im IM")), sc.contractions)) == 2


def test_sentence_classes_clamp_and_count_repeats(spark):
    sc = scorer(spark)
    cases = {
        "Gut gut super.": 4,           # 2 + 4 clamped to 4
        "schlecht LÜGE.": 0,           # 2 - 3 clamped to 0
        "im Haus.": 1,                 # im -> in dem, dem is -1
        "Nichts hier.": 2,             # no match is neutral, never lost
        "gut schlecht.": 2,
    }
    for text, want in cases.items():
        assert one(spark, sc.sentence_class(F.lit(text))) == want, text


def rolled(spark, pairs):
    arr = F.array(*[F.struct(F.lit("s").alias("sentence"), F.lit(n).alias("n_chars"), F.lit(c).alias("sentiment_class"))
                    for c, n in pairs]) if pairs else F.array().cast(
        "array<struct<sentence:string,n_chars:int,sentiment_class:int>>")
    row = spark.range(1).select(weighted_score(arr).alias("w"), mean_score(arr).alias("m"),
                                longest_class(arr).alias("l")).first()
    return row["w"], row["m"], row["l"]


def test_rollups_of_hand_made_posts(spark):
    assert rolled(spark, [(3, 10), (1, 30)]) == (1.5, 2.0, 1)
    assert rolled(spark, [(4, 10), (0, 10)]) == (2.0, 2.0, 4)
    assert rolled(spark, [(4, 8)]) == (4.0, 4.0, 4)
    assert rolled(spark, [(0, 8)]) == (0.0, 0.0, 0)
    assert rolled(spark, []) == (-1.0, -1.0, -1)


def test_bands(spark):
    got = [one(spark, band(F.lit(v).cast("double"))) for v in (-1.0, 0.0, 0.5, 1.5, 2.0, 3.5, 4.0, 5.0, 7.0)]
    assert got == ["NOT_UNDERSTOOD", "NOT_UNDERSTOOD", "VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE",
                   "VERY_POSITIVE", "NOT_UNDERSTOOD", "NOT_UNDERSTOOD"]


def test_scores_of_odd_texts(spark):
    sc = scorer(spark)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "   "), (4, "Gut. Schlecht schlecht!"), (5, "...")],
                               "id long, tweet string")
    got = {r["id"]: (r["n_sentences"], r["weighted"]) for r in with_scores(df, sc).collect()}
    assert got[1] == (0, -1.0) and got[2] == (0, -1.0) and got[3] == (0, -1.0) and got[5] == (0, -1.0)
    # "Gut." is class 3 over 4 chars, "Schlecht schlecht!" class 0 over 18 chars
    assert got[4][0] == 2 and abs(got[4][1] - 12 / 22) < 1e-12


def test_large_lexicon_lookup_is_exact(spark):
    entries = [(f"wort{i}", (i % 5) - 2) for i in range(5000)]
    sc = LexiconScorer.from_tables(lexicon(spark, entries))
    assert sc.lexicon.n_buckets > 1000
    for i in (0, 1, 2, 3999, 4999):
        assert one(spark, sc.lexicon.get(F.lit(f"wort{i}"))) == (i % 5) - 2
    assert one(spark, sc.lexicon.get(F.lit("fehlt"))) is None


def test_joined_lexicon_path_matches_inline_path(spark, sf0001):
    from civicpulse.operators.scoring import score_stored_posts, sentence_rows
    from civicpulse.plans import jobs as J
    from civicpulse.sources.posts import read_table

    lex, contr = read_table(spark, sf0001, "lexicon"), read_table(spark, sf0001, "contractions")
    inline = LexiconScorer.from_tables(lex, contr)
    joined = LexiconScorer.from_tables(lex, contr, max_entries=10)
    assert inline.inline and not joined.inline
    posts = J.posts(spark, sf0001)
    cols = ("user_id", "tweet")
    a = score_stored_posts(posts, inline, extra_cols=cols, rollups=("weighted", "mean", "longest"))
    b = score_stored_posts(posts, joined, extra_cols=cols, rollups=("weighted", "mean", "longest"))
    assert a.columns == b.columns
    norm = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert norm(a) == norm(b)
    keys = ["id"]
    sa = sentence_rows(posts.select("id", "tweet"), inline, "tweet", keys)
    sb = sentence_rows(posts.select("id", "tweet"), joined, "tweet", keys)
    assert norm(sa) == norm(sb.select(*sa.columns))


def test_lookup_from_code_matches_lookup_from_table(spark):
    from civicpulse.functions.lookup import inline_lookup, lookup_from_dict

    entries = {f"w{i}": i for i in range(50)}
    a = lookup_from_dict(spark, entries, "int")
    b = inline_lookup(spark.createDataFrame(list(entries.items()), "k string, v int"), "k", "v", "int")
    for k in ("w0", "w7", "w49", "x"):
        assert one(spark, a.get(F.lit(k))) == one(spark, b.get(F.lit(k))) == entries.get(k)


def test_text_without_case(spark):
    # Letters whose capitals are spelt differently, beside those capitals.
    pairs = [("straße", "STRASSE"), ("ﬁn", "FIN"), ("ŉ", "ʼN"), ("i̇stanbul", "İSTANBUL"), ("οδος", "ΟΔΟΣ"), ("Ärger", "ÄRGER")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(T.fold_case(F.col("a")).alias("a"), T.fold_case(F.col("b")).alias("b"))
    assert all(r["a"] == r["b"] for r in rows.collect())


def test_contractions_of_any_size(spark):
    # Made-up sentences; with room for one entry only, the table is joined to the tokens.
    rows = spark.createDataFrame([(1, "im Haus, zum Tor"), (2, "Im im"), (3, ""), (3, "Tor")], "id int, sentence string")
    table = contractions(spark, {"im": ["in", "dem"], "zum": ["zu", "dem"]})
    inline, joined = (sorted(map(tuple, expanded_sentences(rows, table, max_entries=n).collect())) for n in (10, 1))
    assert inline == joined
    assert inline[0] == (1, ["in", "dem", "Haus", ",", "zu", "dem", "Tor"], 2) and (3, [], 0) in inline
