"""Streaming jobs give the batch result across stops and restarts."""

import datetime as dt
import os

from civicpulse.operators import series as S
from civicpulse.operators.scoring import LexiconScorer, score_stored_posts
from civicpulse.streaming import jobs as SJ
from tests.helpers import contractions, lexicon, make_posts

TEXTS = ["Gut gut.", "Schlecht!", "", None, "Gut. Schlecht. Neutral hier?", "   "]


def post_rows(n, offset=0):
    rows = []
    for i in range(n):
        k = i + offset
        day = dt.date(2021, 1, 1) + dt.timedelta(days=k % 9)
        rows.append({"id": k % 17, "tweet": TEXTS[k % len(TEXTS)], "partei": ["A", "B", None][k % 3],
                     "created_at": f"{day.isoformat()} 10:00:00 CET" if k % 11 else "kaputt",
                     "ingested_at": dt.datetime(2021, 2, 1) + dt.timedelta(hours=k)})
    return rows


def land(spark, folder, rows):
    make_posts(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_scoring_stream_survives_restart(spark, scratch):
    sc = LexiconScorer.from_tables(lexicon(spark, [("gut", 1), ("schlecht", -1)]))
    src, out, cp = (os.path.join(scratch, n) for n in ("in", "out", "cp"))
    batches = [post_rows(20, 0), post_rows(15, 20), post_rows(15, 20)]  # the last batch repeats rows
    for rows in batches:
        land(spark, src, rows)
        SJ.start_scoring(spark, src, out, cp, sc, max_files_per_trigger=1).awaitTermination()
    streamed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    batch = score_stored_posts(make_posts(spark, sum(batches, [])), sc)
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_daily_stream_updates_late_days(spark, scratch):
    sc = LexiconScorer.from_tables(lexicon(spark, [("gut", 1), ("schlecht", -1)]))
    src, store, cp = (os.path.join(scratch, n) for n in ("in", "store", "cp"))
    batches = [post_rows(30, 0), post_rows(12, 5), post_rows(7, 40)]
    for rows in batches:
        land(spark, src, rows)
        SJ.start_daily_means(spark, src, store, cp, sc, max_files_per_trigger=1).awaitTermination()
    got = {(r["party"], r["date"]): (round(r["sentiment"], 12), r["n_posts"])
           for r in SJ.read_daily_means(spark, store).collect()}
    want = {(r["party"], r["date"]): (round(r["sentiment"], 12), r["n_posts"])
            for r in S.daily_mean(score_stored_posts(make_posts(spark, sum(batches, [])), sc)).collect()}
    assert got == want


def test_streamed_files_are_read_once(spark, scratch, monkeypatch):
    # Made-up crawl lines, some of them broken or blank, in files of several blocks.
    kinds = ['{"id": %d, "date": "2021-01-02", "tweet": "Hallo."}', "", "{bad %d", '{"id": %d}', '{"id": %d, "date": "2021-01-04"}\r']
    texts = {f"{name}.jsonl": [k % i if "%d" in k else k for i in range(90) for k in kinds] for name in "abc"}
    src, out = os.path.join(scratch, "crawl"), os.path.join(scratch, "out")
    os.makedirs(src)
    for name, rows in texts.items():
        with open(os.path.join(src, name), "w", newline="") as fh:
            fh.write("\n".join(rows) + "\n")
    held, number = [], SJ.number_lines

    def watched(raw, root):
        held.append(raw.storageLevel.useMemory)
        return number(raw, root)

    monkeypatch.setattr(SJ, "number_lines", watched)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        SJ.start_line_ingest(spark, src, f"{out}/posts", f"{out}/quarantine", f"{out}/cp").awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert held == [True]
    posts, rejected = (SJ.read_batches(spark, f"{out}/{t}") for t in ("posts", "quarantine"))
    assert sorted((r["file"], r["line_no"], r["id"]) for r in posts.collect()) == [
        (name, 5 * i + n, i) for name in sorted(texts) for i in range(90) for n in (1, 5)]
    assert sorted((r["file"], r["line_no"], r["value"], r["reason"]) for r in rejected.collect()) == [
        (name, 5 * i + n, texts[name][5 * i + n - 1], reason) for name in sorted(texts) for i in range(90) for n, reason in ((3, "malformed"), (4, "bad_date"))]
    plan = posts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_replayed_batch_is_read_once(spark, scratch):
    table = os.path.join(scratch, "t")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for _ in range(2):  # the same batch written twice, as after a restart
        rows.write.parquet(SJ.batch_folder(table, 0))
    rows.where("k = 1").write.parquet(SJ.batch_folder(table, 1))
    got = sorted(map(tuple, SJ.read_batches(spark, table).collect()))
    assert got == [(1, "a"), (1, "a"), (2, "b")]


def test_trend_stream_ends_at_the_batch_report(spark, scratch):
    from civicpulse.plans.reputation import trend_job

    sc = LexiconScorer.from_tables(lexicon(spark, [("gut", 1), ("schlecht", -1)]))
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    batches = [post_rows(40, 0), post_rows(25, 40), post_rows(10, 3)]
    for rows in batches:
        land(spark, src, rows)
        SJ.start_trend(spark, src, f"{out}/store", f"{out}/reports", f"{out}/cp", sc,
                       max_files_per_trigger=1).awaitTermination()
    norm = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    batch = trend_job(score_stored_posts(make_posts(spark, sum(batches, [])), sc), requested=None)
    assert norm(SJ.read_trend(spark, f"{out}/reports")) == norm(batch)


def test_large_word_tables_score_streams_alike(spark, scratch):
    # With room for three entries only, lexicon and contractions are joined instead of held in the plan.
    words = lexicon(spark, [("gut", 1), ("schlecht", -1), ("neutral", 2), ("hier", -1)])
    expansions = contractions(spark, {"Neutral": ["gut", "gut"]})
    inline, joined = (LexiconScorer.from_tables(words, expansions, max_entries=n) for n in (100, 3))
    assert inline.inline and not joined.inline
    src = os.path.join(scratch, "in")
    land(spark, src, post_rows(40))
    results = []
    for name, sc in (("a", inline), ("b", joined)):
        out = os.path.join(scratch, name)
        SJ.start_scoring(spark, src, f"{out}/table", f"{out}/cp", sc).awaitTermination()
        SJ.start_daily_means(spark, src, f"{out}/store", f"{out}/cp2", sc).awaitTermination()
        results.append((sorted(map(tuple, SJ.read_scored(spark, f"{out}/table", sc).collect())),
                        sorted(map(tuple, SJ.read_daily_means(spark, f"{out}/store").collect()))))
    assert results[0] == results[1] and len(results[0][0]) > 10


def test_totals_hold_each_batch_once_in_one_table(spark, scratch):
    rows = spark.createDataFrame([("A", dt.date(2021, 1, 1), 2.0)], "party string, date date, sentiment double")
    totals = SJ.VersionedStore(spark, scratch, keep=2)
    for batch in (0, 0, 1, 2, 3, 3, 4):  # two batches are replayed
        SJ.add_to_totals(totals, rows, batch)
    assert [tuple(r) for r in SJ.read_daily_means(spark, scratch).collect()] == [("A", dt.date(2021, 1, 1), 2.0, 5)]
    assert len([n for n in os.listdir(scratch) if n.startswith("v=")]) == 2
