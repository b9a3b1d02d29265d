"""The learned sentence classifier."""

from pyspark.sql import functions as F

from civicpulse.operators import model as MD
from civicpulse.sources.posts import read_table


def test_labels_with_gaps_are_kept(spark, scratch):
    # made-up labelled sentences
    rows = [("gut toll super", 4), ("schlecht mies", 0), ("gut gut", 4), ("mies mies schlecht", 0)]
    df = spark.createDataFrame(rows, "text string, label int")
    model = MD.fit_sentence_model(MD.training_rows(df), path=f"{scratch}/m")
    test = spark.createDataFrame([("GUT toll",), ("  mies  ",)], "sentence string")
    got = {r["sentence"]: r["sentiment_class"] for r in MD.classify(MD.load_sentence_model(f"{scratch}/m"), test).collect()}
    assert got == {"GUT toll": 4, "  mies  ": 0}


def test_model_laws_on_labelled_sentences(spark, sf001, scratch):
    labelled = read_table(spark, sf001, "sentence_labels")
    train = MD.training_rows(labelled)
    model = MD.fit_sentence_model(train)
    kept = labelled.where(F.col("label").isin(0, 1, 2, 3, 4))
    pred = MD.classify(model, kept.withColumnRenamed("text", "sentence"), "sentence")
    n = pred.count()
    acc = pred.where(F.col("sentiment_class") == F.col("label")).count() / n
    top = kept.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert acc >= top
    assert {r[0] for r in pred.select("sentiment_class").distinct().collect()} <= {0, 1, 2, 3, 4}
    variants = kept.select(F.concat(F.lit("  "), F.upper("text"), F.lit(" ")).alias("sentence"), "sentence_id")
    again = MD.classify(model, variants, "sentence").select("sentence_id", F.col("sentiment_class").alias("c2"))
    same = pred.join(again, "sentence_id").where(F.col("sentiment_class") != F.col("c2")).count()
    assert same == 0


def test_model_job_keeps_rows_and_days_of_the_lexicon_job(spark, sf0001):
    from civicpulse.plans import jobs as J

    lexicon_rows = {r["party"]: r["n_days"] for r in J.party_reputation(spark, sf0001).collect()}
    model_rows = {r["party"]: r for r in J.party_reputation_model(spark, sf0001).collect()}
    assert {p: r["n_days"] for p, r in model_rows.items()} == lexicon_rows
    assert all(isinstance(r["increased"], bool) and r["rmse"] >= 0 for r in model_rows.values())


def test_held_out_accuracy_beats_the_most_common_class(spark):
    import os
    from pathlib import Path

    sf = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labelled = read_table(spark, sf, "sentence_labels").where(F.col("label").isin(0, 1, 2, 3, 4))
    held_out = F.pmod(F.xxhash64("sentence_id"), F.lit(5)) == 0
    train, test = labelled.where(~held_out), labelled.where(held_out)
    model = MD.fit_sentence_model(MD.training_rows(train))
    pred = MD.classify(model, test.withColumnRenamed("text", "sentence"), "sentence")
    n = pred.count()
    acc = pred.where(F.col("sentiment_class") == F.col("label")).count() / n
    top = train.groupBy("label").count().orderBy(F.desc("count")).first()["label"]
    base = test.where(F.col("label") == top).count() / n
    assert acc >= base + 0.2


def test_classes_in_the_posts_row_equal_the_pipeline(spark, sf001):
    train = MD.training_rows(read_table(spark, sf001, "sentence_labels"))
    texts = read_table(spark, sf001, "sentence_labels").select("sentence_id", F.col("text").alias("sentence"))
    for size in (1 << 16, 64):  # with 64 counters, words share them and none is dropped
        model, scorer = MD.fit_sentence_model(train, vocab_size=size), MD.ModelScorer.fit(train, vocab_size=size)
        both = MD.classify(model, texts).select("sentiment_class", scorer.sentence_class(F.col("sentence")).alias("own"))
        assert (scorer.counters is None) == (size > 64)
        assert both.where("own is null or own <> sentiment_class").count() == 0


def test_model_jobs_do_not_shuffle_sentences(spark, sf0001):
    from civicpulse.plans import jobs as J

    plan = J.sentence_class_model(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan


def test_class_does_not_depend_on_case(spark):
    # Made-up sentences with letters whose capitals are spelt differently.
    words = ["straße", "ﬁn", "ŉ", "İstanbul"]
    rows = spark.createDataFrame([(f"{w} {w}", i) for i, w in enumerate(words)], "text string, label int")
    scorer = MD.ModelScorer.fit(MD.training_rows(rows))
    variants = spark.createDataFrame([(i, v) for i, w in enumerate(words) for v in (w, w.upper(), w.lower(), f"  {w.upper()}\n")], "label int, text string")
    assert variants.where(scorer.sentence_class(F.col("text")) != F.col("label")).count() == 0
