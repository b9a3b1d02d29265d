"""How often scorers agree with hand labels, no text being judged by a model that saw it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.lookup import InlineLookup
from civicpulse.operators import model as MD
from civicpulse.operators.scoring import LexiconScorer, sentence_rows
from civicpulse.session import reuse

FOLDS = 5
CLASSES = range(5)
WHOLE_TEXT = r"(?s)\A.*\z"


def same_text(text: Column) -> Column:
    """What equal texts have in common: letters without case, no white space around them."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def fold_of(text: Column, salt: int, folds: int = FOLDS) -> Column:
    """The fold that a text and all its copies belong to."""
    return F.pmod(F.xxhash64(same_text(text), F.lit(salt)), F.lit(folds)).cast("int")


def _deal(labelled: DataFrame, folds: int) -> DataFrame:
    """Add ``fold``, such that at least two folds hold texts if there are two different texts."""
    salt = 0
    texts = labelled.select(same_text(F.col("text"))).distinct().limit(2).count()
    while texts == 2 and labelled.select(fold_of(F.col("text"), salt, folds)).distinct().limit(2).count() < 2:
        salt += 1
    return labelled.withColumn("fold", fold_of(F.col("text"), salt, folds))


def out_of_fold_classes(labelled: DataFrame, contractions: InlineLookup | None = None, folds: int = FOLDS) -> DataFrame:
    """Add ``model_class`` to (text, label, ...) rows, predicted by a classifier trained on the other folds.

    Rows with the same text share a fold, so they get the same class from a
    model that saw none of them.  The class is null if there is no other text.
    """
    dealt, out = reuse(_deal(labelled, folds)), None
    for (fold,) in dealt.select("fold").distinct().orderBy("fold").collect():
        part, rest = dealt.where(F.col("fold") == fold), dealt.where(F.col("fold") != fold)
        if rest.isEmpty():
            judged = part.withColumn("model_class", F.lit(None).cast("int"))
        else:
            fitted = MD.fit_sentence_model(MD.training_rows(rest, contractions=contractions).orderBy("label", "words"))
            judged = MD.classify(fitted, part, "text", contractions, "model_class")
        out = judged if out is None else out.unionByName(judged)
    return (dealt.withColumn("model_class", F.lit(None).cast("int")) if out is None else out).drop("fold")


def judged_labels(labels: DataFrame, lexicon: DataFrame, contractions: DataFrame, expansions: InlineLookup | None) -> DataFrame:
    """sentence_id, label, lexicon_class and model_class of every row with a label from 0 to 4."""
    usable = labels.where(F.col("label").isin(list(CLASSES))).select("sentence_id", "text", "label")
    judged = out_of_fold_classes(usable, expansions)
    whole = LexiconScorer.from_tables(lexicon, contractions, sentence_pattern=WHOLE_TEXT)
    return sentence_rows(judged, whole, "text", ["sentence_id", "label", "model_class"]).select(
        "sentence_id", "label", F.col("sentiment_class").alias("lexicon_class"), "model_class")


def confusion(judged: DataFrame) -> DataFrame:
    """Rows per scorer, label and predicted class."""
    sides = F.array(F.struct(F.lit("lexicon").alias("scorer"), F.col("lexicon_class").alias("predicted")),
                    F.struct(F.lit("model").alias("scorer"), F.col("model_class").alias("predicted")))
    return judged.select("label", F.inline(sides)).groupBy("scorer", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))


def accuracy(counts: DataFrame) -> DataFrame:
    """Share of rows per scorer whose predicted class equals the label, from ``confusion``."""
    right = F.sum(F.when(F.col("predicted") == F.col("label"), F.col("n")).otherwise(0))
    return counts.groupBy("scorer").agg((right / F.sum("n")).alias("accuracy"), F.sum("n").alias("n"))
