"""A learned sentence classifier in place of the lexicon.

Features are counts of a text's words, without case and with contractions
expanded.  Labelled texts with more than ``vocab_size`` different words share
that many counters, picked by a hash, so no word is dropped and the model's size
is bounded whatever the corpus.  The model is multinomial logistic regression: a
sentence's class follows from a weighted sum of its words, the same shape as a
polarity lexicon, and each optimiser step is one distributed aggregation over
the labelled table.  Classes are trained as the indices of the labels present
and mapped back, so a label absent from training is never predicted.  The fitted
pipeline can be saved and loaded for reuse.

Because the model is one row of weights per word, it can also be held inside the
plan like a lexicon (:class:`ModelScorer`): posts are then scored in their own row.

Case folding happens before contraction lookup, so a sentence's class does
not depend on its case or on surrounding white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import text as T
from civicpulse.functions.lookup import InlineLookup, inline_lookup
from civicpulse.operators.scoring import LexiconScorer
from civicpulse.session import reuse

DEFAULT_VOCAB_SIZE = 1 << 16


def model_words(text: Column, contractions=None, token_pattern: str = T.TOKEN_PATTERN) -> Column:
    """Words of a text without case, contractions expanded."""
    words = T.expand_tokens(T.tokens(T.fold_case(text), token_pattern), contractions)
    return F.transform(words, T.fold_case)


def counter_of(word: Column, counters: int | None) -> Column:
    """The name of the counter that a word shares, or the word itself where each has its own."""
    return word if counters is None else F.pmod(F.xxhash64(word), F.lit(counters)).cast("string")


def sentence_pipeline(vocab_size: int = DEFAULT_VOCAB_SIZE, shared: bool = False, reg_param: float = 0.01,
                      max_iter: int = 100) -> Pipeline:
    """Word counts, then multinomial logistic regression on label indices.  ``shared``: words share ``vocab_size`` counters."""
    name = f"CAST(pmod(xxhash64(w), {vocab_size}) AS STRING)" if shared else "w"
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, transform(words, w -> {name}) AS counters FROM __THIS__"),
        CountVectorizer(inputCol="counters", outputCol="tf", vocabSize=vocab_size),
        LogisticRegression(featuresCol="tf", labelCol="label_index", predictionCol="prediction",
                           family="multinomial", regParam=reg_param, maxIter=max_iter, tol=1e-4),
    ])


def training_rows(labelled: DataFrame, text_col: str = "text", label_col: str = "label",
                  classes=range(5), contractions=None) -> DataFrame:
    """(words, label) for rows whose label is one of ``classes``; others are ignored."""
    rows = labelled.where(F.col(label_col).isin(list(classes)))
    return rows.select(model_words(F.col(text_col), contractions).alias("words"),
                       F.col(label_col).cast("double").alias("label"))


def label_stage(labels: list[float]) -> SQLTransformer:
    """Map the predicted class index (labels in ascending order) back to the label value."""
    values = ", ".join(f"CAST({v!r} AS DOUBLE)" for v in labels)
    return SQLTransformer(statement=(
        f"SELECT *, element_at(array({values}), CAST(prediction AS INT) + 1) AS class_label FROM __THIS__"))


def _fitted(training: DataFrame, vocab_size: int) -> tuple[PipelineModel, list[float], bool]:
    """The model on label indices, the labels that these stand for, and whether words share counters."""
    training = reuse(training)  # several passes follow; texts are split into words once
    labels = sorted(r[0] for r in training.select("label").distinct().collect())
    index = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col("label")) - 1
    shared = training.select(F.explode("words")).distinct().limit(vocab_size + 1).count() > vocab_size
    return sentence_pipeline(vocab_size, shared).fit(training.withColumn("label_index", index.cast("double"))), labels, shared


def fit_sentence_model(training: DataFrame, path: str | None = None,
                       vocab_size: int = DEFAULT_VOCAB_SIZE) -> PipelineModel:
    """Fit on (words, label) rows and save the pipeline to ``path`` when given.

    The labels present are numbered in ascending order for training, and a
    last stage maps the predicted number back to the label, so labels need
    not be 0..k-1 and absent labels are never predicted.
    """
    fitted, labels, _ = _fitted(training, vocab_size)
    model = PipelineModel(stages=[*fitted.stages, label_stage(labels)])
    if path:
        model.write().save(path)
    return model


def load_sentence_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def classify(model: PipelineModel, rows: DataFrame, text_col: str = "sentence", contractions=None,
             out_col: str = "sentiment_class") -> DataFrame:
    """Add the predicted class of ``text_col`` as an integer column."""
    staged = rows.withColumn("words", model_words(F.col(text_col), contractions))
    scored = model.transform(staged)
    keep = [c for c in rows.columns] + [F.col("class_label").cast("int").alias(out_col)]
    return scored.select(*keep)


@dataclass
class ModelScorer(LexiconScorer):
    """Sentence classes from a learned model, held inside the plan as one row of weights per word.

    It takes the place of a lexicon scorer wherever posts are scored.
    ``lexicon`` maps a word's counter to its weight for each label.
    """

    expansions: InlineLookup | None = None
    bias: tuple[float, ...] = ()
    labels: tuple[float, ...] = ()
    counters: int | None = None

    @classmethod
    def fit(cls, training: DataFrame, expansions: InlineLookup | None = None, path: str | None = None,
            vocab_size: int = DEFAULT_VOCAB_SIZE, **patterns) -> "ModelScorer":
        """Fit on (words, label) rows; the pipeline is saved to ``path`` when given (see :func:`fit_sentence_model`)."""
        fitted, labels, shared = _fitted(training, vocab_size)
        if path:
            PipelineModel(stages=[*fitted.stages, label_stage(labels)]).write().save(path)
        _, counts, regression = fitted.stages
        weights = zip(counts.vocabulary, regression.coefficientMatrix.toArray().T.tolist())
        rows = training.sparkSession.createDataFrame(list(weights), "word string, weights array<double>")
        return cls(inline_lookup(rows, "word", "weights", "array<double>", vocab_size), expansions=expansions,
                   bias=tuple(regression.interceptVector.toArray().tolist()), labels=tuple(labels),
                   counters=vocab_size if shared else None, **patterns)

    def sentence_class(self, sentence: Column) -> Column:
        start = F.array(*[F.lit(float(b)) for b in self.bias])

        def add(total: Column, word: Column) -> Column:
            weights = F.coalesce(self.lexicon.get(counter_of(word, self.counters)), F.array_repeat(F.lit(0.0), len(self.bias)))
            return F.zip_with(total, weights, lambda a, b: a + b)

        # The sums are bound once, as an array of one element.
        sums = F.array(F.aggregate(model_words(sentence, self.expansions, self.token_pattern), start, add))
        best = F.transform(sums, lambda total: F.array_position(total, F.array_max(total)).cast("int"))[0]
        return F.element_at(F.array(*[F.lit(int(label)) for label in self.labels]), best)
