"""Toxicity scores from a subsequence string-kernel support vector machine.

A string is described by its character triples in order, gaps allowed: a
triple spanning ``s`` characters weighs ``GAP ** s``.  Two spellings of an
insult, one with gaps or inserted characters, therefore stay close.  The
machine works on Nyström features: kernel values against a few landmark
strings.  Its decision function is linear in the triples, so after training
it folds into one weight per triple, and scoring a string is a table lookup.

Labels mark whole texts.  A toxic text need only hold one toxic string, so
training alternates between picking the most toxic string of each toxic text
and refitting on the picked strings against strings of clean texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = 0.7
SPAN = 7
CLASSES = 40
LONGEST = 32
CACHE = 400_000

# Spaced-out spellings: four or more single characters in a row.
_SPACED = re.compile(r"(?<!\S)(?:\S ){3,}\S(?!\S)")
_SYMBOLS = re.compile(r"[\W_]+")
_REPEATS = re.compile(r"(.)\1{2,}")
_STEPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]


def words_of(text: str) -> set[str]:
    """The distinct lower-case words of a text; a run of single characters is one more word."""
    text = text.lower()
    found = set(text.split())
    found.update(run.replace(" ", "") for run in _SPACED.findall(text))
    return found


def strings(word: str) -> list[str]:
    """The strings scored for a word: letters and digits only, long repeats shortened.

    A word beyond ``LONGEST`` characters gives overlapping pieces, so nothing
    of a text is left out.
    """
    word = _REPEATS.sub(r"\1\1", _SYMBOLS.sub("", word))
    if len(word) <= LONGEST:
        return [word] if word else []
    return [word[i:i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def _variants(words: list[str], rng: np.random.Generator) -> list[str]:
    """Misspelt copies of strings: one character more, one less."""
    out = []
    for w in words:
        if len(w) > 3:
            i, j = rng.integers(1, len(w), size=2)
            out += [w[:i] + chr(97 + int(rng.integers(26))) + w[i:], w[:j] + w[j + 1:]]
    return out


def _codes(words: list[str]) -> np.ndarray:
    """One row of character classes per word: 1..26 for a-z, others shared by code point, 0 as filler."""
    width = max(3, max(map(len, words)))
    points = np.array([w.ljust(width, "\0") for w in words], dtype=f"<U{width}").view("<u4").reshape(len(words), width).astype(np.int64)
    letter = (points >= 97) & (points < 123)
    return np.where(points == 0, 0, np.where(letter, points - 96, 27 + points % (CLASSES - 27)))


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every spread of three positions: triple numbers and their weights (0 beyond a word's end)."""
    width = codes.shape[1]
    for a, b in _STEPS:
        if b < width:
            x, y, z = codes[:, :width - b], codes[:, a:width - b + a], codes[:, b:]
            yield (x * CLASSES + y) * CLASSES + z, np.where(z > 0, GAP ** (b + 1), 0.0)


def _lengths(codes: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((w ** 2).sum(axis=1) for _, w in _triples(codes)) + 1e-9)


def decide(words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    """Decision values of strings under folded triple weights, in blocks of like length."""
    out = np.empty(len(words))
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for i in range(0, len(order), 4096):
        block = order[i:i + 4096]
        codes = _codes([words[j] for j in block])
        total = sum((weights[t] * w).sum(axis=1) for t, w in _triples(codes))
        out[block] = total / _lengths(codes) + bias
    return out


def _spread(words: list[str]) -> np.ndarray:
    """Normalised triple vectors of landmark strings, one column each."""
    codes = _codes(words)
    out = np.zeros((CLASSES ** 3, len(words)), dtype=np.float32)
    for t, w in _triples(codes):
        np.add.at(out, (t, np.arange(len(words))[:, None]), w)
    out /= _lengths(codes).astype(np.float32)
    return out


def _fit_svm(z: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Squared-hinge linear SVM by Newton steps; the last weight is the bias."""
    theta = np.zeros(z.shape[1] + 1)
    for _ in range(steps):
        left, right = ridge * np.eye(len(theta)), np.zeros(len(theta))
        for i in range(0, len(z), 2048):  # in blocks, so that the strings' features are never copied whole
            part = np.c_[z[i:i + 2048], np.ones(len(z[i:i + 2048]))].astype(np.float64)
            inside = y[i:i + 2048] * (part @ theta) < 1
            weighed = (part[inside] * cost[i:i + 2048][inside, None]).T
            left += weighed @ part[inside]
            right += weighed @ y[i:i + 2048][inside]
        new = np.linalg.solve(left, right)
        if np.allclose(new, theta, atol=1e-6):
            break
        theta = new
    return theta


@dataclass
class ToxicityModel:
    """Folded triple weights and bias, and the logistic curve that turns a text's evidence into a score."""

    weights: np.ndarray
    bias: float
    curve: np.ndarray

    def score_strings(self, words: list[str]) -> np.ndarray:
        return decide(words, self.weights, self.bias)

    def probability(self, values: list[float]) -> float:
        """Score of a text from the decision values of its words."""
        return float(1 / (1 + np.exp(-np.clip(_evidence(values) @ self.curve, -30, 30))))


def _evidence(values: list[float]) -> np.ndarray:
    """The strongest string, how many strings count as toxic, and a constant."""
    return np.array([min(max(values, default=-3.0), 3.0), np.log1p(sum(v > 0.5 for v in values)), 1.0])


def train(texts: list[str], labels: list[int], landmarks: int = 256, rounds: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit the machine on labelled texts; equal texts count once.

    Without both labels among the texts, every score is the share of label 1
    (0 for no texts at all).
    """
    seen = dict(zip(texts, labels))
    # Texts share most of their strings; each is kept once.
    once: dict[str, str] = {}
    bags = [(sorted({once.setdefault(s, s) for w in words_of(t) for s in strings(w)}), int(y)) for t, y in seen.items()]
    bags = [b for b in bags if b[0]]
    toxic = [b for b, y in bags if y == 1]
    clean = [b for b, y in bags if y != 1]
    if not toxic or not clean:
        rate = 0.0 if not toxic else 1.0
        return ToxicityModel(np.zeros(CLASSES ** 3), 0.0, np.array([0.0, 0.0, 30.0 * (2 * rate - 1)]))
    rng = np.random.default_rng(seed)
    in_toxic, in_clean = Counter(w for b in toxic for w in b), Counter(w for b in clean for w in b)
    # How much more often a triple-sharing stem occurs in toxic texts decides the first pick.
    stems_toxic = Counter(s for b in toxic for s in {w[:5] for w in b if len(w) > 3})
    stems_clean = Counter(s for b in clean for s in {w[:5] for w in b if len(w) > 3})

    def leaning(w: str) -> float:
        odds = np.log((in_toxic[w] + 0.5) / (len(toxic) + 1)) - np.log((in_clean[w] + 0.5) / (len(clean) + 1))
        s = w[:5]
        return max(odds, np.log((stems_toxic[s] + 0.5) / (len(toxic) + 1)) - np.log((stems_clean[s] + 0.5) / (len(clean) + 1))) if len(w) > 3 else odds

    lean = {w: leaning(w) for w in in_toxic}
    value = lean
    ordinary = sorted(in_clean, key=lambda w: -in_clean[w])[:3000]
    rare = sorted(set(in_clean) - set(ordinary))
    ordinary += [rare[i] for i in rng.permutation(len(rare))[:9000]]
    model = None
    hard: list[str] = []
    for _ in range(rounds):
        picked = Counter()
        for b in toxic:
            likely = max(lean[w] for w in b) - 0.7
            best = max(value[w] for w in b if lean[w] >= likely)
            picked.update(w for w in b if lean[w] >= likely and value[w] >= min(best, 1.0) - 0.5)
        known = [w for w, _ in picked.most_common(4000)] or sorted(lean, key=lambda w: -lean[w])[:50]
        others = [w for w in dict.fromkeys(ordinary + hard) if w not in picked]
        half = landmarks // 2
        marks = known[:half] + [others[i] for i in rng.permutation(len(others))[:half]]
        spread = _spread(marks)
        gram = spread.T @ spread
        values, vectors = np.linalg.eigh(gram.astype(np.float64) + 1e-3 * np.eye(len(marks)))
        root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        spelt = [w for w in _variants(known, rng) if w not in in_clean]
        words = known + spelt + others
        z = np.zeros((len(words), len(marks)), dtype=np.float32)
        for i in range(0, len(words), 200):
            codes = _codes(words[i:i + 200])
            part = sum(np.einsum("blm,bl->bm", spread[t], w) for t, w in _triples(codes))
            z[i:i + 200] = part / _lengths(codes)[:, None] @ root
        y = np.r_[np.ones(len(known) + len(spelt)), -np.ones(len(others))]
        share = len(others) / (2 * len(known))
        cost = np.r_[[share * min(picked[w], 20) / 5 for w in known], np.full(len(spelt), share / 5), np.ones(len(others))]
        theta = _fit_svm(z, y, cost)
        toward = root @ theta[:-1]
        # In blocks, as the product widens what it reads; the landmarks go before the next are spread.
        model = ToxicityModel(np.concatenate([spread[i:i + 4096] @ toward for i in range(0, len(spread), 4096)]), float(theta[-1]), np.zeros(3))
        del spread
        names = list(dict.fromkeys([*lean, *in_clean]))
        scored: dict[str, float] = {}
        for i in range(0, len(names), 20_000):
            part = names[i:i + 20_000]
            scored.update(zip(part, model.score_strings(part).tolist()))
        value = scored
        hard += [max(b, key=scored.__getitem__) for b in clean]
    evidence = np.array([_evidence([value[w] for w in b]) for b, _ in bags])
    return ToxicityModel(model.weights, model.bias, _fit_curve(evidence, np.array([y for _, y in bags], dtype=float)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Damped logistic regression of labels on evidence; more evidence never lowers a score."""
    theta = np.zeros(x.shape[1])
    damp = np.diag([0.5, 0.5, 0.0]) + 1e-6 * np.eye(3)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damp, x.T @ (y - p) - damp @ theta)
        theta = theta + np.clip(step, -2, 2)
        theta[:2] = np.maximum(theta[:2], 0)
    return theta


def labelled_sample(docs: DataFrame, labels: DataFrame, max_texts: int = 4000, id_: str = "doc_id",
                    text: str = "text", label: str = "toxic") -> tuple[list[str], list[int]]:
    """Texts and labels to learn from: about ``max_texts`` of the labelled texts, chosen by a hash of the id.

    Rows without an id, a text or a label are left out.  The bound keeps the
    sample small enough to train on one machine, however many labels exist.
    """
    labels = labels.select(F.col(id_).alias("_id"), F.col(label).cast("int").alias("_label")).dropna()
    share = min(1.0, max_texts / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about max_texts pairs of numbers, so every executor can hold them.
    rows = (docs.select(F.col(id_).alias("_id"), F.col(text).alias("_text")).dropna()
            .join(F.broadcast(chosen), "_id").orderBy("_id").collect())
    return [r["_text"] for r in rows], [r["_label"] for r in rows]


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add to every row the score of its whole text, 0 (clean) to 1 (toxic).

    Null and empty texts get the score of a text without words.  A column
    already named ``score`` is replaced; all others stay.  Only the texts go to
    Python, and only scores come back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, float] = {}
        for batch in batches:
            scores: list[float] = []
            for start in range(0, len(batch), 500):
                bags = [words_of(t or "") for t in batch.slice(start, 500).to_pylist()]
                if len(known) > CACHE:
                    known.clear()
                new = list(set().union(*bags) - known.keys())
                pieces = [strings(w) for w in new]
                values = iter(shared.value.score_strings([s for p in pieces for s in p]).tolist()) if new else iter(())
                known.update((w, max([next(values) for _ in p], default=-3.0)) for w, p in zip(new, pieces))
                scores += [shared.value.probability([known[w] for w in bag]) for bag in bags]
            yield pa.array(scores, pa.float64())

    return docs.select(*[c for c in docs.columns if c != score], toxicity(text).alias(score))
