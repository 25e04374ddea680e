"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors of hashed character n-grams. The document frequencies
cover all training texts. The weights are learned by following the regularised
leader with an elastic-net penalty, on a bounded sample with equal parts for
all languages. A temperature fitted on texts that the weights have not seen and
the languages' shares of all texts calibrate the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.llm.char_ngrams import FEATURES, document_frequencies, held_back, ngram_counts, sample_features, share_shifts
from streamwise.llm.tables import documents

UNKNOWN = "und"
SAMPLE = 4_000  # labelled documents that the weights are fitted on


def _lowered(text: str) -> np.ndarray:
    return ngram_counts(text.lower())


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class LeaderFollower:
    """Follow-the-regularised-leader for one weight per feature and class."""

    def __init__(self, classes: int, rate: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.z = np.zeros((FEATURES + 1, classes))
        self.squares = np.zeros_like(self.z)
        self.rate, self.beta, self.l1, self.l2 = rate, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        """Weights from the sums of gradients; small sums give exact zeros."""
        z = self.z[at]
        scale = (self.beta + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / scale)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        own = self.weights(at)
        error = _softmax(values @ own)
        error[label] -= 1.0
        gradient = values[:, None] * error
        root = np.sqrt(self.squares[at])
        self.squares[at] += gradient ** 2
        self.z[at] += gradient - (np.sqrt(self.squares[at]) - root) / self.rate * own


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    shifts: np.ndarray  # for the languages' shares of all texts

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for texts without letters."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = _lowered(text) * self.idf
        chances = _softmax((x @ self.weights[:-1] / np.linalg.norm(x) + self.weights[-1]) / self.temperature + self.shifts)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _vector(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = counts * idf[at]
    return np.append(at, FEATURES), np.append(values / max(np.linalg.norm(values), 1e-12), 1.0)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the smallest log loss, from a fine grid."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 5, 60)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def train_language_model(docs: DataFrame, sample: int = SAMPLE, passes: int = 4) -> LanguageModel:
    """A model of the texts and non-null ``lang`` values of ``docs``.

    Frequencies cover all texts, weights are fitted on at most ``sample``.
    """
    labelled = docs.where("lang is not null and text is not null")
    counted = labelled.groupBy("lang").count().orderBy("lang").collect()
    languages, totals = [r["lang"] for r in counted], [r["count"] for r in counted]
    if not languages:
        return LanguageModel([], np.ones(FEATURES), np.zeros((FEATURES + 1, 1)), 1.0, np.zeros(1))
    seen = document_frequencies(docs.where("text is not null").select("text", F.lit(0).alias("class")), _lowered)[0]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int") - 1
    rows = sample_features(docs, labelled.withColumn("class", number), totals, sample, _lowered)
    examples = [(label, *_vector(at, counts, idf)) for label, at, counts in rows]
    labels = np.array([label for label, _, _ in examples], int)
    apart = held_back(labels, 5, seed=7)
    held, fitted = np.flatnonzero(apart), np.random.default_rng(7).permutation(np.flatnonzero(~apart))
    learner = LeaderFollower(len(languages))
    for _ in range(passes):
        for i in fitted:
            label, at, values = examples[i]
            learner.learn(at, values, label)
    weights = learner.weights()
    logits = np.array([values @ weights[at] for _, at, values in (examples[i] for i in held)])
    return LanguageModel(languages, idf, weights, fit_temperature(logits, labels[held]), share_shifts(labels, totals))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score; columns of those names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [shared.value.predict(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                             names=["lang_pred", "score"])

    return docs.drop("lang_pred", "score").withColumn("_found", predict("text")).select("*", "_found.*").drop("_found")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2
    docs = documents(spark, base_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train_language_model(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
