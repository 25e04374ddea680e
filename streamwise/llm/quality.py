"""A quality classifier: a support vector machine on naive Bayes features.

Features are indicators of hashed character n-grams and of words repeated in a
row. Each is scaled by the log-ratio of its frequencies in good and bad texts,
counted over all labelled texts. A linear hinge-loss model is fitted to a
bounded sample of them, half good and half bad where there are enough, by dual
coordinate descent. A logistic curve, moved by the shares of good and bad among
all labelled texts, maps its margins to probabilities.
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
from streamwise.llm.words import words_of

SAMPLE = 6_000  # labelled documents that the margin is fitted on
THRESHOLD = 0.3
_REPEATS = (2, 3, 4, 8)  # one word so many times in a row is an n-gram of its own


def quality_features(text: str) -> np.ndarray:
    """Counts of character n-grams; the last places count runs of one word."""
    counts = ngram_counts(text)
    counts[-len(_REPEATS):] = 0
    words = words_of(text)
    run = longest = 1
    for before, word in zip(words, words[1:]):
        run = run + 1 if word == before else 1
        if run > longest:
            longest = run
    for i, n in enumerate(_REPEATS):
        counts[i - len(_REPEATS)] = longest >= n
    return counts


def log_count_ratios(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Log of each feature's smoothed share among good texts over that among bad ones."""
    return np.log((good[:-1] + 1) / (good[-1] + 2)) - np.log((bad[:-1] + 1) / (bad[-1] + 2))


def fit_margin(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, cost: np.ndarray, passes: int = 12) -> np.ndarray:
    """Weights of the hinge-loss model (squared norm / 2 + cost x hinge), by dual coordinate descent."""
    weights, dual = np.zeros(FEATURES + 1), np.zeros(len(rows))
    norms = np.array([v @ v for v in values])
    rng = np.random.default_rng(5)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ weights[rows[i]]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                dual[i] = new
    return weights


def fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(1) = 1 / (1 + exp(-(slope x margin + offset))), by damped Newton steps."""
    x, at = np.stack([margins, np.ones_like(margins)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (p - labels) + 0.01 * at)
        at = at - step / max(1.0, np.abs(step).max())
    return float(at[0]), float(at[1])


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        """Probability that a text is good; null is scored as an empty text."""
        present = quality_features(text or "") > 0
        margin = self.weights[:-1][present].sum() / np.sqrt(1 + present.sum()) + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model of ``quality`` (1 good, 0 bad; null: unlabelled) of ``labels`` from the texts of ``docs``.

    Without both classes every text scores one half.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("class"))
    # A merge join at every size: the labels grow with the documents.
    counts = document_frequencies(docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id"), quality_features)
    if len(counts) < 2:
        return QualityModel(np.zeros(FEATURES + 1), 0.0, 0.0)
    ratios = log_count_ratios(counts[1], counts[0])
    totals = [int(counts[0][-1]), int(counts[1][-1])]
    found = sample_features(docs, labels, totals, sample, quality_features)
    rows = [np.append(at, FEATURES) for _, at, _ in found]
    values = [np.append(ratios[at] / np.sqrt(1 + len(at)), 1.0) for _, at, _ in found]
    good = np.array([label for label, _, _ in found])
    # Both classes weigh the same in the margin; the logistic curve and its shift restore their shares.
    cost = np.where(good == 1, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    held = held_back(good, 4, seed=3)
    fitted = np.flatnonzero(~held)
    weights = fit_margin([rows[i] for i in fitted], [values[i] for i in fitted], 2.0 * good[fitted] - 1, cost[fitted])
    judged = np.flatnonzero(held) if len(set(good[held])) == 2 else np.arange(len(rows))
    slope, offset = fit_logistic(np.array([values[i] @ weights[rows[i]] for i in judged]), good[judged])
    bad_shift, good_shift = share_shifts(good, totals)
    weights[:-1] *= ratios
    return QualityModel(weights, slope, offset + float(good_shift - bad_shift))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score("text"))


def labels_to_learn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of four fifths of the documents; the others measure the model."""
    return spark.read.parquet(f"{base_dir}/labels.parquet").where("crc32(encode(cast(doc_id as string), 'UTF-8')) % 5 != 0")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision of every document."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    scored = score_quality(docs, train_quality_model(docs, labels_to_learn(spark, base_dir)))
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
