"""Hashed character n-grams of whole texts, and statistics of them over a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
LEAST_OF_CLASS = 20
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))

Featurizer = Callable[[str], np.ndarray]


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to 3 characters occurs."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(FEATURES, np.int64)
    rolled = np.zeros(len(codes) + 1, np.uint32)
    for n, factor in enumerate(_FACTORS):
        if len(codes) <= n:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) + (codes[n:] + np.uint32(n + 1)) * factor
        hashed = rolled ^ (rolled >> np.uint32(15))
        counts += np.bincount((hashed * _FACTORS[1]) >> np.uint32(17), minlength=FEATURES)
    return counts


def document_frequencies(rows: DataFrame, featurize: Featurizer) -> dict[int, np.ndarray]:
    """Per class, in how many texts each feature occurs; the last place counts the texts.

    ``rows`` has ``text`` and ``class`` (int). The counts are added up by Spark
    and reach the driver as FEATURES + 1 rows per class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for text, group in zip(batch.column(0), batch.column(1).to_pylist()):
                total = seen.setdefault(group, np.zeros(FEATURES + 1, np.int64))
                total[:-1] += featurize(text.as_py() or "") > 0
                total[-1] += 1
        for group, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"class": np.full(len(at), group, np.int32), "feature": at.astype(np.int32), "n": total[at]})

    found: dict[int, np.ndarray] = {}
    counted = rows.select("text", "class").mapInArrow(count, "class int, feature int, n long")
    for r in counted.groupBy("class", "feature").agg(F.sum("n").alias("n")).collect():
        found.setdefault(r["class"], np.zeros(FEATURES + 1, np.int64))[r["feature"]] = r["n"]
    return found


def sample_features(docs: DataFrame, labelled: DataFrame, totals: list[int], size: int, featurize: Featurizer) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(class, features, counts) of at most ``size`` labelled documents, or LEAST_OF_CLASS per class where that is more.

    ``labelled`` has ``doc_id`` and ``class``, a place in ``totals``, the
    number of documents of each class. Classes get equal parts of the sample;
    what a rare class can't fill goes to the others. Hashed ids choose the
    documents, so the sample is the same in every run.
    """

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, group in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = featurize(text.as_py() or "")
                at = np.flatnonzero(counts)
                rows.append((group, at.astype("<u2").tobytes(), counts[at].astype("<u4").tobytes()))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                      names=["class", "features", "counts"])

    # A hash as a part of all hashes, times the size of the class, is about the document's rank in its class.
    rank = (F.xxhash64("doc_id") / 2.0 ** 64 + 0.5) * F.get(F.array(*map(F.lit, totals)), F.col("class"))
    chosen = labelled.select("doc_id", "class").orderBy(rank, "class").limit(max(size, LEAST_OF_CLASS * len(totals)))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "class", "doc_id")
    rows = found.select("text", "class").mapInArrow(sparse, "class int, features binary, counts binary").collect()
    rows.sort(key=lambda r: (bytes(r["features"]), bytes(r["counts"]), r["class"]))
    return [(r["class"], np.frombuffer(r["features"], "<u2").astype(np.int64), np.frombuffer(r["counts"], "<u4").astype(float)) for r in rows]


def held_back(classes: np.ndarray, part: int, seed: int) -> np.ndarray:
    """Marks one in ``part`` rows of each class, rounded down, so that every class keeps rows to learn from."""
    held = np.zeros(len(classes), bool)
    rng = np.random.default_rng(seed)
    for group in np.unique(classes):
        own = rng.permutation(np.flatnonzero(classes == group))
        held[own[:len(own) // part]] = True
    return held


def share_shifts(classes: np.ndarray, totals: list[int]) -> np.ndarray:
    """Per class, what to add to the log odds of a model fitted to a sample, so that they hold for all documents."""
    drawn = np.bincount(classes, minlength=len(totals))
    return np.log(np.where(drawn > 0, totals, 1) / np.maximum(drawn, 1))
