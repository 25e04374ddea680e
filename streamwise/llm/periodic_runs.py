"""Periodic runs of words: the same stretch of words repeated again and again.

A run of period q that spans four periods covers four neighbouring multiples of
q, at which the words are equal. These places on the grids of all periods, which
take n log n steps, are the candidates. The longest common extensions to both
sides of a candidate and of the place one period later give the exact run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwise.llm.recompression import Grammar

MIN_WORDS = 6
MIN_PERIODS = 4
BATCH_WORDS = 250_000


class _Numbers(dict):
    """Numbers words in the order in which they are met."""

    def __init__(self):
        self.next = count().__next__

    def __missing__(self, word: bytes) -> int:
        value = self[word] = self.next()
        return value


def _joined(texts: list[np.ndarray], letters: int) -> tuple[np.ndarray, np.ndarray]:
    """All sequences in one, parted by letters that occur once, and where each begins."""
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.concatenate([[0], np.cumsum(sizes)]) + 1
    line = np.empty(begins[-1], np.int64)
    for text, at in zip(texts, begins):
        line[at:at + len(text)] = text
    line[begins - 1] = letters + np.arange(len(begins))
    return line, begins[:-1]


def _candidates(texts: list[np.ndarray], letters: int) -> np.ndarray:
    """First place, last place, period and text of grid places at which runs may lie.

    At each place four words, one period apart each, are equal. Neighbouring
    places of a grid form one row. The texts are searched together, longest
    first, so that one step serves a period in all texts long enough for it.
    """
    line, begins = _joined(texts, letters)
    sizes = np.array([len(t) for t in texts])
    found = [np.zeros((0, 4), np.int64)]
    last = len(texts)
    for q in range(1, int(sizes[0]) // MIN_PERIODS + 1):
        while sizes[last - 1] < max(MIN_WORDS, MIN_PERIODS * q):
            last -= 1
        grid = line[:begins[last - 1] + sizes[last - 1]:q]
        equal = grid[1:] == grid[:-1]
        at = np.flatnonzero(equal[:-2] & equal[1:-1] & equal[2:])
        if len(at):
            of = np.searchsorted(begins, at * q, "right") - 1
            inside = (at + 3) * q < begins[of] + sizes[of]
            at, of = at[inside], of[inside]
            opens = np.ones(len(at) + 1, bool)
            opens[1:-1] = (at[1:] != at[:-1] + 1) | (of[1:] != of[:-1])
            first, end = np.flatnonzero(opens[:-1]), np.flatnonzero(opens[1:])
            found.append(np.stack([at[first] * q - begins[of[first]], at[end] * q - begins[of[first]], np.full(len(first), q), of[first]], axis=1))
    return np.concatenate(found)


def _exact_runs(line: np.ndarray, first: np.ndarray, last: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Start, length and period of the stretches around the candidate places of each row."""
    after, before = Grammar(line), Grammar(line[::-1])
    found = [np.zeros((0, 3), np.int64)]
    width = 1  # places of a row that are looked at together
    while len(first):
        places = np.minimum((last - first) // period + 1, width)
        row, begin = np.repeat(np.arange(len(first)), places), np.cumsum(places) - places
        step = period[row]
        at = first[row] + (np.arange(len(row)) - begin[row]) * step
        start = at - before.extensions(len(line) - at, len(line) - at - step)
        end = at + after.extensions(at, at + step) + step
        found.append(np.stack([start, end - start, step], axis=1))
        # Places that lie in a stretch together with the one a period later would give it again.
        within = -(-(np.maximum.reduceat(end, begin) - period - first) // period)
        first = first + np.maximum(places, within) * period
        more = first <= last
        first, last, period = first[more], last[more], period[more]
        width *= 2
    return np.unique(np.concatenate(found), axis=0)


def periodic_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and period of every run of each sequence of numbers, by start and period.

    A run is as long as it can be, has at least ``MIN_WORDS`` words and
    ``MIN_PERIODS`` periods, and counts with its smallest period only.
    """
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    order = sorted((i for i, t in enumerate(texts) if len(t) >= MIN_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found
    letters = 1 + max(int(texts[i].max()) for i in order)
    first, last, period, owner = _candidates([texts[i] for i in order], letters).T
    if not len(first):
        return found
    # The grammar covers only texts that hold candidates.
    owners, at = np.unique(owner, return_inverse=True)
    line, begins = _joined([texts[order[i]] for i in owners], letters)
    runs = _exact_runs(line, first + begins[at], last + begins[at], period)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    # Multiples of a period give the same run again.
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    of = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[of]
    for i, own in enumerate(np.split(runs, np.searchsorted(of, np.arange(1, len(owners))))):
        found[order[owners[i]]] = own
    return found


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that repeat an earlier period of a run."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.binary())])


def _found(ids: list[int | None], texts: list[list[bytes]], numbered: list[np.ndarray]) -> pa.RecordBatch:
    runs = periodic_runs(numbered)
    flat = np.concatenate(runs)
    lists = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(_RUN)))
    short = pa.array([collapsed(w, r) for w, r in zip(texts, runs)], pa.binary())
    return pa.record_batch([pa.array(ids, pa.int64()), lists, short], schema=_FOUND)


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of some texts at a time, so that memory depends on the longest text."""
    numbers, ids, texts, numbered, held = _Numbers(), [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").split()
            ids.append(doc_id)
            texts.append(words)
            numbered.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            held += len(words) + 1
            if held >= BATCH_WORDS:
                yield _found(ids, texts, numbered)
                numbers, ids, texts, numbered, held = _Numbers(), [], [], [], 0
    if ids:
        yield _found(ids, texts, numbered)


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, all periodic runs and the text without their repetitions, a row per row of ``docs``.

    ``runs`` lists start, length and period in words, by start and period.
    ``collapsed`` holds the words that stay, joined by one space: the first
    period of a run does, its repetitions do not. Words are compared as they
    are. A null text has no words.
    """
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _runs_of_texts, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed binary").withColumn(
        "collapsed", F.col("collapsed").cast("string"))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text.

    Among equally long runs the first one counts, then the one of the smaller
    period. A text without runs has nulls for the longest one.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.less")).alias("length"),
        F.col("longest.period").alias("period"), F.expr("-1000 * longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
