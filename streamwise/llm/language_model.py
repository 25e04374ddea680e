"""Scoring of texts by a word bigram model with Katz backoff.

P(v | u) is the discounted share of v among the words that follow u, or, where
v never follows u in training, the backoff weight of u times P(v). Counts up
to ``CUTOFF`` are discounted by Good-Turing; the weight of u makes its
probabilities add up to 1. The probabilities P(v) are discounted the same way,
and what they leave belongs to all unknown words together.

Spark counts and looks up word pairs in three steps over tables in the shared
folder. Texts become chunks of numbered words. Each chunk sends its distinct
words, then its distinct pairs, to the partitions that own them, and gets back
the counts over all training texts. So a pair travels once per chunk, not once
per occurrence. Pairs belong to the partition of their first word; the few
words that make up a good part of the text are split by the second word.
"""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.llm.tables import documents, keep
from streamwise.llm.words import WordHasher, mix, words_of

CUTOFF = 5
CHUNK_TOKENS = 2_000_000
OWNED_TOKENS = 2_000_000  # of the input, per partition of a table of counts
COMMON = 4_096  # a first word with this part of all tokens, or more, is split
START = np.uint64(0x5851F42D4C957F2D)  # stands before the first word
END = b""  # no word is empty

_CHUNK = "chunk long, n_tokens long, doc_ids array<long>, held_out array<boolean>, lengths binary, words binary, tokens binary"
_PIECE = "bucket int, chunk long, contexts binary, runs binary, common binary, words binary, known binary, counts binary"
_ANSWER = "step int, chunk long, bucket int, counts binary, contexts binary, context long, stats array<double>"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
          "array<double>": pa.list_(pa.float64()), "array<boolean>": pa.list_(pa.bool_())}


def _table(rows: list[dict], ddl: str) -> pa.Table:
    """Rows as a table; missing values are null."""
    columns = [c.split(" ") for c in ddl.split(", ")]
    return pa.table({name: pa.array([r.get(name) for r in rows], _TYPES[kind]) for name, kind in columns})


def pack(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte position, which suits small and sorted ones."""
    if not len(values):
        return b""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    if not data:
        return np.zeros(0, kind)
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _slices(sorted_buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """(bucket, where it lies) for each bucket present."""
    starts = np.flatnonzero(np.diff(sorted_buckets, prepend=np.uint64(0xFFFFFFFFFFFFFFFF)))
    for a, b in zip(starts, np.append(starts[1:], len(sorted_buckets))):
        yield int(sorted_buckets[a]), slice(a, b)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of numbered words, the most frequent word of a chunk being 0."""
    hasher = WordHasher()
    ids, held, hashes, size = [], [], [], 0

    def close() -> pa.RecordBatch:
        words, tokens, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        number = np.empty(len(order), np.uint32)
        number[order] = np.arange(len(order), dtype=np.uint32)
        row = {"chunk": uuid.uuid4().int >> 65, "n_tokens": len(tokens), "doc_ids": ids, "held_out": held,
               "lengths": pack(np.array([len(h) for h in hashes], np.uint32)), "words": pack(words[order]), "tokens": pack(number[tokens])}
        return _table([row], _CHUNK).to_batches()[0]

    for batch in batches:
        for doc_id, text, is_held in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            found = hasher.hashes([*words_of(text.as_py()), END])
            ids.append(doc_id)
            held.append(is_held)
            hashes.append(found)
            size += len(found)
            if size >= CHUNK_TOKENS:
                yield close()
                ids, held, hashes, size = [], [], [], 0
    if ids:
        yield close()


@dataclass
class Chunk:
    """One chunk's words, and where its documents begin and end."""

    row: dict
    words: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.id = self.row["chunk"]
        self.words = unpack(self.row["words"], np.uint64)
        self.tokens = unpack(self.row["tokens"], np.uint32)
        self.lengths = unpack(self.row["lengths"], np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.trains = np.repeat(~np.array(self.row["held_out"], bool), self.lengths)

    def word_order(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Order of the words by hash, and their sorted buckets."""
        order = np.argsort(self.words)
        return order, _bucket(self.words[order], buckets)


@dataclass
class Discounts:
    """Good-Turing discounts of counts 1 to CUTOFF, from the number of things seen 1 to CUTOFF + 1 times."""

    seen: list[float]

    def __post_init__(self) -> None:
        n = [0.0, *self.seen]
        excess = (CUTOFF + 1) * n[CUTOFF + 1] / n[1] if n[1] else 1.0
        self.factors = np.ones(CUTOFF + 1)
        for r in range(1, CUTOFF + 1):
            turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
            factor = (turing - excess) / (1 - excess) if excess < 1 else 0.0
            # Too few counts give no usable estimate; half a count is taken off then.
            self.factors[r] = factor if 0 < factor < 1 else 1 - 0.5 / r

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= CUTOFF, self.factors[np.minimum(counts, CUTOFF).astype(int)], 1.0)

    def left(self, seen: np.ndarray) -> np.ndarray:
        """Counts taken off in total, from the numbers seen 1 to CUTOFF times."""
        return ((1 - self.factors[1:]) * np.arange(1, CUTOFF + 1) * seen[..., :CUTOFF]).sum(axis=-1)


@dataclass
class WordModel:
    """P(v) from the count of v; a count of 0 stands for all unknown words."""

    tokens: float
    distinct: float
    discounts: Discounts

    def __post_init__(self) -> None:
        left = float(self.discounts.left(np.array(self.discounts.seen))) / max(self.tokens, 1)
        self.unknown = max(left, 1 / (self.tokens + 1))
        self.scale = (1 - self.unknown) / (1 - left) if left < 1 else 0.0

    def chance(self, counts: np.ndarray) -> np.ndarray:
        known = self.scale * self.discounts.of(counts) * counts / max(self.tokens, 1)
        return np.where(counts > 0, known, self.unknown)

    def is_common(self, counts: np.ndarray) -> np.ndarray:
        return counts * COMMON >= max(self.tokens, 1)


def _send_words(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            chunk = Chunk(row)
            counts = np.bincount(chunk.tokens[chunk.trains], minlength=len(chunk.words)).astype(np.uint64)
            order, at = chunk.word_order(buckets)
            yield from _table([{"bucket": b, "chunk": chunk.id, "words": pack(chunk.words[order[s]]), "counts": pack(counts[order[s]])}
                               for b, s in _slices(at)], _PIECE).to_batches()


def _times_seen(totals: np.ndarray) -> list[float]:
    return [float(np.count_nonzero(totals == c)) for c in range(1, CUTOFF + 2)]


def _count_words(pieces: pa.Table) -> pa.Table:
    """Answers a bucket's pieces with total counts; one row holds statistics."""
    rows = pieces.select(["bucket", "chunk", "words", "counts"]).to_pylist()
    words = [unpack(r["words"], np.uint64) for r in rows]
    inverse = np.unique(np.concatenate(words), return_inverse=True)[1]
    totals = np.bincount(inverse, weights=np.concatenate([unpack(r["counts"], np.uint64) for r in rows]))
    ends = np.cumsum([len(w) for w in words])
    answers = [{"step": 1, "chunk": r["chunk"], "bucket": r["bucket"], "counts": pack(totals[inverse[e - len(w):e]].astype(np.uint64))}
               for r, w, e in zip(rows, words, ends)]
    answers.append({"step": 1, "stats": [totals.sum(), float(np.count_nonzero(totals)), *_times_seen(totals)]})
    return _table(answers, _ANSWER)


class Pairs:
    """Distinct word pairs of a chunk, in the order in which they are sent."""

    def __init__(self, chunk: Chunk, answers: list[dict], model: WordModel, buckets: int):
        order = chunk.word_order(buckets)[0]
        given = sorted((a for a in answers if a["step"] == 1), key=lambda a: a["bucket"])
        known = np.empty(len(chunk.words) + 1)
        known[order] = np.concatenate([unpack(a["counts"], np.uint64) for a in given])
        known[-1] = 0  # the start of a text is no word
        before = np.empty(len(chunk.tokens), np.uint64)
        before[1:] = chunk.tokens[:-1]
        before[chunk.starts] = len(chunk.words)
        pairs, self.inverse = np.unique((before << np.uint64(32)) | chunk.tokens, return_inverse=True)
        self.inverse = self.inverse.astype(np.uint32)
        self.first, self.second = (pairs >> np.uint64(32)).astype(np.int32), pairs.astype(np.uint32).astype(np.int32)
        del before, pairs
        self.known = known
        hashes = np.append(chunk.words, START)
        context = hashes[self.first]
        # First words within a bucket are told apart by their last 48 bits.
        self.context = context & np.uint64((1 << 48) - 1)
        self.common = model.is_common(known[self.first]) | (self.first == len(chunk.words))
        owner = _bucket(np.where(self.common, hashes[self.second], context), buckets)
        self.order = np.argsort(owner, kind="stable")
        self.owner = owner[self.order]
        self.word = hashes[self.second]

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(bucket, its pairs, positions among them where a new first word begins)."""
        for bucket, at in _slices(self.owner):
            own = self.order[at]
            yield bucket, own, np.flatnonzero(np.diff(self.first[own], prepend=-1))


def _count_pairs(pieces: pa.Table, model: WordModel) -> pa.Table:
    """Answers a bucket's pieces with pair counts and, per first word, what its backoff weight needs:
    the number of pairs seen 1 to CUTOFF times and the summed P(v) of all v that follow it."""
    rows = pieces.to_pylist()
    contexts = [unpack(r["contexts"], np.uint64) for r in rows]
    runs = [unpack(r["runs"], np.uint32) for r in rows]
    context = np.concatenate([np.repeat(c, n) for c, n in zip(contexts, runs)])
    word = np.concatenate([unpack(r["words"], np.uint64) for r in rows])
    _, first, inverse = np.unique(mix(context) + word, return_index=True, return_inverse=True)
    del word
    totals = np.bincount(inverse, weights=np.concatenate([unpack(r["counts"], np.uint32) for r in rows]))
    chances = model.chance(np.concatenate([unpack(r["known"], np.uint64) for r in rows])[first].astype(float))
    names, at = np.unique(context[first], return_inverse=True)
    stats = np.stack([np.bincount(at, weights=w, minlength=len(names)) for w in (
        *(totals == c for c in range(1, CUTOFF + 1)), chances * (totals > 0))], axis=1)
    answers, end = [], 0
    for r, own, n in zip(rows, contexts, runs):
        size = int(n.sum())
        answers.append({"step": 2, "chunk": r["chunk"], "bucket": r["bucket"], "counts": pack(totals[inverse[end:end + size]].astype(np.uint64)),
                        "contexts": pack(stats[np.searchsorted(names, own)].T.reshape(-1))})
        end += size
    common = np.unique(np.concatenate([c[unpack(r["common"], np.uint8) > 0] for r, c in zip(rows, contexts)]))
    for name, values in zip(common.view(np.int64).tolist(), stats[np.searchsorted(names, common)].tolist()):
        answers.append({"step": 2, "context": name, "stats": values})
    answers.append({"step": 2, "stats": _times_seen(totals)})
    return _table(answers, _ANSWER)


def _pair_chances(pairs: Pairs, answers: list[dict], model: WordModel, discounts: Discounts, common: dict[int, list[float]], texts: float) -> np.ndarray:
    """P(v | u) of each distinct pair of a chunk."""
    counts, off, followed = (np.zeros(len(pairs.first)) for _ in range(3))
    given = {a["bucket"]: a for a in answers if a["step"] == 2}
    for bucket, own, begins in pairs.slices():
        counts[own] = unpack(given[bucket]["counts"], np.uint64)
        stats = unpack(given[bucket]["contexts"], np.float64).reshape(CUTOFF + 1, -1).T
        runs = np.diff(np.append(begins, len(own)))
        off[own], followed[own] = np.repeat(discounts.left(stats), runs), np.repeat(stats[:, -1], runs)
    if common:
        names = np.array(sorted(common))
        stats = np.array([common[n] for n in names.tolist()])
        at = np.flatnonzero(pairs.common)
        row = np.searchsorted(names, pairs.context[at].view(np.int64))
        off[at], followed[at] = discounts.left(stats)[row], stats[row, -1]
    total = np.where(pairs.first == len(pairs.known) - 1, texts, pairs.known[pairs.first])
    lower = model.chance(pairs.known[pairs.second])
    left = off / np.maximum(total, 1)
    free = np.maximum(left, 1 / (total + 1))
    seen = (1 - free) / np.maximum(1 - left, 1e-12) * discounts.of(counts) * counts / np.maximum(total, 1)
    backed_off = free / np.maximum(1 - followed, 1e-12) * lower
    return np.where(total == 0, lower, np.where(counts > 0, seen, backed_off))


def _free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does when their plans are collected."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of ``doc_id, text, held_out`` by a model of the texts that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end; null counts as
    empty), n_known (tokens seen in training), train_tokens, base_score (log10
    probability by single words with add-one smoothing) and score (by the
    bigram model). Words are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    chunks = keep(docs.select("doc_id", "text", "held_out").mapInArrow(_chunks, _CHUNK), "language-model")
    buckets = int((chunks.agg(F.sum("n_tokens")).first()[0] or 0) // OWNED_TOKENS) + 1
    sent = chunks.mapInArrow(lambda b: _send_words(b, buckets), _PIECE)
    words = keep(sent.groupBy("bucket").applyInArrow(_count_words, _ANSWER), "language-model")
    totals = words.where("chunk is null").agg(*[F.sum(F.col("stats")[i]) for i in range(CUTOFF + 3)]).first()
    tokens, distinct, *seen = [x or 0.0 for x in totals]
    model = WordModel(tokens, distinct, Discounts(seen))
    _free_shuffles(spark)

    def send_pairs(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(rows.to_pylist()[0])
        pairs = Pairs(chunk, answers.to_pylist(), model, buckets)
        counts = np.bincount(pairs.inverse[chunk.trains], minlength=len(pairs.first)).astype(np.uint32)
        return _table([{
            "bucket": b, "chunk": chunk.id, "contexts": pack(pairs.context[own[begins]]),
            "runs": pack(np.diff(np.append(begins, len(own))).astype(np.uint32)), "common": pack(pairs.common[own[begins]].astype(np.uint8)),
            # Two words that follow one word are told apart by the bits that don't name a bucket.
            "words": pack(pairs.word[own] & np.uint64((1 << 40) - 1)), "known": pack(pairs.known[pairs.second[own]].astype(np.uint64)),
            "counts": pack(counts[own])} for b, own, begins in pairs.slices()], _PIECE)

    answered = words.where("chunk is not null")
    sent = chunks.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(send_pairs, _PIECE)
    found = keep(sent.groupBy("bucket").applyInArrow(lambda t: _count_pairs(t, model), _ANSWER), "language-model")
    stats = found.where("chunk is null").groupBy("context").agg(*[F.sum(F.col("stats")[i]) for i in range(CUTOFF + 1)])
    # One row for all pairs and one for each common first word, COMMON + 1 at most.
    sums = {r[0]: list(r[1:]) for r in stats.collect()}
    discounts = Discounts(sums.pop(None, [0.0] * (CUTOFF + 1)))
    texts = float(docs.where("not held_out").count())
    _free_shuffles(spark)

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, given = Chunk(rows.to_pylist()[0]), answers.to_pylist()
        pairs = Pairs(chunk, given, model, buckets)
        chances = np.log10(_pair_chances(pairs, given, model, discounts, sums, texts))
        known = pairs.known[chunk.tokens]
        base = np.log10((known + 1) / (tokens + distinct + 1))
        add = lambda values: np.add.reduceat(values, chunk.starts)
        return pa.table({
            "doc_id": pa.array(chunk.row["doc_ids"], pa.int64()), "held_out": pa.array(chunk.row["held_out"], pa.bool_()),
            "n_tokens": chunk.lengths, "n_known": add((known > 0).astype(np.int64)), "train_tokens": np.full(len(chunk.lengths), int(tokens)),
            "base_score": add(base), "score": add(chances[pairs.inverse])})

    return chunks.groupBy("chunk").cogroup(answered.unionByName(found.where("chunk is not null")).groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from six sevenths of them."""
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 2
    return score_texts(documents(spark, base_dir).select("doc_id", "text", held_out.alias("held_out")))
