"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

Reads the JSON file of a word-level BPE tokenizer: texts are NFC-normalized
and lower-cased, split into words, and every word's bytes are merged pair by
pair, always the pair of lowest rank first, the leftmost among equals.

A short word is held as an array of parts with the ranks of adjacent pairs
beside it. The lowest rank is found by scanning, the boundary it stands for is
deleted and the neighbouring ranks are refreshed. Words too long for repeated
scans keep the same ranks in a heap.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from streamwise.llm.tables import documents

NO_PAIR = 1 << 40
SCAN_LIMIT = 400  # parts; longer words use the heap
CACHED_WORDS = 300_000
PART_BYTES = 4 << 20  # of text or ids handled at once
# The space characters that str.split() knows and the tokenizer does not.
_CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each of the 256 bytes.

    Printable Latin-1 bytes stand for themselves, the rest are numbered from
    code point 256 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes texts with one vocabulary file's content."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.pairs: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(model["merges"]):
            self.pairs.setdefault((vocab[left], vocab[right]), rank)
            self.merged.append(vocab[left + right])
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + end] for s in symbols]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        tokens = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)], pa.string())
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def merge(self, parts: list[int]) -> list[int]:
        """Parts of one word after all merges."""
        if len(parts) > SCAN_LIMIT:
            return self._merge_long(parts)
        rank_of = self.pairs.get
        ranks = [rank_of(pair, NO_PAIR) for pair in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_PAIR:
            i = ranks.index(lowest)
            parts[i] = self.merged[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NO_PAIR)
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NO_PAIR)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges with a heap of (rank, position) and linked parts."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.pairs.get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or self.pairs.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (r := self.pairs.get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def _remember(self, piece: str, ids: bytes) -> bytes:
        if len(piece) <= 32:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        raw = word.encode("utf-8")
        ids = self.merge([self.inner[b] for b in raw[:-1]] + [self.last[raw[-1]]])
        return self._remember(word, struct.pack(f"<{len(ids)}I", *ids))

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece without white space, as little-endian 32-bit integers."""
        if piece.isalpha():
            return self._word(piece)
        known = self.known
        return self._remember(piece, b"".join([known.get(w) or self._word(w) for w in self.words.findall(piece)]))

    def _plain(self, text: str) -> bytes:
        # Lower-casing works character by character: a capital sigma never
        # becomes the final form.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = regex.split(r"\s+", text) if _CONTROL_SEPARATORS.search(text) else text.split()
        known = self.known
        return b"".join([known.get(p) or self._piece(p) for p in pieces if p])

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; null is empty."""
        if not text:
            return b""
        if "<|" not in text:
            return self._plain(text)
        parts = self.split_special.split(text)
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._plain(p)
                        for p in parts)


_coders: dict[int, BytePairCoder] = {}


def _coder(spec) -> BytePairCoder:
    """One coder per worker process and vocabulary; its word cache is reused by later tasks."""
    if spec.value is not None and (key := hash(spec.value)) not in _coders:
        _coders[key] = BytePairCoder(spec.value)
    return _coders[key]


def _parts(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose sizes add up to ``limit`` at most, one row at least."""
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if total + n > limit and i > start:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield batch.slice(start)


def _sizes(column: pa.Array, length) -> np.ndarray:
    return pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False)


def _encoded(batches: Iterator[pa.RecordBatch], spec) -> Iterator[pa.RecordBatch]:
    """Adds ``ids`` to rows with ``text``."""
    coder = _coder(spec)
    for batch in batches:
        for part in _parts(batch, _sizes(batch["text"], pc.binary_length), PART_BYTES):
            found = [coder.encode(t.as_py()) for t in part["text"]]
            ends = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
            yield part.append_column("ids", pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4"))))


def _decoded(batches: Iterator[pa.RecordBatch], spec) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded`` to rows with ``ids``."""
    coder = _coder(spec)
    for batch in batches:
        for part in _parts(batch, _sizes(batch["ids"], pc.list_value_length), PART_BYTES):
            lengths = _sizes(part["ids"], pc.list_value_length)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            tokens = coder.tokens.take(part["ids"].flatten())
            yield part.append_column("decoded", pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens), " "))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token count and SHA-256 of ids (little-endian, 32 bits each) and of decoded text."""
    def sha256(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    for batch in batches:
        ids = [np.asarray(i.values, "<u4").tobytes() for i in batch["ids"]]
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
            "ids_sha256": pa.array(map(sha256, ids), pa.string()),
            "decoded_sha256": pa.array([sha256(t.as_py().encode()) for t in batch["decoded"]], pa.string())})


def default_vocabulary() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _shared_vocabulary(df: DataFrame, vocabulary: str | None):
    """The file's content, a few megabytes, for every task."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (array<int>), the tokens of each whole ``text``.

    Null and empty texts get an empty array. All other columns stay; one named
    ``ids`` is replaced.
    """
    docs, spec = docs.drop("ids"), _shared_vocabulary(docs, vocabulary)
    schema = StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(lambda batches: _encoded(batches, spec), schema)


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the tokens of ``ids`` joined by spaces.

    Null and empty arrays give an empty text. A column named ``decoded`` is
    replaced.
    """
    encoded, spec = encoded.drop("decoded"), _shared_vocabulary(encoded, vocabulary)
    schema = StructType([*encoded.schema.fields, StructField("decoded", StringType())])
    return encoded.mapInArrow(lambda batches: _decoded(batches, spec), schema)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text, per document.

    Encodes, decodes and digests in one pass, so that no ids leave a task.
    """
    docs = documents(spark, base_dir).select("doc_id", "text")
    spec = _shared_vocabulary(docs, None)
    return docs.mapInArrow(lambda batches: _digests(_decoded(_encoded(batches, spec), spec)),
                           "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
