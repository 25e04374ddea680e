"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

All coordinates of a signature come from two permutations of the hash space:
the first one scatters a document's shingles, the second one, shifted
circularly by one more step for each coordinate, orders them; the coordinate
is the smallest value. Bands of coordinates put similar documents into the
same buckets. Documents joined by buckets form candidate clusters, in which
links are confirmed on the full shingle sets.

A pair at similarity 0.75 misses all 50 bands of 6 coordinates with a
probability of 6e-5, a pair at 0.85 with one of 4e-11.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.llm.tables import documents, keep, rank_of_id
from streamwise.llm.words import WordHasher, mix, shingle_set, words_of
from streamwise.operators.graph import connected_components
from streamwise.operators.joins import common_key_join

WIDTH = 5
PERCENT = 75
BANDS, ROWS = 50, 6
CLUSTER_SETS = 2_000
CLUSTER_SHINGLES = 2_000_000

_SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint32) * np.uint32(0x9E3779B1))[:, None]
_BAND_FACTORS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _order(x: np.ndarray) -> np.ndarray:
    """The second permutation: a bijection of 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    return x


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest shifted-permutation value per coordinate."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(scattered), 1024):
        np.minimum(lowest, _order(scattered[None, i:i + 1024] + _SHIFTS).min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    rows = (lowest.reshape(BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
    return mix(rows + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


_SKETCH = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set id and band keys; the keys only once per set and task."""
    hasher, met = WordHasher(), set()
    for batch in batches:
        rows = []
        for doc_id, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            shingles = shingle_set(hasher.hashes(words_of(text.as_py())), WIDTH)
            if not len(shingles):
                rows.append((doc_id, text_hash, 0, None, None))
                continue
            set_id = _set_id(shingles)
            new = set_id not in met
            met.add(set_id)
            rows.append((doc_id, text_hash, len(shingles), set_id, band_keys(signature(shingles)) if new else None))
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SKETCH)], schema=_SKETCH)


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets which similar pairs connect, by position.

    Compares full sets, but skips pairs that earlier links connect already.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    group = np.arange(len(sets))
    present = np.zeros(flat.max() + 1, bool)
    links = []
    for a in range(len(sets) - 1):
        later = np.arange(a + 1, len(sets))
        small, large = np.minimum(sizes[a], sizes[later]), np.maximum(sizes[a], sizes[later])
        others = later[(group[later] != group[a]) & (100 * small >= percent * large)]
        if not len(others):
            continue
        own = flat[starts[a]:starts[a + 1]]
        present[own] = True
        if 8 * len(others) < len(later):
            shared = np.array([np.count_nonzero(present[flat[starts[b]:starts[b + 1]]]) for b in others])
        else:
            shared = np.add.reduceat(present[flat[starts[a + 1]:]], starts[a + 1:-1] - starts[a + 1], dtype=np.int64)[others - a - 1]
        present[own] = False
        for b in others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]:
            if group[b] != group[a]:
                links.append((a, int(b)))
                group[group == group[b]] = group[a]
    return links


def _confirm(cluster: pa.Table) -> pa.Table:
    """Links between the documents of one cluster, as pairs of set ids."""
    hasher = WordHasher()
    found = {}
    for set_id, text in zip(cluster["set_id"].to_pylist(), cluster["text"]):
        if set_id not in found:
            found[set_id] = shingle_set(hasher.hashes(words_of(text.as_py())), WIDTH)
    ids = list(found)
    links = linked_sets(list(found.values())) if len(ids) > 1 else []
    return pa.table({"a": pa.array([ids[a] for a, _ in links], pa.int64()), "b": pa.array([ids[b] for _, b in links], pa.int64())})


def _first_row() -> Column:
    """The doc_id and text_hash of a group's first row; null ids come last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"))


def _confirmed_links(docs: DataFrame, firsts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Verified links ``a, b`` between set ids that share a candidate cluster.

    Each set's text is sent once. A cluster over the limits is dealt into
    blocks, and every two blocks are compared in a task of their own.
    """
    sets = firsts.join(clusters.hint("merge"), F.col("set_id") == F.col("id")).select(
        "set_id", "component", "n_shingles", rank_of_id("first.doc_id").alias("_id"), "first.text_hash")
    sets = keep(sets, "near-dedup")
    blocks = sets.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / CLUSTER_SETS, F.sum("n_shingles") / CLUSTER_SHINGLES)).cast("int").alias("blocks"))
    placed = sets.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(1))), lambda i: i != F.col("own"))
    dealt = placed.withColumn("other", F.explode(others))
    # A merge join at every size: the table of candidates grows with the documents.
    texts = docs.select(rank_of_id("doc_id").alias("_id"), "text_hash", "text").join(dealt.hint("merge"), ["_id", "text_hash"]).select(
        "set_id", "text", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return texts.groupBy("component", "i", "j").applyInArrow(_confirm, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_hash, a row per row of ``docs``.

    Two documents are linked when their sets of distinct 5-word shingles have a
    Jaccard similarity of at least 0.75. A component is named by its smallest
    doc_id, and that document is kept; of several texts with this id, or where
    no document has an id, the one with the smallest text_hash. Texts that are
    null or without words are linked with nothing. Sets are told apart by a
    64-bit hash.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = keep(docs.mapInArrow(_sketch, "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"), "near-dedup")
    bands = sketches.select("set_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    candidates = bands.join(shared.hint("merge"), "band").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    firsts = keep(sketches.where("set_id is not null").groupBy("set_id").agg(
        _first_row().alias("first"), F.first("n_shingles").alias("n_shingles"), F.count("*").alias("uses")), "near-dedup")
    linked = connected_components(_confirmed_links(docs, firsts, connected_components(candidates)))

    named = firsts.join(linked.hint("merge"), F.col("set_id") == F.col("id"), "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    lowest = named.groupBy("component").agg(F.min("first").alias("row"))
    ids = keep(named.join(lowest.hint("merge"), "component").select(
        "set_id", "uses", F.col("row.doc_id").alias("component_id"), F.col("row.text_hash").alias("kept_text")), "near-dedup")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("kept_text"))
    with_words = common_key_join(sketches.where("set_id is not null"), ids, "set_id", "uses").withColumn("kept", kept)
    without = sketches.where("set_id is null").withColumns({"component_id": F.col("doc_id"), "kept": F.lit(True)})
    columns = ["doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "kept", "text_hash"]
    return with_words.select(*columns).unionAll(without.select(*columns))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each component, with the columns of ``docs``.

    One row stays where it is repeated. Documents that share a doc_id are told
    apart by their texts.
    """
    dropped = near_duplicates(docs).where("not kept").select(rank_of_id("doc_id").alias("_drop_id"), F.col("text_hash").alias("_drop_text"))
    keyed = docs.withColumns({"_drop_id": rank_of_id("doc_id"), "_drop_text": F.xxhash64("text")})
    found = keyed.join(dropped.hint("merge"), ["_drop_id", "_drop_text"], "left_anti")
    return found.dropDuplicates(["_drop_id", "_drop_text"]).select(*docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, base_dir))
