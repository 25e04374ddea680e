"""Exact deduplication through an extendible-hash index on shared files.

The index maps a 64-bit hash of a text to its entry. A directory over the
leading bits of the hash names the bucket of every key; it doubles, and splits
the buckets that are too full, until each bucket holds at most a given number
of bytes. One task owns a bucket at a time: it walks the keys in order, chains
different texts whose hashes collide, and compares bytes. The finished buckets
are Parquet files in the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.llm.tables import documents, keep, rank_of_id

MAX_DEPTH = 16
COMBINE_BYTES = 32 << 20


def grow_directory(prefix_bytes: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """Bucket number of each hash prefix, as a list of 2^depth entries.

    ``prefix_bytes`` holds the bytes below each prefix of ``max_depth`` bits.
    """
    sums = [0] * (1 << max_depth)
    for prefix, size in prefix_bytes.items():
        sums[prefix] = size
    levels = [sums]
    while len(levels[0]) > 1:
        levels.insert(0, [a + b for a, b in zip(levels[0][::2], levels[0][1::2])])
    directory, full, depth = [0], levels[0][0] > capacity, 0
    local = {0: (0, 0)}  # bucket: its own depth and prefix
    while full and depth < max_depth:
        directory = [b for b in directory for _ in (0, 1)]
        depth += 1
        full = False
        for bucket, (own, prefix) in list(local.items()):
            if own == depth - 1 and levels[own][prefix] > capacity:
                new = len(local)
                local[bucket], local[new] = (depth, 2 * prefix), (depth, 2 * prefix + 1)
                directory[2 * prefix + 1] = new
                full |= max(levels[depth][2 * prefix:2 * prefix + 2]) > capacity
    return directory


_ENTRY = pa.schema([("bucket", pa.int32()), ("hash", pa.int64()), ("text", pa.large_string()),
                    ("keep_id", pa.int64()), ("copies", pa.int64())])


def _combine(batches: Iterator[pa.RecordBatch], directory: list[int]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text met in a task, so that copies don't travel."""
    shift = 65 - len(directory).bit_length()
    found: dict[str, list] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        rows = [(b, h, t, k, n) for t, (b, h, k, n) in found.items()]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _ENTRY)], schema=_ENTRY)

    for batch in batches:
        for key, text, doc_id in zip(*(batch.column(i).to_pylist() for i in range(3))):
            entry = found.get(text)
            if entry is None:
                found[text] = [directory[(key & (1 << 64) - 1) >> shift], key, doc_id, 1]
                held += len(text)
                if held > COMBINE_BYTES:
                    yield flush()
                    found.clear()
                    held = 0
            else:
                entry[3] += 1
                if entry[2] is None or doc_id is not None and doc_id > entry[2]:
                    entry[2] = doc_id
    if found:
        yield flush()


_INDEX = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _own_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries from rows that come sorted by hash: a chain per hash, one link per text."""
    chain: dict[str, list] = {}
    current = None
    done: list[tuple] = []

    def close() -> None:
        done.extend((hashlib.sha256(t.encode()).hexdigest(), k, n) for t, (k, n) in chain.items())
        chain.clear()

    def rows() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*done), _INDEX)], schema=_INDEX)
        done.clear()
        return batch

    for batch in batches:
        for key, text, keep_id, copies in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if key != current:
                close()
                current = key
            link = chain.get(text)
            if link is None:
                chain[text] = [keep_id, copies]
            else:
                link[1] += copies
                if link[0] is None or keep_id is not None and keep_id > link[0]:
                    link[0] = keep_id
        if done:
            yield rows()
    close()
    if done:
        yield rows()


def build_index(docs: DataFrame, bucket_bytes: int = 8 << 20) -> DataFrame:
    """The index of ``doc_id, text, hash``: text_sha256, keep_id, group_size, a row per text."""
    sizes = docs.groupBy("hash").agg(F.max(F.octet_length("text")).alias("size"))
    prefixes = sizes.groupBy(F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int").alias("prefix")).agg(F.sum("size").alias("size"))
    directory = grow_directory({r["prefix"]: r["size"] for r in prefixes.collect()}, bucket_bytes)
    sent = docs.select("hash", "text", "doc_id").mapInArrow(
        lambda batches: _combine(batches, directory), "bucket int, hash long, text string, keep_id long, copies long")
    owned = sent.repartition(max(directory) + 1, "bucket").sortWithinPartitions("hash").drop("bucket")
    return keep(owned.mapInArrow(_own_buckets, "text_sha256 string, keep_id long, group_size long"), "exact-dedup")


def find_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with text_sha256, keep_id, group_size and kept.

    Texts are equal when they are identical byte by byte; null counts as
    empty. Of equal texts the row with the largest doc_id stays; rows with
    that same doc_id and text all stay. Columns of the same names are replaced.
    """
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    text = F.coalesce("text", F.lit(""))
    index = build_index(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash")))
    found = docs.withColumn("text_sha256", F.sha2(F.encode(text, "UTF-8"), 256)).join(index, "text_sha256")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row for each distinct text, with the columns of ``docs``.

    The row with the largest doc_id stays, and one of them where that row is
    repeated. Null ids come before all others.
    """
    text = F.coalesce("text", F.lit(""))
    index = build_index(docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash")))
    stay = index.select(rank_of_id("keep_id").alias("_stay_id"), F.col("text_sha256").alias("_stay_text"))
    keyed = docs.withColumns({"_stay_id": rank_of_id("doc_id"), "_stay_text": F.sha2(F.encode(text, "UTF-8"), 256)})
    # A merge join at every size: the index grows with the documents. It leaves
    # the rows partitioned and sorted, as dropping repeated ones needs them.
    found = keyed.join(stay.hint("merge"), ["_stay_id", "_stay_text"], "left_semi")
    return found.dropDuplicates(["_stay_id", "_stay_text"]).select(*docs.columns)


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the one that stays for its text, and the number of equal texts."""
    found = find_copies(documents(spark, base_dir).select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
