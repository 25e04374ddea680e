"""Near-duplicate documents by SimHash and an inverted index on byte positions.

A fingerprint holds, for each of 64 bits, the majority of that bit over the
hashes of a text's shingles. Fingerprints at most four bits apart have at least
four of their eight bytes in common, each at its position.

The index files a fingerprint under groups of three byte positions, chosen so
that any four positions hold one of them: that takes 20 groups, and postings of
three bytes stay short. Within a posting list, the bytes that two fingerprints
share by position are tallied, pairs below four are left out, and the bits of
the others are counted. A posting list too long for one task is filed again by
the bits that it has not fixed yet, cut into eight parts in the same way; after
four such steps a list can't hold more than a thousand fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.llm.tables import documents, keep
from streamwise.operators.graph import connected_components
from streamwise.operators.joins import common_key_join

WIDTH = 4
SEED = 42
DISTANCE = 4
PARTS = 8
LONGEST_LIST = 20_000  # fingerprints that one task compares at a time
SHORT_LIST = 32
_HASHES = 1 << 16
_ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(WIDTH, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
    ends = ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _HASHES):
        part = zip(starts[i:i + _HASHES], ends[i:i + _HASHES])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64).view(np.int64)
        yield pa.record_batch([batch.column(0), pa.array(prints)], ["doc_id", "print"])


def position_groups() -> list[tuple[int, ...]]:
    """Groups of three of the eight parts, of which any four parts hold one.

    The parts lie in a ring of three blocks. Four parts have three in one block,
    or two in one and another in the block after it.
    """
    block = [i % 3 for i in range(PARTS)]
    groups = []
    for group in combinations(range(PARTS), 3):
        held = sorted(block[i] for i in group)
        if len(set(held)) == 1 or any(held == sorted((b, b, (b + 1) % 3)) for b in range(3)):
            groups.append(group)
    return groups


def longer_masks(mask: int) -> list[int]:
    """Masks that also fix three of eight equal parts of the bits that ``mask`` leaves open."""
    free = [i for i in range(64) if not mask >> i & 1]
    parts = [sum(1 << int(i) for i in part) for part in np.array_split(free, PARTS)]
    return [mask | sum(parts[i] for i in group) for group in position_groups()]


def _near(own: np.uint64, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` are near ``own``: tally shared bytes, then count the bits of the rest."""
    differing = own ^ others
    near = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= PARTS - DISTANCE
    near[near] = np.bitwise_count(differing[near]) <= DISTANCE
    return near


def near_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all distinct fingerprints which near pairs connect."""
    links = []
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            own = reached.pop()
            near = _near(own, prints)
            if near.any():
                found, prints = prints[near], prints[~near]
                links += [(int(own), int(x)) for x in found]
                reached.extend(found)
    return links


def _link_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each posting list. Short lists are compared side by side."""
    for batch in batches:
        lists = batch.column(0)
        prints = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        short = sizes[owner] <= SHORT_LIST
        a, b = [], []
        x, of = prints[short], owner[short]
        for step in range(1, min(SHORT_LIST, len(x))):
            at = np.flatnonzero(of[step:] == of[:-step])
            if not len(at):
                break
            at = at[_near(x[at], x[at + step])]
            a.append(x[at])
            b.append(x[at + step])
        for i in np.flatnonzero(sizes > SHORT_LIST):
            links = np.array(near_links(prints[owner == i]), np.uint64).reshape(-1, 2)
            a.append(links[:, 0])
            b.append(links[:, 1])
        if a:
            yield pa.record_batch([pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)], ["a", "b"])


def link_fingerprints(prints: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links ``a, b`` that connect the distinct values of ``print`` which near pairs connect."""
    spark = prints.sparkSession
    lists, found = prints.select("print", F.lit(0).cast("long").alias("fixed")), []
    masks = [0]
    while masks:
        longer = spark.createDataFrame([(_signed(m), _signed(n)) for m in masks for n in longer_masks(m)], "fixed long, mask long")
        posted = lists.join(F.broadcast(longer), "fixed").select("print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
        sizes = keep(posted.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1"), "simhash-lists")
        members = posted.join(sizes.where(F.col("size") <= longest_list).hint("merge"), ["mask", "key"])
        links = members.groupBy("mask", "key").agg(F.collect_list("print").alias("prints")).select("prints").mapInArrow(_link_lists, "a long, b long")
        found.append(keep(links, "simhash-links"))
        long = sizes.where(F.col("size") > longest_list)
        masks = [r["mask"] & _ALL_BITS for r in long.select("mask").distinct().collect()]  # 20 at most, then 400
        if masks:
            lists = keep(posted.join(long.hint("merge"), ["mask", "key"]).select("print", F.col("mask").alias("fixed")), "simhash-lists")
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    return links


def simhash_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, a row per row of ``docs``.

    Fingerprints at most four bits apart are linked. A component is named by the
    smallest doc_id that links reach, null where none of its documents has an
    id. Null texts and texts without words have the fingerprint 0 and are linked
    like any other.
    """
    prints = keep(docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(_fingerprints, "doc_id long, print long"), "simhash")
    distinct = keep(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("uses")), "simhash")
    linked = connected_components(link_fingerprints(distinct))
    grouped = distinct.join(linked.hint("merge"), F.col("print") == F.col("id"), "left").select(
        "print", "uses", "first", F.coalesce("component", "print").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = keep(grouped.join(lowest.hint("merge"), "component").select("print", "uses", "component_id"), "simhash")
    return common_key_join(prints, named, "print", "uses").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_duplicates(documents(spark, base_dir))
