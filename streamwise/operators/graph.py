"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwise.session import stored

TASK_LINKS = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray, nodes: int) -> np.ndarray:
    """For each of ``nodes`` numbered nodes, the smallest one that links ``a, b`` reach.

    Each pass hangs every group of nodes below a smaller neighbouring group, which
    at least halves the groups that still have neighbours.
    """
    root = np.arange(nodes)
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != root[root]).any():
            root = root[root]


def _stars(links: pa.Table) -> pa.Table:
    """The links ``a, b`` rewritten as one link from each node to the smallest it reaches."""
    n = len(links)
    ends = pa.chunked_array(links["a"].chunks + links["b"].chunks).combine_chunks().dictionary_encode()
    order = pc.array_sort_indices(ends.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    numbers = rank[ends.indices.to_numpy()]
    root = smallest_reachable(numbers[:n], numbers[n:], len(rank))
    below = np.flatnonzero(root != np.arange(len(root)))
    names = ends.dictionary.take(order)
    return pa.table([names.take(pa.array(below)), names.take(pa.array(root[below]))], schema=links.schema)


def _contract(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rewrites links as stars, at most ``most`` and one batch at a time."""
    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= most:
                yield from _stars(pa.Table.from_batches(held)).to_batches()
                held, rows = [], 0
        if rows:
            yield from _stars(pa.Table.from_batches(held)).to_batches()
    return contracted


def _follow_parents(links: DataFrame) -> DataFrame:
    """Links each node to the smallest parent of its own parent, or keeps the link."""
    least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
    return links.join(least, "b", "left").select("a", F.coalesce("low", "b").alias("b"))


def _join_parents(links: DataFrame) -> DataFrame:
    """Links each node and all its parents to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    of_parents = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return of_parents.unionAll(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``id, component`` of every node of the links ``a, b``; a component is named by its smallest id.

    Ids are of any type that Spark orders. Null ends, links of a node with
    itself and repeated links change nothing; a node without another one is not
    in the result.

    Every task first contracts the links it holds into stars, so a table that
    one task can hold is finished by it. Larger ones alternate between two steps
    that attach nodes to smaller ones, about log(n) times. Each step is a plan
    of its own over a written table, with one aggregate that combines before
    the shuffle and one join whose other side has one row for each node.

    Args:
        links: table with columns ``a`` and ``b`` of one type.
        task_links: links that one task holds in memory at a time.
    """
    types = links.select("a", "b").schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    contract = _contract(task_links)
    found = stored(links.select("a", "b").where("a != b").mapInArrow(contract, types), "components")
    before = None
    while True:
        state = found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] < task_links:
            found = stored(found.coalesce(1).mapInArrow(contract, types), "components")
            break
        if state == before:
            break
        before = state
        parents = stored(_follow_parents(found), "components")
        found = stored(_join_parents(parents).distinct(), "components")
    return found.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
        found.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
