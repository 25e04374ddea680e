"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a long string of bits, the sides of random
hyperplanes it lies on, and keeps the strings in a sorted array. A query goes
down each tree to the vectors that share its longest prefix. It then ascends in
all trees at once, one bit at a time, until the shared prefixes cover enough
candidates; only those are compared exactly.

The vectors are dealt into blocks, each with a forest of its own, and blocks of
queries meet every block of vectors. No task holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 40
BITS = 24
BLOCK_ROWS = 8_192
QUERY_ROWS = 4_096
# Summed length of the prefix ranges at which the ascent ends, over the rows of
# a block. Vectors without near neighbours need about this much for a recall
# over 0.9 of the nearest 20.
CANDIDATE_SHARE = 1.0
# Different vectors per wanted neighbour that the ranges must hold besides, as
# far as the block has them. Copies of a query fill the ranges of all trees.
SPARE = 20


def hash_strings(vectors: np.ndarray, trees: int = TREES, bits: int = BITS) -> np.ndarray:
    """One bit string per tree and vector, as integers; the first bit is the highest."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], trees * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), trees, bits)
    return (sides @ (1 << np.arange(bits - 1, -1, -1))).T.astype(np.int64)


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        strings = hash_strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def candidates(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's place and the positions of the vectors to compare it with."""
        least = SPARE * k
        wanted = max(share * len(self.ids), least)
        strings = hash_strings(queries)
        going = np.arange(len(queries))
        for depth in range(BITS if len(self.ids) > least else 0, -1, -1):
            rest = BITS - depth
            first = strings[:, going] >> rest << rest
            a = np.stack([np.searchsorted(s, f) for s, f in zip(self.strings, first)])
            b = np.stack([np.searchsorted(s, f) for s, f in zip(self.strings, first + (1 << rest))])
            done = np.zeros(len(going), bool)
            for j in np.flatnonzero(((b - a).sum(axis=0) >= wanted) | (depth == 0)):
                chosen = np.zeros(len(self.ids), bool)
                for order, low, high in zip(self.order, a[:, j], b[:, j]):
                    chosen[order[low:high]] = True
                at = np.flatnonzero(chosen & (self.ids != query_ids[going[j]]))
                # The ranges of different trees overlap, so their sum alone says little in a small block.
                if len(at) >= least or depth == 0:
                    done[j] = True
                    yield going[j], at
            going = going[~done]
            if not len(going):
                break

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float = CANDIDATE_SHARE) -> list[tuple]:
        """(query, vector, inner product) of the k best candidates of each query."""
        found = []
        for i, at in self.candidates(query_ids, queries, k, share):
            query_id, query = query_ids[i], queries[i]
            scores = self.vectors[at] @ query
            if len(at) > k:
                near = scores >= np.partition(scores, -k)[-k] - 1e-9
                at = at[near]
            # Row sums in a fixed order, so that equal vectors get equal scores.
            scores = (self.vectors[at] * query).sum(axis=1)
            best = np.lexsort((self.ids[at], -scores))[:k]
            found += zip([query_id] * len(best), self.ids[at[best]], scores[best])
        return found


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1).astype(np.float64)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = CANDIDATE_SHARE) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest vectors found for each query.

    Both tables have ``vec_id`` and ``vector`` (array of numbers of one length).
    The nearest have the largest inner product, ties go to the smaller vec_id;
    a vector is no neighbour of its own id. Vectors that are null, zero or hold
    null or non-finite numbers take no part.
    """

    def usable(df: DataFrame) -> DataFrame:
        cast = df.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return cast.where(finite & F.exists("vector", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and asked.num_rows:
            forest = PrefixForest(block["vec_id"].to_numpy(), _matrix(block))
            found = forest.search(asked["vec_id"].to_numpy(), _matrix(asked), k, share)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    left = dealt(vectors, "block", blocks, "asked", query_blocks).groupBy("block", "asked")
    right = dealt(queries, "asked", query_blocks, "block", blocks).groupBy("block", "asked")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
