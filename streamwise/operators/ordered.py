"""Per-key scans in order that stay balanced when one key is huge.

Running totals, row numbers, look-back averages and gaps between events are
per-key folds over an order. The direct Spark form,
``Window.partitionBy(key).orderBy(order)``, sends every row of a key to one
task. The feeds here have keys holding a tenth of all rows (a house account,
a hot symbol), so that task would hold a tenth of the table.

``ordered_scan`` keeps the declarative window but partitions it by
``(key, chunk)``:

1. The rows are range-partitioned by key and order, and each partition is a
   chunk. Spark samples the rows to place the borders, so chunks are near
   equal in rows whatever the keys and times are; a large key simply covers
   several chunks. The result is written once, because several steps read it.
2. Keys that lie in more than one chunk are *split*; there is at most one for
   each border between chunks. For each of their chunks, a row count (and the
   sum of each running column) gives the position and the totals it starts from,
   and the last value of each carried column the one that still holds there.
3. For look-back frames, the last ``lookback`` rows before each chunk of a
   split key are copied into it as *halo* rows (a bounded top-k per chunk), so
   frames that reach back across a border see the rows they need.
4. One window over ``(key, chunk)`` computes local positions, local running
   sums and the caller's frames; adding the chunk's start gives the global
   values. Halo rows are then dropped.

All tables that are broadcast have at most two rows per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streamwise.session import materialize

CHUNK_COLUMN = "__sw_chunk"

_CHUNK = CHUNK_COLUMN
_HALO = "__sw_halo"
_SPLIT = "__sw_split"
_START = "__sw_start"
_CNT = "__sw_cnt"
_LOCAL_N = "__sw_local_n"


def _join_on_key(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``right`` (a row or two per chunk) on null-safe equal ``cols``,
    keeping one copy of them."""
    renamed = right.withColumnsRenamed({c: f"__sw_on{i}" for i, c in enumerate(cols)})
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__sw_on{i}")) for i, c in enumerate(cols)])
    return left.join(F.broadcast(renamed), cond, how).drop(*[f"__sw_on{i}" for i in range(len(cols))])


def ordered_scan(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    position: str | None = "seq_n",
    running: Mapping[str, Column] | None = None,
    carried: Mapping[str, Column] | None = None,
    frames: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
    lookback: int = 0,
    chunks: int | None = None,
    keep_chunk: bool = False,
) -> DataFrame:
    """Add per-key positions, running sums and look-back frames to ``df``.

    Args:
        df: input rows; ``order`` must be unique within ``key``.
        key: grouping columns (null is a key value of its own).
        order: sort columns within a key, ascending with nulls first.
        position: name of the 1-based position column, or None.
        running: output name -> numeric expression; adds the inclusive
            running sum of each expression within the key.
        carried: output name -> expression; adds its last non-null value
            within the key, up to and including the row.
        frames: given the window spec (partitioned by key and chunk, ordered
            by ``order``), returns output name -> window expression. Frames
            may reach back at most ``lookback`` rows.
        lookback: how many earlier rows ``frames`` needs.
        chunks: number of chunks; by default ``spark.sql.shuffle.partitions``,
            fewer where adaptive execution joins small ones.
        keep_chunk: keep the chunk column, which grows with the order within a
            key (the output stays partitioned by ``key`` plus the chunk, which
            a follow-up window can reuse without another exchange).
    """
    key = list(key)
    order = list(order)
    running = dict(running or {})
    carried = dict(carried or {})
    sums, lasts = range(len(running)), range(len(carried))

    # 1. Chunks: contiguous runs of the rows in key and order.
    ranged = df.repartitionByRange(*([chunks] if chunks else []), *key, *order)
    rows = materialize(ranged.withColumn(_CHUNK, F.spark_partition_id()))

    # 2. Split keys, and the position and totals that each of their chunks starts from.
    split = materialize(
        rows.groupBy(*key)
        .agg(F.min(_CHUNK).alias("__sw_first"), F.max(_CHUNK).alias("__sw_last"))
        .where("__sw_first < __sw_last")
        .select(*key, F.lit(True).alias(_SPLIT))
    )
    of_split = _join_on_key(rows, split, key, "inner").drop(_SPLIT)
    by_chunk = Window.partitionBy(*key).orderBy(_CHUNK)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        of_split.groupBy(*key, _CHUNK)
        .agg(
            F.count(F.lit(1)).alias(_CNT),
            *[F.sum(expr).alias(f"__sw_csum_{i}") for i, expr in enumerate(running.values())],
            *[F.max_by(expr, F.when(expr.isNotNull(), F.struct(*order))).alias(f"__sw_clast_{i}") for i, expr in enumerate(carried.values())],
        )
        .select(
            *key, _CHUNK, _CNT,
            (F.coalesce(F.sum(_CNT).over(before), F.lit(0)) + F.lit(1)).alias(_START),
            *[F.coalesce(F.sum(f"__sw_csum_{i}").over(before), F.lit(0)).alias(f"__sw_off_{i}") for i in sums],
            *[F.last(f"__sw_clast_{i}", ignorenulls=True).over(before).alias(f"__sw_held_{i}") for i in lasts],
        )
    )
    if lookback > 0:
        # Later chunks that start within `lookback` rows after this one ends
        # (usually one).
        following = F.collect_list(F.struct(F.col(_CHUNK).alias("c"), F.col(_START).alias("s"))).over(
            by_chunk.rowsBetween(1, lookback))
        reach = F.col(_START) + F.col(_CNT) - F.lit(1) + F.lit(lookback)
        counted = counted.withColumn("__sw_next", F.filter(following, lambda x: x["s"] <= reach))
    starts = materialize(counted)

    # 3. Halo rows: the last `lookback` rows before each chunk of a split key.
    rows = rows.withColumn(_HALO, F.lit(False))
    if lookback > 0:
        latest = Window.partitionBy(*key, _CHUNK).orderBy(*[F.col(c).desc_nulls_last() for c in order])
        tails = of_split.withColumn("__sw_r", F.row_number().over(latest)).where(F.col("__sw_r") <= F.lit(lookback))
        placed = _join_on_key(tails, starts.select(*key, _CHUNK, _START, _CNT, "__sw_next"), [*key, _CHUNK])
        n_expr = F.col(_START) + F.col(_CNT) - F.col("__sw_r")
        reached = F.filter(F.col("__sw_next"), lambda x: x["s"] <= n_expr + F.lit(lookback))
        halo = placed.withColumn("__sw_target", F.explode(reached)).withColumns(
            {_CHUNK: F.col("__sw_target.c"), _HALO: F.lit(True)})
        rows = rows.unionByName(halo.select(*rows.columns))

    # 4. One window over (key, chunk).
    w = Window.partitionBy(*key, _CHUNK).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    own = ~F.col(_HALO)
    cols = {_LOCAL_N: F.sum(F.when(own, F.lit(1)).otherwise(F.lit(0))).over(upto)}
    for i, expr in enumerate(running.values()):
        cols[f"__sw_loc_{i}"] = F.sum(F.when(own, expr)).over(upto)
    for i, expr in enumerate(carried.values()):
        cols[f"__sw_last_{i}"] = F.last(F.when(own, expr), ignorenulls=True).over(upto)
    if frames is not None:
        cols.update(frames(w))
    out = rows.withColumns(cols).where(own)
    kept = [*[f"__sw_off_{i}" for i in sums], *[f"__sw_held_{i}" for i in lasts]]
    out = _join_on_key(out, starts.select(*key, _CHUNK, _START, *kept), [*key, _CHUNK])
    final = {}
    if position:
        final[position] = (F.coalesce(F.col(_START), F.lit(1)) - F.lit(1) + F.col(_LOCAL_N)).cast("long")
    for i, name in enumerate(running):
        final[name] = F.coalesce(F.col(f"__sw_off_{i}"), F.lit(0)) + F.coalesce(F.col(f"__sw_loc_{i}"), F.lit(0))
    for i, name in enumerate(carried):
        final[name] = F.coalesce(F.col(f"__sw_last_{i}"), F.col(f"__sw_held_{i}"))
    added = [_HALO, _START, _LOCAL_N, *kept, *[f"__sw_loc_{i}" for i in sums], *[f"__sw_last_{i}" for i in lasts]]
    return out.withColumns(final).drop(*added, *([] if keep_chunk else [_CHUNK]))
