"""Joins: lookups and a time-bounded (interval) equi-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwise.session import stored


def lookup_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``big`` to a lookup table on equal ``keys`` (nulls never match).

    The lookup side is stored first, so Spark knows its bytes and broadcasts it
    only within ``spark.sql.autoBroadcastJoinThreshold``; ``big`` is then not
    shuffled at all. A larger one takes a merge join, whose hot keys adaptive
    execution splits over tasks.
    """
    return big.join(stored(small, "lookup"), list(keys), how)


def common_key_join(rows: DataFrame, lookup: DataFrame, key: str, uses: str, most: int = 200) -> DataFrame:
    """Inner join of ``rows`` to ``lookup``, which has one row for each of their keys.

    Keys that hold more than one in ``most`` of all rows can't be more than
    ``most``: their part of the lookup is broadcast, so their rows stay where
    they are. All other rows take a merge join, where no key is large.

    Args:
        uses: column of ``lookup`` that tells how many rows have the key; it is
            left out of the result.
    """
    total = lookup.agg(F.sum(uses)).first()[0] or 0
    common = F.col(uses) * most > total
    few, others = F.broadcast(lookup.where(common).drop(uses)), lookup.where(~common).drop(uses)
    return rows.join(few, key).unionByName(rows.join(few.select(key), key, "left_anti").join(others.hint("merge"), key))


def offered_buckets(ts: Column, within_seconds: int) -> Column:
    """Time buckets (of width ``2 * within_seconds``) a right-side row is
    offered to: those of ``ts - within`` and ``ts + within``, one or two."""
    w = int(within_seconds)
    width = F.lit(2 * max(w, 1))
    secs = F.unix_seconds(ts)
    return F.array_distinct(F.array(F.floor((secs - F.lit(w)) / width), F.floor((secs + F.lit(w)) / width)))


def time_bucket(ts: Column, within_seconds: int) -> Column:
    """The bucket (of width ``2 * within_seconds``) holding ``ts``."""
    return F.floor(F.unix_seconds(ts) / F.lit(2 * max(int(within_seconds), 1)))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    within_seconds: int,
) -> DataFrame:
    """Inner join of rows with equal keys whose times differ by at most
    ``within_seconds`` (both bounds inclusive, either side first).

    Left rows fall in time buckets twice the bound wide; a right row is
    offered to the buckets of its time minus and plus the bound (one or two
    buckets), so every matching pair meets in exactly one bucket. The
    equi-join on (key, bucket) spreads a very active key over its time
    buckets instead of one task, and only rows at most one bucket apart are
    compared. Null keys and null times never match.

    ``left`` and ``right`` must not share column names.
    """
    lb, rb = "__sw_lb", "__sw_rb"
    lft = left.withColumn(lb, time_bucket(F.col(left_time), within_seconds))
    rgt = right.withColumn(rb, F.explode(offered_buckets(F.col(right_time), within_seconds)))
    lag_us = F.unix_micros(F.col(right_time)) - F.unix_micros(F.col(left_time))
    cond: Column = (
        (lft[left_key] == rgt[right_key])
        & (lft[lb] == rgt[rb])
        & (F.abs(lag_us) <= F.lit(int(within_seconds) * 1_000_000))
    )
    return lft.join(rgt, cond, "inner").drop(lb, rb)


def interval_anti_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    within_seconds: int,
) -> DataFrame:
    """Left rows that ``interval_join`` with the same arguments pairs with nothing.

    No pairs are built. Time is cut into slots as long as the bound: right rows
    in the slot of a left row are always near it, and of those in the slots
    beside it only the latest and the earliest one matter. So each left row meets
    at most one row. Rows with a null key or time are near nothing.
    """
    us = int(within_seconds) * 1_000_000
    width = max(us, 1)

    def slot(at: Column) -> Column:
        return at - F.pmod(at, F.lit(width))

    def seen_from(step: int, until: Column, since: Column) -> Column:
        return F.struct((F.col("slot") + step * width).alias("slot"), until.alias("until"), since.alias("since"))

    at, always, never = F.unix_micros(right_time), F.lit((1 << 63) - 1), F.lit(None).cast("long")
    offered = F.array(seen_from(0, always, never), seen_from(1, F.col("last") + us, never), seen_from(-1, never, F.col("first") - us))
    near = (
        right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull())
        .groupBy(F.col(right_key).alias("__sw_key"), slot(at).alias("slot"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
        .select("__sw_key", F.explode(offered).alias("o"))
        .groupBy("__sw_key", F.col("o.slot").alias("__sw_slot"))
        .agg(F.max("o.until").alias("__sw_until"), F.min("o.since").alias("__sw_since"))
    )
    at = F.unix_micros(left_time)
    met = F.coalesce(at <= F.col("__sw_until"), F.lit(False)) | F.coalesce(at >= F.col("__sw_since"), F.lit(False))
    same = (F.col(left_key) == F.col("__sw_key")) & (slot(at) == F.col("__sw_slot"))
    return left.join(near, same, "left").where(~met).select(*left.columns)
