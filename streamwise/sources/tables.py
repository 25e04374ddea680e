"""Landed topic tables.

Each feed lands as one parquet table per topic. Every row carries the record
envelope ``part`` (topic partition), ``record_offset``, ``record_ts`` (broker
time) and usually ``record_key``. Delivery is at-least-once, so a record can be
landed twice; its copies are identical rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("part", "record_offset")
ARRIVAL_ORDER = ("record_ts", "part", "record_offset")


def table_path(base_dir: str, name: str) -> str:
    """Location of the landed table ``name`` below ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(base_dir, name))


def arrival(prefix: str | None = None) -> Column:
    """Arrival order ``(record_ts, part, record_offset)`` as one comparable struct."""
    cols = [F.col(f"{prefix}.{c}" if prefix else c) for c in ARRIVAL_ORDER]
    return F.struct(*cols)


def distinct_records(df: DataFrame, columns: Iterable[str] | None = None, record_id: Sequence[str] = RECORD_ID,
                     where: Column | None = None) -> DataFrame:
    """One row per record: keep ``columns`` (plus the record id) and drop landed copies.

    Copies of a record are identical rows, so dropping duplicate rows of the
    projection equals keeping one row per record id. It is written as
    ``distinct()``, which Spark runs as a hash aggregate keyed on the columns
    (with map-side dedup before the shuffle); ``dropDuplicates(record_id)``
    would keep ``first()`` of each string column, which forces a sort-based
    aggregate that sorts all rows on both sides of the shuffle.

    Projecting first means the shuffle only moves the columns a job needs; it
    is hashed on whole rows, which spreads evenly whatever the skew of
    business keys. ``where`` is applied before the dedup (copies are
    identical, so this is equivalent), where it reaches the parquet scan and
    shrinks the shuffle.
    """
    if where is not None:
        df = df.where(where)
    if columns is not None:
        keep = list(dict.fromkeys([*record_id, *columns]))
        df = df.select(*keep)
    return df.distinct()


def topic_records(df: DataFrame, topic: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Records of one topic from the raw topic log, copies dropped."""
    return distinct_records(df.where(F.col("topic") == F.lit(topic)), columns, ("topic", *RECORD_ID))
