"""Sinks: topic outputs, labelled console lines, audit text, JDBC tables.

Offline, a topic is a folder of parquet files partitioned by ``topic`` with
``record_key`` and ``record_value`` columns. With the Kafka connector on the
classpath, ``write_topics(..., fmt="kafka")`` writes the same rows to brokers
(``kafka.*`` options carry acks, retries and compression settings).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamwise.functions.text import labelled_line


def write_topics(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write ``topic, record_key, record_value`` rows, one message per row.

    Parquet output is partitioned by topic. For Kafka, ``path`` is ignored
    and ``options`` must name the brokers (``kafka.bootstrap.servers``).
    """
    out = df.select(F.col("topic"), F.col("record_key"), F.col("record_value"))
    if fmt == "kafka":
        (out.select("topic", F.col("record_key").alias("key"), F.col("record_value").alias("value"))
         .write.format("kafka").options(**dict(options or {})).save())
        return
    out.write.mode(mode).partitionBy("topic").format(fmt).options(**dict(options or {})).save(path)


def labelled_lines(df: DataFrame, label: str, key: str = "record_key", value: str = "record_value") -> DataFrame:
    """Each record rendered as ``[label]: key, value``."""
    return df.select(labelled_line(label, key, value).alias("line"))


def write_lines(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Write a one-column text DataFrame as text files (the console of a
    cluster job: every task writes its own lines, nothing goes through the driver)."""
    lines.write.mode(mode).text(path)


def write_jdbc(df: DataFrame, url: str, table: str, *, batch_size: int = 1000, properties: Mapping[str, str] | None = None,
               column_types: str | None = None) -> None:
    """Append rows to a JDBC table. Each task inserts its rows in batches of
    ``batch_size`` inside one transaction, committed once at its end."""
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    writer = df.write.mode("append").options(**props)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table)


def peek(df: DataFrame, name: str):
    """Pass rows through unchanged while counting them.

    Returns the observed DataFrame and, for a batch DataFrame, an
    ``Observation`` whose ``get`` holds ``{"rows": n}`` once an action has
    run. For a stream the second value is None and the count arrives in each
    micro-batch's progress event under ``observedMetrics[name]``.
    """
    from pyspark.sql import Observation

    count = F.count(F.lit(1)).alias("rows")
    if df.isStreaming:
        return df.observe(name, count), None
    obs = Observation(name)
    return df.observe(obs, count), obs


def with_key(df: DataFrame, key) -> DataFrame:
    """Set the record key from the value (a column or expression); a
    composite key is written as JSON."""
    if isinstance(key, (list, tuple)):
        key = F.to_json(F.struct(*[F.col(k) if isinstance(k, str) else k for k in key]))
    elif isinstance(key, str):
        key = F.col(key)
    return df.withColumn("record_key", key.cast("string"))
