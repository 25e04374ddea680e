"""Idempotent merge of landed batches into a table keyed by record id.

The target is a parquet table partitioned by topic partition (``part``). A
batch is merged by anti-joining it against the target rows of the same
partitions and offset range (partition pruning plus parquet min/max pruning
on ``record_offset``), and appending only unseen records. Replaying a batch,
or merging batches in any order, therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RECORD_ID = ("part", "record_offset")
OFFSET_BLOCK = 1_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _append(rows: DataFrame, target: str) -> None:
    """Append the records of ``rows`` to ``target``, each once.

    Hashed by (partition, block of offsets), so a task holds whole offset blocks,
    never a whole topic partition. Copies of a record meet there too, and one sort
    serves to drop them and to write files by offset, of which later merges prune
    row groups by offset range.
    """
    block_id = ["part", "block", "record_offset"]
    blocks = rows.withColumn("block", F.floor(F.col("record_offset") / F.lit(OFFSET_BLOCK))).repartition("part", "block")
    (blocks.dropDuplicates(block_id).sortWithinPartitions(*block_id).drop("block")
     .write.mode("append").partitionBy("part").parquet(target))


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, columns: Sequence[str]) -> int:
    """Insert the records of ``batch`` that ``target`` does not hold yet.

    Returns the number of partitions (``part`` values) the batch touched.
    """
    batch = batch.select(*columns)
    if batch.first() is None:
        return 0
    if not path_exists(spark, target):
        touched = Observation()
        _append(batch.observe(touched, F.size(F.collect_set(F.struct("part"))).alias("parts")), target)
        return touched.get["parts"]
    # The batch is read twice (its offset ranges, then the merge); it is one
    # landing batch, so caching it is bounded by the batch size.
    batch = batch.persist()
    try:
        # One row per topic partition: the offset range this batch covers.
        ranges = batch.groupBy("part").agg(F.min("record_offset").alias("lo"), F.max("record_offset").alias("hi")).collect()
        cond = None
        for r in ranges:
            c = (F.col("part") == F.lit(r["part"])) & F.col("record_offset").between(r["lo"], r["hi"])
            cond = c if cond is None else cond | c
        held = spark.read.parquet(target).where(cond).select(*RECORD_ID)
        _append(batch.join(held, list(RECORD_ID), "left_anti"), target)
        return len(ranges)
    finally:
        batch.unpersist()


def merge_stream(feed: DataFrame, target: str, checkpoint: str, columns: Sequence[str]) -> None:
    """Merge the files of a streamed feed that are new since the last call.

    ``checkpoint`` records the files already merged. A batch that was
    interrupted is merged again, which changes nothing.
    """
    query = (feed.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda batch, _: merge_batch(batch.sparkSession, batch, target, columns) and None).start())
    query.awaitTermination()
