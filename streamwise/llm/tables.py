"""The text tables and the intermediate tables of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.session import new_work_dir


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def rank_of_id(name: str) -> Column:
    """An id to join by that is never null: null ids are the smallest."""
    return F.coalesce(name, F.lit(-(1 << 63)))


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, fixes the rows for all later steps and tells Spark the
    table's true size. The folder is shared, so lost executors lose nothing;
    it may be emptied once the job's result is written.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
