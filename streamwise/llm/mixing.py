"""Mixing sources of text to target weights.

Every source gets a target number of words from its weight. The rate of a
source, target over present words, says how often its documents are repeated:
each one floor(rate) times, and once more with a probability equal to the
fraction, drawn from a hash of its id so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamwise.llm.tables import documents, keep

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Target words per source, from ``source, source_size, weight``.

    The mix holds ``share`` times all words. A source gets its part by weight,
    but at most ``max_repeats`` times its own size; what it can't take is
    shared among the others by weight until no source is above its limit.
    With one level L, every source gets the lesser of its limit and L x weight.
    L is the largest quotient of open words and open weights over the sources
    in the order in which they fill up. The window sorts one row per source.
    """
    limit = max_repeats * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(everywhere)
    levels = sizes.withColumn("level", (total - before) / open_weight)
    return levels.select(
        "source", "source_size",
        F.least(limit, F.max("level").over(everywhere) * F.col("weight")).alias("target"))


def mix_rates(docs: DataFrame, weights: Column, share: float = 1.5, max_repeats: float = 2.0, seed: int = 11) -> DataFrame:
    """``docs`` with size, source_size, target and copies (how often the mix takes it).

    ``weights`` is a column over one row per source that may use ``source`` and
    ``place``, its place from 0 in code-point order, null last. Texts that are
    null count 0 words; rows with the same doc_id are taken equally often.
    Columns of the same names are replaced.
    """
    added = ("size", "source_size", "target", "copies")
    sized = docs.drop(*added).withColumn("size", word_count("text"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    targets = keep(source_targets(placed.withColumn("weight", weights.cast("double")), share, max_repeats), "mix")
    targets = targets.withColumnRenamed("source", "_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def mix_sources(docs: DataFrame, weights: Column, **options) -> DataFrame:
    """The mix itself: every document of ``docs`` as often as its rate says, columns unchanged."""
    rated = mix_rates(docs.withColumn("_kept", F.struct(*[F.col(c) for c in docs.columns])), weights, **options)
    repeated = rated.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("_kept.*")


def repeating_weights(*weights: float) -> Column:
    """Weights that sources take in turn, by place."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of 150 % takes from each document, sources weighing 3, 1, 2 in turn."""
    rated = mix_rates(documents(spark, base_dir).select("doc_id", "text", "source"), repeating_weights(3, 1, 2))
    return rated.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
