"""How text filters interact: what each removes in every order of application.

Every document fails some subset of the filters. The states of a corpus being
filtered are the subsets of filters applied so far, and applying one more is a
step from one subset to the next. Each order of the filters is a path from the
empty subset to the full one. What a step removes depends on its two subsets
alone, so it is counted once, for all paths: a step's weight is the number of
paths that reach its start times the number that leave its end.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamwise.llm.tables import documents

DUPLICATE = "E"
_SPACE = r"[\x20\x09-\x0D]+"


def text_filters() -> dict[str, Column]:
    """Failure conditions on the text and its words, by filter letter.

    A: too short; B: repetitive; C: shouting; D: holds symbols of markup or code.
    """
    words, text = F.col("_words"), F.col("_text")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def path_counts(filters: int) -> tuple[dict[int, int], dict[int, int]]:
    """How many orders reach each subset of filters, and how many lead on from it to the full set."""
    full = (1 << filters) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return reaching, leaving


def _failures(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Number of documents, good and toxic ones by part and the set of filters that they fail.

    The text filters agree on equal texts. So all texts count as copies first,
    summed before the shuffle, and then each distinct text's first document is
    moved from the copies to the originals.
    """
    bits = reduce(Column.__add__, [F.when(c, 1 << i).otherwise(0) for i, c in enumerate(filters.values())])
    copy = 1 << len(filters)
    seen = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("_text")).withColumn(
        "_words", F.array_remove(F.split("_text", _SPACE), "")).select(
        "doc_id", "part", bits.alias("fails"), F.unhex(F.sha2("_text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = seen.join(marks.hint("merge"), "doc_id", "left").na.fill(0, ["good", "toxic"])
    texts = marked.groupBy("digest", "part", "fails").agg(
        F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "good", "toxic")).alias("first"))
    per_text = texts.groupBy("digest", "fails").agg(
        F.collect_list(F.struct("part", "docs", "good", "toxic")).alias("all"), F.min("first").alias("first"))

    def counted(x: Column, fails: Column, docs: Column, times: int) -> Column:
        cells = {"part": x["part"], "fails": fails, "docs": docs, "good": times * x["good"], "toxic": times * x["toxic"]}
        return F.struct(*[(c if name in ("part", "fails") else c.cast("long")).alias(name) for name, c in cells.items()])

    original, copied = F.col("fails"), F.col("fails") + copy
    as_copies = F.transform("all", lambda x: counted(x, copied, x["docs"], 1))
    moved = F.array(counted(F.col("first"), copied, F.lit(-1), -1), counted(F.col("first"), original, F.lit(1), 1))
    rows = per_text.select(F.inline(F.concat(as_copies, moved)))
    return rows.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """What each filter removes at each step of every order, per language.

    One row for each part (language, empty for null), order of the filters and
    step, zeros included: documents kept, removed and redundant (they fail the
    filter but are gone already), those that fail no other filter, good and
    toxic documents lost, and the filter's Shapley sum over all orders.

    A null text is empty. The last filter drops every text that also has a
    smaller doc_id; null ids come last, and of rows that share the smallest id
    one counts as the first. Texts are told apart by SHA-256. Documents without
    a label are neither good nor toxic. An empty table has no parts.

    Args:
        docs: table with doc_id, text and lang.
        labels: table with doc_id, quality and toxic.
        filters: failure conditions by letter, on ``_text`` and ``_words``.
    """
    filters = text_filters() if filters is None else filters
    names = [*filters, DUPLICATE]
    reaching, leaving = path_counts(len(names))
    steps = [(state, f) for state in reaching for f in range(len(names)) if not state >> f & 1]
    orders: dict[tuple[int, int], list[tuple[str, int]]] = {step: [] for step in steps}
    for order in permutations(range(len(names))):
        applied = 0
        for n, f in enumerate(order, 1):
            orders[applied, f].append(("".join(names[i] for i in order), n))
            applied |= 1 << f
    spark = docs.sparkSession
    met = spark.createDataFrame(
        [(fails, state, f, bool(fails >> f & 1), not fails & state, fails == 1 << f) for fails in reaching for state, f in steps],
        "fails int, state int, filter int, failing boolean, present boolean, only boolean")
    paths = spark.createDataFrame(
        [(state, f, reaching[state] * leaving[state | 1 << f], orders[state, f]) for state, f in steps],
        "state int, filter int, paths long, orders array<struct<filter_order:string,step:int>>")

    def total(column: str, where: str) -> Column:
        return F.sum(F.when(F.expr(where), F.col(column)).otherwise(0))

    # Both tables depend on the number of filters alone.
    removed = _failures(docs, labels, filters).join(F.broadcast(met), "fails").groupBy("part", "state", "filter").agg(
        total("docs", "present and not failing").alias("kept"),
        total("docs", "present and failing").alias("removed"),
        total("docs", "failing and not present").alias("redundant"),
        total("docs", "only").alias("unique_fails"),
        total("good", "present and failing").alias("good_lost"),
        total("toxic", "present and failing").alias("toxic_lost")).join(F.broadcast(paths), ["state", "filter"])
    all_orders = F.sum(F.col("paths") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    return removed.withColumn("shapley", all_orders).select("*", F.inline("orders")).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interaction of the text filters over all documents."""
    return audit_filters(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))
