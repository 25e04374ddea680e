"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree splits a node along its widest dimension at the weighted median (or
the quantile that fits an odd number of shards) until every leaf holds the
bytes of one shard. A cut is found from histograms: each pass adds up the
bytes of at most ``BINS`` value ranges per node and looks closer at the range
in which the cut lies. Only that one range per node reaches the driver, so what
it holds depends on the number of shards alone. The rows are written anew after
each level of the tree, and no pass repeats the levels above it.

Rows with equal values are told apart by a hash of the text and then by one of
the row's id, so copies of a text share a shard unless a cut must divide them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamwise.llm.tables import documents, keep

BINS = 1024
SLOT_CHUNKS = 64
KEY_END = (1 << 32) - 1


def _small_table(rows: DataFrame, columns: str, values: list[tuple]) -> DataFrame:
    """A broadcast table of one row per tree node."""
    cells = ", ".join("(" + ", ".join(f"{int(v)}L" for v in row) + ")" for row in values)
    return F.broadcast(rows.sparkSession.sql(f"SELECT * FROM VALUES {cells} AS nodes({columns})"))


def _key(dims: list[str], level: Column) -> Column:
    """The value a node is cut by: its dimension, then the text's hash, then the row's."""
    dim = F.coalesce(*[F.when(F.col("dim") == i, F.col(d)) for i, d in enumerate(dims)])
    return F.when(level == 0, dim).when(level == 1, F.col("text_key")).otherwise(F.col("row_key"))


def _find_cuts(rows: DataFrame, dims: list[str], nodes: dict[int, dict], tolerance: float) -> dict[int, tuple]:
    """For each node the largest (value, text hash, row hash) that stays on the left.

    A node holds ``dim``, ``want`` (bytes on the left), and ``low``, ``high`` of
    the dimension. Its search narrows one key after the other; a found cut is
    padded so that all rows with the last resolved value fall on one side.
    """
    searched = {n: x | {"done": ()} for n, x in nodes.items()}
    cuts: dict[int, tuple] = {}
    while searched:
        table = _small_table(rows, "shard, want, dim, level, low, high, first, second", [
            (n, x["want"], x["dim"], len(x["done"]), x["low"], x["high"], *(*x["done"], 0, 0)[:2]) for n, x in searched.items()])
        level = F.col("level")
        at = rows.join(table, "shard").withColumn("v", _key(dims, level)).where(
            F.col("v").between(F.col("low"), F.col("high"))
            & ((level < 1) | (_key(dims, F.lit(0)) == F.col("first")))
            & ((level < 2) | (F.col("text_key") == F.col("second"))))
        width = F.col("high") - F.col("low") + 1
        bins = at.groupBy("shard", "want", F.floor((F.col("v") - F.col("low")) * BINS / width).alias("bin")).agg(
            F.sum("size").alias("bytes"), F.min("v").alias("low"), F.max("v").alias("high"))
        upto = bins.withColumn("before", F.sum("bytes").over(Window.partitionBy("shard").orderBy("bin")) - F.col("bytes"))
        crossed = upto.where("before + bytes >= want").groupBy("shard").agg(F.min(F.struct("bin", "before", "bytes", "low", "high")).alias("at"))
        for r in crossed.select("shard", "at.*").collect():
            n = r["shard"]
            x = searched[n]
            x["want"] -= r["before"]
            resolved = r["low"] == r["high"]
            if r["bytes"] <= tolerance or resolved and len(x["done"]) == 2:
                # Small enough to stay whole, on the side that it unbalances less.
                stays = r["high"] if x["want"] * 2 >= r["bytes"] else r["low"] - 1
                cuts[n] = (*x["done"], stays, KEY_END, KEY_END)[:3]
                del searched[n]
            elif resolved:
                x |= {"done": (*x["done"], r["low"]), "low": 0, "high": KEY_END}
            else:
                x |= {"low": r["low"], "high": r["high"]}
    return cuts


def assign_shards(rows: DataFrame, shards: int, dims: list[str], tolerance: float = 0.002) -> DataFrame:
    """``rows`` with ``shard`` from 0, near-equal in the sum of ``size``.

    ``dims`` name long columns from 0 to 2^32 - 1, ``text_key`` and ``row_key``
    are hashes in the same range. ``tolerance`` is the part of a shard's bytes
    within which a cut may miss its quantile; a single row can miss by more.
    """
    rows = rows.withColumn("shard", F.lit(0).cast("long"))
    counts = {0: shards}
    spread: list[int] = []
    while any(k > 1 for k in counts.values()):
        ranges = [f(d).alias(f"{f.__name__}_{d}") for d in dims for f in (F.min, F.max)]
        nodes = {}
        for r in rows.groupBy("shard").agg(F.sum("size").alias("bytes"), *ranges).collect():
            widths = [r[f"max_{d}"] - r[f"min_{d}"] for d in dims]
            spread = spread or [max(1, w) for w in widths]
            if (k := counts[r["shard"]]) > 1:
                dim = max(range(len(dims)), key=lambda i: widths[i] / spread[i])
                nodes[r["shard"]] = {"dim": dim, "want": r["bytes"] * (k // 2) // k, "one": r["bytes"] / k,
                                     "low": r[f"min_{dims[dim]}"], "high": r[f"max_{dims[dim]}"]}
        if not nodes:
            break
        cuts = _find_cuts(rows, dims, nodes, tolerance * min(x["one"] for x in nodes.values()))
        table = _small_table(rows, "shard, dim, right, first, second, third", [
            (n, nodes[n]["dim"], n + counts[n] // 2, *cut) for n, cut in cuts.items()])
        value, text, row = _key(dims, F.lit(0)), F.col("text_key"), F.col("row_key")
        after = (value > F.col("first")) | (value == F.col("first")) & (
            (text > F.col("second")) | (text == F.col("second")) & (row > F.col("third")))
        rows = keep(rows.join(table, "shard", "left").withColumn(
            "shard", F.when(after, F.col("right")).otherwise(F.col("shard"))).drop("dim", "right", "first", "second", "third"), "shards")
        counts = {m: c for n, k in counts.items() for m, c in (((n, k // 2), (n + k // 2, k - k // 2)) if k > 1 else ((n, 1),))}
    return rows.withColumn("shard", F.col("shard").cast("int"))


def number_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 in every shard.

    Each shard is numbered in chunks, so that no task sorts a whole shard.
    """
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64("row_key", "doc_id"), F.lit(SLOT_CHUNKS)).cast("int"))
    counts = chunked.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_key")) - 1
    # SLOT_CHUNKS rows per shard.
    return chunked.withColumn("place", place).join(F.broadcast(starts), ["shard", "chunk"]).withColumn(
        "slot", (F.col("start") + F.col("place")).cast("long")).drop("chunk", "place", "start")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """Shard and slot per document: doc_id, size, text_crc32, shard, slot.

    The size is the text's UTF-8 bytes (null: none) plus 16. The tree's
    dimensions are the size on a logarithmic scale and, where ``docs`` has them,
    the language and the source by their hashes: a shard holds few languages and
    sources and texts of similar length. Null is a language or source of its own.
    Without ``shards``, there are as many as hold ``target_bytes`` each.
    """
    text = F.coalesce("text", F.lit(""))
    labels = {f"{name}_place": F.shiftrightunsigned(F.xxhash64(name), 32) for name in ("lang", "source") if name in docs.columns}
    size = (F.octet_length(text) + 16).cast("long")
    rows = keep(docs.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        *[place.alias(name) for name, place in labels.items()],
        F.floor(F.log2(size.cast("double")) * (1 << 26)).alias("scale"),
        F.shiftrightunsigned(F.xxhash64(text), 32).alias("text_key"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("row")), 32).alias("row_key"),
    ), "shards")
    if shards is None:
        shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    return number_slots(assign_shards(rows, shards, [*labels, "scale"])).select(
        "doc_id", "size", "text_crc32", "shard", "slot")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    placed = shard_documents(documents(spark, base_dir), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
