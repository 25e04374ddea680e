"""Feed jobs: topic decoding and encoding, audit lines, ledger I/O, landing.

Query functions return DataFrames; the ``run_*`` functions are the complete
jobs that also write their outputs (tables, quarantine, topics, text).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamwise.functions.time import click_event_time, click_time_problem
from streamwise.operators import retail as R
from streamwise.operators.landing import OFFSET_BLOCK, merge_stream, path_exists
from streamwise.session import new_work_dir, stored
from streamwise.sources import sinks
from streamwise.sources import topics as T
from streamwise.sources.tables import RECORD_ID, arrival, distinct_records, read_table, topic_records
from streamwise.streaming.sources import stream_table

TOPIC_COLUMNS = ("record_key", "record_value", "record_ts")


def _topic(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    return topic_records(read_table(spark, base_dir, "topic_log"), topic, TOPIC_COLUMNS)


# ------------------------------------------------------------------ JSON


def purchase_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed purchases decoded from the raw ``transactions`` topic."""
    rows, _ = T.decode_purchases(_topic(spark, base_dir, "transactions"))
    return rows


def trade_json_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trades decoded from the raw ``stock-transactions`` topic."""
    rows, _ = T.decode_trades(_topic(spark, base_dir, "stock-transactions"))
    return rows


def purchase_json_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the ``transactions`` topic that cannot be decoded, with raw value and reason."""
    _, rejects = T.decode_purchases(_topic(spark, base_dir, "transactions"))
    return rejects


def trade_json_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the ``stock-transactions`` topic that cannot be decoded, with raw value and reason."""
    _, rejects = T.decode_trades(_topic(spark, base_dir, "stock-transactions"))
    return rejects


def run_json_ingest(spark: SparkSession, base_dir: str, out_dir: str, kind: str = "purchases") -> None:
    """Decode a JSON topic into a typed table and a quarantine table of
    rejected records (raw value and reason). The topic is read once."""
    topic, decode = {"purchases": ("transactions", T.decode_purchases), "trades": ("stock-transactions", T.decode_trades)}[kind]
    records = _topic(spark, base_dir, topic).persist()
    try:
        rows, rejects = decode(records)
        rows.write.mode("overwrite").parquet(f"{out_dir}/{kind}")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/{kind}_quarantine")
    finally:
        records.unpersist()


def purchase_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked store purchases encoded as wire JSON, one document per record."""
    p = distinct_records(read_table(spark, base_dir, "store_purchases"), R.PURCHASE_FIELDS)
    return T.encode_purchases(R.masked(p))


def trade_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades encoded as wire JSON for the outbound trades topic, one document per record."""
    cols = ["symbol", "sector", "industry", "shares", "share_price", "customer_id", "transaction_timestamp", "purchase"]
    return T.encode_trades(distinct_records(read_table(spark, base_dir, "stock_trades"), cols))


def run_purchase_json_export(spark: SparkSession, base_dir: str, out_dir: str, topic: str = "transactions") -> None:
    """Write the encoded purchases to an outbound topic, one message per record."""
    docs = purchase_json_export(spark, base_dir)
    sinks.write_topics(docs.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("record_key"), "record_value"), out_dir)


# ------------------------------------------------------------------ text


def topic_record_dump(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit line per raw record of every topic."""
    log = distinct_records(read_table(spark, base_dir, "topic_log"), ["topic", "record_key", "record_value"],
                           ("topic", "part", "record_offset"))
    return T.record_dump(log)


def run_topic_record_dump(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the audit line of every raw record to a text sink."""
    sinks.write_lines(topic_record_dump(spark, base_dir).select("line"), out_dir)


def kv_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """``key:value`` console lines split into key and value."""
    rows, _ = T.split_kv_lines(_topic(spark, base_dir, "console-input"))
    return rows


def run_kv_line_ingest(spark: SparkSession, base_dir: str, out_dir: str, topics: Sequence[str] = ("kv-output",)) -> None:
    """Publish each parsed pair to every target topic; rejected lines go to quarantine."""
    records = _topic(spark, base_dir, "console-input").persist()
    try:
        rows, rejects = T.split_kv_lines(records)
        out = rows.select(F.explode(F.array(*[F.lit(t) for t in dict.fromkeys(topics)])).alias("topic"),
                          F.col("key").alias("record_key"), F.col("value").alias("record_value"))
        sinks.write_topics(out, f"{out_dir}/topics")
        rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        records.unpersist()


def yelling_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The free-text topic with every value upper-cased, keys kept."""
    return T.upper_values(_topic(spark, base_dir, "src-topic"))


def run_yelling_text(spark: SparkSession, base_dir: str, out_dir: str, out_topic: str = "out-topic", label: str = "Yelling-App") -> None:
    """Publish the upper-cased values and print each output record with a label."""
    out = yelling_text(spark, base_dir).select(
        F.lit(out_topic).alias("topic"), "record_key", F.col("value_upper").alias("record_value")
    ).persist()
    try:
        sinks.write_topics(out, f"{out_dir}/topics")
        sinks.write_lines(sinks.labelled_lines(out, label), f"{out_dir}/console")
    finally:
        out.unpersist()


# ---------------------------------------------------------------- clicks


def click_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per click record: symbol, link and the ``{seconds, nanos}`` time."""
    return distinct_records(read_table(spark, base_dir, "click_events"), ["symbol", "link", "timestamp"])


def click_event_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks with their ``{seconds, nanos}`` time as a timestamp."""
    c = click_events(spark, base_dir)
    return c.where(click_time_problem().isNull()).select(
        "part", "record_offset", "symbol", "link", click_event_time().alias("event_time")
    )


def click_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose time is missing or invalid, with the reason."""
    c = click_events(spark, base_dir)
    return c.select("part", "record_offset", "symbol", "link", "timestamp", click_time_problem().alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ----------------------------------------------------------------- ticks


def multi_topic_publish(
    spark: SparkSession, base_dir: str, topics: Sequence[str] = ("stock-ticker-table", "stock-ticker-stream")
) -> DataFrame:
    """Every tick once per distinct target topic."""
    ticks = distinct_records(read_table(spark, base_dir, "ticker_ticks"), ["symbol", "price"])
    targets = F.array(*[F.lit(t) for t in dict.fromkeys(topics)])
    return ticks.select(F.explode(targets).alias("topic"), "part", "record_offset", "symbol", "price")


def run_multi_topic_publish(spark: SparkSession, base_dir: str, out_dir: str,
                            topics: Sequence[str] = ("stock-ticker-table", "stock-ticker-stream")) -> None:
    """Write every tick to each target topic, keyed by symbol, as JSON."""
    rows = multi_topic_publish(spark, base_dir, topics)
    out = rows.select("topic", F.col("symbol").alias("record_key"),
                      F.to_json(F.struct("symbol", "price")).alias("record_value"))
    sinks.write_topics(out, out_dir)


# ---------------------------------------------------------------- ledger

LEDGER_COLUMNS = ["txn_id", "smbl", "sctr", "indsty", "shrs", "shrprc", "cstmrid", "txnts"]


def ledger_rows(trades: DataFrame) -> DataFrame:
    """Trades renamed to ledger columns (keeping ``txn_id`` if present); the
    buy flag is not stored."""
    keep = [F.col("txn_id")] if "txn_id" in trades.columns else []
    return trades.select(
        *keep,
        F.col("symbol").alias("smbl"),
        F.col("sector").alias("sctr"),
        F.col("industry").alias("indsty"),
        F.col("shares").alias("shrs"),
        F.col("share_price").alias("shrprc"),
        F.col("customer_id").alias("cstmrid"),
        F.col("transaction_timestamp").alias("txnts"),
    )


def _numbered(trades: DataFrame, first_id: int) -> DataFrame:
    """``trades`` with ids without gaps from ``first_id`` on, in record order.

    Blocks of offsets are numbered apart, each from the count of the records
    before it, so no task orders more than a block.
    """
    blocks = trades.withColumn("block", F.floor(F.col("record_offset") / F.lit(OFFSET_BLOCK)))
    counts = blocks.groupBy("part", "block").agg(F.count("*").alias("n"))
    # One row per topic partition.
    first = {}
    for part, size in sorted(map(tuple, counts.groupBy("part").agg(F.sum("n")).collect())):
        first[part] = first_id
        first_id += size
    if not first:
        return blocks.withColumn("txn_id", F.lit(None).cast("long"))
    part_start = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])[F.col("part")]
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + part_start).alias("start"))
    place = F.row_number().over(Window.partitionBy("part", "block").orderBy("record_offset")) - 1
    return blocks.withColumn("place", place).join(starts, ["part", "block"]).withColumn(
        "txn_id", (F.col("start") + F.col("place")).cast("long"))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """A file ledger with all appended batches."""
    return spark.read.option("recursiveFileLookup", "true").parquet(ledger_path)


def _appended_rows(spark: SparkSession, base_dir: str, ledger: DataFrame) -> DataFrame:
    cols = ["symbol", "sector", "industry", "shares", "share_price", "customer_id", "transaction_timestamp"]
    trades = distinct_records(read_table(spark, base_dir, "stock_trades"), cols)
    top = int(ledger.agg(F.max("txn_id")).first()[0] or 0)
    return ledger_rows(_numbered(trades, top + 1)).select(*LEDGER_COLUMNS)


def trade_ledger_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger rows appended for every incoming trade record.

    A database assigns ids on insert (see ``append_to_ledger_jdbc``); on a
    file ledger they continue from its greatest id.
    """
    return _appended_rows(spark, base_dir, read_table(spark, base_dir, "trade_ledger"))


def run_trade_ledger_append(spark: SparkSession, base_dir: str, ledger_path: str, batch: str) -> None:
    """Append the incoming trades to a file ledger as the batch of that name.

    Ids continue from the greatest one in the ledger. A batch that the ledger
    holds already is left as it is; one writer appends at a time.
    """
    folder = f"{ledger_path}/appended-{batch}"
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        _appended_rows(spark, base_dir, read_ledger(spark, ledger_path)).write.mode("overwrite").parquet(folder)


def append_to_ledger_jdbc(trades: DataFrame, url: str, table: str = "TRANSACTIONS", batch_size: int = 1000,
                          properties: dict[str, str] | None = None) -> None:
    """Insert trades into a JDBC ledger whose ``TXN_ID`` the database assigns.
    Each task inserts in batches and commits once."""
    rows = ledger_rows(trades).select([F.col(c).alias(c.upper()) for c in LEDGER_COLUMNS[1:]])
    sinks.write_jdbc(rows, url, table, batch_size=batch_size, properties=properties)


def trade_ledger_lookup(spark: SparkSession, base_dir: str, lo: int = 1, hi: int = 1000) -> DataFrame:
    """Ledger rows with ``lo <= txn_id <= hi`` (the range is pushed into the scan)."""
    ledger = read_table(spark, base_dir, "trade_ledger")
    return ledger.where(F.col("txn_id").between(lo, hi)).select(*LEDGER_COLUMNS)


def read_ledger_jdbc(spark: SparkSession, url: str, table: str, lo: int, hi: int, partitions: int = 8,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Ledger rows by id range from a JDBC table, read in ``partitions``
    parallel id slices; the range filter runs in the database."""
    df = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
          .option("partitionColumn", "TXN_ID").option("lowerBound", str(lo)).option("upperBound", str(hi + 1))
          .option("numPartitions", str(partitions)).options(**dict(properties or {})).load())
    out = df.where(F.col("TXN_ID").between(lo, hi))
    return out.select([F.col(c.upper()).alias(c) for c in LEDGER_COLUMNS])


# --------------------------------------------------------------- landing

LANDING_COLUMNS = [
    "part", "record_offset", "customer_id", "first_name", "last_name", "credit_card_number", "item_purchased",
    "department", "employee_id", "quantity", "price", "purchase_date", "zip_code", "store_id", "record_ts",
    "record_key",
]


AUDITED_FEEDS = ("store_purchases", "stock_trades", "ticker_ticks", "click_events", "financial_news", "customer_names", "beer_orders")


def _delivered(spark: SparkSession, base_dir: str, tables: Sequence[str] = AUDITED_FEEDS) -> DataFrame:
    """One row per delivered offset of every feed, with how often it came."""
    feeds = [read_table(spark, base_dir, f).select(F.lit(f).alias("feed"), *RECORD_ID, "record_ts") for f in tables]
    topics = read_table(spark, base_dir, "topic_log").select(F.concat(F.lit("topic_log/"), "topic").alias("feed"), *RECORD_ID, "record_ts")
    rows = reduce(DataFrame.unionByName, [*feeds, topics])
    return rows.groupBy("feed", *RECORD_ID).agg(F.count("*").alias("rows"), F.max("record_ts").alias("record_ts"))


def feed_delivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and partition, how many records came, came again or are missing between the first and the last."""
    first, last = F.min("record_offset"), F.max("record_offset")
    return _delivered(spark, base_dir).groupBy("feed", "part").agg(
        first.alias("first_offset"), last.alias("last_offset"), F.count("*").alias("records"),
        (F.sum("rows") - F.count("*")).alias("copies"), (last - first + 1 - F.count("*")).alias("missing"),
        F.max("record_ts").alias("last_ts"))


def missing_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unbroken run of missing offsets: feed, part, first_missing, last_missing.

    Gaps are sought within blocks of offsets and then between the blocks, so no
    task orders a whole partition of a topic.
    """
    rows = _delivered(spark, base_dir, (*AUDITED_FEEDS, "ledger_changes")).withColumn("block", F.floor(F.col("record_offset") / F.lit(OFFSET_BLOCK)))
    within = Window.partitionBy("feed", "part", "block").orderBy("record_offset")
    between = Window.partitionBy("feed", "part").orderBy("block")
    inner = rows.select("feed", "part", F.col("record_offset").alias("last"), F.lead("record_offset").over(within).alias("next"))
    edges = rows.groupBy("feed", "part", "block").agg(F.min("record_offset").alias("first"), F.max("record_offset").alias("last"))
    outer = edges.select("feed", "part", "last", F.lead("first").over(between).alias("next"))
    return inner.unionByName(outer).where("next > last + 1").selectExpr("feed", "part", "last + 1 as first_missing", "next - 1 as last_missing")


def run_feed_delivery_audit(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the audit and the runs of missing offsets."""
    feed_delivery_audit(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/audit")
    missing_runs(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/missing")


LEDGER_VALUES = ("smbl", "sctr", "indsty", "shrs", "shrprc", "cstmrid", "txnts")


def _ledger_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows beside the last state that the change feed gave them, where they differ."""
    ledger = read_table(spark, base_dir, "trade_ledger").select("txn_id", F.struct(*LEDGER_VALUES).alias("held"))
    feed = read_table(spark, base_dir, "ledger_changes").groupBy("txn_id").agg(F.max_by(F.struct(*LEDGER_VALUES), arrival()).alias("told"))
    status = F.when(F.col("told").isNull(), "lost").when(F.col("held").isNull(), "unknown").otherwise("outdated")
    changed = F.when(status == "outdated", F.array_compact(F.array(*[
        F.when(~F.col(f"held.{c}").eqNullSafe(F.col(f"told.{c}")), F.lit(c)) for c in LEDGER_VALUES]))).otherwise(F.array().cast("array<string>"))
    both = ledger.join(feed, "txn_id", "full").select("txn_id", "held", status.alias("status"), changed.alias("changed_columns"))
    return both.where((F.col("status") != "outdated") | (F.size("changed_columns") > 0))


def ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades that the ledger's change feed lost, left outdated or should not hold."""
    return _ledger_differences(spark, base_dir).select("txn_id", "status", "changed_columns")


def run_ledger_reconciliation(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write the differences, and the ledger rows to send again for lost and outdated trades."""
    found = stored(_ledger_differences(spark, base_dir), "ledger-reconciliation")
    found.drop("held").write.mode("overwrite").parquet(f"{out_dir}/differences")
    found.where("status != 'unknown'").select("txn_id", "held.*").write.mode("overwrite").parquet(f"{out_dir}/resend")


FILES_PER_MERGE = 1_000


def purchase_landing_merge(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge the landed purchase feed into a table keyed by ``(part,
    record_offset)`` and return that table.

    A later call with the same ``target`` merges the files that landed since;
    its progress is kept beside it. ``target`` defaults to a fresh folder below
    the checkpoint root.
    """
    target = target or new_work_dir(spark, "purchase_landing")
    feed = stream_table(spark, base_dir, "store_purchases", max_files_per_trigger=FILES_PER_MERGE)
    merge_stream(feed, target, f"{target}_progress", LANDING_COLUMNS)
    return spark.read.parquet(target).select(*LANDING_COLUMNS)


LEDGER_DDL = (
    "CREATE TABLE {table} (TXN_ID BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, SMBL {s}, "
    "SCTR {s}, INDSTY {s}, SHRS INTEGER, SHRPRC DOUBLE, CSTMRID {s}, TXNTS TIMESTAMP)"
)


def create_ledger_table(spark: SparkSession, url: str, table: str = "TRANSACTIONS", string_type: str = "VARCHAR(255)") -> None:
    """Create the JDBC ledger table with a database-assigned ``TXN_ID`` (one
    DDL statement from the driver; standard SQL identity column).

    ``string_type`` must accept the type Spark's dialect for the database
    binds strings (and nulls) as; for Derby that is ``CLOB``.
    """
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        conn.createStatement().execute(LEDGER_DDL.format(table=table, s=string_type))
    finally:
        conn.close()
