"""Feed jobs: landing merges, ledger round trips, topic outputs."""

import os

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from streamwise.operators.landing import merge_batch
from streamwise.plans import feeds, retail
from streamwise.sources.tables import read_table
from tests.compare import diff, rows_of_spark


def test_landing_merge_is_idempotent(spark, scratch, odd_dir):
    feed = read_table(spark, odd_dir, "store_purchases")
    target = os.path.join(scratch, "purchases")
    cols = feeds.LANDING_COLUMNS
    halves = feed.randomSplit([0.5, 0.5], seed=7)
    merge_batch(spark, halves[1], target, cols)
    merge_batch(spark, halves[0], target, cols)
    first = rows_of_spark(spark.read.parquet(target).select(*cols))
    merge_batch(spark, halves[1], target, cols)
    merge_batch(spark, feed, target, cols)
    again = rows_of_spark(spark.read.parquet(target).select(*cols))
    assert not diff(again, first)
    assert len(first) == feed.select("part", "record_offset").distinct().count()


def test_landing_merge_of_odd_batches(spark, scratch):
    def merge(*rows):
        batch = spark.createDataFrame(rows, "part int, record_offset long, item string")
        return merge_batch(spark, batch, f"{scratch}/merged", batch.columns)

    assert merge() == 0 and not os.path.exists(f"{scratch}/merged")
    assert merge((0, 1, "a"), (0, 1, "a"), (0, 2_500_000, None), (1, 1, None)) == 2
    assert merge() == 0
    assert merge((0, 1, "a"), (2, 3, ""), (2, 3, ""), (2, 4, None)) == 2
    assert merge((1, 1, None)) == 1
    found = sorted(map(tuple, spark.read.parquet(f"{scratch}/merged").select("part", "record_offset", "item").collect()))
    assert found == [(0, 1, "a"), (0, 2_500_000, None), (1, 1, None), (2, 3, ""), (2, 4, None)]


def test_landed_rows_are_shuffled_once(spark, scratch, odd_dir, monkeypatch):
    plans = []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (plans.append(
        self._df._jdf.queryExecution().executedPlan().toString()), write(self, *a, **b))[1])
    merge_batch(spark, read_table(spark, odd_dir, "store_purchases"), f"{scratch}/merged", feeds.LANDING_COLUMNS)
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [(1, 1)]
    assert "InMemoryTableScan" not in plans[0]


def test_landing_merge_completes_a_day_that_landed_in_halves(spark, scratch, odd_dir):
    feed = read_table(spark, odd_dir, "store_purchases")
    landed, target = f"{scratch}/store_purchases.parquet", f"{scratch}/merged"
    halves = feed.randomSplit([0.5, 0.5], seed=7)
    halves[0].coalesce(1).write.mode("append").parquet(landed)
    feeds.purchase_landing_merge(spark, scratch, target)
    halves[1].coalesce(1).write.mode("append").parquet(landed)
    got = feeds.purchase_landing_merge(spark, scratch, target)
    want = feed.select("part", "record_offset").distinct().count()
    assert got.count() == want
    assert feeds.purchase_landing_merge(spark, scratch, target).count() == want


def test_ledger_ids_are_new_and_unique(spark, odd_dir):
    appended = feeds.trade_ledger_append(spark, odd_dir)
    existing = read_table(spark, odd_dir, "trade_ledger")
    top = existing.agg(F.max("txn_id")).first()[0]
    assert appended.where(F.col("txn_id") <= top).count() == 0
    assert appended.select("txn_id").distinct().count() == appended.count()
    assert appended.count() == read_table(spark, odd_dir, "stock_trades").select("part", "record_offset").distinct().count()
    assert appended.columns == feeds.LEDGER_COLUMNS


def test_jdbc_ledger_round_trip(spark, odd_dir):
    url = "jdbc:derby:memory:ledger_test;create=true"
    feeds.create_ledger_table(spark, url, string_type="CLOB")
    trades = feeds.distinct_records(read_table(spark, odd_dir, "stock_trades"),
                                    ["symbol", "sector", "industry", "shares", "share_price", "customer_id",
                                     "transaction_timestamp"])
    feeds.append_to_ledger_jdbc(trades, url, batch_size=500)
    n = trades.count()
    back = feeds.read_ledger_jdbc(spark, url, "TRANSACTIONS", 1, n, partitions=4)
    assert back.count() == n
    assert back.select("txn_id").distinct().count() == n
    assert back.where(F.col("txn_id").between(1, 10)).count() == 10
    want = rows_of_spark(feeds.ledger_rows(trades).select("smbl", "shrs", "cstmrid"))
    assert not diff(rows_of_spark(back.select("smbl", "shrs", "cstmrid")), want)


def test_ledger_lookup_pushes_the_range_into_the_scan(spark, odd_dir):
    plan = feeds.trade_ledger_lookup(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "txn_id" in plan


def test_topic_outputs(spark, scratch, odd_dir):
    feeds.run_yelling_text(spark, odd_dir, scratch)
    lines = spark.read.text(os.path.join(scratch, "console")).collect()
    assert lines and all(r.value.startswith("[Yelling-App]: ") for r in lines)
    topics = spark.read.parquet(os.path.join(scratch, "topics"))
    assert topics.select("topic").distinct().collect()[0].topic == "out-topic"
    out = os.path.join(scratch, "ingest")
    feeds.run_json_ingest(spark, odd_dir, out, "purchases")
    good = spark.read.parquet(os.path.join(out, "purchases")).count()
    bad = spark.read.parquet(os.path.join(out, "purchases_quarantine"))
    assert good == feeds.purchase_json_ingest(spark, odd_dir).count()
    assert set(bad.columns) >= {"record_value", "reason"}


def test_partition_by_customer_keeps_a_customer_in_one_bucket(spark, scratch, odd_dir):
    df = retail.partition_by_customer(spark, odd_dir, 8)
    assert df.groupBy("customer_id").agg(F.countDistinct("bucket").alias("b")).where("b > 1").count() == 0
    assert df.where((F.col("bucket") < 0) | (F.col("bucket") >= 8)).count() == 0
    path = os.path.join(scratch, "by_customer")
    retail.write_by_customer(df, path, 8)
    back = spark.read.parquet(path)
    assert back.count() == df.count()


def test_topic_jobs_write_their_outputs(spark, scratch, odd_dir):
    kv = os.path.join(scratch, "kv")
    feeds.run_kv_line_ingest(spark, odd_dir, kv, topics=["a", "b", "a"])
    pairs = spark.read.parquet(os.path.join(kv, "topics"))
    n = feeds.kv_line_ingest(spark, odd_dir).count()
    assert pairs.count() == 2 * n
    assert spark.read.parquet(os.path.join(kv, "quarantine")).count() > 0

    dump = os.path.join(scratch, "dump")
    feeds.run_topic_record_dump(spark, odd_dir, dump)
    assert spark.read.text(dump).count() == feeds.topic_record_dump(spark, odd_dir).count()

    ticks = os.path.join(scratch, "ticks")
    feeds.run_multi_topic_publish(spark, odd_dir, ticks)
    assert spark.read.parquet(ticks).count() == feeds.multi_topic_publish(spark, odd_dir).count()

    out = os.path.join(scratch, "export")
    feeds.run_purchase_json_export(spark, odd_dir, out)
    assert spark.read.parquet(out).count() == feeds.purchase_json_export(spark, odd_dir).count()


def test_file_ledger_takes_each_batch_once(spark, scratch, odd_dir):
    ledger = os.path.join(scratch, "ledger")
    read_table(spark, odd_dir, "trade_ledger").write.parquet(ledger)
    before = rows_of_spark(spark.read.parquet(ledger))
    new = feeds.trade_ledger_append(spark, odd_dir).count()
    for batch in ("first", "second", "second"):
        feeds.run_trade_ledger_append(spark, odd_dir, ledger, batch)
    after = feeds.read_ledger(spark, ledger)
    top = max(r[0] for r in before)
    assert after.count() == len(before) + 2 * new
    assert after.select("txn_id").distinct().count() == after.count()
    assert after.agg(F.max("txn_id")).first()[0] == top + 2 * new
    assert not diff(rows_of_spark(after.where(F.col("txn_id") <= top)), before)


def test_json_decoding_is_strict(spark):
    from streamwise.sources.topics import decode_purchases

    bad = ['{"quantity":1}]', '{"quantity":1}] x', "{'quantity':1}", '{"price":"NaN"}', '{"price":"Infinity"}',
           '{"price":"1d"}', '{"price":"1.5f"}', '{"quantity":"7d"}', '{"quantity":1},{"quantity":2}', "[1]", '{"quantity":1']
    good = ['{"quantity":1}', ' {"price":"2.5e1"} ', "{}", '{"quantity":"-3"}']
    rows = [(0, i, None, v, None) for i, v in enumerate(bad + good)]
    records = spark.createDataFrame(rows, "part int, record_offset long, record_key string, record_value string, record_ts timestamp")
    accepted, rejected = decode_purchases(records)
    assert sorted(r.record_offset for r in rejected.collect()) == list(range(len(bad)))
    assert accepted.count() == len(good)


def test_rejects_are_exactly_the_records_not_decoded(spark, odd_dir):
    from streamwise.plans.reference import reference_sql
    from tests.compare import duck

    con = duck(odd_dir)
    for topic, ref, rejects in [("transactions", "purchase_json_ingest", feeds.purchase_json_rejects),
                                ("stock-transactions", "trade_json_ingest", feeds.trade_json_rejects)]:
        accepted = {tuple(r[:2]) for r in con.execute(reference_sql(ref)).fetchall()}
        every = {tuple(r) for r in con.execute(
            f"SELECT DISTINCT part, record_offset FROM topic_log WHERE topic = '{topic}' AND record_value IS NOT NULL"
        ).fetchall()}
        got = rejects(spark, odd_dir)
        ids = {(r.part, r.record_offset) for r in got.collect()}
        assert ids == every - accepted
        assert got.where(F.col("reason").isNull() | F.col("record_value").isNull()).count() == 0


def test_click_quarantine_complements_valid_clicks(spark, odd_dir):
    valid = {(r.part, r.record_offset) for r in feeds.click_event_normalize(spark, odd_dir).collect()}
    bad = {(r.part, r.record_offset) for r in feeds.click_quarantine(spark, odd_dir).collect()}
    every = {(r.part, r.record_offset) for r in read_table(spark, odd_dir, "click_events").select("part", "record_offset").distinct().collect()}
    assert not (valid & bad) and valid | bad == every


def test_trade_export_then_ingest_gives_back_the_trades(spark, odd_dir):
    from streamwise.sources import topics as T

    docs = feeds.trade_json_export(spark, odd_dir).withColumn("record_key", F.lit(None).cast("string"))
    back, rejects = T.decode_trades(docs)
    assert rejects.count() == 0
    cols = ["part", "record_offset", "symbol", "sector", "industry", "shares", "share_price", "customer_id",
            "transaction_timestamp", "purchase"]
    trades = feeds.distinct_records(read_table(spark, odd_dir, "stock_trades"), cols[2:])
    want = trades.select(*cols)
    assert not diff(rows_of_spark(back.select(*cols)), rows_of_spark(want))


def test_missing_runs_add_up_to_the_audit(spark, scratch, odd_dir):
    feeds.run_feed_delivery_audit(spark, odd_dir, scratch)
    audit = {(r.feed, r.part): r.missing for r in spark.read.parquet(f"{scratch}/audit").collect() if r.missing}
    runs = {}
    for r in spark.read.parquet(f"{scratch}/missing").collect():
        assert r.first_missing <= r.last_missing
        runs[r.feed, r.part] = runs.get((r.feed, r.part), 0) + r.last_missing - r.first_missing + 1
    # The ledger's change feed is searched for gaps but has no row in the audit.
    assert {k: n for k, n in runs.items() if k[0] != "ledger_changes"} == audit
