"""The chunked per-key scan equals a plain per-key window, whatever the
number of chunks and the partitioning (large keys are split over chunks)."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamwise.operators import market as M
from streamwise.operators import retail as R
from streamwise.operators.ordered import CHUNK_COLUMN, ordered_scan
from streamwise.plans import market, retail
from tests.compare import diff, rows_of_spark


def _plain_running(df, key, order, value):
    w = Window.partitionBy(key).orderBy(*order)
    return df.select(
        "part", "record_offset",
        F.row_number().over(w).alias("n"),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lag(value, 3).over(w).alias("lag3"),
    )


@pytest.mark.parametrize("chunks", [200, 20, 2])
def test_positions_running_sums_and_lookback(spark, odd_dir, chunks):
    p = retail.purchases(spark, odd_dir, ["customer_id", "price", "quantity"]).withColumn(
        "pts", F.col("price").cast("long"))
    order = ["record_ts", "part", "record_offset"]
    want = rows_of_spark(_plain_running(p, "customer_id", order, "pts"))
    got = ordered_scan(
        p, ["customer_id"], order, position="n", running={"total": F.col("pts")},
        frames=lambda w: {"lag3": F.lag("pts", 3).over(w)}, lookback=3, chunks=chunks,
    ).select("part", "record_offset", "n", "total", "lag3")
    assert not diff(rows_of_spark(got), want)


def test_loyalty_rewards_do_not_depend_on_chunking(spark, odd_dir):
    a = rows_of_spark(retail.loyalty_rewards(spark, odd_dir))
    b = rows_of_spark(retail.loyalty_rewards(spark, odd_dir, chunks=40))
    assert not diff(b, a)


def test_stock_performance_does_not_depend_on_chunking(spark, odd_dir):
    a = rows_of_spark(market.stock_performance(spark, odd_dir))
    b = rows_of_spark(market.stock_performance(spark, odd_dir, chunks=40))
    assert not diff(b, a)


def test_sessions_do_not_depend_on_chunking(spark, odd_dir):
    a = rows_of_spark(market.customer_session_totals(spark, odd_dir))
    b = rows_of_spark(market.customer_session_totals(spark, odd_dir, chunks=40))
    assert not diff(b, a)


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    t = market.trades(spark, odd_dir)
    a = rows_of_spark(M.share_volume_by_symbol(t))
    b = rows_of_spark(M.share_volume_by_symbol(t.repartition(3)))
    assert not diff(b, a)
    p = retail.purchases(spark, odd_dir)
    a = rows_of_spark(R.running_rewards(p, chunks=40))
    b = rows_of_spark(R.running_rewards(p.repartition(5), chunks=40))
    assert not diff(b, a)


def test_final_total_equals_sum_of_points(spark, odd_dir):
    out = retail.loyalty_rewards(spark, odd_dir, chunks=40)
    ts = retail.purchases(spark, odd_dir, []).select("part", "record_offset", "record_ts")
    lasts = out.join(ts, ["part", "record_offset"]).groupBy("customer_key").agg(
        F.max_by("total_reward_points", F.struct("record_ts", "part", "record_offset")).alias("t"),
        F.sum("current_reward_points").alias("s"))
    assert lasts.where("t != s").count() == 0


@pytest.mark.parametrize("chunks", [20, 1])
def test_null_keys_and_null_times_follow_window_order(spark, chunks):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(40):
        key = None if i % 7 == 0 else ("hot" if i % 2 else "cold")
        ts = None if i % 5 == 0 else t0 + dt.timedelta(minutes=i)
        rows.append((key, ts, i, float(i)))
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq bigint, v double")
    w = Window.partitionBy("k").orderBy("ts", "seq")
    want = rows_of_spark(df.select(
        "seq", F.row_number().over(w).alias("n"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lag("v", 2).over(w).alias("lag2")))
    got = ordered_scan(df, ["k"], ["ts", "seq"], position="n", running={"total": F.col("v")},
                       frames=lambda ww: {"lag2": F.lag("v", 2).over(ww)}, lookback=2, chunks=chunks)
    assert not diff(rows_of_spark(got.select("seq", "n", "total", "lag2")), want)


def test_an_outlying_time_does_not_unbalance_chunks(spark):
    rows = spark.range(20_001).select(
        F.lit("hot").alias("k"),
        F.when(F.col("id") == 0, F.lit("1970-01-01").cast("timestamp"))
        .otherwise(F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id"))).alias("ts"), "id")
    out = ordered_scan(rows, ["k"], ["ts", "id"], position="n", chunks=20, keep_chunk=True)
    assert out.where("n != id + 1").count() == 0
    sizes = [r["count"] for r in out.groupBy(CHUNK_COLUMN).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 2_000
