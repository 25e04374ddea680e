"""Complete batch jobs that write their outputs.

The query functions in ``plans.retail`` and ``plans.market`` return
DataFrames; these jobs run them and write every output the job has: topic
outputs (``topic, record_key, record_value`` rows, see
``sources.sinks.write_topics``), labelled console lines, audit and
quarantine tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.functions.text import labelled_line
from streamwise.operators import retail as R
from streamwise.plans import market, retail
from streamwise.session import materialize
from streamwise.sources import sinks
from streamwise.sources.tables import arrival, read_table
from streamwise.functions.time import WIRE_DATE_FORMAT
from streamwise.sources.topics import purchase_json


def _message(topic: str, key: Column, value: Column) -> Column:
    return F.struct(F.lit(topic).alias("topic"), key.cast("string").alias("record_key"), value.alias("record_value"))


def _publish(messages: DataFrame, out_dir: str) -> None:
    """Write topic messages and one labelled console line per message (the
    label is the topic), reading the messages once."""
    messages = materialize(messages)
    sinks.write_topics(messages, f"{out_dir}/topics")
    lines = messages.select(F.format_string("[%s]: %s, %s", "topic", "record_key", "record_value").alias("line"))
    sinks.write_lines(lines, f"{out_dir}/console")


def _pattern_json(item: str, date: str, amount: Column) -> Column:
    """Value of the ``patterns`` topic."""
    return F.to_json(F.struct(F.col("zip_code").alias("zipCode"), F.col(item).alias("item"), F.col(date).alias("date"),
                              amount.alias("amount")), {"timestampFormat": WIRE_DATE_FORMAT, "timeZone": "UTC"})


def _reward_json(key: Column, purchase_total: Column, points: Column, total_points: Column) -> Column:
    """Value of the ``rewards`` topic."""
    return F.to_json(F.struct(key.alias("customerId"), purchase_total.alias("purchaseTotal"),
                              total_points.alias("totalRewardPoints"), points.alias("currentRewardPoints"),
                              F.lit(0).alias("daysFromLastPurchase")))


def retail_fan_out_messages(purchases: DataFrame) -> DataFrame:
    """One pass over purchases: masked purchase, pattern and reward messages.

    Every purchase becomes three messages (``purchases``, ``patterns``,
    ``rewards``) with JSON values, built by one projection and ``inline``, so
    the feed is scanned once however many outputs there are. Works on batch
    and streaming DataFrames.
    """
    m = R.masked(purchases)
    amount = R.purchase_amount()
    pattern = _pattern_json("item_purchased", "purchase_date", amount)
    reward = _reward_json(R.reward_key(), amount, R.points(amount), R.points(amount))
    return m.select(F.inline(F.array(
        _message("purchases", F.lit(None), purchase_json()),
        _message("patterns", F.lit(None), pattern),
        _message("rewards", F.lit(None), reward),
    )))


def run_retail_fan_out(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Mask cards, then write masked purchases, patterns and rewards to their
    outputs and print each message with its output's label."""
    _publish(retail_fan_out_messages(retail.purchases(spark, base_dir)), out_dir)


def loyalty_messages(masked: DataFrame) -> DataFrame:
    """Masked purchases keyed by customer and purchase patterns, as messages of their topics."""
    pattern = _pattern_json("item_purchased", "purchase_date", R.purchase_amount())
    messages = F.array(_message("customer_transactions", F.col("customer_id"), purchase_json()), _message("patterns", F.col("record_key"), pattern))
    return masked.select("part", "record_offset", F.inline(messages)).select("topic", "part", "record_offset", "record_key", "record_value")


def reward_messages(rewards: DataFrame) -> DataFrame:
    """Reward rows with running totals as messages that keep the record's own key."""
    value = _reward_json(*map(F.col, ("customer_key", "purchase_total", "current_reward_points", "total_reward_points")))
    return rewards.select(F.lit("rewards").alias("topic"), "part", "record_offset", "record_key", value.alias("record_value"))


def run_loyalty(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Patterns and running reward rows (keyed by name) to their outputs.
    Both topics hold the same documents as those of the fan-out, but here the
    total points accumulate per key. Cards are masked first."""
    p = R.masked(retail.purchases(spark, base_dir))
    patterns = R.patterns(p).select(_message("patterns", F.lit(None), _pattern_json(
        "item", "date", F.col("amount"))).alias("m")).select("m.*")
    rewards = R.running_rewards(p).select(_message("rewards", F.col("customer_key"), _reward_json(
        *map(F.col, ("customer_key", "purchase_total", "current_reward_points", "total_reward_points")))).alias("m")).select("m.*")
    _publish(patterns.unionByName(rewards), out_dir)


def run_correlation(spark: SparkSession, base_dir: str, out_dir: str, label: str = "shopping pattern") -> None:
    """Correlated purchases written to a table and printed with a label."""
    pairs = materialize(retail.coffee_electronics_correlation(spark, base_dir))
    pairs.write.mode("overwrite").parquet(f"{out_dir}/pairs")
    sinks.write_lines(pairs.select(labelled_line(label, "customer_id", F.to_json(F.struct(*pairs.columns))).alias("line")),
                      f"{out_dir}/console", mode="overwrite")


def run_industry_leaderboard(spark: SparkSession, base_dir: str, out_dir: str,
                             topic: str = "stock-volume-by-company") -> int:
    """Leaderboards to an output topic keyed by industry, each row printed on
    its way; returns how many were published."""
    board, seen = sinks.peek(market.industry_leaderboard(spark, base_dir), "leaderboards")
    _publish(board.select(_message(topic, F.col("industry"), F.col("leaderboard")).alias("m")).select("m.*"), out_dir)
    return seen.get["rows"]


def run_department_branches(spark: SparkSession, base_dir: str, out_dir: str,
                            names: Sequence[str] = ("coffee", "electronics")) -> None:
    """Each department branch, keyed by customer, written to its own output
    folder; rebalancing lets several tasks write a large branch."""
    routed = retail.department_branches(spark, base_dir, names)
    full = retail.purchases(spark, base_dir).join(routed.select("part", "record_offset", "branch"), ["part", "record_offset"])
    sinks.with_key(full, "customer_id").hint("rebalance", "branch").write.mode("overwrite").partitionBy("branch").parquet(out_dir)


def run_security_audit(spark: SparkSession, base_dir: str, out_dir: str, watch_list: Sequence[str] = ("000000",)) -> None:
    """The audit report written to an audit table."""
    retail.security_audit(spark, base_dir, watch_list).write.mode("overwrite").parquet(out_dir)


def run_late_purchases(spark: SparkSession, base_dir: str, out_dir: str, bound_seconds: int = 86_400) -> None:
    """Late or undated purchases written to a quarantine table."""
    retail.late_purchases(spark, base_dir, bound_seconds).write.mode("overwrite").parquet(out_dir)


def run_click_normalize(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Valid clicks to a table, invalid ones with a reason to quarantine."""
    from streamwise.plans.feeds import click_event_normalize, click_quarantine

    click_event_normalize(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/clicks")
    click_quarantine(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def run_customer_names_upsert(spark: SparkSession, base_dir: str, table: str, batch_id: int) -> None:
    """Append the changelog's latest names to a table of names; ``streaming.outputs.current_rows``
    takes each customer's latest by ``arrival``. A repeated ``batch_id`` replaces its own rows."""
    from streamwise.streaming.outputs import write_batch

    write_batch(read_names(spark, base_dir), table, batch_id)


def read_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer id's latest name record with its arrival position."""
    names = read_table(spark, base_dir, "customer_names")
    return names.groupBy("customer_id").agg(
        F.max_by(F.struct("first_name", "last_name", "record_ts"), arrival()).alias("v"),
        F.max(arrival()).alias("arrival"),
    ).select("customer_id", "v.*", "arrival")
