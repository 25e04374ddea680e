"""Complete jobs write every output they promise."""

import os

from pyspark.sql import functions as F

from streamwise.plans import feeds, outputs, retail
from tests.compare import diff, rows_of_spark


def test_retail_fan_out_writes_three_outputs(spark, scratch, odd_dir):
    outputs.run_retail_fan_out(spark, odd_dir, scratch)
    topics = spark.read.parquet(os.path.join(scratch, "topics"))
    n = retail.purchases(spark, odd_dir, []).count()
    counts = {r.topic: r["count"] for r in topics.groupBy("topic").count().collect()}
    assert counts == {"purchases": n, "patterns": n, "rewards": n}
    lines = spark.read.text(os.path.join(scratch, "console"))
    assert lines.count() == 3 * n
    assert lines.where(~F.col("value").rlike(r"^\[(purchases|patterns|rewards)\]: ")).count() == 0
    # Cards are masked before anything is written.
    assert topics.where(F.col("record_value").rlike(r"[0-9]{4}-[0-9]{4}-[0-9]{4}-")).count() == 0


def test_loyalty_and_leaderboard_outputs(spark, scratch, odd_dir):
    outputs.run_loyalty(spark, odd_dir, os.path.join(scratch, "loyalty"))
    t = spark.read.parquet(os.path.join(scratch, "loyalty", "topics"))
    assert {r.topic for r in t.select("topic").distinct().collect()} == {"patterns", "rewards"}
    # The same documents as the fan-out's, but for the running total.
    plain = outputs.retail_fan_out_messages(retail.purchases(spark, odd_dir))
    for topic, ignored in (("patterns", ""), ("rewards", '"totalRewardPoints":-?[0-9]+')):
        value = F.regexp_replace("record_value", ignored, "") if ignored else F.col("record_value")
        got, want = (rows_of_spark(d.where(F.col("topic") == topic).select(value.alias("v"))) for d in (t, plain))
        assert not diff(got, want)
    published = outputs.run_industry_leaderboard(spark, odd_dir, os.path.join(scratch, "board"))
    b = spark.read.parquet(os.path.join(scratch, "board", "topics"))
    assert published == b.count() == b.select("record_key").distinct().count() > 0


def test_branch_audit_quarantine_outputs(spark, scratch, odd_dir):
    outputs.run_department_branches(spark, odd_dir, os.path.join(scratch, "branches"))
    assert {"branch=1", "branch=2"} <= set(os.listdir(os.path.join(scratch, "branches")))
    outputs.run_security_audit(spark, odd_dir, os.path.join(scratch, "audit"))
    outputs.run_late_purchases(spark, odd_dir, os.path.join(scratch, "late"))
    outputs.run_click_normalize(spark, odd_dir, os.path.join(scratch, "clicks"))
    outputs.run_correlation(spark, odd_dir, os.path.join(scratch, "corr"))
    branches = spark.read.parquet(os.path.join(scratch, "branches"))
    assert not diff(rows_of_spark(branches.select("part", "record_offset", "department", "branch")),
                    rows_of_spark(retail.department_branches(spark, odd_dir)))
    assert branches.where("not record_key <=> customer_id").count() == 0
    for sub, want in [("audit", retail.security_audit), ("late", retail.late_purchases),
                      ("clicks/clicks", feeds.click_event_normalize), ("clicks/quarantine", feeds.click_quarantine),
                      ("corr/pairs", retail.coffee_electronics_correlation)]:
        assert not diff(rows_of_spark(spark.read.parquet(os.path.join(scratch, sub))), rows_of_spark(want(spark, odd_dir))), sub
