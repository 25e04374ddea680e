"""Jobs on ordered scans and graphs give the same rows when large keys are cut into chunks."""

import random

import pytest
from streamwise.operators import market as M
from streamwise.plans import market, retail
from streamwise.plans.reference import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.rows import at, purchase, purchases, trade, trades

JOBS = {
    "trade_execution_quality": market.trade_execution_quality,
    "news_trade_impact": market.news_trade_impact,
    "realized_gains": market.realized_gains,
    "customer_value_segments": retail.customer_value_segments,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_many_chunks(spark, odd_dir, name):
    got = rows_of_spark(JOBS[name](spark, odd_dir, chunks=13))
    want = rows_of_duck(duck(odd_dir), reference_sql(name))
    assert not diff(got, want), diff(got, want)


def test_quote_changes_at_its_own_moment(spark):
    ticks = spark.createDataFrame([(0, 1, at(0), "AAA", 10.0), (1, 1, at(5), "AAA", 20.0), (0, 2, at(5), "AAA", 15.0), (0, 3, at(9), None, 1.0)],
                                  "part int, record_offset long, record_ts timestamp, symbol string, price double")
    rows = trades(spark, [trade(1, transaction_timestamp=at(4, 59)), trade(2, transaction_timestamp=at(5)), trade(3, transaction_timestamp=at(-1)),
                          trade(4, symbol="aaa"), trade(5, symbol=None, transaction_timestamp=at(10))])
    found = {r["record_offset"]: r["quote"] and r["quote"]["price"] for r in M.standing_quotes(rows, ticks, chunks=3).collect()}
    assert found == {1: 10.0, 2: 20.0, 3: None, 4: None, 5: None}


def test_first_bought_is_first_sold(spark):
    rows = trades(spark, [trade(1, shares=10, share_price=2.0), trade(2, shares=10, share_price=3.0), trade(3, shares=15, share_price=5.0, purchase=False),
                          trade(4, shares=0), trade(5, symbol="S", shares=4, purchase=False, share_price=9.0), trade(6, symbol="S", shares=9, share_price=8.0)])
    found = {(r["buy_offset"], r["sell_offset"]): (r["shares"], r["gain"]) for r in M.closed_positions(rows, chunks=2).collect()}
    assert found == {(1, 3): (10, 30.0), (2, 3): (5, 10.0), (6, 5): (4, 4.0)}


def test_department_affinity_shuffles_purchases_once(spark, odd_dir):
    found = retail.department_affinity(spark, odd_dir)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
