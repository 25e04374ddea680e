"""Worked examples of each operator's rules, on small hand-made rows."""

import datetime as dt
import glob
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from streamwise.functions.currency import to_dollars
from streamwise.functions.time import click_time_problem
from streamwise.operators import market as M
from streamwise.operators import retail as R
from streamwise.operators.joins import interval_anti_join, interval_join
from streamwise.session import apply_recommended_conf
from streamwise.sources import topics as T
from tests.rows import at, purchase, purchases, trade, trades


def test_convert_to_dollars(spark):
    df = spark.createDataFrame([(109.0, "EURO"), (100.0, "POUNDS"), (5.0, "DOLLARS"), (5.0, "euro"), (5.0, None)],
                               "a double, c string")
    got = [r[0] for r in df.select(to_dollars("a", "c")).collect()]
    assert got == [99.99999999999999, 77.34550235903782, 5.0, None, None]


def test_reward_points_truncate_the_double_product(spark):
    rows = [purchase(1, first_name="Sam", last_name="Lee", price=19.99, quantity=3),
            purchase(2, price=0.29, quantity=100), purchase(3, price=-1.90, quantity=1),
            purchase(4, first_name=None, last_name="Roe", price=1.0)]
    out = {r.record_offset: r for r in R.rewards(purchases(spark, rows)).collect()}
    assert (out[1].customer_key, out[1].current_reward_points) == ("Lee,Sam", 59)
    assert out[2].current_reward_points == 28
    assert out[3].current_reward_points == -1
    assert out[4].customer_key == "Roe,null"
    assert all(r.days_from_last_purchase == 0 and r.total_reward_points == r.current_reward_points for r in out.values())


@pytest.mark.parametrize("chunks", [1, 8])
def test_running_rewards(spark, chunks):
    rows = [purchase(1, price=10.90), purchase(2, price=10.90), purchase(3, price=0.50),
            purchase(4, first_name="Bo", price=3.0)]
    out = {r.record_offset: r.total_reward_points
           for r in R.running_rewards(purchases(spark, rows), chunks=chunks).collect()}
    assert out == {1: 10, 2: 20, 3: 20, 4: 3}


def test_branches_match_whole_names_ignoring_case(spark):
    depts = ["Coffee", "COFFEE", "coffee", "Coffee ", " Electronics", "electronics", "Books & Electronics", None]
    rows = [purchase(i, department=d) for i, d in enumerate(depts)]
    got = {r.record_offset: r.branch for r in R.branches(purchases(spark, rows)).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 5: 2}


def test_correlation_window_is_inclusive_both_ways(spark):
    rows = [purchase(1, department="Coffee", purchase_date=at(0)),
            purchase(2, department="Electronics", purchase_date=at(-20)),
            purchase(3, department="Electronics", purchase_date=at(20)),
            purchase(4, department="Electronics", purchase_date=at(20, 1)),
            purchase(5, department="Electronics", customer_id="other", purchase_date=at(0)),
            purchase(6, department="Electronics", customer_id=None, purchase_date=at(0))]
    pairs = R.correlated_purchases(purchases(spark, rows)).collect()
    assert sorted(p.electronics_offset for p in pairs) == [2, 3]


def test_correlated_purchase_merge(spark):
    rows = [purchase(1, department="Coffee", item_purchased="Mocha", price=4.50, quantity=2, purchase_date=at(0)),
            purchase(2, department="Electronics", item_purchased="Radio", price=100.0, quantity=3,
                     purchase_date=at(-20))]
    (p,) = R.correlated_purchases(purchases(spark, rows)).collect()
    assert p.total_amount == pytest.approx(104.50)
    assert p.items_purchased == ["Mocha", "Radio"]
    assert p.first_purchase_time == at(0).replace(tzinfo=None)
    assert p.second_purchase_time == at(-20).replace(tzinfo=None)


def test_full_outer_correlation_keeps_lonely_purchases(spark):
    rows = [purchase(1, department="Coffee", item_purchased=None, price=4.0, purchase_date=at(0)),
            purchase(2, department="Electronics", purchase_date=at(5)),
            purchase(3, department="Coffee", price=2.0, purchase_date=at(300)),
            purchase(4, department="Electronics", customer_id="z", price=7.0, purchase_date=at(300))]
    out = R.correlated_purchases(purchases(spark, rows), how="full").collect()
    by = {(r.coffee_offset, r.electronics_offset): r for r in out}
    assert set(by) == {(1, 2), (3, None), (None, 4)}
    assert by[(3, None)].total_amount == 2.0 and by[(None, 4)].customer_id == "z"
    assert by[(1, 2)].items_purchased == ["thing"]


def test_share_volume_first_industry(spark):
    rows = [trade(1, industry="X", shares=100), trade(2, industry="Y", shares=50),
            trade(3, symbol="BBB", industry=None, shares=2**31 - 1), trade(4, symbol="BBB", industry="X", shares=2**31 - 1),
            trade(5, symbol=None)]
    got = {r.symbol: (r.shares, r.industry) for r in M.share_volume_by_symbol(trades(spark, rows)).collect()}
    assert got == {"AAA": (150, "X"), "BBB": (2 * (2**31 - 1), None)}


def test_leaderboard_text_and_ties(spark):
    vols = spark.createDataFrame([("BBB", 1500, "I"), ("AAA", 1500, "I"), ("CCC", 20, "I")],
                                 "symbol string, shares bigint, industry string")
    (row,) = M.render_leaderboard(M.rank_by_shares(vols)).collect()
    assert row.leaderboard == "1)AAA:1,500 2)BBB:1,500 3)CCC:20 "


def test_top_five_only(spark):
    vols = spark.createDataFrame([(f"S{i}", 100 - i, "I") for i in range(8)], "symbol string, shares bigint, industry string")
    ranked = M.rank_by_shares(vols).collect()
    assert [r.symbol for r in sorted(ranked, key=lambda r: r.rank)] == ["S0", "S1", "S2", "S3", "S4"]


def test_ticker_summary(spark):
    rows = [trade(1, share_price=2.0, shares=10, purchase=True), trade(2, share_price=3.0, shares=4, purchase=False,
                                                                       transaction_timestamp=None)]
    (s,) = M.ticker_summary(trades(spark, rows)).collect()
    assert (s.amount, s.shares_purchased, s.shares_sold) == (5.0, 10, 4)
    assert s.last_updated == at(seconds=1).replace(tzinfo=None)


def test_customer_totals(spark):
    rows = [trade(1, share_price=2.0, shares=10), trade(2, share_price=4.0, shares=30), trade(3, customer_id="z", shares=0)]
    got = {r.customer_id: r for r in M.customer_totals(trades(spark, rows)).collect()}
    assert (got["k1"].total_shares, got["k1"].total_price, got["k1"].average_price) == (40, 140.0, 3.5)
    assert got["z"].average_price is None


def test_merged_partials_equal_whole_totals(spark):
    rows = [trade(i, shares=10 + i, share_price=1.5 + i, record_ts=at(60 * 24 * (i % 3), i)) for i in range(9)]
    df = trades(spark, rows)
    merged = M.merge_customer_totals(M.daily_customer_partials(df)).collect()[0]
    whole = M.customer_totals(df).collect()[0]
    assert merged.total_shares == whole.total_shares
    assert merged.total_price == pytest.approx(whole.total_price)
    assert merged.session_info == "2026-03-04"


def test_updated_within_is_inclusive(spark):
    now = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("A", now - dt.timedelta(milliseconds=1000)), ("B", now - dt.timedelta(milliseconds=1001)),
         ("C", now + dt.timedelta(hours=1)), ("D", None)], "s string, last_updated timestamp")
    got = sorted(r.s for r in M.updated_within(df, F.lit(now).cast("timestamp"), 1000).collect())
    assert got == ["A", "C"]


@pytest.mark.parametrize("chunks", [1, 8])
def test_moving_averages_warm_up(spark, chunks):
    rows = [trade(i, share_price=float(i), shares=i) for i in range(1, 22)]
    out = {r.record_offset: r for r in M.stock_performance(trades(spark, rows), chunks=chunks).collect()}
    assert out[19].current_average_price is None and out[19].price_differential == 0.0
    assert out[20].current_average_price == 10.5 and out[20].price_differential == 0.0
    assert out[21].current_average_price == 11.5 and out[21].price_differential == pytest.approx(100.0)
    assert out[21].share_price_lookback == [float(i) for i in range(2, 22)]
    assert out[3].share_volume_lookback == [1.0, 2.0, 3.0]


def test_differential_is_null_for_zero_mean(spark):
    rows = [trade(i, share_price=0.0) for i in range(1, 21)] + [trade(21, share_price=5.0)]
    out = {r.record_offset: r for r in M.stock_performance(trades(spark, rows)).collect()}
    assert out[21].price_differential is None


@pytest.mark.parametrize("chunks", [1, 4])
def test_sessions_join_at_exactly_the_gap(spark, chunks):
    rows = [trade(1, transaction_timestamp=at(0)), trade(2, transaction_timestamp=at(30)),
            trade(3, transaction_timestamp=at(60, 1)), trade(4, transaction_timestamp=None, record_ts=at(61))]
    out = sorted(M.session_totals(trades(spark, rows), chunks=chunks).collect(), key=lambda r: r.session_start)
    assert [(r.session_start, r.session_end, r.total_shares) for r in out] == [
        (at(0).replace(tzinfo=None), at(60).replace(tzinfo=None), 200),
        (at(60, 1).replace(tzinfo=None), at(91).replace(tzinfo=None), 200),
    ]


def test_late_purchases_bound_is_exclusive(spark):
    day = dt.timedelta(days=1)
    rows = [purchase(1, purchase_date=at(0), record_ts=at(0) + day),
            purchase(2, purchase_date=at(0), record_ts=at(0) + day + dt.timedelta(microseconds=1)),
            purchase(3, purchase_date=None), purchase(4, purchase_date=at(5), record_ts=at(0))]
    got = {r.record_offset: (r.reason, r.lag_seconds) for r in R.late_purchases(purchases(spark, rows)).collect()}
    assert got == {2: ("late", 86400), 3: ("no_time", None)}


def _log(spark, values):
    return spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "part int, record_offset bigint, record_key string, record_value string")


def test_key_value_lines(spark):
    lines = ["a:b", "a:b:c", "a", "a:", "a::", ":v", "a::c", None, "k: v "]
    rows, rejects = T.split_kv_lines(_log(spark, lines))
    got = {r.record_offset: (r.key, r.value) for r in rows.collect()}
    assert got == {0: ("a", "b"), 1: ("a", "b"), 5: ("", "v"), 6: ("a", ""), 8: ("k", " v ")}
    assert sorted(r.record_offset for r in rejects.collect()) == [2, 3, 4, 7]


def test_purchase_json_decoding(spark):
    # Made-up wire documents, some deliberately broken.
    docs = [
        '{"purchaseDate":"Oct 3, 2018 1:05:09 PM"}',
        '{"quantity":"3","price":"2.5","firstName":"Ann","extra":{"a":1}}',
        '{"quantity":"three"}',
        '{}',
        '{"firstName":"Ann"',
        '{"a":1}{"b":2}',
        '{"purchaseDate":"2026-03-02T10:00:00Z"}',
        '[1,2]',
        '{"quantity":2.5}',
        '{"quantity":null,"price":null}',
        None,
    ]
    rows, rejects = T.decode_purchases(_log(spark, docs))
    got = {r.record_offset: r for r in rows.collect()}
    assert set(got) == {0, 1, 3, 9}
    assert got[0].purchase_date == dt.datetime(2018, 10, 3, 13, 5, 9)
    assert (got[0].quantity, got[0].price, got[0].first_name) == (0, 0.0, None)
    assert (got[1].quantity, got[1].price, got[1].first_name) == (3, 2.5, "Ann")
    reasons = {r.record_offset: r.reason for r in rejects.collect()}
    assert reasons == {2: "bad_quantity", 4: "not_json_object", 5: "not_json_object", 6: "bad_purchase_date",
                       7: "not_json_object", 8: "bad_quantity"}


def test_trade_json_purchase_flag(spark):
    docs = ['{"purchase":"TRUE"}', '{"purchase":false}', '{"purchase":"yes"}', '{"shares":"7","sharePrice":1}']
    rows, rejects = T.decode_trades(_log(spark, docs))
    got = {r.record_offset: (r.purchase, r.shares, r.share_price) for r in rows.collect()}
    assert got == {0: (True, 0, 0.0), 1: (False, 0, 0.0), 3: (False, 7, 1.0)}
    assert [r.reason for r in rejects.collect()] == ["bad_purchase"]


def test_export_then_ingest_gives_back_the_masked_record(spark):
    rows = [purchase(1, purchase_date=dt.datetime(2026, 3, 2, 0, 4, 31, tzinfo=dt.timezone.utc), zip_code=None,
                     first_name="Zoë", last_name="Straße"),
            purchase(2, credit_card_number=None, item_purchased='say "hi"\n', price=0.29, quantity=-1)]
    masked = R.masked(purchases(spark, rows))
    docs = T.encode_purchases(masked).withColumn("record_key", F.lit(None).cast("string"))
    back, rejects = T.decode_purchases(docs)
    assert rejects.count() == 0
    cols = [c for c in back.columns if c not in ("record_key",)]
    assert sorted(back.select(*cols).collect()) == sorted(masked.select(*cols).collect())


def test_record_dump_line(spark):
    df = spark.createDataFrame([("t", 3, 42, None, "v")], "topic string, part int, record_offset bigint, record_key string, record_value string")
    (row,) = T.record_dump(df).collect()
    assert row.line == "key = null value = v with offset = 42 partition = 3"


def test_left_correlation_keeps_only_lonely_coffee(spark):
    rows = [purchase(1, department="Coffee", purchase_date=at(0)),
            purchase(2, department="Electronics", purchase_date=at(5)),
            purchase(3, department="Coffee", purchase_date=at(300)),
            purchase(4, department="Electronics", customer_id="z", purchase_date=at(300))]
    out = R.correlated_purchases(purchases(spark, rows), how="left").collect()
    assert {(r.coffee_offset, r.electronics_offset) for r in out} == {(1, 2), (3, None)}


def test_peek_counts_rows_and_passes_them_on(spark):
    from streamwise.sources.sinks import peek, with_key

    df = purchases(spark, [purchase(i) for i in range(7)])
    seen, obs = peek(with_key(df, ["customer_id", "store_id"]), "purchases")
    assert seen.count() == 7
    assert obs.get["rows"] == 7
    assert seen.select("record_key").first()[0] == '{"customer_id":"c1","store_id":"s1"}'


def test_lookup_join_is_the_same_with_and_without_broadcast(spark):
    from streamwise.operators.joins import lookup_join

    big = spark.createDataFrame([(i, ["a", "b", "c", None][i % 4]) for i in range(200)], "id int, k string")
    small = spark.createDataFrame([("a", 1), ("b", 2), ("z", 9)], "k string, v int")
    found = {}
    for limit in ("10MB", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        found[limit] = sorted(lookup_join(big, small, ["k"]).collect(), key=repr)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found["10MB"] == found["-1"]
    assert len(found["-1"]) == 200 and sum(1 for r in found["-1"] if r.v is None) == 100


def test_hour_start_ignores_session_time_zone(spark):
    from streamwise.functions.time import hour_start

    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 10, 59, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_seconds(hour_start("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == int(dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc).timestamp())


def test_ticker_summary_with_a_custom_buy_test(spark):
    rows = [trade(1, share_price=2.0, shares=10, purchase=True), trade(2, share_price=3.0, shares=4, purchase=False)]
    (s,) = M.ticker_summary(trades(spark, rows), is_buy=F.col("sector") == F.lit("purchase")).collect()
    assert (s.amount, s.shares_purchased, s.shares_sold) == (5.0, 0, 14)


def test_department_branches_are_disjoint(spark):
    depts = ["coffee", "Coffee", "electronics", "ELECTRONICS", "toys"]
    rows = [purchase(i, department=d) for i, d in enumerate(depts)]
    out = R.branches(purchases(spark, rows), ["coffee", "electronics", "COFFEE"]).collect()
    assert len(out) == len({r.record_offset for r in out}) == 4
    assert {r.record_offset: r.branch for r in out} == {0: 1, 1: 1, 2: 2, 3: 2}


def test_earliest_click_time_is_valid(spark):
    times = [(-9223372036855, 999_999_999), (-9223372036855, 0), (9223372036854, 775_807_999), (9223372036854, 775_808_000)]
    rows = spark.createDataFrame([((s, n),) for s, n in times], "timestamp struct<seconds:bigint,nanos:int>")
    got = [r[0] for r in rows.select(click_time_problem()).collect()]
    assert got == [None, "seconds_out_of_range", None, "seconds_out_of_range"]


@pytest.mark.parametrize("within", [0, 1, 1200])
def test_interval_anti_join_keeps_what_interval_join_leaves(spark, within):
    rng = random.Random(5)
    times = [None, *[at(seconds=s) for s in (0, 1, 2, 1199, 1200, 1201, 2400, 2401, 3600, 5000)]]

    def side(p: str):
        rows = [(i, rng.choice(["a", "b", None]), rng.choice(times)) for i in range(25)]
        return spark.createDataFrame(rows, f"{p}_id int, {p}_key string, {p}_time timestamp")

    left, right = side("l"), side("r")
    on = ("l_key", "r_key", "l_time", "r_time", within)
    paired = {r.l_id for r in interval_join(left, right, *on).collect()}
    alone = [r.l_id for r in interval_anti_join(left, right, *on).collect()]
    assert sorted(alone) == [i for i in range(25) if i not in paired]


def test_running_rewards_keep_carried_columns(spark):
    rows = [purchase(1, record_key="k1", price=3.0), purchase(2, record_key=None, price=4.0)]
    out = R.running_rewards(purchases(spark, rows), carried=["record_key"]).collect()
    assert {(r.record_key, r.total_reward_points) for r in out} == {("k1", 3), (None, 7)}


def test_recommended_settings_write_zstd(spark, scratch):
    session = apply_recommended_conf(spark.newSession())
    session.range(10).coalesce(1).write.parquet(f"{scratch}/numbers")
    (part,) = glob.glob(f"{scratch}/numbers/*.parquet")
    assert pq.ParquetFile(part).metadata.row_group(0).column(0).compression == "ZSTD"
