"""Named stock-market jobs over the landed tables below ``base_dir``.

Each job reads only the columns it needs (pushed down to the parquet scan),
drops landed copies of records, and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.functions.time import trade_event_time
from streamwise.operators import market as M
from streamwise.operators.joins import lookup_join
from streamwise.plans.feeds import click_event_normalize
from streamwise.sources.tables import ARRIVAL_ORDER, distinct_records, read_table

TRADE_COLUMNS = (
    "symbol",
    "sector",
    "industry",
    "shares",
    "share_price",
    "customer_id",
    "transaction_timestamp",
    "purchase",
)


def trades(spark: SparkSession, base_dir: str, columns: Iterable[str] = TRADE_COLUMNS, where=None) -> DataFrame:
    """One row per trade record with the envelope and the given columns
    (``where`` filters before copies are dropped)."""
    cols = list(dict.fromkeys(["record_ts", *columns]))
    return distinct_records(read_table(spark, base_dir, "stock_trades"), cols, where=where)


def _has(column: str):
    return F.col(column).isNotNull()


# ------------------------------------------------------------- share volume


def share_volume_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total traded shares per symbol with the industry of its first trade."""
    return M.share_volume_by_symbol(trades(spark, base_dir, ["symbol", "shares", "industry"], where=_has("symbol")))


def top_symbols_by_industry(spark: SparkSession, base_dir: str, k: int = M.TOP_K) -> DataFrame:
    """The ``k`` symbols with the most traded shares in each industry, as rows."""
    return M.rank_by_shares(share_volume_by_symbol(spark, base_dir), k)


def industry_leaderboard(spark: SparkSession, base_dir: str, k: int = M.TOP_K) -> DataFrame:
    """Per industry, the text ranking of its top ``k`` symbols by shares."""
    return M.render_leaderboard(top_symbols_by_industry(spark, base_dir, k))


def approx_industry_leaderboard(spark: SparkSession, base_dir: str, k: int = M.TOP_K) -> DataFrame:
    """Top ``k`` symbols per industry with estimated totals.

    Memory stays bounded per task at any volume: per-symbol totals are partial
    sums combined after one small shuffle, and the ranking keeps ``k`` rows
    per industry and map task. The estimate is therefore the exact total
    (error 0, inside the 1% allowance), so membership and order are exact.
    """
    ranked = top_symbols_by_industry(spark, base_dir, k)
    return ranked.select("industry", "rank", "symbol", F.col("shares").cast("double").alias("est_shares"))


def snapshot_key_lookup(spark: SparkSession, base_dir: str, keys: Iterable[str] = ("QRVX", "ZQPA", "qrvx", "NOPE")) -> DataFrame:
    """Point lookups of current per-symbol share totals for the given symbols.

    The key list is pushed into the scan as an ``IN`` filter before the
    aggregation, so only the requested symbols are read and summed.
    """
    wanted = sorted(set(keys))
    rows = trades(spark, base_dir, ["symbol", "shares", "industry"], where=F.col("symbol").isin(wanted))
    return M.share_volume_by_symbol(rows)


# ---------------------------------------------------------------- summaries


def reduce_trades_by_symbol(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's trades reduced to one record: shares summed, the rest from the first."""
    return M.reduce_trades(trades(spark, base_dir, where=_has("symbol")))


def ticker_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol: sum of unit prices, shares bought, shares sold, latest trade time."""
    cols = ["symbol", "share_price", "shares", "purchase", "transaction_timestamp"]
    return M.ticker_summary(trades(spark, base_dir, cols, where=_has("symbol")))


def recently_updated_summaries(
    spark: SparkSession,
    base_dir: str,
    now: dt.datetime = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc),
    limit_ms: int = 3_600_000,
) -> DataFrame:
    """Ticker summaries updated at most ``limit_ms`` before ``now``."""
    now_col = F.lit(now).cast("timestamp")
    return M.updated_within(ticker_summary(spark, base_dir), now_col, limit_ms)


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: total shares, total money and volume-weighted average price."""
    return M.customer_totals(trades(spark, base_dir, ["customer_id", "shares", "share_price"], where=_has("customer_id")))


def merge_customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily partial customer totals merged into overall totals; the latest day's label wins."""
    partials = M.daily_customer_partials(trades(spark, base_dir, ["customer_id", "shares", "share_price"], where=_has("customer_id")))
    out = M.merge_customer_totals(partials, "session_info")
    return out.select("customer_id", "session_info", "total_shares", "total_price")


def customer_session_totals(
    spark: SparkSession, base_dir: str, gap_seconds: int = 30 * 60, chunks: int | None = None
) -> DataFrame:
    """Each customer's trades split into sessions by idle gaps, with totals per session."""
    cols = ["customer_id", "shares", "share_price", "transaction_timestamp"]
    return M.session_totals(trades(spark, base_dir, cols, where=_has("customer_id")), gap_seconds, chunks)


def transaction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades per symbol, null symbols counted as their own group."""
    return M.transaction_counts(trades(spark, base_dir, ["symbol"]))


def windowed_trade_counts(spark: SparkSession, base_dir: str, window: str = "1 hour") -> DataFrame:
    """Trades per symbol in tumbling event-time windows."""
    cols = ["symbol", "transaction_timestamp"]
    return M.windowed_counts(trades(spark, base_dir, cols, where=_has("symbol")), window)


def trade_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trade's event time: its own timestamp, else the broker time."""
    t = trades(spark, base_dir, ["transaction_timestamp"])
    return t.select("part", "record_offset", trade_event_time().alias("event_time"))


def distinct_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct industries of the listed companies (the keys of industry news)."""
    return read_table(spark, base_dir, "companies").select("industry").distinct()


# ---------------------------------------------------------- performance


def stock_performance(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """Per trade: current values, 20-trade averages, differentials and look-back series."""
    return M.stock_performance(trades(spark, base_dir, ["symbol", "share_price", "shares"], where=_has("symbol")), chunks=chunks)


def moving_averages(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """Per trade: mean price and volume of the symbol's last 20 trades including it."""
    perf = stock_performance(spark, base_dir, chunks)
    return perf.select(
        "part",
        "record_offset",
        "symbol",
        F.col("current_average_price").alias("avg_price"),
        F.col("current_average_volume").alias("avg_volume"),
    )


def stock_differentials(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """Per trade: percent difference of price and volume from the previous 20 trades' means."""
    perf = stock_performance(spark, base_dir, chunks)
    return perf.select("part", "record_offset", "symbol", "price_differential", "share_differential")


def cogroup_clicks_trades(spark: SparkSession, base_dir: str, window: str = "1 hour") -> DataFrame:
    """Per symbol and UTC hour, the clicks and the trades on that symbol side by side."""
    clicks = click_event_normalize(spark, base_dir)
    t = trades(spark, base_dir, ["symbol", "shares", "share_price", "transaction_timestamp"])
    return M.cogroup_by_symbol_hour(clicks, t, window)


# ---------------------------------------------------------------- lookups


def latest_ticker_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's latest tick price; landed copies cannot change a max_by."""
    ticks = read_table(spark, base_dir, "ticker_ticks").select(*ARRIVAL_ORDER, "symbol", "price")
    return M.latest_by_key(ticks, "symbol", ["price", "record_ts"])


def portfolio_valuation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares held, money paid and received, and worth at the latest tick, per customer and symbol.

    A symbol without ticks has no price, value or profit.
    """
    rows = trades(spark, base_dir, ["customer_id", "symbol", "shares", "share_price", "purchase"], where=_has("customer_id") & _has("symbol"))
    shares, money = F.col("shares").cast("long"), F.col("share_price") * F.col("shares")
    held = rows.groupBy("customer_id", "symbol").agg(
        F.sum(F.when(F.col("purchase"), shares).otherwise(-shares)).alias("shares_held"),
        F.sum(F.when(F.col("purchase"), money).otherwise(0.0)).alias("paid"),
        F.sum(F.when(F.col("purchase"), 0.0).otherwise(money)).alias("received"))
    prices = latest_ticker_prices(spark, base_dir).select("symbol", F.col("price").alias("last_price"))
    value = F.col("shares_held") * F.col("last_price")
    return held.join(prices, "symbol", "left").select(
        "customer_id", "symbol", "shares_held", "paid", "received", "last_price",
        value.alias("market_value"), (value + F.col("received") - F.col("paid")).alias("profit"))


def trade_execution_quality(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """Every trade's price against the ticker price that stood at that moment, as a deviation in percent.

    The deviation is null where no tick stood yet or its price was 0.
    """
    ticks = distinct_records(read_table(spark, base_dir, "ticker_ticks"), ["record_ts", "symbol", "price"], where=_has("symbol"))
    quoted = M.standing_quotes(trades(spark, base_dir, ["symbol", "share_price", "transaction_timestamp"]), ticks, chunks)
    price = F.col("quote.price")
    return quoted.select(
        "part", "record_offset", "symbol", "event_time", "share_price", price.alias("quote_price"), F.col("quote.record_ts").alias("quote_ts"),
        ((F.try_divide(F.col("share_price"), price) - 1) * 100).alias("deviation_pct"))


def news_trade_impact(spark: SparkSession, base_dir: str, span_seconds: int = 3600, chunks: int | None = None) -> DataFrame:
    """Shares traded in the industry of every news item before and after it appeared."""
    news = distinct_records(read_table(spark, base_dir, "financial_news"), ["record_ts", "industry", "headline"], where=_has("industry"))
    traded = trades(spark, base_dir, ["industry", "shares", "transaction_timestamp"], where=_has("industry"))
    around = M.shares_around(news, traded, span_seconds, chunks)
    return news.join(around, ["part", "record_offset"]).select("part", "record_offset", "industry", "headline", "shares_before", "shares_after")


def realized_gains(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """The gain of every sale on the purchases it closes, first in, first out, for tax statements."""
    cols = ["customer_id", "symbol", "shares", "share_price", "purchase", "transaction_timestamp"]
    return M.closed_positions(trades(spark, base_dir, cols, where=_has("customer_id") & _has("symbol") & (F.col("shares") > 0)), chunks)


def stock_return_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of hourly returns of every two stocks, to judge how well a portfolio spreads its risk."""
    return M.return_correlations(read_table(spark, base_dir, "ticker_ticks").select(*ARRIVAL_ORDER, "symbol", "price"))


def customer_names_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer-name changelog as a table of each id's latest name."""
    names = read_table(spark, base_dir, "customer_names")
    return M.latest_by_key(names, "customer_id", ["first_name", "last_name", "record_ts"])


def _display_name(last: str, first: str, sep: str):
    return F.concat(F.coalesce(F.col(last), F.lit("null")), F.lit(sep), F.coalesce(F.col(first), F.lit("null")))


def name_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two lookups in one table: customer id -> ``last, first`` and symbol -> company name."""
    current = customer_names_current(spark, base_dir)
    customers = current.select(
        F.lit("customer").alias("kind"), F.col("customer_id").alias("id"), _display_name("last_name", "first_name", ", ").alias("name")
    )
    companies = read_table(spark, base_dir, "companies").select(
        F.lit("company").alias("kind"), F.col("symbol").alias("id"), F.col("company_name").alias("name")
    )
    return customers.unionByName(companies)


def enriched_transaction_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade counts per (customer, symbol, industry) with customer and company names.

    Counting first shrinks the trade side to one row per key combination;
    the name lookups are then joined on exact ids (null ids get null names).
    Spark broadcasts a lookup by its size in bytes: the company list always,
    the names, which grow with the data, while they are small.
    """
    t = trades(spark, base_dir, ["customer_id", "symbol", "industry"])
    counts = t.groupBy("customer_id", "symbol", "industry").agg(F.count(F.lit(1)).alias("summary_count"))
    names = customer_names_current(spark, base_dir).select(
        "customer_id", _display_name("last_name", "first_name", ", ").alias("customer_name")
    )
    companies = read_table(spark, base_dir, "companies").select("symbol", "company_name")
    with_names = lookup_join(counts, names, ["customer_id"])
    with_company = lookup_join(with_names, companies, ["symbol"])
    return with_company.select(
        "customer_id",
        F.col("symbol").alias("stock_ticker"),
        "industry",
        "summary_count",
        "customer_name",
        "company_name",
    )


def industry_news_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade with the latest headline published for its industry.

    The latest news per industry is one row per distinct industry value; the
    trade side is joined to it without shuffling trades by industry (a dozen
    industries would make a dozen huge tasks), because the stored lookup is
    small enough to broadcast.
    """
    news = read_table(spark, base_dir, "financial_news").select(*ARRIVAL_ORDER, "industry", "headline")
    latest = M.latest_by_key(news, "industry", ["headline"])
    t = trades(spark, base_dir, ["industry"])
    return lookup_join(t, latest, ["industry"]).select("part", "record_offset", "industry", "headline")
