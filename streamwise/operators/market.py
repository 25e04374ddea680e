"""Stock-trade analytics over a trade DataFrame.

Trade columns: ``symbol, sector, industry, shares, share_price, customer_id,
transaction_timestamp, purchase`` plus the record envelope. Callers pass one
row per record (see ``sources.tables.distinct_records``); functions that pick
a first or last record by arrival order are unaffected by landed copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamwise.functions.time import trade_event_time
from streamwise.operators.ordered import CHUNK_COLUMN, ordered_scan
from streamwise.session import stored
from streamwise.sources.tables import ARRIVAL_ORDER, arrival

TOP_K = 5
LOOKBACK = 20


# ---------------------------------------------------------------- share volume


def share_volume_rows(trades: DataFrame) -> DataFrame:
    """The per-trade share-volume record: symbol, shares, industry (plus envelope)."""
    return trades.select(*ARRIVAL_ORDER, "symbol", "shares", "industry")


def share_volume_by_symbol(trades: DataFrame) -> DataFrame:
    """Total shares per non-null symbol (64-bit), buys and sells alike, with the
    industry of the symbol's first record in arrival order (even if null).

    Partial sums are computed before the shuffle, so a hot symbol costs one
    row per map task.
    """
    return (
        share_volume_rows(trades.where(F.col("symbol").isNotNull()))
        .groupBy("symbol")
        .agg(
            F.sum(F.col("shares").cast("long")).alias("shares"),
            F.min_by("industry", arrival()).alias("industry"),
        )
    )


def rank_by_shares(volumes: DataFrame, k: int = TOP_K, group: str = "industry") -> DataFrame:
    """Top ``k`` symbols per group by shares descending, ties by symbol.

    Rows with a null group are left out. ``row_number() <= k`` plans as a
    WindowGroupLimit, which trims each map task to ``k`` rows per group before
    the exchange.
    """
    w = Window.partitionBy(group).orderBy(F.col("shares").desc(), F.col("symbol").asc())
    return (
        volumes.where(F.col(group).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select(group, F.col("rank").cast("int").alias("rank"), "symbol", "shares")
    )


def render_leaderboard(ranked: DataFrame, group: str = "industry", value: str = "shares") -> DataFrame:
    """One text line per group: ``1)ABC:12,345 2)XYZ:900 `` (ranks 1..k, each
    followed by one space, totals with comma digit grouping)."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "symbol", value)))
    text = F.array_join(
        F.transform(
            entries,
            lambda e: F.concat(
                e["rank"].cast("string"), F.lit(")"), e["symbol"], F.lit(":"), F.format_number(e[value], 0), F.lit(" ")
            ),
        ),
        "",
    )
    return ranked.groupBy(group).agg(text.alias("leaderboard"))


# -------------------------------------------------------------- summaries


def reduce_trades(trades: DataFrame) -> DataFrame:
    """Per non-null symbol: shares summed (64-bit), every other field from the
    symbol's first record in arrival order."""
    first = F.min_by(
        F.struct("sector", "industry", "share_price", "customer_id", "transaction_timestamp", "purchase"), arrival()
    )
    return (
        trades.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.sum(F.col("shares").cast("long")).alias("shares"), first.alias("f"))
        .select(
            "symbol",
            "shares",
            "f.sector",
            "f.industry",
            "f.share_price",
            "f.customer_id",
            "f.transaction_timestamp",
            "f.purchase",
        )
    )


def ticker_summary(trades: DataFrame, is_buy: Column | None = None) -> DataFrame:
    """Per non-null symbol: sum of unit prices (shares are ignored), shares
    bought, shares sold, and the latest trade time.

    ``is_buy`` decides what counts as a purchase; by default the trade's
    ``purchase`` flag.
    """
    buy = F.col("purchase") if is_buy is None else is_buy
    shares = F.col("shares").cast("long")
    return (
        trades.where(F.col("symbol").isNotNull())
        .groupBy(F.col("symbol").alias("ticker_symbol"))
        .agg(
            F.sum("share_price").alias("amount"),
            F.coalesce(F.sum(F.when(buy, shares).otherwise(F.lit(0))), F.lit(0)).cast("long").alias("shares_purchased"),
            F.coalesce(F.sum(F.when(buy, F.lit(0)).otherwise(shares)), F.lit(0)).cast("long").alias("shares_sold"),
            F.max("transaction_timestamp").alias("last_updated"),
        )
    )


def updated_within(summaries: DataFrame, now: Column, limit_ms: int, ts: str = "last_updated") -> DataFrame:
    """Rows whose ``now - ts`` is at most ``limit_ms`` milliseconds; rows dated
    after ``now`` are kept and a null ``ts`` is dropped."""
    age = F.unix_millis(now) - F.unix_millis(F.col(ts))
    return summaries.where(F.col(ts).isNotNull() & (age <= F.lit(limit_ms)))


def customer_totals(trades: DataFrame) -> DataFrame:
    """Per non-null customer: total shares (64-bit), total of price x shares,
    and their ratio, the volume-weighted average price (null for 0 shares)."""
    return (
        trades.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.col("shares").cast("long")).alias("total_shares"),
            F.sum(F.col("share_price") * F.col("shares")).alias("total_price"),
        )
        .withColumn("average_price", F.try_divide(F.col("total_price"), F.col("total_shares")))
    )


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def daily_customer_partials(trades: DataFrame) -> DataFrame:
    """Customer totals per UTC day of ``record_ts``, labelled ``yyyy-MM-dd``."""
    return (
        trades.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", utc_day("record_ts").cast("string").alias("session_info"))
        .agg(
            F.sum(F.col("shares").cast("long")).alias("total_shares"),
            F.sum(F.col("share_price") * F.col("shares")).alias("total_price"),
        )
    )


def merge_customer_totals(partials: DataFrame, order_by: str | Column = "session_info") -> DataFrame:
    """Merge partial customer totals: shares and prices add up, and the
    ``session_info`` of the last partial in ``order_by`` wins (even if null)."""
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    return partials.groupBy("customer_id").agg(
        F.max_by("session_info", order).alias("session_info"),
        F.sum("total_shares").cast("long").alias("total_shares"),
        F.sum("total_price").alias("total_price"),
    )


def transaction_counts(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Number of records per key value, null forming its own group."""
    return trades.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def windowed_counts(trades: DataFrame, window: str = "1 hour", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Records per key and tumbling event-time window (epoch-aligned, so UTC
    hours); the event time is the trade time, else the broker time. Null
    symbols are left out."""
    return (
        trades.where(F.col("symbol").isNotNull())
        .withColumn("event_time", trade_event_time())
        .groupBy(*keys, F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*keys, F.col("w.start").alias("window_start"), "count")
    )


# ----------------------------------------------------------------- sessions


def session_totals(trades: DataFrame, gap_seconds: int = 30 * 60, chunks: int | None = None) -> DataFrame:
    """Per non-null customer, trades sorted by event time (trade time, else
    broker time) form sessions: a trade joins the current session when it is
    at most ``gap_seconds`` after the previous trade. One row per session:
    start, end (last event plus the gap) and the customer totals of its trades.

    Built on ``ordered_scan`` so a very active account is split over tasks: the
    previous event of each trade comes from a one-row look-back, a session is
    named by its start time, rows are first summed per chunk segment, and a
    chunk that begins mid-session takes the start of the latest session begun
    in an earlier chunk. Only the small segment table is shuffled by customer.
    """
    gap_us = gap_seconds * 1_000_000
    ev = trades.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "part", "record_offset", "shares", "share_price", trade_event_time().alias("event_time")
    )
    order = ["event_time", "part", "record_offset"]
    scanned = ordered_scan(
        ev,
        ["customer_id"],
        order,
        position=None,
        frames=lambda w: {"prev_time": F.lag("event_time").over(w)},
        lookback=1,
        chunks=chunks,
        keep_chunk=True,
    )
    is_start = F.col("prev_time").isNull() | (
        (F.unix_micros("event_time") - F.unix_micros("prev_time")) > F.lit(gap_us)
    )
    w = Window.partitionBy("customer_id", CHUNK_COLUMN).orderBy(*order)
    local = scanned.withColumn("is_start", is_start).withColumn(
        "local_start",
        F.max(F.when(F.col("is_start"), F.col("event_time"))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    )
    # Segments: rows of one chunk that follow the same session start. Rows are
    # already partitioned by (customer, chunk), so this aggregation needs no
    # exchange, and the segment table has about one row per session.
    segments = local.groupBy("customer_id", CHUNK_COLUMN, "local_start").agg(
        F.max("event_time").alias("last_event"),
        F.sum(F.col("shares").cast("long")).alias("total_shares"),
        F.sum(F.col("share_price") * F.col("shares")).alias("total_price"),
    )
    # A chunk of a split account can begin mid-session (null local start): it
    # continues the latest session started in an earlier chunk.
    earlier = Window.partitionBy("customer_id").orderBy(CHUNK_COLUMN).rangeBetween(Window.unboundedPreceding, -1)
    named = segments.withColumn(
        "session_start", F.coalesce(F.col("local_start"), F.max("local_start").over(earlier))
    )
    return (
        named.groupBy("customer_id", "session_start")
        .agg(
            F.max("last_event").alias("last_event"),
            F.sum("total_shares").cast("long").alias("total_shares"),
            F.sum("total_price").alias("total_price"),
        )
        .select(
            "customer_id",
            "session_start",
            F.timestamp_micros(F.unix_micros("last_event") + F.lit(gap_us)).alias("session_end"),
            "total_shares",
            "total_price",
            F.try_divide(F.col("total_price"), F.col("total_shares")).alias("average_price"),
        )
    )


# -------------------------------------------------------- stock performance


def stock_performance(trades: DataFrame, lookback: int = LOOKBACK, chunks: int | None = None,
                      order: Sequence[str] = tuple(ARRIVAL_ORDER)) -> DataFrame:
    """Per trade with a non-null symbol, numbered ``n`` within the symbol in
    arrival order:

    * ``current_average_price`` / ``current_average_volume``: means of the
      last ``lookback`` trades including this one, null while ``n < lookback``;
    * ``price_differential`` / ``share_differential``: ``(x / mean of the
      lookback trades before this one - 1) * 100`` once ``n > lookback``, else
      0.0, and null when that mean is 0;
    * the look-back series of prices and volumes, oldest first.

    Another ``order`` may be given; its columns besides the arrival order's are kept.
    """
    rows = trades.where(F.col("symbol").isNotNull()).select(*order, "symbol", "share_price", "shares")
    k = lookback

    def frames(w):
        cur = w.rowsBetween(-(k - 1), 0)
        prev = w.rowsBetween(-k, -1)
        vol = F.col("shares").cast("double")
        return {
            "_avg_p": F.avg("share_price").over(cur),
            "_avg_v": F.avg(vol).over(cur),
            "_prev_p": F.avg("share_price").over(prev),
            "_prev_v": F.avg(vol).over(prev),
            "share_price_lookback": F.collect_list("share_price").over(cur),
            "share_volume_lookback": F.collect_list(vol).over(cur),
        }

    scanned = ordered_scan(
        rows, ["symbol"], list(order), position="n", frames=frames, lookback=k, chunks=chunks
    )
    n = F.col("n")

    def differential(x: Column, mean: Column) -> Column:
        return F.when(n > F.lit(k), (F.try_divide(x, F.when(mean != 0, mean)) - F.lit(1.0)) * F.lit(100.0)).otherwise(
            F.lit(0.0)
        )

    return scanned.select(
        *[c for c in order if c not in ARRIVAL_ORDER],
        "part",
        "record_offset",
        "symbol",
        F.col("share_price").alias("current_price"),
        F.col("shares").alias("current_share_volume"),
        differential(F.col("share_price"), F.col("_prev_p")).alias("price_differential"),
        differential(F.col("shares").cast("double"), F.col("_prev_v")).alias("share_differential"),
        F.when(n >= F.lit(k), F.col("_avg_p")).alias("current_average_price"),
        F.when(n >= F.lit(k), F.col("_avg_v")).alias("current_average_volume"),
        "share_price_lookback",
        "share_volume_lookback",
    )


# ------------------------------------------------------- values at a moment


def standing_quotes(trades: DataFrame, ticks: DataFrame, chunks: int | None = None) -> DataFrame:
    """Each trade with the tick that stood for its symbol at the trade's event time.

    That is the symbol's last tick in arrival order stored at or before that
    moment, however old. Both tables go through one ordered scan, which carries
    the last tick forward, so cost does not depend on the age of ticks and a
    symbol with very many trades is spread over tasks. A null symbol has no ticks.

    Adds ``event_time``, ``quote`` (a struct of price and record_ts, null
    without a tick) to the columns part, record_offset, symbol and share_price.
    """
    asked = trades.select("symbol", trade_event_time().alias("at"), F.lit(1).alias("kind"), *ARRIVAL_ORDER, "share_price")
    known = ticks.where(F.col("symbol").isNotNull()).select(
        "symbol", F.col("record_ts").alias("at"), F.lit(0).alias("kind"), *ARRIVAL_ORDER, "price")
    scanned = ordered_scan(
        known.unionByName(asked, allowMissingColumns=True), ["symbol"], ["at", "kind", *ARRIVAL_ORDER], position=None,
        carried={"quote": F.when(F.col("kind") == 0, F.struct("price", "record_ts"))}, chunks=chunks)
    return scanned.where("kind = 1").select("part", "record_offset", "symbol", F.col("at").alias("event_time"), "share_price", "quote")


def shares_around(news: DataFrame, trades: DataFrame, span_seconds: int = 3600, chunks: int | None = None) -> DataFrame:
    """Shares traded in each news item's industry within a span before and after it.

    A sum over a span of time is the running total at its end less the one at
    its start, so three look-ups an item do, however long the span is. Trades of
    one moment are added up first.

    Returns part and record_offset of the news with ``shares_before`` and ``shares_after``.
    """
    us = span_seconds * 1_000_000
    sold = trades.where(F.col("industry").isNotNull()).groupBy("industry", F.unix_micros(trade_event_time()).alias("at")).agg(
        F.sum(F.col("shares").cast("long")).alias("shares")).withColumn("kind", F.lit(1))
    borders = F.explode(F.array(*[F.struct(F.lit(b).alias("border"), (F.unix_micros("record_ts") + b * us).alias("at")) for b in (-1, 0, 1)]))
    asked = news.where(F.col("industry").isNotNull()).select("industry", "part", "record_offset", borders.alias("b")).select(
        "industry", "part", "record_offset", "b.*", F.lit(0).alias("kind"))
    # At one moment look-ups come first: a trade counts from its own moment on.
    totals = ordered_scan(
        asked.unionByName(sold, allowMissingColumns=True), ["industry"], ["at", "kind", "part", "record_offset", "border"],
        position=None, running={"total": F.coalesce("shares", F.lit(0).cast("long"))}, chunks=chunks).where("kind = 0")

    def at(border: int) -> Column:
        return F.sum(F.when(F.col("border") == border, F.col("total")))

    return totals.groupBy("part", "record_offset").agg(
        (at(0) - at(-1)).cast("long").alias("shares_before"), (at(1) - at(0)).cast("long").alias("shares_after"))


def price_bars(trades: DataFrame, bar_seconds: int = 300) -> DataFrame:
    """Opening, highest, lowest and closing price, shares and average price per symbol and bar of time.

    All values come from sums, extremes and first and last rows, which merge in
    any order, so a stream may keep them and late trades correct their own bar.
    """
    us = bar_seconds * 1_000_000
    at = trade_event_time()
    order = F.struct(at.alias("event_time"), *ARRIVAL_ORDER)
    start = F.timestamp_micros((F.floor(F.unix_micros(at) / us) * us).cast("long"))
    shares = F.sum(F.col("shares").cast("long"))
    return trades.where(F.col("symbol").isNotNull()).groupBy("symbol", start.alias("bar_start")).agg(
        F.min_by("share_price", order).alias("open_price"), F.max("share_price").alias("high_price"),
        F.min("share_price").alias("low_price"), F.max_by("share_price", order).alias("close_price"), shares.alias("shares"),
        F.try_divide(F.sum(F.col("share_price") * F.col("shares")), shares).alias("average_price"), F.count("*").alias("trades"))


def price_spans(ticks: DataFrame, chunks: int | None = None) -> DataFrame:
    """Per symbol, each unbroken span of time in which one price stood, from one tick for each moment.

    ``valid_to`` is exclusive and null while the price still stands. A tick that
    repeats the standing price begins no span.
    """
    seen = ordered_scan(ticks.select("symbol", "record_ts", F.struct("price").alias("own")), ["symbol"], ["record_ts"], position=None,
                        frames=lambda w: {"before": F.lag("own").over(w)}, lookback=1, chunks=chunks)
    changes = seen.where(~F.col("own").eqNullSafe(F.col("before"))).select(
        "symbol", F.col("own.price").alias("price"), F.col("record_ts").alias("valid_from"), (-F.unix_micros("record_ts")).alias("back"))
    # In descending order the row before a change is the one that ends its span.
    return ordered_scan(changes, ["symbol"], ["back"], position=None, lookback=1, chunks=chunks, frames=lambda w: {
        "valid_to": F.lag("valid_from").over(w)}).select("symbol", "price", "valid_from", "valid_to")


def return_correlations(ticks: DataFrame) -> DataFrame:
    """How closely the hourly returns of every two symbols move together.

    Ticks first come down to the last one of each symbol and hour, which stands
    until the next. So all later steps depend on hours and symbols, not on ticks.
    A return needs a price at its hour and one at the hour before that is not 0.
    ``correlation`` is null where one of the two returns never changes.
    """
    hour = F.ceil(F.unix_micros("record_ts") / 3_600_000_000)
    last = F.floor(F.unix_micros("record_ts") / 3_600_000_000)
    end = ticks.agg(F.max(last)).first()[0]
    known = ticks.where(F.col("symbol").isNotNull()).groupBy("symbol", hour.alias("hour")).agg(F.max_by("price", arrival()).alias("price"))
    in_time = Window.partitionBy("symbol").orderBy("hour")
    until = F.coalesce(F.lead("hour").over(in_time) - 1, F.lit(end))
    filled = known.where(F.col("hour") <= F.lit(end)).withColumn("until", until).select(
        "symbol", "price", F.explode(F.sequence("hour", "until")).alias("hour"))
    change = F.try_divide(F.col("price"), F.lag("price").over(in_time)) - 1
    returns = stored(filled.select("symbol", "hour", change.alias("change")).where("change is not null"), "returns")
    a, b = (returns.select("hour", F.col("symbol").alias(f"symbol_{x}"), F.col("change").alias(x)) for x in "ab")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    together = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return a.join(b, "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"), F.when(varies, together).alias("correlation"))


def closed_positions(trades: DataFrame, chunks: int | None = None) -> DataFrame:
    """Pairs of purchase and sale whose shares close each other, oldest first.

    Per customer and symbol the shares bought and those sold are numbered by
    event time, and equal numbers match. So purchases and sales are spans of two
    number lines. Put in one order by where they begin, the later one of two
    overlapping spans finds the other as the last one carried forward.

    Leaves out trades without customer, symbol or shares. A sale may come first;
    a later purchase then closes it.
    """
    key = ["customer_id", "symbol"]
    order = ["event_time", *ARRIVAL_ORDER]
    rows = trades.where(F.col("customer_id").isNotNull() & F.col("symbol").isNotNull() & (F.col("shares") > 0)).select(
        *key, "purchase", trade_event_time().alias("event_time"), *ARRIVAL_ORDER, F.col("shares").cast("long").alias("shares"), "share_price")
    numbered = ordered_scan(rows, [*key, "purchase"], order, position=None, running={"end": F.col("shares")}, chunks=chunks)
    span = F.struct("part", "record_offset", "event_time", "share_price", "end")
    spans = numbered.select(*key, "purchase", (F.col("end") - F.col("shares")).alias("start"), span.alias("own"))
    bought = F.col("purchase")
    met = ordered_scan(spans, key, ["start", "purchase"], position=None, chunks=chunks, carried={
        "bought": F.when(bought, F.col("own")), "sold": F.when(~bought, F.col("own"))})
    shares = F.least("bought.end", "sold.end") - F.col("start")
    cost, proceeds = shares * F.col("bought.share_price"), shares * F.col("sold.share_price")
    return met.where(F.col("bought").isNotNull() & F.col("sold").isNotNull() & (shares > 0)).select(
        F.col("bought.part").alias("buy_part"), F.col("bought.record_offset").alias("buy_offset"),
        F.col("sold.part").alias("sell_part"), F.col("sold.record_offset").alias("sell_offset"), *key,
        shares.alias("shares"), F.greatest("bought.event_time", "sold.event_time").alias("closed_at"),
        cost.alias("cost"), proceeds.alias("proceeds"), (proceeds - cost).alias("gain"))


# ------------------------------------------------------------- lookups


def latest_by_key(df: DataFrame, key: str, value_cols: Sequence[str], order: Column | None = None) -> DataFrame:
    """The values of each non-null key's last record in arrival order."""
    order = arrival() if order is None else order
    last = F.max_by(F.struct(*value_cols), order)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(last.alias("v")).select(key, *[f"v.{c}" for c in value_cols])


def cogroup_by_symbol_hour(clicks: DataFrame, trades: DataFrame, window: str = "1 hour") -> DataFrame:
    """Per symbol and tumbling event-time window, the clicks' links and the
    trades side by side, each in (event time, part, record_offset) order; a
    missing side gives an empty list.

    ``clicks`` has ``symbol, link, event_time`` and ``trades`` the trade
    columns (event time: trade time, else broker time); null symbols are left
    out. Both sides are tagged and unioned so one aggregation groups them;
    lists are built with partial aggregation and sorted once per group.
    """
    c = clicks.where(F.col("symbol").isNotNull()).select(
        "symbol", "event_time", "part", "record_offset",
        F.lit(True).alias("is_click"), "link",
        F.lit(None).cast("int").alias("shares"), F.lit(None).cast("double").alias("share_price"),
    )
    t = trades.where(F.col("symbol").isNotNull()).select(
        "symbol", trade_event_time().alias("event_time"), "part", "record_offset",
        F.lit(False).alias("is_click"), F.lit(None).cast("string").alias("link"), "shares", "share_price",
    )
    both = c.unionByName(t)
    click_items = F.sort_array(F.collect_list(F.when(F.col("is_click"), F.struct("event_time", "part", "record_offset", "link"))))
    trade_items = F.sort_array(
        F.collect_list(F.when(~F.col("is_click"), F.struct("event_time", "part", "record_offset", "shares", "share_price")))
    )
    return (
        both.groupBy("symbol", F.window("event_time", window).alias("w"))
        .agg(click_items.alias("c"), trade_items.alias("t"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.transform("c", lambda x: x["link"]).alias("clicks"),
            F.transform(
                "t",
                lambda x: F.struct(
                    x["part"].alias("part"), x["record_offset"].alias("record_offset"),
                    x["shares"].alias("shares"), x["share_price"].alias("share_price"),
                ),
            ).alias("trades"),
        )
    )
