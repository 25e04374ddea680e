"""Event-time expressions and the wire date format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format of the JSON wire records: English month names and AM/PM, no zone.
WIRE_DATE_FORMAT = "MMM d, yyyy h:mm:ss a"

NANOS_PER_SECOND = 1_000_000_000


def trade_event_time(transaction_ts: Column | str = "transaction_timestamp", record_ts: Column | str = "record_ts") -> Column:
    """A trade's own time when present, else the time the broker stored it."""
    return F.coalesce(
        F.col(transaction_ts) if isinstance(transaction_ts, str) else transaction_ts,
        F.col(record_ts) if isinstance(record_ts, str) else record_ts,
    )


def click_time_problem(ts_struct: Column | str = "timestamp") -> Column:
    """Why a click's ``{seconds, nanos}`` time is unusable, or null when it is fine."""
    ts = F.col(ts_struct) if isinstance(ts_struct, str) else ts_struct
    micros = _click_micros(ts)
    return (
        F.when(ts.isNull(), F.lit("no_time"))
        .when(ts["seconds"].isNull(), F.lit("no_seconds"))
        .when(ts["nanos"].isNull(), F.lit("no_nanos"))
        .when((ts["nanos"] < 0) | (ts["nanos"] >= NANOS_PER_SECOND), F.lit("nanos_out_of_range"))
        .when(micros.isNull(), F.lit("seconds_out_of_range"))
    )


def _click_micros(ts: Column) -> Column:
    # Added up as decimals: at the earliest times the seconds alone don't fit into 64 bits of microseconds.
    return (ts["seconds"].cast("decimal(20,0)") * 1_000_000 + F.floor(ts["nanos"] / 1000)).try_cast("long")


def click_event_time(ts_struct: Column | str = "timestamp") -> Column:
    """``seconds + nanos`` as a timestamp truncated to the microsecond; null when invalid."""
    ts = F.col(ts_struct) if isinstance(ts_struct, str) else ts_struct
    return F.when(click_time_problem(ts).isNull(), F.timestamp_micros(_click_micros(ts)))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def processing_time() -> Column:
    """Wall-clock time of the query (one value per batch or micro-batch)."""
    return F.current_timestamp()
