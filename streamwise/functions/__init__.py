"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""
from streamwise.functions.currency import DEFAULT_RATES, to_dollars
from streamwise.functions.time import (
    WIRE_DATE_FORMAT,
    click_event_time,
    hour_start,
    processing_time,
    trade_event_time,
)

__all__ = [
    "DEFAULT_RATES",
    "WIRE_DATE_FORMAT",
    "click_event_time",
    "hour_start",
    "processing_time",
    "to_dollars",
    "trade_event_time",
]
