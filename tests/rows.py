"""Small hand-made inputs for tests. All names, cards and ids are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PURCHASE_SCHEMA = (
    "part int, record_offset bigint, record_ts timestamp, record_key string, first_name string, last_name string, "
    "customer_id string, credit_card_number string, item_purchased string, department string, employee_id string, "
    "quantity int, price double, purchase_date timestamp, zip_code string, store_id string"
)
TRADE_SCHEMA = (
    "part int, record_offset bigint, record_ts timestamp, record_key string, symbol string, sector string, "
    "industry string, shares int, share_price double, customer_id string, transaction_timestamp timestamp, "
    "purchase boolean"
)
T0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def purchase(offset: int, **kw) -> dict:
    row = dict(part=0, record_offset=offset, record_ts=at(seconds=offset), record_key=None, first_name="Ann",
               last_name="Ode", customer_id="c1", credit_card_number="1111-2222-3333-4444", item_purchased="thing",
               department="Books", employee_id="123456", quantity=1, price=1.0, purchase_date=at(seconds=offset),
               zip_code="00001", store_id="s1")
    row.update(kw)
    return row


def trade(offset: int, **kw) -> dict:
    row = dict(part=0, record_offset=offset, record_ts=at(seconds=offset), record_key=None, symbol="AAA",
               sector="Tech", industry="X", shares=100, share_price=1.0, customer_id="k1",
               transaction_timestamp=at(seconds=offset), purchase=True)
    row.update(kw)
    return row


def frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def purchases(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, PURCHASE_SCHEMA)


def trades(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, rows, TRADE_SCHEMA)
