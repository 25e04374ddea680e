"""Result comparison for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "store_purchases", "stock_trades", "ticker_ticks", "click_events", "financial_news", "customer_names",
    "topic_log", "beer_orders", "trade_ledger", "companies", "ledger_changes",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def _coarse(v):
    """Sort key that ignores float noise: floats rounded to 6 significant digits."""
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return repr(_coarse(row))


def rows_of_spark(df):
    return sorted((norm(tuple(r), 17) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str):
    return sorted((norm(tuple(r), 17) for r in con.execute(sql).fetchall()), key=_key)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal values, with floats equal within a relative tolerance."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when the row multisets agree (floats within tolerance), else a
    short description of the differences."""
    if len(spark_rows) == len(duck_rows) and all(close(a, b) for a, b in zip(spark_rows, duck_rows)):
        return ""
    a, b = {repr(_coarse(r)) for r in spark_rows}, {repr(_coarse(r)) for r in duck_rows}
    only_s = sorted(a - b)[:limit]
    only_d = sorted(b - a)[:limit]
    bad = [(x, y) for x, y in zip(spark_rows, duck_rows) if not close(x, y)][:limit]
    return (f"spark {len(spark_rows)} rows, reference {len(duck_rows)} rows\n"
            f"only in spark: {only_s}\nonly in reference: {only_d}\nfirst unequal pairs: {bad}")
