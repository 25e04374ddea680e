"""Raw topic records: JSON decoding with quarantine, JSON encoding, text lines.

The topic log holds ``topic, part, record_offset, record_key, record_value,
record_ts``. Decoders return ``(rows, rejects)``: typed rows, and rejected
records with their raw value and a reason, so a bad record never stops a job.
All of it is built from Spark's JSON functions and works on batch and
streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwise.functions.text import record_dump_line, upper_text
from streamwise.functions.time import WIRE_DATE_FORMAT

# Wire (camelCase) field -> column (snake_case) for the purchase record.
PURCHASE_STRING_FIELDS = {
    "firstName": "first_name",
    "lastName": "last_name",
    "customerId": "customer_id",
    "creditCardNumber": "credit_card_number",
    "itemPurchased": "item_purchased",
    "department": "department",
    "employeeId": "employee_id",
    "zipCode": "zip_code",
    "storeId": "store_id",
}
PURCHASE_WIRE_ORDER = [
    "firstName",
    "lastName",
    "customerId",
    "creditCardNumber",
    "itemPurchased",
    "department",
    "employeeId",
    "quantity",
    "price",
    "purchaseDate",
    "zipCode",
    "storeId",
]
TRADE_STRING_FIELDS = {"symbol": "symbol", "sector": "sector", "industry": "industry", "customerId": "customer_id"}

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _raw_fields(value: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON object reading every field as its raw text: strings
    unquoted, numbers, booleans and nested values as written."""
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    return F.from_json(value, schema)


def is_single_object(value: Column) -> Column:
    """True when the text is exactly one well-formed JSON object.

    The text must parse as the only element of an array and as the value of a
    field. Trailing text passes at most one of the two, since it can't close
    both a bracket and a brace.
    """
    strict = {"allowSingleQuotes": "false"}
    starts_as_object = value.rlike(r"^[ \t\r\n]*\{")
    element = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>", strict)
    field = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "v string", strict)
    return F.coalesce(starts_as_object & (F.size(element) == F.lit(1)) & field["v"].isNotNull(), F.lit(False))


_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(raw: Column) -> Column:
    """The value of a decimal number's text; null for NaN, Infinity and type suffixes, which a cast accepts."""
    return F.when(raw.rlike(_DECIMAL), raw.try_cast("double"))


def _integral(raw: Column) -> tuple[Column, Column]:
    """(ok, value) for a number or numeric string that must be a 32-bit integer."""
    d = _number(raw)
    ok = d.isNotNull() & (d == F.floor(d)) & (d >= F.lit(INT_MIN)) & (d <= F.lit(INT_MAX))
    return ok, F.when(ok, d.cast("int"))


def _real(raw: Column) -> tuple[Column, Column]:
    d = _number(raw)
    return d.isNotNull(), d


def parse_wire_date(raw: Column) -> Column:
    """Parse ``MMM d, yyyy h:mm:ss a`` (English, no zone) as UTC; null when it does not match."""
    return F.try_to_timestamp(F.concat(raw, F.lit(" +0000")), F.lit(WIRE_DATE_FORMAT + " Z"))


def _decode(records: DataFrame, strings: dict[str, str], numeric: dict[str, tuple[str, str]],
            dates: dict[str, str], booleans: dict[str, str], order: Sequence[str],
            keep_envelope: bool = False) -> tuple[DataFrame, DataFrame]:
    fields = [*strings, *numeric, *dates, *booleans]
    v = F.col("record_value")
    envelope = ["record_ts"] if keep_envelope else []
    doc = records.where(v.isNotNull()).select(
        "part", "record_offset", "record_key", "record_value", *envelope,
        is_single_object(v).alias("_ok_json"),
        _raw_fields(v, fields).alias("_doc"),
    )
    checks: list[tuple[Column, str]] = [(~F.col("_ok_json"), "not_json_object")]
    values: dict[str, Column] = {}
    for wire, (col, kind) in numeric.items():
        raw = F.col(f"_doc.`{wire}`")
        ok, val = _integral(raw) if kind == "int" else _real(raw)
        checks.append((raw.isNotNull() & ~ok, f"bad_{col}"))
        zero = F.lit(0) if kind == "int" else F.lit(0.0)
        values[col] = F.coalesce(val, zero).cast(kind)
    for wire, col in dates.items():
        raw = F.col(f"_doc.`{wire}`")
        parsed = parse_wire_date(raw)
        checks.append((raw.isNotNull() & parsed.isNull(), f"bad_{col}"))
        values[col] = parsed
    for wire, col in booleans.items():
        raw = F.lower(F.col(f"_doc.`{wire}`"))
        checks.append((raw.isNotNull() & ~raw.isin("true", "false"), f"bad_{col}"))
        values[col] = F.coalesce(raw == F.lit("true"), F.lit(False))
    for wire, col in strings.items():
        values[col] = F.col(f"_doc.`{wire}`")
    reason = None
    for cond, name in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    judged = doc.withColumn("reason", reason)
    rows = judged.where(F.col("reason").isNull()).select(
        "part", "record_offset", "record_key", *envelope, *[values[c].alias(c) for c in order]
    )
    rejects = judged.where(F.col("reason").isNotNull()).select("part", "record_offset", "record_key", "record_value", "reason")
    return rows, rejects


def decode_purchases(records: DataFrame, keep_envelope: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed purchases from JSON records: missing quantity and price read as
    0 and 0.0, missing strings and date as null, unknown fields ignored.

    A record is rejected when its value is not one JSON object, when quantity
    or price is present but not a number (or a string holding one; quantity
    integral), or when purchaseDate is present but not in the wire format.
    ``keep_envelope`` also keeps ``record_ts``, which the streaming jobs need
    for arrival order.
    """
    order = [
        "first_name", "last_name", "customer_id", "credit_card_number", "item_purchased", "department",
        "employee_id", "quantity", "price", "purchase_date", "zip_code", "store_id",
    ]
    return _decode(
        records,
        PURCHASE_STRING_FIELDS,
        {"quantity": ("quantity", "int"), "price": ("price", "double")},
        {"purchaseDate": "purchase_date"},
        {},
        order,
        keep_envelope,
    )


def decode_trades(records: DataFrame, keep_envelope: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed trades from JSON records: missing shares 0, sharePrice 0.0,
    purchase false; missing strings and time null. ``purchase`` accepts a
    boolean or the string true/false in any case."""
    order = ["symbol", "sector", "industry", "shares", "share_price", "customer_id", "transaction_timestamp", "purchase"]
    return _decode(
        records,
        TRADE_STRING_FIELDS,
        {"shares": ("shares", "int"), "sharePrice": ("share_price", "double")},
        {"transactionTimestamp": "transaction_timestamp"},
        {"purchase": "purchase"},
        order,
        keep_envelope,
    )


def purchase_json() -> Column:
    """The purchase's JSON wire document (camelCase fields, null fields left
    out, dates in the wire format in UTC), as a column expression."""
    snake = {v: k for k, v in PURCHASE_STRING_FIELDS.items()}
    snake.update({"quantity": "quantity", "price": "price", "purchase_date": "purchaseDate"})
    wire = {w: c for c, w in snake.items()}
    doc = F.struct(*[F.col(wire[w]).alias(w) for w in PURCHASE_WIRE_ORDER])
    return F.to_json(doc, {"timestampFormat": WIRE_DATE_FORMAT, "timeZone": "UTC"})


def encode_purchases(purchases: DataFrame) -> DataFrame:
    """JSON wire documents for purchases: ``part, record_offset, record_value``."""
    return purchases.select("part", "record_offset", purchase_json().alias("record_value"))


TRADE_WIRE_FIELDS = {
    "symbol": "symbol",
    "sector": "sector",
    "industry": "industry",
    "shares": "shares",
    "sharePrice": "share_price",
    "customerId": "customer_id",
    "transactionTimestamp": "transaction_timestamp",
    "purchase": "purchase",
}


def encode_trades(trades: DataFrame) -> DataFrame:
    """JSON wire documents for trades (camelCase fields, null fields left
    out, times in the wire format in UTC): ``part, record_offset, record_value``."""
    doc = F.struct(*[F.col(col).alias(wire) for wire, col in TRADE_WIRE_FIELDS.items()])
    return trades.select(
        "part",
        "record_offset",
        F.to_json(doc, {"timestampFormat": WIRE_DATE_FORMAT, "timeZone": "UTC"}).alias("record_value"),
    )


def split_kv_lines(records: DataFrame, line: str = "record_value") -> tuple[DataFrame, DataFrame]:
    """Split ``key:value`` lines. Empty pieces at the end are dropped; fewer
    than two pieces reject the line; later pieces are dropped; nothing is
    trimmed. A null line is rejected."""
    pieces = F.split(F.regexp_replace(F.col(line), r":+\z", ""), ":")
    judged = records.withColumn("_pieces", pieces).withColumn(
        "reason",
        F.when(F.col(line).isNull(), F.lit("null_line")).when(F.size("_pieces") < F.lit(2), F.lit("no_value")),
    )
    rows = judged.where(F.col("reason").isNull()).select(
        "part", "record_offset", F.get("_pieces", 0).alias("key"), F.get("_pieces", 1).alias("value")
    )
    rejects = judged.where(F.col("reason").isNotNull()).select("part", "record_offset", F.col(line).alias("line"), "reason")
    return rows, rejects


def record_dump(records: DataFrame) -> DataFrame:
    """One audit line per record: key, value, offset and partition."""
    return records.select(
        "topic",
        "part",
        "record_offset",
        record_dump_line("record_key", "record_value", "record_offset", "part").alias("line"),
    )


def upper_values(records: DataFrame) -> DataFrame:
    """Upper-case every value, keeping its key."""
    return records.select("part", "record_offset", "record_key", upper_text("record_value").alias("value_upper"))
