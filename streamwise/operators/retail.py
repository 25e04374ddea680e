"""Store-purchase operators over a purchase DataFrame.

Purchase columns: ``first_name, last_name, customer_id, credit_card_number,
item_purchased, department, employee_id, quantity, price, purchase_date,
zip_code, store_id`` plus the record envelope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwise.functions.cards import mask_card
from streamwise.operators.joins import interval_anti_join, interval_join
from streamwise.operators.ordered import ordered_scan
from streamwise.session import stored
from streamwise.sources.tables import ARRIVAL_ORDER

PURCHASE_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "credit_card_number",
    "item_purchased",
    "department",
    "employee_id",
    "quantity",
    "price",
    "purchase_date",
    "zip_code",
    "store_id",
)

CORRELATION_WINDOW_SECONDS = 20 * 60


def masked(purchases: DataFrame) -> DataFrame:
    """The purchases with card numbers masked."""
    return purchases.withColumn("credit_card_number", mask_card("credit_card_number"))


def purchase_amount() -> Column:
    """``price * quantity`` as a double."""
    return F.col("price") * F.col("quantity")


def points(amount: Column) -> Column:
    """Reward points of a purchase: its amount truncated toward zero (64-bit).
    The amount is the double product, so 0.29 x 100 earns 28."""
    return amount.cast("long")


def reward_key() -> Column:
    """``last,first`` with a null name part written as ``null``."""
    return F.concat(
        F.coalesce(F.col("last_name"), F.lit("null")), F.lit(","), F.coalesce(F.col("first_name"), F.lit("null"))
    )


def patterns(purchases: DataFrame) -> DataFrame:
    """Purchase patterns: zip code, item, date and amount of each purchase."""
    return purchases.select(
        "part",
        "record_offset",
        "zip_code",
        F.col("item_purchased").alias("item"),
        F.col("purchase_date").alias("date"),
        purchase_amount().alias("amount"),
    )


def rewards(purchases: DataFrame) -> DataFrame:
    """Stateless reward records: each purchase's total and the points it earns alone."""
    total = purchase_amount()
    return purchases.select(
        "part",
        "record_offset",
        reward_key().alias("customer_key"),
        total.alias("purchase_total"),
        points(total).alias("current_reward_points"),
        points(total).alias("total_reward_points"),
        F.lit(0).alias("days_from_last_purchase"),
    )


def running_rewards(
    purchases: DataFrame,
    key: Column | None = None,
    chunks: int | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Reward rows with each key's running point total in arrival order.

    ``key`` defaults to the ``last,first`` name key, so namesakes with
    different ids share a total; pass ``F.col("customer_id")`` to key by id.
    Uses ``ordered_scan``, so a house account holding a large share of all
    purchases is split over many tasks. The columns ``carried`` of each purchase
    are kept.
    """
    key = reward_key() if key is None else key
    total = purchase_amount()
    rows = purchases.select(
        *ARRIVAL_ORDER,
        key.alias("customer_key"),
        total.alias("purchase_total"),
        points(total).alias("current_reward_points"),
        *carried,
    )
    scanned = ordered_scan(
        rows,
        ["customer_key"],
        list(ARRIVAL_ORDER),
        position=None,
        running={"total_reward_points": F.col("current_reward_points")},
        chunks=chunks,
    )
    return scanned.select(
        "part",
        "record_offset",
        "customer_key",
        "purchase_total",
        "current_reward_points",
        F.col("total_reward_points").cast("long").alias("total_reward_points"),
        F.lit(0).alias("days_from_last_purchase"),
        *carried,
    )


def department_branch(names: Sequence[str], department: Column | None = None) -> Column:
    """1-based position of the first name equal to the department ignoring
    case (the whole string counts); null when none matches."""
    dept = F.lower(F.col("department") if department is None else department)
    out = None
    for i, name in enumerate(names, start=1):
        cond = dept == F.lit(name.lower())
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out if out is not None else F.lit(None).cast("int")


def branches(purchases: DataFrame, names: Sequence[str] = ("coffee", "electronics")) -> DataFrame:
    """Route each purchase to the first matching department branch; drop the rest."""
    return (
        purchases.select("part", "record_offset", "department", department_branch(names).cast("int").alias("branch"))
        .where(F.col("branch").isNotNull())
    )


def security_audit(purchases: DataFrame, watch_list: Sequence[str] = ("000000",)) -> DataFrame:
    """Date, employee and item of purchases handled by a watched employee (exact ids)."""
    return purchases.where(F.col("employee_id").isin(list(watch_list))).select(
        "part", "record_offset", "purchase_date", "employee_id", "item_purchased"
    )


def late_purchases(purchases: DataFrame, bound_seconds: int = 86_400) -> DataFrame:
    """Purchases with no purchase time, or landed more than the bound after it."""
    lag_us = F.unix_micros("record_ts") - F.unix_micros("purchase_date")
    reason = F.when(F.col("purchase_date").isNull(), F.lit("no_time")).when(
        lag_us > F.lit(bound_seconds * 1_000_000), F.lit("late")
    )
    return (
        purchases.select(
            "part",
            "record_offset",
            "customer_id",
            "purchase_date",
            "record_ts",
            F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def customer_bucket(n: int, key: str = "customer_id") -> Column:
    """Stable bucket in ``[0, n)`` from a hash of the key."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")


def pattern_totals_by_zip_hour(purchases: DataFrame) -> DataFrame:
    """Pattern count and amount per zip code and UTC hour of purchase time."""
    return (
        purchases.where(F.col("purchase_date").isNotNull())
        .groupBy("zip_code", F.window("purchase_date", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum(purchase_amount()).alias("amount"))
        .select("zip_code", F.col("w.start").alias("window_start"), "purchases", "amount")
    )


# ------------------------------------------------------------ correlation


def _side(purchases: DataFrame, department: str, prefix: str) -> DataFrame:
    return purchases.where(F.lower(F.col("department")) == F.lit(department.lower())).select(
        F.col("part").alias(f"{prefix}_part"),
        F.col("record_offset").alias(f"{prefix}_offset"),
        F.col("customer_id").alias(f"{prefix}_customer"),
        F.col("item_purchased").alias(f"{prefix}_item"),
        F.col("price").alias(f"{prefix}_price"),
        F.col("purchase_date").alias(f"{prefix}_time"),
    )


def _merge_pair(left: str = "c", right: str = "e") -> list[Column]:
    """Merge a (possibly one-sided) pair into one correlated purchase: id from
    the left else the right, non-null items left then right, the sum of the two
    unit prices (a missing side adds 0), and each side's time."""
    return [
        F.col(f"{left}_part").alias("coffee_part"),
        F.col(f"{left}_offset").alias("coffee_offset"),
        F.col(f"{right}_part").alias("electronics_part"),
        F.col(f"{right}_offset").alias("electronics_offset"),
        F.coalesce(F.col(f"{left}_customer"), F.col(f"{right}_customer")).alias("customer_id"),
        F.array_compact(F.array(F.col(f"{left}_item"), F.col(f"{right}_item"))).alias("items_purchased"),
        (F.coalesce(F.col(f"{left}_price"), F.lit(0.0)) + F.coalesce(F.col(f"{right}_price"), F.lit(0.0))).alias(
            "total_amount"
        ),
        F.col(f"{left}_time").alias("first_purchase_time"),
        F.col(f"{right}_time").alias("second_purchase_time"),
    ]


def correlated_purchases(
    purchases: DataFrame,
    first_department: str = "coffee",
    second_department: str = "electronics",
    within_seconds: int = CORRELATION_WINDOW_SECONDS,
    how: str = "inner",
) -> DataFrame:
    """Pairs of purchases by one customer in two departments within a time bound.

    A pair is a ``first_department`` and a ``second_department`` purchase with
    the same customer id whose purchase times differ by at most
    ``within_seconds`` (inclusive, either first). ``how="left"`` also keeps
    every first-department purchase in no pair, and ``how="full"`` every
    purchase of either department in no pair, as one-sided rows.
    Card numbers are not read.
    """
    if how not in ("inner", "left", "full"):
        raise ValueError(f"unsupported join type {how!r}")
    wanted = [first_department.lower(), second_department.lower()]
    source = purchases.where(F.lower(F.col("department")).isin(wanted))
    if how != "inner":
        # Both departments' rows are read for the pairs and for the rows in no pair.
        source = stored(source.select("part", "record_offset", "customer_id", "department",
                                      "item_purchased", "price", "purchase_date"), "correlation")
    c = _side(source, first_department, "c")
    e = _side(source, second_department, "e")
    on = ("c_customer", "e_customer", "c_time", "e_time", within_seconds)
    out = interval_join(c, e, *on).select(*_merge_pair())

    def one_sided(rows: DataFrame, missing: DataFrame) -> DataFrame:
        return rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing.schema]).select(*_merge_pair())

    if how != "inner":
        out = out.unionByName(one_sided(interval_anti_join(c, e, *on), e))
    if how == "full":
        out = out.unionByName(one_sided(interval_anti_join(e, c, "e_customer", "c_customer", "e_time", "c_time", within_seconds), c))
    return out
