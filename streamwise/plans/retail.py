"""Named retail jobs over the landed tables below ``base_dir``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamwise.functions.cards import mask_card
from streamwise.functions.currency import to_dollars
from streamwise.operators import customers as C
from streamwise.operators import retail as R
from streamwise.sources.tables import distinct_records, read_table

def purchases(spark: SparkSession, base_dir: str, columns: Iterable[str] = R.PURCHASE_FIELDS, where=None) -> DataFrame:
    """One row per store-purchase record with the envelope and the given columns
    (``where`` filters before copies are dropped)."""
    cols = list(dict.fromkeys(["record_ts", *columns]))
    return distinct_records(read_table(spark, base_dir, "store_purchases"), cols, where=where)


def masked_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase record with its card number masked."""
    p = purchases(spark, base_dir)
    return R.masked(p).select("part", "record_offset", *R.PURCHASE_FIELDS)


def mask_credit_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase's masked card number."""
    p = purchases(spark, base_dir, ["credit_card_number"])
    return p.select("part", "record_offset", mask_card("credit_card_number").alias("masked_card"))


def purchase_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip code, item, date and amount of each purchase."""
    return R.patterns(purchases(spark, base_dir, ["zip_code", "item_purchased", "purchase_date", "price", "quantity"]))


def purchase_rewards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stateless reward record of each purchase."""
    return R.rewards(purchases(spark, base_dir, ["first_name", "last_name", "price", "quantity"]))


def loyalty_rewards(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """Reward points per purchase with the name key's running total in arrival order."""
    p = purchases(spark, base_dir, ["first_name", "last_name", "price", "quantity"])
    return R.running_rewards(p, chunks=chunks)


def running_rewards_by_id(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """Running reward points per customer id in arrival order."""
    p = purchases(spark, base_dir, ["customer_id", "price", "quantity"])
    out = R.running_rewards(p, key=F.col("customer_id"), chunks=chunks)
    return out.select(
        "part",
        "record_offset",
        F.col("customer_key").alias("customer_id"),
        F.col("current_reward_points").alias("points"),
        F.col("total_reward_points").alias("total_points"),
    )


def department_branches(
    spark: SparkSession, base_dir: str, names: Sequence[str] = ("coffee", "electronics")
) -> DataFrame:
    """Purchases routed to the first department branch they match."""
    return R.branches(purchases(spark, base_dir, ["department"], where=_departments(*names)), names)


def security_audit(spark: SparkSession, base_dir: str, watch_list: Sequence[str] = ("000000",)) -> DataFrame:
    """Purchases handled by watched employees: date, employee and item."""
    p = purchases(spark, base_dir, ["purchase_date", "employee_id", "item_purchased"],
                  where=F.col("employee_id").isin(list(watch_list)))
    return R.security_audit(p, watch_list)


def late_purchases(spark: SparkSession, base_dir: str, bound_seconds: int = 86_400) -> DataFrame:
    """Purchases landed more than ``bound_seconds`` after their purchase time, or without one."""
    p = purchases(spark, base_dir, ["customer_id", "purchase_date"])
    return R.late_purchases(p, bound_seconds)


def partition_by_customer(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """Purchases with a bucket in ``[0, n)`` shared by all records of one customer id."""
    p = purchases(spark, base_dir, ["customer_id"])
    return p.select("part", "record_offset", "customer_id", R.customer_bucket(n).alias("bucket"))


def write_by_customer(df: DataFrame, path: str, n: int = 8) -> None:
    """Write purchases split into ``n`` bucket folders, all of a customer's records in one.

    Several tasks write a large bucket: rebalancing splits it by size.
    """
    out = df.withColumn("bucket", R.customer_bucket(n)) if "bucket" not in df.columns else df
    out.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)


def pattern_totals_by_zip_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pattern count and amount per zip code and UTC hour."""
    p = purchases(spark, base_dir, ["zip_code", "purchase_date", "price", "quantity"])
    return R.pattern_totals_by_zip_hour(p)


CORRELATION_COLUMNS = ["customer_id", "department", "item_purchased", "price", "purchase_date"]


def _departments(*names: str):
    return F.lower(F.col("department")).isin([n.lower() for n in names])


def coffee_electronics_correlation(spark: SparkSession, base_dir: str, within_seconds: int = R.CORRELATION_WINDOW_SECONDS) -> DataFrame:
    """Coffee and electronics purchases by one customer within 20 minutes, merged per pair."""
    p = purchases(spark, base_dir, CORRELATION_COLUMNS, where=_departments("coffee", "electronics"))
    return R.correlated_purchases(p, within_seconds=within_seconds)


def correlation_full_outer(spark: SparkSession, base_dir: str, within_seconds: int = R.CORRELATION_WINDOW_SECONDS) -> DataFrame:
    """The correlation pairs plus every unmatched coffee or electronics purchase."""
    p = purchases(spark, base_dir, CORRELATION_COLUMNS, where=_departments("coffee", "electronics"))
    return R.correlated_purchases(p, within_seconds=within_seconds, how="full")


def convert_to_dollars(spark: SparkSession, base_dir: str, rates: Mapping[str, float] | None = None) -> DataFrame:
    """Each beer order's sale total in dollars at fixed per-currency rates."""
    beer = distinct_records(read_table(spark, base_dir, "beer_orders"), ["currency", "total_sale"])
    return beer.select(
        "part", "record_offset", "currency", "total_sale", to_dollars("total_sale", "currency", rates).alias("total_dollars")
    )


def linked_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped by shared credit cards, for fraud and household review."""
    return C.linked_customers(read_table(spark, base_dir, "store_purchases"))


def customer_value_segments(spark: SparkSession, base_dir: str, chunks: int | None = None) -> DataFrame:
    """Every customer graded from 1 to 5 by recency, frequency and spend, to target offers."""
    return C.value_segments(purchases(spark, base_dir, ["customer_id", "purchase_date", "price", "quantity"]), chunks)


def department_affinity(spark: SparkSession, base_dir: str, within_seconds: int = 20 * 60) -> DataFrame:
    """How often customers of one department also buy in another one within some minutes."""
    rows = purchases(spark, base_dir, ["customer_id", "department", "purchase_date"], where=F.col("department").isNotNull() & F.col("purchase_date").isNotNull())
    return C.department_affinity(rows, within_seconds)


def item_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Items that every customer may want next, by what buyers of the same items also buy."""
    return C.recommended_items(read_table(spark, base_dir, "store_purchases"), k)
