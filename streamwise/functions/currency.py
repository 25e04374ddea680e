"""Currency conversion for beer orders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units of each currency per US dollar, matched by exact name. An amount is
# converted by dividing by its rate.
DEFAULT_RATES: dict[str, float] = {"EURO": 1.09, "POUNDS": 1.2929, "DOLLARS": 1.0}


def to_dollars(amount: Column | str, currency: Column | str, rates: Mapping[str, float] | None = None) -> Column:
    """``amount / rate[currency]``; null for an unknown or null currency."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    currency = F.col(currency) if isinstance(currency, str) else currency
    rates = DEFAULT_RATES if rates is None else rates
    rate = None
    for name, value in rates.items():
        cond = currency == F.lit(name)
        rate = F.when(cond, F.lit(float(value))) if rate is None else rate.when(cond, F.lit(float(value)))
    if rate is None:
        return F.lit(None).cast("double")
    return F.try_divide(amount, rate)
