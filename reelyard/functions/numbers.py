"""Rounding and pricing arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.schemas import SCORE

TWO_POW_63 = 9223372036854775808.0
#: Stored prices have 14 digits before the point.
PRICE_LIMIT = 1e14


def score6(x: Column) -> Column:
    """Round a double score half-up to 6 places as decimal(18,6)."""
    return F.round(x, 6).cast(SCORE)


def stub_price(initial_supply: Column) -> Column:
    """Price of the linear stub curve, in IEEE doubles: 0.5 + 1e-7 * supply (null supply reads 0)."""
    return F.lit(0.5) + F.lit(0.0000001) * F.coalesce(initial_supply, F.lit(0)).cast("double")


def stub_raw_out(side: Column, amount: Column, price: Column) -> Column:
    """amount / price for a buy, amount * price for a sell, as an unfloored double.

    ``floor`` of a double saturates at 2^63 - 1, so callers reject raw values of
    2^63 or more before flooring.
    """
    return F.when(side == "buy", amount / price).otherwise(amount * price)
