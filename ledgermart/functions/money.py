"""Deterministic rounding and summation of monetary amounts, independent of partitioning."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

_MICROS_PER_UNIT = 1_000_000

# Below this amount, a double has enough precision to resolve every micro (millionth of a unit).
_EXACT_DOUBLE_LIMIT = 1e9

# Doubles this large have no fractional part. From `MAX_AMOUNT` up, a sum could exceed 38 digits.
_INTEGRAL_DOUBLE_THRESHOLD = 1e16
MAX_AMOUNT = 1e28


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` places by scaling, rounding half to even, and scaling back.

    This matches NumPy. Spark's `round` and `bround` use the decimal string representation and can
    differ by a cent. Adding zero normalizes -0.0 to 0.0.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale + 0.0


def to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places: 0.125 becomes 0.12 and 2.675 becomes 2.68."""
    return round_half_even(amount, 2)


def to_micros(amount: Column) -> Column:
    """Convert an amount to integer micros (millionths), which sum exactly in any order.

    Typical amounts are cast via a long, because casting a double to a decimal is slow.
    """
    long_micros = rint(amount * float(_MICROS_PER_UNIT)).cast("bigint")
    decimal_micros = amount.cast("decimal(28,6)") * _MICROS_PER_UNIT
    whole_unit_micros = amount.cast("decimal(29,0)") * _MICROS_PER_UNIT
    return (
        when(F.abs(amount) < _EXACT_DOUBLE_LIMIT, long_micros.cast("decimal(35,0)"))
        .when(
            F.abs(amount) < _INTEGRAL_DOUBLE_THRESHOLD,
            decimal_micros.cast("decimal(35,0)"),
        )
        .otherwise(whole_unit_micros.cast("decimal(35,0)"))
    )


def from_micros(micros: Column) -> Column:
    """Convert micros back to an amount. Null, the result of an empty sum, becomes 0."""
    return coalesce((micros * lit(Decimal("0.000001"))).cast("double"), lit(0.0))


def money_sum(amount: Column) -> Column:
    """Sum amounts exactly after rounding each to six decimals, returning 0 if there are none."""
    return from_micros(F.sum(to_micros(amount)))


def cents_total(micros: Column, condition: Column | None = None) -> Column:
    """Sum micros over the rows matching `condition` and return the amount rounded to cents."""
    filtered = micros if condition is None else when(condition, micros)
    return to_cents(from_micros(F.sum(filtered)))
