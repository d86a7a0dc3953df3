"""Capacity totals and renewable shares.

A total is null if any of its inputs is null. Operand order matters: in floating-point
arithmetic it determines which way a boundary value such as 23 out of 160 is rounded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.schemas import CAPACITY_COLUMNS, RENEWABLE_COLUMNS, THERMAL_COLUMNS


def thermal_mw() -> Column:
    """Return the combined capacity of large and small thermal units."""
    return F.expr(" + ".join(THERMAL_COLUMNS))


def renewable_mw() -> Column:
    """Return the sum of offshore wind, onshore wind and solar capacity."""
    return F.expr(" + ".join(RENEWABLE_COLUMNS))


def total_mw() -> Column:
    """Return the sum of all five capacity columns, added in column order."""
    return F.expr(" + ".join(CAPACITY_COLUMNS))


def has_all_capacities() -> Column:
    """Return whether all five capacity columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in CAPACITY_COLUMNS))


def is_valid_capacity_mix() -> Column:
    """Return whether no capacity is negative and the total is positive."""
    return (F.least(*CAPACITY_COLUMNS) >= 0) & (total_mw() > 0)


def round_two_decimals(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return F.round(value, 2)


def exact_percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is null or zero."""
    return F.try_divide(part * 100, total)


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return :func:`exact_percentage` rounded to two decimal places."""
    return round_two_decimals(exact_percentage(part, total))


def renewable_percentage_or_zero() -> Column:
    """Return the renewable percentage to two decimal places, or 0 if the total is not positive."""
    share = _fast_round_two_decimals(exact_percentage(renewable_mw(), total_mw()))
    return F.when(total_mw() > 0, share).otherwise(0.0)


def _fast_round_two_decimals(value: Column) -> Column:
    """Round a double like :func:`round_two_decimals`, but faster.

    Only near-ties and very large values fall back to decimal rounding. ``value`` is evaluated
    several times, so it should be cheap to compute.
    """
    scaled = value * 100
    rounded = F.rint(scaled)
    can_use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e9)
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(can_use_fast_path, rounded / 100 + 0.0).otherwise(
        round_two_decimals(value)
    )
