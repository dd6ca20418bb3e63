"""Decimal types and rounding. Monetary values are never stored as binary floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payout amounts and their totals.
MONEY_TYPE = "decimal(14,2)"
MONEY_TOTAL_TYPE = "decimal(24,2)"
# Unrounded sales fact measures and their totals. Totals stay well below Spark's maximum precision of 38,
# because at that limit multiplying by a rate would silently reduce the scale.
MEASURE_TYPE = "decimal(19,5)"
MEASURE_TOTAL_TYPE = "decimal(28,5)"


def to_money(exact: Column) -> Column:
    """Cast to the money type, rounding half away from zero to two decimals. Return null on overflow."""
    return exact.try_cast(MONEY_TYPE)


def sum_money(column: Column | str) -> Column:
    """Return the exact sum of a money column."""
    return F.sum(column).cast(MONEY_TOTAL_TYPE)


def sum_measure(column: Column | str) -> Column:
    """Return the exact sum of a fact measure."""
    return F.sum(column).cast(MEASURE_TOTAL_TYPE)
