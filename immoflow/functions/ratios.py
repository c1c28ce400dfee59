"""Exact rounding of means and shares with integer arithmetic.

Rounding an already rounded decimal mean twice can move a value across a
half-way point; these helpers divide once, exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _whole_div(a: Column, b: Column) -> Column:
    """Whole quotient of decimals too large for 64 bits."""
    return ((a - a % b) / b).cast(T.DecimalType(32, 0))


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def mean_half_away(total: Column, count: Column, scale: int, precision: int,
                   total_type: T.DecimalType) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total_type`` must hold ``total`` exactly with room for one more digit.
    """
    factor = 2 * 10 ** scale
    t = total.cast(total_type)
    numerator = F.abs(t) * F.lit(factor).cast(T.DecimalType(len(str(factor)), 0)) + count.cast(
        T.DecimalType(20, 0)
    )
    units = _whole_div(numerator, (count * 2).cast(T.DecimalType(20, 0)))
    signed = F.when(t < 0, -units).otherwise(units)
    value = signed.cast(T.DecimalType(precision + scale, 0))
    if scale:
        value = value / F.lit(10 ** scale).cast(T.DecimalType(scale + 1, 0))
    return F.when(count > 0, value.cast(T.DecimalType(precision + scale, scale)))


def percent_text(part: Column, whole: Column) -> Column:
    """100 * part / whole, rounded half up to two places, as text like '12.50%'."""
    basis_points = _int_div(part * 20000 + whole, whole * 2)
    return F.concat(
        _int_div(basis_points, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad((basis_points % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )
