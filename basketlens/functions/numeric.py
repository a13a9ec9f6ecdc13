"""Exact money arithmetic and half-away-from-zero rounding as Column expressions.

Measures are summed as whole micro-units in 64-bit integers, so totals are
exact and do not depend on the order in which partitions are combined, while
the aggregation stays on primitive longs. Every ratio is rounded from its
exact value:
``round(scale * n / d, places)`` is computed as the integer division
``(2 * k * |n| + |d|) div (2 * |d|)`` with ``k = scale * 10**places``, then
given the sign of ``n / d``. That avoids the double rounding a decimal
division (which is itself rounded to a fixed scale) would introduce.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale of 6 holds every price, score and weight exactly; 20 digits of
# precision leave room for sums over billions of lines.
MONEY = T.DecimalType(20, 6)
WIDE = T.DecimalType(30, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str) -> Column:
    """A double measure as an exact decimal."""
    return _col(c).cast(MONEY)


MICRO = 1_000_000


def micro(c: Column | str) -> Column:
    """A double measure (at most six decimals) as whole micro-units.

    ``value * 1e6`` lies within rounding error of an integer, which ``rint``
    recovers exactly.
    """
    return F.rint(_col(c).cast(T.DoubleType()) * F.lit(float(MICRO))).cast(T.LongType())


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double measure, in micro-units."""
    return F.sum(micro(c))


def exact_sum_where(cond: Column, c: Column | str) -> Column:
    """Exact sum (micro-units) of ``c`` over rows where ``cond`` holds; 0 when none qualify."""
    return F.sum(F.when(cond, micro(c)).otherwise(F.lit(0).cast(T.LongType())))


def from_micro(c: Column | str) -> Column:
    """A micro-unit sum as a double (the nearest double to the exact value)."""
    return _col(c).cast(T.DoubleType()) / F.lit(float(MICRO))


def mean_of_micro(total: Column | str, count: Column | str, places: int) -> Column:
    """Mean of a measure from its micro-unit sum and count, rounded half away from zero."""
    return ratio(total, _col(count) * F.lit(MICRO), places)


def round_micro(c: Column | str, places: int) -> Column:
    """Round a micro-unit sum half away from zero to ``places``, as a double."""
    return ratio(c, F.lit(MICRO), places)


def ratio(n: Column | str, d: Column | str, places: int, scale: int = 1) -> Column:
    """``scale * n / d`` rounded half away from zero to ``places``; NULL when ``d`` is 0 or NULL."""
    n, d = _col(n).cast(WIDE), _col(d).cast(WIDE)
    k = scale * 10 ** places
    an, ad = F.abs(n), F.abs(d)
    quotient = F.call_function("div", an * F.lit(2 * k) + ad, ad * F.lit(2))
    magnitude = quotient.cast(T.DoubleType()) / F.lit(float(10 ** places))
    negative = ((n < 0) & (d > 0)) | ((n > 0) & (d < 0))
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)


def percent(n: Column | str, d: Column | str, places: int) -> Column:
    """``100 * n / d`` rounded half away from zero."""
    return ratio(n, d, places, scale=100)


def unrounded_ratio(n: Column | str, d: Column | str, scale: float = 1.0) -> Column:
    """``scale * n / d`` as a double, NULL when ``d`` is 0 or NULL."""
    n, d = _col(n), _col(d)
    return F.when(d != 0, F.lit(scale) * n.cast(T.DoubleType()) / d.cast(T.DoubleType()))
