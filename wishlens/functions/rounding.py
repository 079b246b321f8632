"""Exact rounding for ratios of counts.

In floating point, 23 / 80 * 100 is just below 28.75 and rounds down. These helpers use integer division,
so published metrics are not affected by floating-point error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, as_column


def widen_count(count: ColumnOrName) -> Column:
    """Cast a count to ``decimal(38,0)`` so that multiplying it by another count cannot overflow."""
    return as_column(count).cast("decimal(38,0)")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator`` rounded half away from zero, or null if the denominator is zero."""
    scale = 10**decimals
    doubled_ratio = F.call_function(
        "div", widen_count(numerator) * (2 * times * scale), F.nullifzero(denominator)
    )
    return F.round(doubled_ratio / 2) / scale


def percentage(part: ColumnOrName, total: ColumnOrName, decimals: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return rounded_ratio(part, total, decimals, times=100)


def to_scaled_integer(value: ColumnOrName, decimals: int) -> Column:
    """Scale a value already rounded to ``decimals`` places to an integer, for exact downstream arithmetic."""
    return F.round(as_column(value) * 10**decimals).cast("bigint")
