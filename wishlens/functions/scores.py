"""Business metrics computed from group-level aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, as_column
from wishlens.functions.rounding import (
    to_scaled_integer,
    percentage,
    rounded_ratio,
    widen_count,
)

TOP_RATING = 5


def rating_totals() -> list[Column]:
    """Return the ``rating_sum`` and ``rated`` aggregates. Unlike a mean, they are additive across groups."""
    return [F.expr("sum(rating) AS rating_sum"), F.expr("count(rating) AS rated")]


def avg_rating() -> Column:
    """Compute the mean of the non-null ratings from :func:`rating_totals`, rounded to two decimal places."""
    return rounded_ratio("rating_sum", "rated", 2).alias("avg_rating")


def opportunity_score(
    desire_count: ColumnOrName,
    total_desires: ColumnOrName,
    rating_sum: ColumnOrName,
    rating_count: ColumnOrName,
) -> Column:
    """Return a theme's share of all desires multiplied by the gap between its average rating and ``TOP_RATING``."""
    total_gap = as_column(rating_count) * TOP_RATING - as_column(rating_sum)
    return rounded_ratio(
        widen_count(desire_count) * total_gap,
        widen_count(total_desires) * as_column(rating_count),
        4,
    )


def whitespace_score(
    desires: ColumnOrName, complaints: ColumnOrName, reviews: ColumnOrName
) -> Column:
    """Return a product's desire rate multiplied by its complaint rate, as a percentage."""
    return percentage(
        widen_count(desires) * as_column(complaints),
        widen_count(reviews) * as_column(reviews),
        4,
    )


def desire_one_in_n(desire_rate: ColumnOrName) -> Column:
    """Convert a percentage with one decimal place to the N in "one in N wants more", rounding half to even."""
    return F.bround(F.try_divide(F.lit(1000), to_scaled_integer(desire_rate, 1))).cast(
        "bigint"
    )
