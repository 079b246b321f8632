"""Key generation, parsing and bucketing for raw review fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, as_column
from wishlens.functions.text import parse_date

PRICE_TIERS = ("budget", "mid", "premium")
SENTIMENTS = ("positive", "neutral", "negative")

# Uppercased values that count as a recommendation. Exports that cast the column to float contain 1.0.
RECOMMENDED_VALUES = ("TRUE", "1")
RECOMMENDED_VALUES_LENIENT = (*RECOMMENDED_VALUES, "1.0")


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 of the concatenated values, with nulls as empty. With no separator, distinct rows can collide."""
    return F.md5(F.concat_ws("", *columns))


def review_date(submission_time: ColumnOrName) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, optionally followed by a time. Return null for any other format."""
    return parse_date(
        F.regexp_extract(submission_time, r"\A(\d{4}-\d{2}-\d{2})(?:[ T]|\z)", 1)
    )


def month_number(date: ColumnOrName) -> Column:
    """Return the months since year 0, for range windows over calendar months, including months with no rows."""
    return F.year(date) * 12 + F.month(date)


def parse_recommended(
    answer: ColumnOrName, true_values: Sequence[str] = RECOMMENDED_VALUES
) -> Column:
    """Return whether the uppercased answer is in ``true_values``. Null is treated as false."""
    return F.coalesce(F.upper(answer).isin(*true_values), F.lit(False))


def price_tier(price: ColumnOrName, low: float = 25, high: float = 50) -> Column:
    """Bucket a price: ``budget`` below ``low``, ``mid`` up to ``high`` inclusive, ``premium`` if higher or null."""
    price = as_column(price)
    return F.when(price < low, "budget").when(price <= high, "mid").otherwise("premium")


def sentiment_bucket(rating: ColumnOrName) -> Column:
    """Bucket a rating: ``positive`` for 4 or more, ``neutral`` for 3, otherwise ``negative`` (including null)."""
    rating = as_column(rating)
    return (
        F.when(rating >= 4, "positive")
        .when(rating == 3, "neutral")
        .otherwise("negative")
    )
