"""The four marts: unmet needs, products, months and brands.

Each one aggregates the fact before it joins anything, so a hot product or brand reaches the join as one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.brands import focal_flag
from wishlens.functions.rounding import percentage
from wishlens.functions.scores import (
    avg_rating,
    opportunity_score,
    rating_totals,
    whitespace_score,
)
from wishlens.rules import BrandRules

IS_THEMED_WISH = "desire_flag AND desire_category IS NOT NULL"
MIN_PRODUCT_REVIEWS = 5
MIN_BRAND_REVIEWS = 50

# Totals over facts that add up across groups. A query computes only those that it goes on to use.
REVIEW_TOTALS = {
    "review_count": "count(*)",
    "rating_sum": "sum(rating)",
    "rated": "count(rating)",
    "recommended_count": "count_if(is_recommended)",
    "desire_count": "count_if(desire_flag)",
    "complaint_count": "count_if(complaint_flag)",
}


def review_totals() -> list[Column]:
    """The aggregates of ``REVIEW_TOTALS``."""
    return [F.expr(f"{total} AS {name}") for name, total in REVIEW_TOTALS.items()]


def rate(count: str, name: str) -> Column:
    """A count as a percentage of ``review_count``."""
    return percentage(count, "review_count").alias(name)


def wish_theme() -> Column:
    """A fact's theme if it voices a wish, else null."""
    return F.expr("IF(desire_flag, desire_category, NULL)")


def review_month() -> Column:
    """The first day of a fact's month."""
    return F.trunc("review_date", "month").alias("review_month")


def most_frequent(value: str, count: str) -> Column:
    """The aggregate for the non-null value with the greatest count. Ties go to the least value."""
    return F.expr(
        f"min_by(`{value}`, struct(-`{count}`, `{value}`)) FILTER (WHERE `{value}` IS NOT NULL)"
    )


def filter_focal_cohort(
    facts: DataFrame, desires_only: bool = False, dated_only: bool = False
) -> DataFrame:
    """The focal brand's facts, or only its wishes that have a theme, or only its dated facts."""
    cohort = facts.filter("is_focal")
    if desires_only:
        cohort = cohort.filter(IS_THEMED_WISH)
    if dated_only:
        cohort = cohort.filter("review_date IS NOT NULL")
    return cohort


def with_share_of_total(themes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Give counts per theme their ``cohort_size`` and their share of it, without a second pass over facts."""
    totalled = themes.withColumn(
        "cohort_size", F.sum("desire_count").over(Window.partitionBy(*within))
    )
    return totalled.withColumn(
        "pct_of_all_desires", percentage("desire_count", "cohort_size")
    )


def summarize_themes(wishes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Volume, rating, reach and opportunity of each theme, for one cohort of wishes or one per group."""
    themes = wishes.groupBy(*within, "desire_category").agg(
        F.count("*").alias("desire_count"),
        *rating_totals(),
        F.expr("count_if(sentiment_bucket = 'negative') AS negative_review_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("author_id").alias("unique_reviewers"),
    )
    return score_themes(themes, within)


def score_themes(themes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Turn each theme's counts and rating totals into its share, mean rating and opportunity."""
    return with_share_of_total(themes, within).select(
        *within,
        "desire_category",
        "desire_count",
        "pct_of_all_desires",
        avg_rating(),
        "negative_review_count",
        "product_count",
        "unique_reviewers",
        opportunity_score("desire_count", "cohort_size", "rating_sum", "rated").alias(
            "opportunity_score"
        ),
    )


def with_opportunity_rank(summary: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Number the themes from the greatest opportunity down."""
    order = Window.partitionBy(*within).orderBy(
        F.desc_nulls_last("opportunity_score"), "desire_category"
    )
    return summary.withColumn("opportunity_rank", F.row_number().over(order))


def sort_by_opportunity(summary: DataFrame) -> DataFrame:
    """The themes from the greatest opportunity down."""
    return summary.orderBy(F.desc_nulls_last("opportunity_score"), "desire_category")


def whitespace_summary(facts: DataFrame) -> DataFrame:
    """The focal brand's unmet needs, the greatest opportunity first."""
    return sort_by_opportunity(
        summarize_themes(filter_focal_cohort(facts, desires_only=True))
    )


def top_desire_category() -> Column:
    """The aggregate for a group's most frequent theme, wish or not. Ties go to the first in the alphabet."""
    return F.mode("desire_category", deterministic=True).alias("top_desire_category")


def product_performance(
    facts: DataFrame, products: DataFrame, min_reviews: int = MIN_PRODUCT_REVIEWS
) -> DataFrame:
    """Volume, satisfaction, wishes and complaints of each focal product with enough reviews."""
    totals = (
        filter_focal_cohort(facts)
        .groupBy("product_id")
        .agg(*review_totals(), top_desire_category())
    )
    return (
        totals.filter(F.col("review_count") >= min_reviews)
        .join(products, "product_id")
        .select(
            "product_id",
            "product_name",
            "price_usd",
            "price_tier",
            "review_count",
            avg_rating(),
            rate("recommended_count", "pct_recommended"),
            "desire_count",
            "complaint_count",
            rate("desire_count", "desire_rate"),
            rate("complaint_count", "complaint_rate"),
            whitespace_score("desire_count", "complaint_count", "review_count").alias(
                "whitespace_score"
            ),
            "top_desire_category",
        )
    )


def sentiment_over_time(facts: DataFrame) -> DataFrame:
    """The focal brand's volume, rating, sentiment and wishes in each month that has reviews."""
    return (
        filter_focal_cohort(facts, dated_only=True)
        .groupBy(review_month())
        .agg(
            *review_totals(),
            F.expr("count_if(sentiment_bucket = 'positive') AS positive_count"),
            F.expr("count_if(sentiment_bucket = 'negative') AS negative_count"),
        )
        .select(
            "review_month",
            "review_count",
            avg_rating(),
            "desire_count",
            "complaint_count",
            rate("desire_count", "desire_rate"),
            rate("positive_count", "positive_rate"),
            rate("negative_count", "negative_rate"),
        )
    )


def join_brands(totals: DataFrame, brands: DataFrame) -> DataFrame:
    """Look ``brand_name`` up in the brand dimension, ignoring case.

    Adds ``division``, and ``spellings``, the number of dimension rows found, in place of a row for each.
    """
    names = brands.groupBy(F.lower("brand_name").alias("brand_key")).agg(
        F.min("division").alias("division"), F.count("*").alias("spellings")
    )
    return (
        totals.withColumn("brand_key", F.lower("brand_name"))
        .join(names, "brand_key")
        .drop("brand_key")
    )


def competitor_benchmarks(
    facts: DataFrame,
    products: DataFrame,
    brands: DataFrame,
    rules: BrandRules,
    min_reviews: int = MIN_BRAND_REVIEWS,
    collapse_case: bool = False,
) -> DataFrame:
    """Rating, recommendations, wishes and complaints of each brand spelling with enough reviews.

    By the mart's definition a review counts once for every spelling of its brand that differs only in case.
    With ``collapse_case`` it counts once.
    """
    totals = (
        facts.groupBy("product_id")
        .agg(*review_totals())
        .join(
            products.select("product_id", F.col("brand").alias("brand_name")),
            "product_id",
        )
        .groupBy("brand_name")
        .agg(
            *(F.sum(name).alias(name) for name in REVIEW_TOTALS),
            F.count("*").alias("product_count"),
        )
    )
    counted = F.expr("review_count" if collapse_case else "review_count * spellings")
    return (
        join_brands(totals, brands)
        .filter(counted >= min_reviews)
        .select(
            "brand_name",
            "division",
            focal_flag("brand_name", rules).alias("is_focal"),
            counted.alias("review_count"),
            avg_rating(),
            rate("recommended_count", "pct_recommended"),
            rate("desire_count", "desire_rate"),
            rate("complaint_count", "complaint_rate"),
            "product_count",
        )
    )
