"""Dashboard and slide metrics derived from the fact table and the marts."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.fields import SENTIMENTS, sentiment_bucket
from wishlens.functions.rounding import to_scaled_integer, percentage, rounded_ratio
from wishlens.functions.scores import avg_rating, desire_one_in_n, rating_totals
from wishlens.operators.marts import filter_focal_cohort, with_opportunity_rank
from wishlens.scaling.ranking import ascending, position, rank_by, top_per_group
from wishlens.scaling.scratch import materialize

PEER_COUNT = 5


def headline_kpis(facts: DataFrame) -> DataFrame:
    """Return one row of focal brand KPIs: review count, average rating and desire metrics."""
    totals = filter_focal_cohort(facts).agg(
        F.count("*").alias("total_reviews"),
        *rating_totals(),
        F.count_if("desire_flag").alias("desire_count")
    )
    desire_rate = percentage("desire_count", "total_reviews").alias("desire_rate")
    kpis = totals.select("total_reviews", avg_rating(), desire_rate, "desire_count")
    return kpis.withColumn("one_in_n", desire_one_in_n("desire_rate"))


def rating_distribution(facts: DataFrame) -> DataFrame:
    """Count the focal brand's reviews for each observed rating, including null."""
    return filter_focal_cohort(facts).groupBy("rating").agg(F.count("*").alias("cnt"))


def sentiment_breakdown(distribution: DataFrame) -> DataFrame:
    """Aggregate a rating distribution into exactly three sentiment rows, excluding unrated reviews."""
    rated = distribution.filter("rating IS NOT NULL").withColumn(
        "bucket", sentiment_bucket("rating")
    )
    totals = rated.agg(
        *(
            F.zeroifnull(F.sum(F.when(rated.bucket == name, rated.cnt))).alias(name)
            for name in SENTIMENTS
        )
    )
    return totals.unpivot([], list(SENTIMENTS), "sentiment", "review_count")


def filter_months_by_volume(monthly: DataFrame, min_reviews: int = 10) -> DataFrame:
    """Return the months with enough reviews to plot, numbered chronologically."""
    return monthly.filter(F.col("review_count") >= min_reviews).select(
        "review_month",
        position("review_month").alias("month_rank"),
        "avg_rating",
        "desire_rate",
        "review_count",
    )


def top_competitors(benchmarks: DataFrame, peer_count: int = PEER_COUNT) -> DataFrame:
    """Return the most-reviewed brands, excluding the focal brand."""
    return (
        benchmarks.filter("NOT is_focal")
        .orderBy(*_most_reviewed_first())
        .limit(peer_count)
    )


def focal_and_peers(benchmarks: DataFrame, peer_count: int = PEER_COUNT) -> DataFrame:
    """Select all focal brand spellings and the :func:`top_competitors` in one pass."""
    # Each focal spelling forms its own group, so the limit only affects competitors.
    group_key = F.expr("IF(is_focal, brand_name, NULL)")
    return top_per_group(
        benchmarks, [group_key], _most_reviewed_first(), peer_count, "_rank"
    ).drop("_rank")


def peer_set(benchmarks: DataFrame, peer_count: int = PEER_COUNT) -> DataFrame:
    """Rank all focal brand spellings and the most-reviewed competitors by rating and by complaint rate."""
    return focal_and_peers(benchmarks, peer_count).select(
        "brand_name",
        "division",
        "is_focal",
        "review_count",
        "avg_rating",
        "desire_rate",
        "complaint_rate",
        position(*ascending("avg_rating", "brand_name")).alias("rating_rank"),
        position(*ascending("complaint_rate", "brand_name")).alias("complaint_rank"),
    )


def peer_rating_delta(benchmarks: DataFrame, peer_count: int = PEER_COUNT) -> DataFrame:
    """Compare the most-reviewed focal spelling's rating with the unweighted peer mean. Either is 0 if missing."""
    brand_ratings = focal_and_peers(benchmarks, peer_count).withColumn(
        "hundredths", to_scaled_integer("avg_rating", 2)
    )
    totals = brand_ratings.selectExpr(
        "zeroifnull(min_by(hundredths, struct(-review_count, brand_name)) FILTER (WHERE is_focal)) AS focal",
        "zeroifnull(sum(hundredths) FILTER (WHERE NOT is_focal)) AS peer_sum",
        "greatest(count(hundredths) FILTER (WHERE NOT is_focal), 1) AS peers",
    )
    return totals.select(
        F.expr("focal / 100 AS focal_rating"),
        F.expr("peer_sum / (100 * peers) AS peer_rating"),
        rounded_ratio(
            F.expr("focal * peers - peer_sum"), F.expr("100 * peers"), 2
        ).alias("delta"),
    ).withColumn("direction", F.expr("IF(delta >= 0, 'above', 'below')"))


def largest_theme_first() -> list[Column]:
    """Return the sort order for themes by descending desire count."""
    return [F.desc("desire_count"), F.asc("desire_category")]


def lowest_rated_theme_first() -> list[Column]:
    """Return the sort order for themes by ascending average rating."""
    return ascending("avg_rating", "desire_category")


def top_volume_theme(summary: DataFrame) -> DataFrame:
    """Return the unmet need with the highest desire count."""
    return summary.orderBy(*largest_theme_first()).limit(1)


def most_frustrated_theme(summary: DataFrame) -> DataFrame:
    """Return the unmet need with the lowest average rating."""
    return summary.orderBy(*lowest_rated_theme_first()).limit(1)


def theme_share_of_reviews(summary: DataFrame, kpis: DataFrame) -> DataFrame:
    """Add ``pct_of_reviews``: each theme's desire count as a percentage of all focal reviews."""
    with_total = summary.withColumn(
        "total_reviews", kpis.select("total_reviews").scalar()
    )
    shares = with_total.withColumn(
        "pct_of_reviews", percentage("desire_count", "total_reviews")
    )
    return shares.drop("total_reviews")


def theme_rating_gap(summary: DataFrame, kpis: DataFrame) -> DataFrame:
    """Compare each theme's rating with the brand average and rank it by volume, frustration and opportunity."""
    themes = with_opportunity_rank(summary).withColumn(
        "brand_avg_rating", kpis.select("avg_rating").scalar()
    )
    return themes.select(
        "desire_category",
        "avg_rating",
        "brand_avg_rating",
        F.expr("round(avg_rating - brand_avg_rating, 2) AS rating_gap"),
        position(*largest_theme_first()).alias("volume_rank"),
        position(*lowest_rated_theme_first()).alias("frustration_rank"),
        "opportunity_rank",
    )


def product_gap_ranking(performance: DataFrame) -> DataFrame:
    """Rank all focal products by whitespace score, overall and within their main theme."""
    columns = ["product_id", "whitespace_score", "top_desire_category"]
    order = [F.desc("whitespace_score"), F.asc("product_id")]
    ranked = rank_by(materialize(performance.select(*columns)), order, "gap_rank")
    ranked = rank_by(ranked, order, "theme_rank", within=["top_desire_category"])
    return ranked.select(*columns, "gap_rank", "theme_rank")


def demand_projection(
    summary: DataFrame,
    review_rate: float = 0.015,
    trial_rate: float = 0.30,
    price: float = 115,
) -> DataFrame:
    """Estimate buyers, customers and revenue for a launch that addresses each unmet need.

    ``review_rate`` is the share of buyers who write a review, and ``trial_rate`` the share of those buyers
    who would try the new product, at ``price``, in its first year.
    """
    buyers = 1 / Fraction(str(review_rate))
    customers = buyers * Fraction(str(trial_rate))
    multipliers = {
        "buyers": buyers,
        "customers": customers,
        "revenue_usd": customers * Fraction(str(price)),
    }
    desire_count = F.col("desire_count").cast("double")
    return summary.select("desire_category", "desire_count").withColumns(
        {
            name: desire_count * factor.numerator / factor.denominator
            for name, factor in multipliers.items()
        }
    )


def select_display_columns(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select report columns and rename them to their display labels."""
    return df.select(*labels).toDF(*labels.values())


def _most_reviewed_first() -> list[Column]:
    return [F.desc("review_count"), F.asc("brand_name")]
