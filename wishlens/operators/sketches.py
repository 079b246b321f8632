"""Approximate aggregations using mergeable, bounded-size sketches, where exact results would require every row."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.fields import month_number
from wishlens.operators import marts
from wishlens.operators.star import join_products, with_brand_key

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
REACH_PRECISION = 14

# 2**16 retained hashes give a standard error of 0.4% of the combined audience in at most 1 MiB.
OVERLAP_PRECISION = 16

# Approximate quantiles have a relative rank error of 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def reviewer_sketches(ratings: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the exact review count and a HyperLogLog ``sketch`` of the authors per brand and month."""
    return (
        with_brand_key(ratings.filter("review_date IS NOT NULL"), products)
        .groupBy("brand_key", marts.review_month())
        .agg(
            F.count("*").alias("review_count"),
            F.hll_sketch_agg(_author_hash(), REACH_PRECISION).alias("sketch"),
        )
    )


def reviewer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each brand's monthly and trailing 12-month distinct reviewers from the monthly sketches."""
    trailing_year_window = (
        Window.partitionBy("brand_key")
        .orderBy(month_number("review_month"))
        .rangeBetween(-11, Window.currentRow)
    )
    return sketches.select(
        "brand_key",
        "review_month",
        "review_count",
        F.hll_sketch_estimate("sketch").alias("reviewers"),
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_year_window)
        ).alias("reviewers_12m"),
    )


def reviewers_between(
    sketches: DataFrame, first_month: datetime.date, last_month: datetime.date
) -> DataFrame:
    """Estimate each brand's distinct reviewers over an inclusive month range by merging the monthly sketches."""
    return (
        sketches.filter(F.col("review_month").between(first_month, last_month))
        .groupBy("brand_key")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"))
    )


def price_quantiles(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of product price across each theme's wish reviews."""
    priced_wishes = join_products(
        facts.filter(marts.IS_THEMED_WISH),
        products.dropna(subset=["price_usd"]),
        "price_usd",
    )
    quantiles = F.percentile_approx("price_usd", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        priced_wishes.groupBy("desire_category")
        .agg(F.count("*").alias("priced_reviews"), quantiles.alias("prices"))
        .selectExpr(
            "desire_category",
            "priced_reviews",
            "prices[0] AS p10",
            "prices[1] AS p50",
            "prices[2] AS p90",
        )
    )


def audience_overlap(
    reviews: DataFrame, products: DataFrame, peers: DataFrame
) -> DataFrame:
    """Estimate the shared reviewers for each pair of brands in a peer set, using one theta sketch per brand.

    A peer set contains the focal brand's name variants and a few competitors, which bounds the number of pairs.
    ``reviews`` may be raw rows, since duplicates do not affect a sketch.
    """
    peer_brand_keys = peers.select(F.lower("brand_name").alias("brand_key"))
    brand_sketches = (
        with_brand_key(reviews, products)
        .join(F.broadcast(peer_brand_keys), "brand_key", "left_semi")
        .groupBy("brand_key")
        .agg(F.theta_sketch_agg(_author_hash(), OVERLAP_PRECISION).alias("sketch"))
    )
    union_estimate = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", OVERLAP_PRECISION)
    )
    intersection_estimate = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return (
        brand_sketches.agg(
            F.sort_array(F.collect_list(F.struct("brand_key", "sketch"))).alias(
                "brands"
            )
        )
        .selectExpr("brands", "posexplode(brands) AS (index, a)")
        .selectExpr("a", "explode(slice(brands, index + 2, size(brands))) AS b")
        .select(
            F.col("a.brand_key").alias("brand_a"),
            F.col("b.brand_key").alias("brand_b"),
            F.least(intersection_estimate, union_estimate).alias("shared_reviewers"),
            union_estimate.alias("combined_reviewers"),
        )
    )


def _author_hash() -> Column:
    """Hash non-null author IDs, because sketches skip empty strings, which are valid IDs."""
    return F.when(F.isnotnull("author_id"), F.xxhash64("author_id"))
