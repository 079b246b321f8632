"""Market-wide analysis of unmet needs by brand, product category and consumer segment.

The market-wide totals broadcast here have one row per theme, so their size is bounded by the rule table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions import signals
from wishlens.functions.brands import focal_flag
from wishlens.functions.fields import RECOMMENDED_VALUES_LENIENT
from wishlens.functions.rounding import percentage
from wishlens.functions.scores import avg_rating
from wishlens.functions.terms import lowercase_once
from wishlens.operators import marts
from wishlens.operators.staging import cast_review_fields, dedup_reviews
from wishlens.operators.star import label_reviews, with_brand_key
from wishlens.rules import BrandRules, TermRules
from wishlens.scaling.scratch import materialize

SKIN_TRAITS = ("skin_type", "skin_tone")


def all_brand_whitespace(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize unmet needs for every brand, with the lift of each theme's share over the rest of the market."""
    wishes = with_brand_key(facts.filter(marts.IS_THEMED_WISH), products)
    summary = materialize(
        marts.with_opportunity_rank(
            marts.summarize_themes(wishes, ["brand_key"]), ["brand_key"]
        )
    )
    market_totals = (
        summary.groupBy("desire_category")
        .agg(F.sum("desire_count").alias("theme_total"))
        .withColumn("market_total", F.sum("theme_total").over(Window.partitionBy()))
    )
    other_brands_share = (
        "try_divide(theme_total - desire_count, market_total - brand_total)"
    )
    return (
        summary.withColumn(
            "brand_total", F.sum("desire_count").over(Window.partitionBy("brand_key"))
        )
        .join(F.broadcast(market_totals), "desire_category")
        .selectExpr(
            *summary.columns,
            f"try_divide(desire_count / brand_total, {other_brands_share}) AS market_lift",
        )
    )


def merged_brand_benchmarks(
    raw_reviews: DataFrame,
    products: DataFrame,
    terms: TermRules,
    brands: BrandRules,
    min_reviews: int = marts.MIN_BRAND_REVIEWS,
) -> DataFrame:
    """Compute brand benchmarks, counting each review once and excluding nulls from the recommendation rate.

    Takes raw reviews because staging converts a null ``is_recommended`` to false.
    """
    reviews = dedup_reviews(raw_reviews).withColumn(
        "answered", F.isnotnull("is_recommended")
    )
    product_totals = (
        label_reviews(cast_review_fields(reviews, RECOMMENDED_VALUES_LENIENT), terms)
        .groupBy("product_id")
        .agg(*marts.review_totals(), F.count_if("answered").alias("answered_count"))
    )
    return (
        product_totals.join(products.filter("brand_name IS NOT NULL"), "product_id")
        .groupBy(F.lower("brand_name").alias("brand_key"))
        .agg(
            *(F.sum(name).alias(name) for name in product_totals.columns[1:]),
            F.count("*").alias("product_count"),
        )
        .filter(F.col("review_count") >= min_reviews)
        .select(
            "brand_key",
            focal_flag("brand_key", brands).alias("is_focal"),
            "review_count",
            avg_rating(),
            marts.rate("desire_count", "desire_rate"),
            marts.rate("complaint_count", "complaint_rate"),
            "product_count",
            "answered_count",
            percentage("recommended_count", "answered_count").alias("pct_recommended"),
        )
    )


def category_unmet_demand(
    facts: DataFrame, products: DataFrame, terms: TermRules, brands: BrandRules
) -> DataFrame:
    """Aggregate wishes by product category and price tier, with category subtotals and a grand total."""
    segments = products.withColumn("name", lowercase_once("product_name")).select(
        "product_id",
        signals.product_category("name", terms).alias("category"),
        "price_tier",
        focal_flag("brand_name", brands).alias("is_focal"),
    )
    count_cols = ["review_count", "desire_count", "focal_desire_count"]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    grouping_sets = [
        ["category", "price_tier", "theme"],
        ["category", "theme"],
        ["theme"],
    ]
    return (
        facts.groupBy("product_id", marts.wish_theme().alias("theme"))
        .agg(*marts.review_totals())
        .join(segments, "product_id")
        .withColumn("focal_desire_count", F.expr("IF(is_focal, desire_count, 0)"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*sum_exprs)
        .groupBy("category", "price_tier")
        .agg(
            *sum_exprs, marts.most_frequent("theme", "desire_count").alias("top_theme")
        )
        .select(
            "category",
            "price_tier",
            "review_count",
            "desire_count",
            marts.rate("desire_count", "desire_rate"),
            "focal_desire_count",
            "top_theme",
        )
    )


def skin_segment_needs(facts: DataFrame) -> DataFrame:
    """Count the focal brand's unmet needs by skin type and by skin tone, with lift over the overall rate."""
    reviews = marts.filter_focal_cohort(facts).select(
        "author_id", marts.wish_theme().alias("desire_category"), *SKIN_TRAITS
    )
    segment_counts = materialize(
        reviews.unpivot(
            ["author_id", "desire_category"], list(SKIN_TRAITS), "trait", "stated"
        )
        .groupBy(
            "trait",
            F.expr("coalesce(nullif(trim(lower(stated)), ''), 'unknown') AS segment"),
            "desire_category",
        )
        .agg(
            F.count("*").alias("desire_count"),
            F.count_distinct("author_id").alias("unique_reviewers"),
        )
        .withColumn(
            "segment_reviews",
            F.sum("desire_count").over(Window.partitionBy("trait", "segment")),
        )
    )
    # Each review belongs to exactly one segment per trait, so summing across traits does not change these shares.
    overall_shares = (
        segment_counts.groupBy("desire_category")
        .agg(F.sum("desire_count").alias("voiced"))
        .select(
            "desire_category",
            (F.col("voiced") / F.sum("voiced").over(Window.partitionBy())).alias(
                "share"
            ),
        )
    )
    return segment_counts.join(
        F.broadcast(overall_shares), "desire_category"
    ).selectExpr(
        *segment_counts.columns, "desire_count / segment_reviews / share AS lift"
    )


def theme_cooccurrence(facts: DataFrame, terms: TermRules) -> DataFrame:
    """Count theme pairs that co-occur within a wish or across an author's wishes.

    Reviews and authors are pre-aggregated by theme set, so pairs are generated once per distinct set and
    their number is bounded by the rule table.
    """
    mentions = materialize(
        facts.filter("desire_flag")
        .withColumn("text", lowercase_once("review_text"))
        .select("author_id", signals.mentioned_themes("text", terms).alias("themes"))
    )
    author_themes = (
        mentions.filter("author_id IS NOT NULL")
        .select("author_id", F.explode("themes").alias("theme"))
        .groupBy("author_id")
        .agg(F.sort_array(F.collect_set("theme")).alias("themes"))
    )
    theme_counts = (
        mentions.select(F.explode("themes").alias("theme")).groupBy("theme").count()
    )
    return (
        _count_pairs(mentions, "both_reviews")
        .join(
            _count_pairs(author_themes, "both_authors"), ["theme_a", "theme_b"], "full"
        )
        .fillna(0)
        .join(theme_counts.toDF("theme_a", "reviews_a"), "theme_a")
        .join(theme_counts.toDF("theme_b", "reviews_b"), "theme_b")
        .withColumn("wishes", mentions.groupBy().count().scalar())
        .selectExpr(
            "theme_a",
            "theme_b",
            "both_reviews",
            "both_authors",
            "double(both_reviews) * wishes / (double(reviews_a) * reviews_b) AS lift",
        )
    )


def _count_pairs(df: DataFrame, output_col: str) -> DataFrame:
    """Count the rows that contain each pair of themes. The ``themes`` array must be sorted."""
    return (
        df.filter("size(themes) > 1")
        .groupBy("themes")
        .count()
        .selectExpr("*", "posexplode(themes) AS (index, theme_a)")
        .selectExpr(
            "theme_a",
            "count",
            "explode(slice(themes, index + 2, size(themes))) AS theme_b",
        )
        .groupBy("theme_a", "theme_b")
        .agg(F.sum("count").alias(output_col))
    )
