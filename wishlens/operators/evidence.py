"""Supporting reviews for the reported metrics: evidence lists, quotes and the launch brief."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.signals import UNTHEMED, keyword_score
from wishlens.functions.terms import lowercase_once
from wishlens.operators import insights
from wishlens.operators.marts import filter_focal_cohort
from wishlens.operators.star import join_products
from wishlens.rules import TermRules
from wishlens.scaling.ranking import ascending, first_per_group, position, top_per_group

CONCEPT_FIELDS = ("product_name", "positioning", "consumer", "price_tier", "gap")
NO_CONCEPT = "—"


def desire_evidence(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return every focal review that expresses a desire, with its product's current name."""
    desire_reviews = filter_focal_cohort(facts).filter(
        "desire_flag AND review_text IS NOT NULL"
    )
    return join_products(desire_reviews, products, "product_name").select(
        "review_id",
        "review_text",
        "rating",
        "desire_category",
        "sentiment_bucket",
        "product_name",
    )


def evidence_sample(evidence: DataFrame, size: int = 2000) -> DataFrame:
    """Return a deterministic, dashboard-sized sample: the rows with the smallest ``review_id`` hashes."""
    sample = evidence.orderBy(*_evidence_order()).limit(size)
    return sample.select(position(*_evidence_order()).alias("sample_rank"), "*")


def preview_theme_reviews(evidence: DataFrame, size: int = 50) -> DataFrame:
    """Return the first ``size`` reviews of each theme, formatted for display."""
    preview = top_per_group(
        _filter_themed(evidence),
        ["desire_category"],
        _evidence_order(),
        size,
        "review_rank",
    )
    return insights.select_display_columns(
        preview,
        {
            "desire_category": "desire_category",
            "review_rank": "review_rank",
            "product_name": "product",
            "rating": "rating",
            "review_text": "review",
        },
    )


def stratified_evidence_sample(
    evidence: DataFrame, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a random sample stratified by theme and sentiment, weighted to represent all of the evidence.

    Rows are ordered by a hash of the seed and the row, so reruns and task retries select the same sample.
    """
    stratum_key = ["theme", "sentiment_bucket"]
    sample_columns = ["review_id", "rating", "review_text"]
    population = evidence.withColumn(
        "theme", F.coalesce("desire_category", F.lit(UNTHEMED))
    )
    stratum_sizes = population.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    hash_order = ascending(F.xxhash64(F.lit(seed), *sample_columns), *sample_columns)
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return (
        top_per_group(population, stratum_key, hash_order, size, "draw_no")
        .join(stratum_sizes, stratum_key)
        .select(
            *stratum_key,
            "draw_no",
            "stratum_size",
            weight.alias("weight"),
            *sample_columns,
        )
    )


def lowest_rated_quote(evidence: DataFrame) -> DataFrame:
    """Return the lowest-rated review for each theme."""
    lowest_rated = first_per_group(
        _filter_themed(evidence), ["desire_category"], _lowest_rating_first()
    )
    return lowest_rated.select(
        "desire_category",
        "review_id",
        "rating",
        F.col("review_text").alias("quote_text"),
    )


def best_quote(
    evidence: DataFrame, terms: TermRules, rating_ceilings: Sequence[int] = (2, 3, 4)
) -> DataFrame:
    """Return the most relevant critical review for each theme.

    Reviews containing a quote keyword are ranked by the lowest rating ceiling they fall within, then by most
    keyword matches. A theme with no eligible review gets an empty quote, and a theme with no keywords
    falls back to its lowest-rated review.
    """
    lowest_ceiling = F.coalesce(
        *(
            F.when(F.col("rating") <= ceiling, ceiling)
            for ceiling in sorted(rating_ceilings)
        )
    )
    scored = (
        _filter_themed(evidence)
        .withColumn("_text", lowercase_once("review_text"))
        .withColumns(
            {
                "score": keyword_score("_text", "desire_category", terms),
                "ceiling": lowest_ceiling,
            }
        )
        .withColumn(
            "quotable", F.expr("score IS NULL OR (score > 0 AND ceiling IS NOT NULL)")
        )
    )
    order = [
        F.desc("quotable"),
        F.asc_nulls_last("ceiling"),
        F.desc("score"),
        *_lowest_rating_first(),
    ]
    return first_per_group(scored, ["desire_category"], order).selectExpr(
        "desire_category",
        "IF(quotable, review_id, NULL) AS review_id",
        "IF(quotable, rating, NULL) AS rating",
        "IF(quotable, coalesce(score, 0), NULL) AS keyword_score",
        "IF(quotable, review_text, '') AS quote_text",
    )


def override_quotes(quotes: DataFrame, curated: DataFrame) -> DataFrame:
    """Return each theme's ``quote_text``, preferring the curated quote over the computed one."""
    overrides = curated.select(
        "desire_category", F.col("quote_text").alias("curated_text")
    )
    return quotes.join(overrides, "desire_category", "left").select(
        "desire_category", F.coalesce("curated_text", "quote_text").alias("quote_text")
    )


def attach_concepts(themes: DataFrame, concepts: DataFrame) -> DataFrame:
    """Join the curated product concept to each theme, filling missing fields with a dash."""
    joined = themes.join(
        concepts.select("desire_category", *CONCEPT_FIELDS), "desire_category", "left"
    )
    return joined.fillna(NO_CONCEPT, list(CONCEPT_FIELDS))


def opportunity_brief(
    summary: DataFrame, kpis: DataFrame, quotes: DataFrame, concepts: DataFrame
) -> DataFrame:
    """Build a launch brief for each unmet need, with its volume, rating, product concept and quote."""
    themes = attach_concepts(insights.theme_share_of_reviews(summary, kpis), concepts)
    return themes.join(
        quotes.select("desire_category", "quote_text"), "desire_category", "left"
    ).select(
        "desire_category",
        "desire_count",
        "unique_reviewers",
        "avg_rating",
        "pct_of_reviews",
        *CONCEPT_FIELDS,
        "quote_text",
        (position(*insights.largest_theme_first()) == 1).alias("is_top_volume"),
        (position(*insights.lowest_rated_theme_first()) == 1).alias(
            "is_most_frustrated"
        ),
    )


def _filter_themed(evidence: DataFrame) -> DataFrame:
    return evidence.filter("desire_category IS NOT NULL")


def _evidence_order() -> list[Column]:
    return ascending("review_id", "review_text", "rating", "product_name")


def _lowest_rating_first() -> list[Column]:
    return ascending("rating", "review_id", "review_text")
