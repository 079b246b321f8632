"""Detect product lines (names a brand uses across categories) and rank them against unmet needs."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.functions import signals
from wishlens.functions.brands import focal_flag
from wishlens.functions.scores import TOP_RATING, avg_rating, rating_totals
from wishlens.functions.terms import lowercase_once, term_pattern
from wishlens.functions.text import word_ngrams, words
from wishlens.operators import marts
from wishlens.rules import BrandRules, TermRules
from wishlens.scaling.ranking import first_per_group, rank_by
from wishlens.scaling.scratch import materialize

LINE_WORDS = 3
MIN_CATEGORIES = 2

# Bayesian average prior: pseudo-reviews that shrink a line's rating toward the midpoint of the scale.
PRIOR_REVIEWS, PRIOR_RATING = 10, 3

_LINE_KEY = ["brand_key", "line_name"]


def product_lines(products: DataFrame, terms: TermRules) -> DataFrame:
    """Return (product_id, brand_key, line_name, category) for each staged product that belongs to a line.

    Candidate line names are the n-grams before the first category term or claim (such as "SPF 30") in a product
    name. A candidate must appear in several of the brand's categories, which excludes sizes and single-product
    names. Each product is assigned the candidate shared by the most products of its brand; ties go to the longest.
    """
    category_re = _regex_alternation(
        re.escape(term) for _, keywords in terms.categories for term in keywords
    )
    claim_re = (
        _regex_alternation(map(term_pattern, terms.all_theme_terms)) + r"(?!\p{L})"
    )
    strip_re = rf"(?s)\A{claim_re}|(?<!\p{{L}})(?:{category_re}|{claim_re}).*"
    candidates = materialize(
        products.filter("product_id IS NOT NULL AND brand_name IS NOT NULL")
        .withColumn("name", lowercase_once("product_name"))
        .withColumn("words", words(F.regexp_replace("name", strip_re, "")))
        .select(
            "product_id",
            F.lower("brand_name").alias("brand_key"),
            F.explode(
                F.concat(
                    *(word_ngrams("words", length + 1) for length in range(LINE_WORDS))
                )
            ).alias("line_name"),
            signals.product_category("name", terms).alias("category"),
        )
        .distinct()
    )
    stats = candidates.groupBy(*_LINE_KEY).agg(
        F.count("*").alias("products"), F.collect_set("category").alias("kinds")
    )
    valid_candidates = candidates.join(
        materialize(stats.filter(F.size("kinds") >= MIN_CATEGORIES)), _LINE_KEY
    )
    sort_order = [F.desc("products"), F.length("line_name").desc(), F.asc("line_name")]
    return first_per_group(valid_candidates, ["product_id"], sort_order).select(
        candidates.columns
    )


def product_line_needs(
    facts: DataFrame, lines: DataFrame, brands: BrandRules
) -> DataFrame:
    """Rank product lines by launch score within each brand and unmet need.

    ``launch_score`` is the number of a line's reviews that request the theme, multiplied by the line's smoothed
    rating as a fraction of five stars, because a launch needs both demand and consumer trust in the line.
    """
    by_theme = materialize(
        facts.groupBy("product_id", marts.wish_theme().alias("desire_category"))
        .agg(F.count("*").alias("reviews"), *rating_totals())
        .join(lines, "product_id")
    )
    line_totals = by_theme.groupBy(*_LINE_KEY).agg(
        F.count_distinct("product_id").alias("product_count"),
        F.array_join(F.sort_array(F.collect_set("category")), ", ").alias("categories"),
        F.sum("reviews").alias("review_count"),
        *(F.sum(name).alias(name) for name in ("rating_sum", "rated")),
    )
    weight = (
        (F.zeroifnull("rating_sum") + PRIOR_REVIEWS * PRIOR_RATING)
        / (F.col("rated") + PRIOR_REVIEWS)
        / TOP_RATING
    )
    scored = (
        by_theme.filter("desire_category IS NOT NULL")
        .groupBy(*_LINE_KEY, "desire_category")
        .agg(F.sum("reviews").alias("desire_count"))
        .join(line_totals, _LINE_KEY)
        .select(
            "brand_key",
            focal_flag("brand_key", brands).alias("is_focal"),
            "desire_category",
            "line_name",
            "product_count",
            "categories",
            "review_count",
            avg_rating(),
            "desire_count",
            marts.rate("desire_count", "desire_rate"),
            F.round(F.col("desire_count") * weight, 2).alias("launch_score"),
        )
    )
    return rank_by(
        scored,
        [F.desc("launch_score"), F.asc("line_name")],
        "line_rank",
        ["brand_key", "desire_category"],
    )


def _regex_alternation(patterns: Iterable[str]) -> str:
    return "(?:" + "|".join(["(?!)", *patterns]) + ")"
