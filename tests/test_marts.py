"""Tests for staging, marts, insights and quotes against hand-computed results."""

import pytest

from tests.builders import BRANDS, TERMS, review, build_star_schema, table, values
from tests.comparison import assert_same_rows
from wishlens.operators import evidence, insights, marts, staging, star

BENCHMARK_SCHEMA = (
    "brand_name string, is_focal boolean, review_count bigint, avg_rating double, division string, "
    "desire_rate double, complaint_rate double"
)


def test_dedup_keeps_lowest_sorting_duplicate_with_nulls_last(spark):
    original = review(rating=5)
    raw_reviews = table(
        spark,
        "raw_reviews",
        [original, original | {"rating": None}, original | {"rating": 2}, original],
    )
    assert values(staging.stg_reviews(raw_reviews), "rating") == [2]


def test_distinct_reviews_with_colliding_ids_are_not_deduplicated(spark):
    raw_reviews = table(
        spark,
        "raw_reviews",
        [
            review(author_id="1", product_id="23"),
            review(author_id="12", product_id="3"),
        ],
    )
    first_id, second_id = values(staging.stg_reviews(raw_reviews), "review_id")
    assert first_id == second_id


def test_stg_ratings_matches_stg_reviews_without_text_columns(spark, odd_dir):
    raw_reviews = spark.read.parquet(f"{odd_dir}/raw_reviews.parquet")
    ratings = staging.stg_ratings(raw_reviews.union(raw_reviews).repartition(5))
    assert_same_rows(
        ratings.collect(),
        staging.stg_reviews(raw_reviews).select(ratings.columns).collect(),
    )


def test_latest_brand_applies_to_all_product_reviews(spark):
    rows = [
        review(brand_name="Acme", submission_time="2025-01-01"),
        review(submission_time="unknown"),
    ]
    facts, products = build_star_schema(spark, [*rows, review(product_id=None)])
    assert values(facts, "is_focal") == [True, True]
    assert (
        star.filter_focal_products(
            table(spark, "raw_reviews", rows), products, BRANDS
        ).count()
        == 2
    )


def test_stg_catalog_drops_null_empty_and_space_only_lines(spark):
    lines = table(
        spark,
        "raw_catalog",
        [{"content": line} for line in (None, "", "  ", "\t", " a ")],
    )
    assert staging.stg_catalog(lines).select(
        "content_text", "content_length"
    ).collect() == [("\t", 1), (" a ", 3)]


def test_opportunity_score_is_share_times_rating_gap(spark):
    wishes = [review("I wish it had SPF", rating) for rating in (5, 4, 1)] + [
        review("Needs a pump", 3)
    ]
    competitor_wish = review("I wish it had SPF", product_id="P2", brand_name="Acme")
    excluded = [review("Good SPF", 1), review("I want more", 1), competitor_wish]
    facts, _ = build_star_schema(spark, wishes + excluded)
    assert marts.whitespace_summary(facts).collect() == [
        ("Sun", 3, 75.0, 3.33, 1, 1, 3, 1.25),
        ("Packaging", 1, 25.0, 3.0, 0, 1, 1, 0.5),
    ]


def test_theme_without_ratings_has_null_score(spark):
    facts, _ = build_star_schema(
        spark, [review("I wish it had SPF", None, author_id=None)]
    )
    assert marts.whitespace_summary(facts).collect() == [
        ("Sun", 1, 100.0, None, 1, 1, 0, None)
    ]


def test_product_performance_requires_five_reviews_and_breaks_theme_ties_alphabetically(
    spark,
):
    qualifying_reviews = [
        review("I wish"),
        review("I hope"),
        review("Good SPF", 1),
        review("Good pump"),
        review(),
    ]
    facts, products = build_star_schema(
        spark, qualifying_reviews + [review(product_id="P2") for _ in range(4)]
    )
    assert marts.product_performance(facts, products).collect() == [
        (
            "P1",
            "Day Cream",
            30.0,
            "mid",
            5,
            4.2,
            0.0,
            2,
            1,
            40.0,
            20.0,
            8.0,
            "Packaging",
        )
    ]


def test_brand_case_variants_are_double_counted_unless_collapsed(spark):
    reviews_per_brand = {"Acme": 25, "ACME": 25, "Small": 49, "Maison": 50}
    reviews = [
        review(product_id=brand, brand_name=brand)
        for brand, count in reviews_per_brand.items()
        for _ in range(count)
    ]
    facts, products = build_star_schema(spark, reviews)
    benchmark_args = (
        facts,
        star.dim_products(products, BRANDS),
        star.dim_brands(products, BRANDS),
        BRANDS,
    )

    def get_review_counts(**options) -> dict:
        return dict(
            marts.competitor_benchmarks(*benchmark_args, **options)
            .select("brand_name", "review_count")
            .collect()
        )

    assert get_review_counts() == {"Acme": 50, "ACME": 50, "Maison": 50}
    assert get_review_counts(collapse_case=True) == {"Maison": 50}


@pytest.mark.parametrize(
    ("brands", "expected"),
    [
        (
            [
                ("M", True, 9, 4.0),
                ("m", True, 1, 1.0),
                ("A", False, 5, 4.0),
                ("B", False, 1, 4.01),
            ],
            (4.0, 4.005, -0.01, "below"),
        ),
        (
            [("M", True, 9, None), ("m", True, 1, 1.0), ("A", False, 5, None)],
            (0.0, 0.0, 0.0, "above"),
        ),
        (
            [(name, False, 5, 1.0 if name == "F" else 4.0) for name in "ABCDEF"],
            (0.0, 4.0, -4.0, "below"),
        ),
    ],
)
def test_peer_rating_delta(spark, brands, expected):
    benchmarks = table(
        spark, BENCHMARK_SCHEMA, [(*brand, None, None, None) for brand in brands]
    )
    assert insights.peer_rating_delta(benchmarks).collect() == [expected]


def test_demand_projection(spark):
    summary = table(
        spark, "desire_category string, desire_count bigint", [("Sun", 225)]
    )
    assert_same_rows(
        insights.demand_projection(summary).collect(),
        [("Sun", 225, 15_000.0, 4_500.0, 517_500.0)],
    )


@pytest.mark.parametrize(
    ("theme", "reviews", "expected"),
    [
        (
            "Packaging",
            [(2, "leaks"), (3, "leaks, messy, pump broke"), (1, "off topic")],
            (2, 1, "leaks"),
        ),
        (
            "Packaging",
            [(1, "leaks leaks"), (2, "LEAKS, messy")],
            (2, 2, "LEAKS, messy"),
        ),
        ("Packaging", [(5, "leaks"), (None, "messy")], (None, None, "")),
        ("Price", [(1, "no sign"), (4, "$90")], (4, 1, "$90")),
        ("Sun", [(None, "unrated"), (5, "the harshest")], (5, 0, "the harshest")),
    ],
)
def test_best_quote(spark, theme, reviews, expected):
    rows = [(theme, str(i), *row) for i, row in enumerate(reviews)]
    candidates = table(
        spark,
        "desire_category string, review_id string, rating int, review_text string",
        rows,
    )
    quotes = evidence.best_quote(candidates, TERMS)
    assert quotes.select("rating", "keyword_score", "quote_text").collect() == [
        expected
    ]
