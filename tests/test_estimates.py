"""Test sketches, sampling and bootstrap estimates against exact results."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.builders import day, table
from tests.comparison import assert_same_rows, fetch_reference_rows
from wishlens.operators import evidence, sketches
from wishlens.plans import dashboard, estimates
from wishlens.sources.tables import read_table


def test_reach_approximates_distinct_count_for_any_month_range(
    spark, data_dir, tmp_path
):
    facts = fetch_reference_rows("branded_facts", data_dir).dropna(
        subset=["brand_key", "review_date"]
    )
    facts["month"] = [date.year * 12 + date.month for date in facts.review_date]
    by_brand = dict(
        list(facts[["brand_key", "month", "author_id"]].groupby("brand_key"))
    )

    rows = estimates.approx_reviewer_reach(spark, data_dir, str(tmp_path)).collect()

    def assert_close(
        estimate: int, brand: str, start_month: int, end_month: int
    ) -> None:
        exact = (
            by_brand[brand]
            .author_id[by_brand[brand].month.between(start_month, end_month)]
            .nunique()
        )
        assert abs(estimate - exact) <= 0.05 * exact

    brand_months = [
        (row.brand_key, row.review_month.year * 12 + row.review_month.month)
        for row in rows
    ]
    assert dict(zip(brand_months, (row.review_count for row in rows))) == Counter(
        zip(facts.brand_key, facts.month)
    )
    for (brand, month), row in zip(brand_months, rows):
        assert_close(row.reviewers, brand, month, month)
        assert_close(row.reviewers_12m, brand, month - 11, month)
    sketches_df = read_table(spark, f"{tmp_path}/reviewer_sketches")
    for brand, reviewers in sketches.reviewers_between(
        sketches_df, day("2023-03-01"), day("2024-08-01")
    ).collect():
        assert_close(reviewers, brand, 2023 * 12 + 3, 2024 * 12 + 8)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    desire_reviews = (
        fetch_reference_rows("branded_facts", data_dir)
        .query("desire_flag")
        .dropna(subset="price_usd")
    )
    prices = dict(list(desire_reviews.groupby("desire_category").price_usd))

    rows = estimates.approx_price_quantiles(spark, data_dir).collect()

    assert {row.desire_category: row.priced_reviews for row in rows} == {
        key: len(group) for key, group in prices.items()
    }
    for theme, count, *quantiles in rows:
        for probability, price in zip((0.1, 0.5, 0.9), quantiles):
            assert (prices[theme] == price).any()
            assert (prices[theme] < price).sum() <= (probability + 0.01) * count + 1
            assert (prices[theme] <= price).sum() >= (probability - 0.01) * count - 1


def test_overlap_is_within_tolerance_for_all_peer_pairs(spark, data_dir):
    facts = fetch_reference_rows("branded_facts", data_dir).dropna(subset="author_id")
    audiences = facts.groupby("brand_key").author_id.agg(set)
    brands = sorted(
        set(fetch_reference_rows("peer_set", data_dir).brand_name.str.lower())
    )

    rows = estimates.approx_audience_overlap(spark, data_dir).collect()

    assert rows and sorted(row[:2] for row in rows) == list(
        itertools.combinations(brands, 2)
    )
    for brand_a, brand_b, approx_intersection, approx_union in rows:
        exact_union = len(audiences[brand_a] | audiences[brand_b])
        assert (
            abs(approx_intersection - len(audiences[brand_a] & audiences[brand_b]))
            <= 0.02 * exact_union
        )
        assert abs(approx_union - exact_union) <= 0.05 * exact_union


def test_overlap_is_within_tolerance_when_audiences_exceed_sketch_size(spark):
    reviews = (
        spark.range(400_000)
        .selectExpr(
            "IF(id < 200000, 'a', 'b') AS product_id",
            "string(IF(id < 200000, id, id - 50000)) AS author_id",
        )
        .union(table(spark, "product_id string, author_id string", [("c", None)]))
    )
    products = table(
        spark,
        "product_id string, brand_name string",
        [("a", "A"), ("b", "B"), ("c", "C")],
    )
    overlaps = {
        row[:2]: row[2:]
        for row in sketches.audience_overlap(reviews, products, products).collect()
    }
    assert overlaps["a", "b"] == pytest.approx((50_000, 350_000), abs=7_000)
    assert overlaps["a", "c"] == (0, pytest.approx(200_000, rel=0.05))


def test_bootstrap_matches_row_resampling(spark, data_dir):
    cohort = fetch_reference_rows("desire_evidence", data_dir).dropna(
        subset=["desire_category", "rating"]
    )
    shortfall = pd.get_dummies(cohort.desire_category).mul(5 - cohort.rating, axis=0)
    resample_indices = np.random.default_rng(1).integers(
        len(cohort), size=(3000, len(cohort))
    )
    top_theme_counts = Counter(
        shortfall.columns[
            shortfall.to_numpy()[resample_indices].sum(axis=1).argmax(axis=1)
        ]
    )

    result = estimates.opportunity_score_intervals(spark, data_dir)
    rows = result.collect()

    assert {row.desire_category: row.rated_count for row in rows} == Counter(
        cohort.desire_category
    )
    assert sum(row.top_share for row in rows) == pytest.approx(1)
    for theme, _, score, low, high, top_share in rows:
        std_error = shortfall[theme].std(ddof=0) / len(cohort) ** 0.5
        assert score == pytest.approx(shortfall[theme].mean())
        assert (low, high) == pytest.approx(
            (score - 1.96 * std_error, score + 1.96 * std_error), abs=0.6 * std_error
        )
        assert top_share == pytest.approx(
            top_theme_counts[theme] / len(resample_indices), abs=0.07
        )
    assert_same_rows(
        estimates.opportunity_score_intervals(spark, data_dir).collect(), rows
    )


def test_stratified_sample_returns_input_rows_weighted_to_stratum_size(spark, data_dir):
    population = dashboard.desire_evidence(spark, data_dir).fillna(
        "Unthemed", "desire_category"
    )
    columns = [
        "desire_category",
        "sentiment_bucket",
        "review_id",
        "rating",
        "review_text",
    ]
    population_counts = Counter(population.select(columns).collect())
    stratum_sizes = Counter(row[:2] for row in population_counts.elements())

    rows = dashboard.stratified_evidence_sample(spark, data_dir).collect()

    expected = [
        (*stratum, i + 1, size, size / min(size, 25))
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 25))
    ]
    assert_same_rows((row[:5] for row in rows), expected)
    assert Counter(row[:2] + row[5:] for row in rows) <= population_counts


def test_stratified_sample_is_uniform_and_independent_of_input_order(spark):
    population = spark.range(4000).selectExpr(
        "string(id DIV 10) AS desire_category",
        "'neutral' AS sentiment_bucket",
        "string(id) AS review_id",
        "int(id % 10) AS rating",
        "'text' AS review_text",
    )
    sample = evidence.stratified_evidence_sample(population, size=5).collect()
    assert all(
        160 <= count <= 240 for count in Counter(row.rating for row in sample).values()
    )
    assert_same_rows(
        evidence.stratified_evidence_sample(
            population.repartition(3), size=5
        ).collect(),
        sample,
    )
