"""Tests for staging a review table that is too large for one task. All reviews are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import BRANDS, TERMS, review, table, values
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_exchange_row_counts,
    get_physical_plan,
    count_rows_read,
)
from wishlens.jobs.warehouse import build_tables
from wishlens.operators import staging
from wishlens.plans import catalog, warehouse
from wishlens.plans.sql import build_query
from wishlens.scaling import sizes
from wishlens.scaling.scratch import materialize


def test_dedup_sorts_only_after_shuffling_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizes, "BYTES_PER_TASK", 20_000)
    for row_count in (1_000, 4_000):
        raw_reviews = table(
            spark, "raw_reviews", [review(f"Text {i}") for i in range(row_count)]
        )
        deduplicated = staging.dedup_reviews(raw_reviews)
        _, pre_shuffle_plan = get_physical_plan(deduplicated).split("Exchange")
        assert "Sort" not in pre_shuffle_plan
        rows_per_partition = values(
            deduplicated.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert sum(rows_per_partition) == row_count and max(rows_per_partition) < 200


def test_large_table_dedup_preaggregates_hot_keys_before_shuffle(spark, monkeypatch):
    duplicates = [
        review(None, rating, author_id=None, submission_time=None)
        for rating in (3, None, 2)
    ] * 400
    raw_reviews = materialize(
        table(
            spark,
            "raw_reviews",
            duplicates + [review(f"Text {i}") for i in range(50)] * 2,
        )
    )
    expected = staging.dedup_reviews(raw_reviews).collect()
    monkeypatch.setattr(
        sizes, "BYTES_PER_TASK", sizes.estimate_size_bytes(raw_reviews) - 1
    )
    deduplicated = staging.dedup_reviews(raw_reviews, max_copies=10)
    assert max(get_exchange_row_counts(deduplicated, "Shuffle")) < 200
    assert_same_rows(deduplicated.collect(), expected)


@pytest.mark.parametrize("buckets", [1, 3, 2**20])
def test_product_details_filter_stale_rows_before_sort_and_keep_latest(
    spark, monkeypatch, buckets
):
    submission_times = [
        None,
        "",
        "1",
        "2023-12-31",
        "2024-01",
        "2024-01-02",
        "2024-01-02 10:00",
        "2024-1",
        "unknown",
        "é",
        "😀😀",
    ]
    product_ids = [None, *(f"P{i}" for i in range(1, len(submission_times)))]
    rows = [
        review(product_id=product_id, submission_time=submission_time)
        for i, product_id in enumerate(product_ids)
        for submission_time in submission_times[: i + 1]
    ]
    monkeypatch.setattr(sizes, "BYTES_PER_TASK", 100)
    monkeypatch.setattr(staging, "PRODUCT_BUCKETS", buckets)
    products = staging.get_latest_product_details(table(spark, "raw_reviews", rows))
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi",
        get_physical_plan(products).rpartition("Sort")[2],
    )
    assert_same_rows(
        products.select("product_id", "submission_time").collect(),
        zip(product_ids, submission_times),
    )


@pytest.mark.parametrize(
    "query", [warehouse.stg_reviews, warehouse.stg_products, catalog.claim_complaints]
)
def test_large_table_path_matches_reference_sql(spark, data_dir, monkeypatch, query):
    monkeypatch.setattr(staging, "fits_task", lambda df: False)
    assert_matches_sql(query(spark, data_dir), build_query(query.__name__), data_dir)


def test_staging_handles_large_table_filtered_to_empty(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(sizes, "BYTES_PER_TASK", 100)
    raw_reviews = spark.read.parquet(f"{sample_dir}/raw_reviews.parquet").filter(
        "product_id = 'no such product'"
    )
    assert (
        staging.stg_reviews(raw_reviews).isEmpty()
        and staging.stg_products(raw_reviews).isEmpty()
    )


@pytest.mark.parametrize(
    "full_tasks, tasks", [(0, 1), (150, 150), (1_000, 200), (8_000, 1_000)]
)
def test_large_shuffle_partition_size_is_capped(spark, full_tasks, tasks):
    assert (
        sizes.estimate_large_shuffle_partitions(
            spark, full_tasks * sizes.BYTES_PER_TASK
        )
        == tasks
    )


def test_build_tables_computes_stats_once_for_reviews_and_products(
    spark, tmp_path, monkeypatch
):
    raw_reviews = materialize(
        table(spark, "raw_reviews", [review(), review(product_id="P2")] * 1_000)
    )
    monkeypatch.setattr(staging, "fits_task", lambda df: False)
    assert (
        count_rows_read(
            spark, lambda: build_tables(raw_reviews, TERMS, BRANDS, str(tmp_path))
        )
        // 2_000
        == 3
    )


def test_dedup_with_shared_stats_bounds_partitions_and_detects_hot_keys(
    spark, monkeypatch
):
    duplicates = [
        review(None, author_id=None, product_id=None, submission_time=None)
    ] * 1_000
    raw_reviews = materialize(
        table(
            spark, "raw_reviews", duplicates + [review(f"Text {i}") for i in range(50)]
        )
    )
    monkeypatch.setattr(staging, "fits_task", lambda df: False)
    monkeypatch.setattr(sizes, "BYTES_PER_TASK", 10_000)
    baseline, with_shared_stats = (
        staging.dedup_reviews(raw_reviews, 10, stats)
        for stats in (None, staging.compute_review_stats(raw_reviews))
    )
    assert max(get_exchange_row_counts(with_shared_stats, "Shuffle")) < 200
    assert (
        with_shared_stats.rdd.getNumPartitions() == baseline.rdd.getNumPartitions() > 20
    )
    assert_same_rows(with_shared_stats.collect(), baseline.collect())
