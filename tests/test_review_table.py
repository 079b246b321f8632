"""Tests for the scan and shuffle volume of ReviewTable operations. All reviews are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import make_review_arrival, review, table, values
from tests.comparison import (
    assert_same_rows,
    get_exchange_row_counts,
    get_physical_plan,
    count_rows_read,
)
from wishlens.jobs.incremental import ReviewTable
from wishlens.operators import staging
from wishlens.scaling import joins, sizes
from wishlens.scaling.scratch import materialize
from wishlens.sources import tables


def test_full_load_shuffles_once_and_merge_does_not_shuffle_unaffected_rows(
    spark_without_broadcasts, tmp_path
):
    spark = spark_without_broadcasts
    reviews = [review(f"Text {i}") for i in range(2_000)]
    review_table = ReviewTable(spark, str(tmp_path))
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        full_load = review_table.start(table(spark, "raw_reviews", reviews))
    assert get_physical_plan(write_spy.call_args.args[0]._df).count("Exchange") == 1

    arrivals = [
        make_review_arrival(1, 0, reviews[0], rating=1),
        make_review_arrival(2, 0, reviews[1]),
        make_review_arrival(3, 0, review()),
    ]
    review_table.merge(table(spark, "review_arrivals", arrivals))
    changes = review_table.changes_since(full_load)
    assert max(get_exchange_row_counts(changes, "Shuffle")) < 20
    assert dict(changes.groupBy("change_type").count().collect()) == {
        "unchanged": 1_999,
        "updated": 1,
        "inserted": 1,
    }


def test_dedup_by_date_preaggregates_hot_keys_before_shuffle(spark):
    duplicates = [
        review(None, rating, author_id=None, submission_time=None)
        for rating in (3, None, 2)
    ] * 200
    other_reviews = [
        review(author_id="a", submission_time=submission_time)
        for submission_time in ("2024-01-01", "2024-01-01", "unknown", None)
    ]
    raw_reviews = table(spark, "raw_reviews", duplicates + other_reviews)
    deduplicated = staging.dedup_reviews_by_date(raw_reviews, max_copies=10)
    assert max(get_exchange_row_counts(deduplicated, "Shuffle")) < 200
    assert_same_rows(
        deduplicated.collect(), staging.dedup_reviews(raw_reviews).collect()
    )


@pytest.mark.parametrize("words", [2, joins.FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(1_000).selectExpr("id", "nullif(id, 0) AS key")
    candidate_ids, unmatched_ids = (
        values(split, "id")
        for split in joins.split_by_bloom_filter(df, df.filter("id % 10 = 0"), ["key"])
    )
    assert set(range(0, 1_000, 10)) <= set(candidate_ids) and sorted(
        candidate_ids + unmatched_ids
    ) == list(range(1_000))


def test_full_load_and_diff_each_scan_reviews_twice_and_merge_scans_updates_once(
    spark_without_broadcasts, tmp_path
):
    spark = spark_without_broadcasts
    reviews = [review(f"Text {i}") for i in range(2_000)]
    review_table = ReviewTable(spark, str(tmp_path))
    raw_reviews = materialize(table(spark, "raw_reviews", reviews))
    assert count_rows_read(spark, lambda: review_table.start(raw_reviews)) == 2 * 2_000

    full_load = review_table.start(raw_reviews)
    updates = table(
        spark,
        "review_arrivals",
        [make_review_arrival(i, 0, reviews[i], rating=1) for i in range(20)],
    )
    review_table.merge(updates)
    assert count_rows_read(spark, lambda: review_table.merge(updates)) == 20
    assert (
        count_rows_read(spark, lambda: review_table.changes_since(full_load).collect())
        < 2 * 2_000 + 300
    )


def test_skewed_date_spans_many_partitions_and_sparse_month_spans_few(
    spark, monkeypatch
):
    monkeypatch.setattr(sizes, "BYTES_PER_TASK", 40_000)
    submission_times = ["2024-03-05"] * 3_000 + [
        None,
        "unknown",
        *(f"2023-{month:02}-01" for month in range(1, 13)),
    ] * 50
    raw_reviews = table(
        spark,
        "raw_reviews",
        [
            review(submission_time=submission_time)
            for submission_time in submission_times
        ],
    )
    partition_assignments = staging.dedup_reviews_by_date(raw_reviews).select(
        "submission_time", F.spark_partition_id().alias("task")
    )
    rows_per_partition = values(partition_assignments.groupBy("task").count(), "count")
    assert (
        sum(rows_per_partition) == len(submission_times)
        and max(rows_per_partition) < 280
    )
    partitions_per_date = dict(
        partition_assignments.groupBy("submission_time")
        .agg(F.count_distinct("task"))
        .collect()
    )
    assert (
        partitions_per_date.pop("2024-03-05") > 10
        and max(partitions_per_date.values()) <= 2
    )


@pytest.mark.parametrize("max_updates", [2, tables.MAX_UPDATES])
def test_edge_case_reviews_keep_change_type_with_compaction_and_saturated_bloom_filter(
    spark_without_broadcasts, tmp_path, monkeypatch, max_updates
):
    monkeypatch.setattr(tables, "MAX_UPDATES", max_updates)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    spark = spark_without_broadcasts
    null_review = review(
        None, None, author_id=None, product_id=None, submission_time=None
    )
    edited = review("Edited", submission_time="2021-05-01")
    restored = review("Restored")
    unchanged_reviews = [
        null_review | {"review_text": ""},
        review("Old", submission_time="2020-01-01"),
        review("Alone"),
    ]
    inserts = [make_review_arrival(100 + i, 0, review("New")) for i in range(200)]
    batches = [
        [
            make_review_arrival(1, 5, null_review, rating=2),
            make_review_arrival(2, 5, edited, rating=1),
            make_review_arrival(3, 5, restored, rating=1),
        ]
        * 2,
        inserts,
        [
            make_review_arrival(4, 1, null_review, rating=3),
            make_review_arrival(5, 9, restored),
            make_review_arrival(6, 0, edited) | {"arrived_at": None},
        ],
    ]
    review_table = ReviewTable(spark, str(tmp_path))
    full_load = review_table.start(
        table(
            spark,
            "raw_reviews",
            [null_review, edited, restored, *unchanged_reviews] * 2,
        )
    )
    for batch in batches:
        review_table.merge(table(spark, "review_arrivals", batch))
    assert_same_rows(
        review_table.changes_since(full_load)
        .select("review_text", "rating", "change_type")
        .collect(),
        [(None, 2, "updated"), ("Edited", 1, "updated"), ("", None, "unchanged")]
        + [(text, 5, "unchanged") for text in ("Restored", "Old", "Alone")]
        + [("New", 5, "inserted")] * 200,
    )


@pytest.mark.parametrize(("loaded", "arrived"), [(0, 0), (1, 0), (0, 1)])
def test_merge_handles_empty_full_load_or_batch(spark, tmp_path, loaded, arrived):
    review_table = ReviewTable(spark, str(tmp_path))
    full_load = review_table.start(table(spark, "raw_reviews", [review()] * loaded))
    review_table.merge(
        table(
            spark, "review_arrivals", [make_review_arrival(None, 0, review())] * arrived
        )
    )
    assert (
        values(review_table.changes_since(full_load), "change_type")
        == ["unchanged"] * loaded + ["inserted"] * arrived
    )
