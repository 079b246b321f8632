"""Tests for batch jobs: idempotent reruns, failure recovery and out-of-order arrivals."""

import re

import pytest

from tests.builders import (
    BRANDS,
    TERMS,
    make_review_arrival,
    day,
    timestamp_at_hour,
    review,
    snapshots,
    table,
    values,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.stops import Stopped, stop_at_write
from wishlens.cli import main
from wishlens.jobs import catalog, ingest, warehouse, weekly
from wishlens.jobs.incremental import MonthlySentiment, ProductTable, ReviewTable
from wishlens.operators.arrivals import split_into_batches
from wishlens.plans.dataset import Dataset
from wishlens.plans.sql import build_query, load_statements
from wishlens.sources.tables import StoredTable, read_table

CSV_HEADER = (
    "author_id,product_id,product_name,brand_name,submission_time,rating,review_text\n"
)


def test_weekly_refresh_resumes_after_failure_and_next_run_overwrites(spark, tmp_path):
    wish_row = "1,P1,Cream,Maison,2024-01-01,3,I wish it had SPF" + "!" * 5000
    exports = write_files(
        tmp_path / "week1",
        {"a.csv": f"{CSV_HEADER}{wish_row}a\n", "b.csv": f"{CSV_HEADER}{wish_row}b\n"},
    )
    target = str(tmp_path / "warehouse")
    job_args = (
        table(spark, "raw_catalog", [(1, "shop", "https://shop.example", "Hello")]),
        TERMS,
        BRANDS,
        target,
    )

    with stop_at_write("whitespace_summary"), pytest.raises(Stopped):
        weekly.weekly_refresh(exports, *job_args, run_id="week1")
    summary = weekly.weekly_refresh(exports, *job_args, run_id="week1")

    assert summary.collect() == [("Sun", 1, 100.0, 3.0, 0, 1, 1, 2.0, 1)]
    for completed_table in ("raw_reviews", "fct_reviews"):
        assert (
            StoredTable(spark, f"{target}/{completed_table}").superseded_paths() == []
        )
    assert (
        values(read_table(spark, f"{target}/quality_report"), "passed") == [True] * 56
    )

    exports = write_files(
        tmp_path / "week2",
        {"a.csv": f"{CSV_HEADER},P2,Gel,Maison,2024-01-01,4,Needs a pump\n"},
    )
    assert values(
        weekly.weekly_refresh(exports, *job_args, run_id="week2"), "desire_category"
    ) == ["Packaging"]
    assert spark.sql(
        "SELECT product_id FROM stg_reviews JOIN dim_products USING (product_id)"
    ).collect() == [("P2",)]
    assert (
        values(
            read_table(spark, f"{target}/quality_report").filter("NOT passed"),
            "column_name",
        )
        == ["author_id"] * 2
    )


def test_write_snapshots_upserts_valid_fetches_and_reports_skipped_fetches(
    spark, tmp_path
):
    target = str(tmp_path)
    ingest.initialize_archive(
        snapshots(spark, *((source, "2026-01-01", "old") for source in "abc")), target
    )
    fetches = table(
        spark,
        "page_fetches",
        [
            (1, "a", timestamp_at_hour(9), "1" * 100, None),
            (2, "a", timestamp_at_hour(9), "2" * 100, None),
            (3, "a", timestamp_at_hour(10), "3" * 99, None),
            (4, "b", timestamp_at_hour(9), "4" * 100, "timed out"),
            (5, "A", timestamp_at_hour(30), "5" * 100, None),
        ],
    )
    with stop_at_write(ingest.SNAPSHOTS), pytest.raises(Stopped):
        ingest.write_snapshots(fetches, target)

    for _ in range(2):
        assert_same_rows(
            ingest.write_snapshots(fetches, target).collect(),
            [
                ("a", day("2026-01-01"), "2" * 100, 2),
                ("b", day("2026-01-01"), "old", None),
                ("c", day("2026-01-01"), "old", None),
                ("A", day("2026-01-02"), "5" * 100, 5),
            ],
        )
    skipped = read_table(
        spark, f"{target}/{ingest.SKIPPED_FETCHES}", ["fetch_id", "reason"]
    )
    assert dict(skipped.collect()) == {1: "superseded", 3: "too_short", 4: "failed"}
    assert ingest.write_snapshots(fetches, f"{target}/first-run").count() == 2


@pytest.mark.parametrize(
    ("kind", "query"),
    [(ReviewTable, "merge_review_arrivals"), (ProductTable, "upsert_products")],
)
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, odd_dir, tmp_path, kind, query
):
    dataset = Dataset(spark, odd_dir)
    target_table = kind(spark, str(tmp_path))
    target_table.start(dataset.raw_reviews)
    first, second, third = split_into_batches(dataset.table("review_arrivals"), 3)
    for batch in (third, second, first, second):
        target_table.merge(batch)
    expected_sql = f"SELECT * EXCLUDE (change_type) FROM ({build_query(query)})"
    assert_matches_sql(
        target_table.read().drop("submission_time"), expected_sql, odd_dir
    )


def test_brand_change_recomputes_affected_months_after_failure(spark, tmp_path):
    mart = MonthlySentiment(spark, str(tmp_path), TERMS, BRANDS)
    stays_focal = review(submission_time="2024-01-10")
    becomes_competitor = review(product_id="P2", submission_time="2024-02-10")
    becomes_focal = review(
        product_id="P3", brand_name="Acme", submission_time="2024-03-10"
    )
    mart.start(
        table(
            spark,
            "raw_reviews",
            [
                stays_focal,
                becomes_competitor,
                becomes_focal,
                review(submission_time="2024-04-10"),
            ],
        )
    )
    arrivals = table(
        spark,
        "review_arrivals",
        [
            make_review_arrival(1, 0, stays_focal, rating=1),
            make_review_arrival(
                2,
                0,
                becomes_competitor,
                brand_name="Acme",
                submission_time="2026-01-01",
            ),
            make_review_arrival(
                3, 0, becomes_focal, brand_name="Maison", submission_time="unknown"
            ),
        ],
    )
    with stop_at_write("monthly_sentiment"), pytest.raises(Stopped):
        mart.refresh(arrivals)

    for _ in range(2):
        mart.refresh(arrivals)
        ratings = dict(mart.read().select("review_month", "avg_rating").collect())
        assert ratings == {
            day("2024-01-01"): 1.0,
            day("2024-03-01"): 5.0,
            day("2024-04-01"): 5.0,
        }


def test_incremental_batch_prunes_month_partitions_and_does_not_shuffle_on_text(
    spark_without_broadcasts, tmp_path
):
    spark = spark_without_broadcasts
    march_review = review(submission_time="2024-03-10")
    raw_reviews = table(
        spark, "raw_reviews", [march_review, review(submission_time="2020-01-10")]
    )
    updates = table(
        spark, "review_arrivals", [make_review_arrival(1, 0, march_review, rating=1)]
    )
    review_table = ReviewTable(spark, f"{tmp_path}/alone")
    full_load = review_table.start(raw_reviews)
    review_table.merge(updates)
    physical_plan = get_physical_plan(review_table.changes_since(full_load))
    assert re.search(r"PartitionFilters: \[[^]]*202403", physical_plan)
    assert not re.search(r"Exchange hashpartitioning.*review_text", physical_plan)

    mart = MonthlySentiment(spark, str(tmp_path), TERMS, BRANDS)
    mart.start(raw_reviews)
    (other_month_file,) = tmp_path.glob("reviews/*/_part=202001/*.parquet")
    # Corrupt the file so that the test fails if this partition is read.
    other_month_file.write_bytes(b"spoiled")
    mart.refresh(updates)
    ratings = dict(mart.read().select("review_month", "avg_rating").collect())
    assert ratings == {day("2020-01-01"): 5.0, day("2024-03-01"): 1.0}


def test_refresh_catalog_replaces_all_snapshot_rows_after_failure(spark, tmp_path):
    target = str(tmp_path)
    registry = table(spark, "page_sources", [("a", "https://a.example", None)])
    page, page_without_listings = (
        "- [Serum (2)](url)\n\n### Gel\n$5.00\n" + "x" * 100,
        "y" * 100,
    )
    initial_snapshots = snapshots(
        spark,
        ("a", "2026-01-01", page),
        ("b", "2026-01-01", page),
        ("c", "2025-12-01", page),
    )
    initial_catalog = catalog.initialize_catalog(initial_snapshots, registry, target)
    fetch_rows = [
        (1, "a", timestamp_at_hour(9), page_without_listings, None),
        (2, "b", timestamp_at_hour(9), page, None),
        (3, "c", timestamp_at_hour(9), page, None),
    ]
    fetches = table(spark, "page_fetches", fetch_rows)
    with stop_at_write(catalog.LISTINGS), pytest.raises(Stopped):
        catalog.refresh_catalog(fetches, registry, target)

    assert_same_rows(
        catalog.build_catalog_report(
            initial_catalog, catalog.refresh_catalog(fetches, registry, target)
        ).collect(),
        [
            ("a", day("2026-01-01"), "updated", True, 1, 1, 0, 0),
            ("b", day("2026-01-01"), "unchanged", True, 5, 4, 1, 1),
            ("c", day("2025-12-01"), "unchanged", False, 5, 4, 1, 1),
            ("c", day("2026-01-01"), "inserted", True, 5, 4, 1, 1),
        ],
    )
    assert spark.sql(
        "SELECT content_text FROM staged_lines WHERE source_url IS NOT NULL"
    ).collect() == [(page_without_listings,)]


def test_refreshed_catalog_tables_match_reference_sql_on_updated_archive(
    spark, odd_dir, tmp_path
):
    main(["refresh-catalog", "--data", odd_dir, "--target", str(tmp_path)])
    statements = load_statements()
    updated_snapshots_sql = statements["write_snapshots"].replace(
        "FROM snapshots", "FROM earlier"
    )
    overrides = {"earlier": statements["snapshots"], "snapshots": updated_snapshots_sql}
    queries = {
        "page_lines": "explode_lines",
        "listings": "extract_listings",
        "facets": "facet_counts",
    }
    for table_name, query in queries.items():
        assert_matches_sql(
            spark.table(table_name), build_query(query, overrides), odd_dir
        )
