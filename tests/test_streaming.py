"""Tests that streams match batch results for any micro-batch split, with no data loss or duplicates on replay."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    BRANDS,
    TERMS,
    make_review_arrival,
    build_arrow_table,
    day,
    timestamp_at_hour,
    review,
    table,
    write_files,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.stops import stop_at_write
from wishlens.jobs.ingest import read_snapshots
from wishlens.operators.pages import snapshots_from_files
from wishlens.plans import streams
from wishlens.plans.sql import build_query
from wishlens.sources.inputs import SCHEMAS, stream_input
from wishlens.sources.tables import read_table
from wishlens.streaming import pages, reviews
from wishlens.streaming.sinks import BucketedTable


def write_feed_file(data_dir: Path, feed: str, rows: list) -> None:
    """Append the rows to a feed as a new Parquet file."""
    feed_dir = data_dir / f"{feed}.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(SCHEMAS[feed], rows),
        feed_dir / f"part-{len(os.listdir(feed_dir))}.parquet",
    )


@pytest.mark.parametrize(
    ("query", "feed", "stopped_table"),
    [
        (streams.stream_review_signals, "review_arrivals", None),
        (streams.stream_whitespace_summary, "review_arrivals", reviews.LIVE_WISHES),
        (streams.stream_whitespace_summary, "review_arrivals", reviews.LIVE_TOTALS),
        (streams.stream_weekly_sentiment, "review_arrivals", reviews.WEEKLY_SENTIMENT),
        (streams.stream_complaint_bursts, "review_arrivals", reviews.COMPLAINT_PERIODS),
        (streams.stream_listing_prices, "snapshot_files", pages.LISTING_PRICES),
    ],
)
def test_incremental_runs_over_unordered_rows_match_batch_result(
    spark_without_broadcasts, odd_dir, tmp_path, query, feed, stopped_table
):
    tables = generate_edge_case_tables()
    rows = tables.pop(feed)
    random.Random(2).shuffle(rows)
    query_args = (
        spark_without_broadcasts,
        write_tables(tmp_path, tables),
        f"{tmp_path}/target",
    )

    write_feed_file(tmp_path, feed, rows[::2])
    query(*query_args)
    write_feed_file(tmp_path, feed, rows[1::2])
    if stopped_table:
        with stop_at_write(stopped_table, after=True), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            query(*query_args)

    assert_matches_sql(query(*query_args), build_query(query.__name__), odd_dir)


def test_late_complaint_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_alerts(*hours: float) -> list:
        write_feed_file(
            tmp_path,
            "review_arrivals",
            [
                make_review_arrival(int(hour * 10), hour, review(rating=2))
                for hour in hours
            ],
        )
        arrivals = stream_input(spark, str(tmp_path), "review_arrivals")
        reviews.stream_complaint_bursts(arrivals, TERMS, str(tmp_path)).drain()
        return read_table(spark, f"{tmp_path}/{reviews.COMPLAINT_BURSTS}").collect()

    separate_bursts = [
        ("P1", timestamp_at_hour(0), timestamp_at_hour(2), 3, 2),
        ("P1", timestamp_at_hour(146), timestamp_at_hour(148), 3, 2),
    ]
    assert_same_rows(
        ingest_and_get_alerts(0, 1, 2, 146, 147, 148, 220.001), separate_bursts
    )
    assert_same_rows(
        ingest_and_get_alerts(74),
        [("P1", timestamp_at_hour(0), timestamp_at_hour(148), 7, 2)],
    )


def test_each_run_appends_only_new_page_files(spark, tmp_path):
    folder = tmp_path / "pages"
    target = str(tmp_path)
    text = "😀" * 98 + "\r\n"

    def run_stream() -> list:
        pages.stream_snapshots(spark, str(folder), target).drain()
        return pages.read_snapshot_log(spark, target).collect()

    folder.mkdir()
    assert run_stream() == []
    write_files(
        folder,
        {"a b-2026-02-02.md": text, "short-2026-02-02.md": text[1:], "notes.md": text},
    )
    assert run_stream() == run_stream() == [("a b", day("2026-02-02"), text)]
    write_files(folder, {"restored-2019-01-01.md": text})
    os.utime(folder / "restored-2019-01-01.md", (1.5e9, 1.5e9))
    assert_same_rows(
        run_stream(),
        [("a b", day("2026-02-02"), text), ("restored", day("2019-01-01"), text)],
    )


def test_stream_batch_and_table_readers_handle_special_characters_in_file_names(
    spark, tmp_path
):
    sources = ["plain", "a?", "_shop", ".shop", "a:b", "x{y}", "a*"]
    files = {f"{source}-2026-01-05.md": source * 100 for source in sources} | {
        "notes[1].txt": "x" * 100
    }
    folder = write_files(tmp_path / "pages", files)
    expected = [(source, day("2026-01-05"), source * 100) for source in sources]
    for _ in range(2):
        pages.stream_snapshots(spark, folder, str(tmp_path)).drain()
        assert_same_rows(
            pages.read_snapshot_log(spark, str(tmp_path)).collect(), expected
        )
    assert_same_rows(read_snapshots(spark, folder).collect(), expected)
    assert_same_rows(
        snapshots_from_files(table(spark, "snapshot_files", files.items())).collect(),
        expected,
    )


def test_single_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    state = BucketedTable(spark, str(tmp_path), ["id"])
    state.upsert(spark.range(200))
    state.upsert(spark.range(100, 300))
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if 150 not in pq.read_table(file)["id"].to_pylist()
    ]
    for file in other_files:
        # Corrupt these files so that reading any of them fails the test.
        file.write_bytes(b"spoiled")
    assert len(other_files) >= 14 and state.rows_like(
        spark.range(150, 151)
    ).collect() == [(150,)]


def test_review_update_can_retract_wish_from_live_summary(spark, tmp_path):
    def ingest_and_get_summary(*records: dict) -> list:
        write_feed_file(tmp_path, "review_arrivals", list(records))
        arrivals = stream_input(spark, str(tmp_path), "review_arrivals")
        empty_products = table(spark, "product_id string, brand_name string", [])
        reviews.stream_whitespace_summary(
            arrivals, empty_products, TERMS, BRANDS, str(tmp_path)
        ).drain()
        return read_table(spark, f"{tmp_path}/{reviews.LIVE_SUMMARY}").collect()

    spf_wish = review("Needs SPF", 1)
    other_spf_wish = review("Needs SPF", 3, product_id="P2")
    pump_wish = review("Needs a pump", 2)
    assert ingest_and_get_summary(
        make_review_arrival(1, 0, spf_wish),
        make_review_arrival(2, 0, other_spf_wish),
        make_review_arrival(3, 0, pump_wish),
    ) == [
        ("Sun", 2, 66.7, 2.0, 1, 2, 2, 2.0),
        ("Packaging", 1, 33.3, 2.0, 1, 1, 1, 1.0),
    ]
    rebranded = [
        make_review_arrival(arrival_id, 1, row, brand_name="Acme")
        for arrival_id, row in [(5, other_spf_wish), (6, pump_wish)]
    ]
    assert ingest_and_get_summary(
        make_review_arrival(4, 1, spf_wish, rating=4), *rebranded
    ) == [("Sun", 1, 100.0, 4.0, 0, 1, 1, 1.0)]


def test_running_stream_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    folder = write_files(tmp_path / "pages", {})
    stream = pages.stream_snapshots(session, folder, str(tmp_path))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream.keep_running, 0.1)
        while not (session.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = session.streams.active
        try:
            write_files(tmp_path, {"finished.md": "x" * 100})
            os.link(tmp_path / "finished.md", f"{folder}/shop-2026-02-02.md")
            deadline = time.monotonic() + 120
            while (
                not any(batch.numInputRows for batch in query.recentProgress)
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        finally:
            query.stop()
        future.result()
    assert pages.read_snapshot_log(session, str(tmp_path)).count() == 1
    assert session.conf.getAll == original_conf
