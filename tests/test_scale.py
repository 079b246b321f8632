"""Tests for query plan and helper properties that matter only on large, skewed tables."""

import re
from fractions import Fraction
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import review, table, values
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_exchange_row_counts,
    get_physical_plan,
)
from tests.odd_tables import generate_edge_case_tables, write_tables
from wishlens.jobs import catalog
from wishlens.jobs.warehouse import build_tables
from wishlens.operators import listings, marts, matching
from wishlens.plans import warehouse
from wishlens.plans.catalog import claim_complaints
from wishlens.plans.dataset import Dataset
from wishlens.plans.sql import build_query
from wishlens.scaling import sizes
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import ascending, rank_by
from wishlens.scaling.sizes import fits_broadcast
from wishlens.scaling.skew import hot_keys_from_counts, join_sharded


@pytest.fixture
def large_input_spark(spark):
    """Return a session whose broadcast threshold fits the sample's products but not its raw table."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    return session


@pytest.mark.parametrize("query", [warehouse.stg_reviews, warehouse.stg_products])
def test_partial_deduplication_runs_before_single_shuffle(spark, sample_dir, query):
    _, below_shuffle = get_physical_plan(query(spark, sample_dir)).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", below_shuffle)


def test_fact_table_shuffles_once_and_lowercases_text_once(
    large_input_spark, sample_dir
):
    facts = warehouse.fct_reviews(large_input_spark, sample_dir)
    plan = get_physical_plan(
        facts.filter("desire_flag AND desire_category IS NOT NULL")
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("lower(review_text") == 1 and plan.count("sunscreen") == 1


@pytest.mark.parametrize("session", ["large_input_spark", "spark_without_broadcasts"])
def test_fact_table_filters_are_pushed_below_labelling(request, sample_dir, session):
    facts = warehouse.fct_reviews(request.getfixturevalue(session), sample_dir)
    (scan,) = re.findall(
        r"FileScan.*review_text.*",
        get_physical_plan(facts.filter("product_id = 'P100001'")),
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(product_id,P100001\)", scan)
    above_labelling, below = get_physical_plan(facts.filter("is_focal")).split(
        "lower(review_text"
    )
    assert "Filter" not in above_labelling and re.search(
        r"Filter .*(is_focal|lower\(brand_name)", below
    )


def test_small_input_derives_products_in_same_plan(spark, sample_dir):
    plan = get_physical_plan(warehouse.fct_reviews(spark, sample_dir))
    last_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(.*?(\w+)#\d+, \d+\)", plan
    )
    assert sorted(last_shuffle_keys) == ["product_id", "review_text"]


def test_summary_shuffles_only_focal_wishes_and_prunes_unused_labels(
    large_input_spark, sample_dir
):
    plan = get_physical_plan(
        warehouse.whitespace_summary(large_input_spark, sample_dir)
    )
    below_first_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
    assert "LeftSemi" in below_first_shuffle and "would love" in below_first_shuffle
    assert "waste of money" not in plan


def test_focal_marts_prune_fact_partitions_and_text_column(spark, odd_dir, tmp_path):
    dataset = Dataset(spark, odd_dir)
    facts = build_tables(
        dataset.raw_reviews, dataset.terms, dataset.brands, str(tmp_path)
    )["fct_reviews"]
    plan = get_physical_plan(marts.whitespace_summary(facts))
    assert (
        re.search(r"PartitionFilters: \[[^]]*is_focal", plan)
        and "review_text" not in plan
    )


def test_listing_extraction_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        listings.extract_listings(Dataset(spark, sample_dir).snapshots())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_returns_same_rows_with_and_without_broadcast(
    spark, spark_without_broadcasts, how
):
    def build_join(session) -> DataFrame:
        facts = session.range(0, 60, 1, 6).selectExpr("nullif(id % 4, 3) AS key", "id")
        dimension = table(
            session, "key bigint, name string", [(0, "a"), (1, "b"), (None, "c")]
        )
        return join_dimension(facts, dimension, "key", how)

    broadcast_df = build_join(spark)
    shuffled_df = build_join(spark_without_broadcasts)
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df.collect(), broadcast_df.collect())


def test_filtered_dimension_is_broadcast_based_on_measured_size(spark):
    dimension = spark.range(5_000_000).filter("id < 3")
    assert not fits_broadcast(dimension)
    assert "Exchange hashpartitioning" not in get_physical_plan(
        join_dimension(spark.range(10**9), dimension, "id")
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts = session.range(0, 32_000, 1, 32).selectExpr("id DIV 32000 AS key")
    joined = join_dimension(facts, session.range(3).toDF("key"), "key")
    partition_sizes = values(joined.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 32_000 / 3


def test_sharded_join_splits_only_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    counts = df.groupBy("key").count()
    hot_keys = hot_keys_from_counts(counts, 30_000, shard_rows=100)
    assert hot_keys.collect() == [(0, 11)]

    joined = join_sharded(df, counts, "key", hot_keys)
    assert sorted(joined.collect()) == sorted(df.join(counts, "key").collect())
    assert max(values(joined.groupBy(F.spark_partition_id()).count(), "count")) < 5_000


def test_matching_long_names_of_one_brand_is_distributed_across_partitions(
    spark_without_broadcasts,
):
    def build_names(key: str) -> DataFrame:
        words_expr = "concat(transform(sequence(1, 11), n -> string(n)), array('u' || id)) AS words"
        df = spark_without_broadcasts.range(700)
        return df.selectExpr(
            "'brand' AS brand_key", f"string(id) AS {key}", words_expr, "12 AS size"
        )

    pairs = matching.prefix_filter_candidates(
        build_names("listing_name"), build_names("product_id"), Fraction(3, 5)
    )
    partition_sizes = values(pairs.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) >= 700**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_ranks_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(900)
        .selectExpr("id", "IF(id % 3 = 0, 'few', NULL) AS kind")
        .repartition(4)
    )
    ranked = rank_by(
        rank_by(df, [F.desc("id")], "overall"), ascending("id"), "own", within=["kind"]
    )
    expected = [
        (n, 900 - n, n // 3 + 1 if n % 3 == 0 else n - n // 3) for n in range(900)
    ]
    assert_same_rows(ranked.select("id", "overall", "own").collect(), expected)


def test_page_lines_for_one_month_are_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "BYTES_PER_TASK", 100_000)
    pages = spark.range(0, 300, 1, 1).selectExpr(
        "id", "'site' || id AS source", "repeat('line\\n', 99) AS content"
    )
    registry = table(spark, "page_sources", [])
    archived = pages.selectExpr(
        "source", "DATE '2026-01-05' AS snapshot_date", "content"
    )
    fetched = pages.withColumnRenamed("id", "fetch_id").selectExpr(
        "*",
        "TIMESTAMP_NTZ '2026-01-12 09:00:00' AS fetched_at",
        "string(NULL) AS error_message",
    )
    catalog.initialize_catalog(archived, registry, str(tmp_path))
    assert (
        catalog.refresh_catalog(fetched, registry, str(tmp_path))[
            catalog.PAGE_LINES
        ].count()
        == 60_000
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("page_lines/*/*/*.parquet")
        )
        < 5_000
    )


def test_name_subsets_are_not_broadcast(spark):
    products = spark.range(100).selectExpr(
        "string(id) AS product_id", "'a b c d e f g h i u' || id AS product_name"
    )
    scraped = products.selectExpr("'brand' AS brand_key", "product_name AS name")
    matches = matching.match_listings_to_products(
        scraped, products.withColumn("brand_name", F.lit("Brand"))
    )
    assert max(get_exchange_row_counts(matches, "Broadcast"), default=0) <= 100
    assert_same_rows(
        matches.collect(),
        [("brand", name, key, 1.0) for key, name in products.collect()],
    )


def test_claim_matching_broadcasts_do_not_exceed_listing_count(spark, tmp_path):
    # The shop and its reviews are synthetic test data.
    names = [f"pump b c d e f g h i u{i}" for i in range(40)]
    shop_tables = {
        "raw_reviews": [
            review("The pump gave me a rash.", 1, product_id=name, product_name=name)
            for name in names
        ],
        "rule_terms": [
            ("theme", "Packaging", 1, "pump"),
            ("complaint", "complaint", 1, "rash"),
        ],
        "page_sources": [("shop", "https://shop.example", "Maison")],
        "snapshot_files": [
            ("shop-2026-01-05.md", "".join(f"### {name}\n$5.00\n" for name in names))
        ],
    }
    data_dir = write_tables(tmp_path, generate_edge_case_tables() | shop_tables)
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        claims = claim_complaints(spark, data_dir)
    (matches,) = (
        call.args[0]._df
        for call in write_spy.call_args_list
        if "similarity" in call.args[0]._df.columns
    )
    assert max(get_exchange_row_counts(matches, "Broadcast"), default=0) <= len(names)
    assert set(values(claims, "product_id")) == set(names)
    assert_matches_sql(claims, build_query("claim_complaints"), data_dir)
