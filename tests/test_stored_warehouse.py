"""Tests that a persisted warehouse serves other sessions and the dashboard without the raw reviews."""

import shutil
from pathlib import Path

import pytest

from tests.builders import BRANDS, TERMS, review, table
from tests.comparison import assert_matches_sql
from wishlens.cli import main
from wishlens.jobs.warehouse import TABLES, build_tables, register_warehouse_views
from wishlens.plans import dashboard, warehouse
from wishlens.plans.dataset import Dataset
from wishlens.plans.sql import build_query


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    dataset = Dataset(spark, odd_dir)
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    build_tables(dataset.raw_reviews, dataset.terms, dataset.brands, warehouse_dir)
    return warehouse_dir


def test_sql_command_resolves_tables_by_name(spark, odd_dir, built, tmp_path):
    main(
        [
            "sql",
            "--warehouse",
            built,
            "--statement",
            "SELECT * FROM fct_reviews",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), build_query("fct_reviews"), odd_dir
    )


def test_reregistering_views_reflects_rebuilt_warehouse(spark, built, tmp_path):
    warehouse_dir = str(shutil.copytree(built, tmp_path / "warehouse"))
    reader_session = spark.newSession()
    assert tuple(register_warehouse_views(reader_session, warehouse_dir)) == TABLES
    build_tables(table(spark, "raw_reviews", [review()]), TERMS, BRANDS, warehouse_dir)
    assert reader_session.table("fct_reviews").count() > 1
    register_warehouse_views(reader_session, warehouse_dir)
    assert reader_session.table("fct_reviews").count() == 1
