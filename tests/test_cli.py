"""Test the CLI using the shared test Spark session."""

import pytest

from tests.builders import write_files
from tests.comparison import assert_matches_sql
from wishlens.cli import main
from wishlens.plans import named_queries
from wishlens.plans.sql import build_query
from wishlens.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_each_query_and_description_on_one_line(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in named_queries().items()
    }


def test_query_writes_plain_parquet(spark, odd_dir, tmp_path):
    main(
        [
            "query",
            "--name",
            "dim_brands",
            "--data",
            odd_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), build_query("dim_brands"), odd_dir
    )


@pytest.mark.parametrize(
    "arguments",
    [["--name", "nothing"], ["--name", "dim_brands", "--target", "anywhere"]],
)
def test_invalid_arguments_exit_with_error_message(odd_dir, arguments):
    with pytest.raises(SystemExit, match=arguments[1]):
        main(["query", "--data", odd_dir, *arguments])


def test_catch_up_performs_initial_load_on_first_run(spark, odd_dir, tmp_path):
    main(["catch-up", "--data", odd_dir, "--target", str(tmp_path)])
    expected_sql = f"SELECT * EXCLUDE (change_type) FROM ({build_query('refresh_monthly_sentiment')})"
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/monthly_sentiment"), expected_sql, odd_dir
    )


def test_save_fetches_preserves_imported_pages(spark, odd_dir, tmp_path):
    folder = write_files(tmp_path / "pages", {"old-2020-01-01.md": "An old page"})
    main(["import-pages", "--folder", folder, "--target", str(tmp_path)])
    main(["save-fetches", "--data", odd_dir, "--target", str(tmp_path)])
    snapshots = read_table(spark, f"{tmp_path}/snapshots")
    assert snapshots.filter("fetch_id IS NULL").count() == 1 < snapshots.count()
