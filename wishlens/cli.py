"""Run queries and scheduled jobs from the command line."""

import argparse
import datetime
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wishlens.jobs import catalog, dashboard, ingest, weekly
from wishlens.jobs.incremental import MonthlySentiment
from wishlens.jobs.warehouse import register_warehouse_views
from wishlens.plans import named_queries
from wishlens.plans.dataset import Dataset
from wishlens.session import build_session
from wishlens.sources.inputs import read_input
from wishlens.streaming.pages import stream_snapshots

_OPTIONS = {
    "name": "the query to run; see the command 'list'",
    "data": "the folder that holds the input tables",
    "folder": "the folder of files to read",
    "warehouse": "the folder of a built warehouse",
    "statement": "a Spark SQL statement that names the warehouse's tables",
    "target": "the folder in which the job keeps its tables",
    "last_month": "for the forecast: any day, as yyyy-MM-dd, of the last month to learn from",
    "output": "a new folder for the result as Parquet; without it the first rows are shown",
    "run_id": "a name for this run; starting it again under that name skips its finished tables",
}


def query(
    spark: SparkSession,
    name: str,
    data: str,
    target: str | None = None,
    warehouse: str | None = None,
    last_month: datetime.date | None = None,
    output: str | None = None,
) -> None:
    """Run a named query."""
    query_func = named_queries().get(name)
    if query_func is None:
        raise SystemExit(f"There is no query named {name}")
    options = {"target": target, "warehouse": warehouse, "last_month": last_month}
    query_kwargs = {option: value for option, value in options.items() if value}
    if unsupported_options := sorted(
        query_kwargs.keys() - inspect.signature(query_func).parameters.keys()
    ):
        raise SystemExit(f"{name} takes no {' and no '.join(unsupported_options)}")
    _write_or_show(query_func(spark, data, **query_kwargs), output)


def sql(
    spark: SparkSession, warehouse: str, statement: str, output: str | None = None
) -> None:
    """Run a SQL statement against the tables of an existing warehouse."""
    register_warehouse_views(spark, warehouse)
    _write_or_show(spark.sql(statement), output)


def weekly_refresh(
    spark: SparkSession, folder: str, data: str, target: str, run_id: str | None = None
) -> None:
    """Load a folder of review exports, rebuild and validate the warehouse, and show the unmet needs."""
    dataset = Dataset(spark, data)
    summary = weekly.weekly_refresh(
        folder,
        dataset.table("raw_catalog"),
        dataset.terms,
        dataset.brands,
        target,
        run_id,
    )
    summary.show(truncate=False)


def publish_dashboard(spark: SparkSession, warehouse: str, target: str) -> None:
    """Publish dashboard extracts from an existing warehouse."""
    dashboard.publish_extracts(spark, warehouse, target).show()


def catch_up(spark: SparkSession, data: str, target: str) -> None:
    """Merge review arrivals into the stored reviews, products and monthly mart, initializing them if needed."""
    dataset = Dataset(spark, data)
    mart = MonthlySentiment(spark, target, dataset.terms, dataset.brands)
    if not mart.exists():
        mart.start(dataset.raw_reviews)
    mart.refresh(dataset.table("review_arrivals"))


def import_pages(spark: SparkSession, folder: str, target: str) -> None:
    """Overwrite the page archive from a folder of dated Markdown files."""
    ingest.initialize_archive(ingest.read_snapshots(spark, folder), target)


def save_fetches(spark: SparkSession, data: str, target: str) -> None:
    """Save a scraping run to the page archive."""
    ingest.write_snapshots(read_input(spark, data, "page_fetches"), target)


def refresh_catalog(spark: SparkSession, data: str, target: str) -> None:
    """Save a scraping run and update the line, listing and facet tables, initializing them if needed."""
    dataset = Dataset(spark, data)
    if not catalog.is_catalog_initialized(spark, target):
        catalog.initialize_catalog(
            dataset.snapshots(), dataset.table("page_sources"), target
        )
    catalog.refresh_catalog(
        dataset.table("page_fetches"), dataset.table("page_sources"), target
    )


def follow_pages(spark: SparkSession, folder: str, target: str) -> None:
    """Append new page files from a folder to the snapshot log."""
    stream_snapshots(spark, folder, target).drain()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command:
        command(build_session(), **options)
        return
    for name, query_func in named_queries().items():
        print(f"{name:<30}{inspect.getdoc(query_func)}")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter after ``spark``."""
    parser = argparse.ArgumentParser(prog="wishlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    review_commands = (query, sql, weekly_refresh, publish_dashboard, catch_up)
    for command in (
        *review_commands,
        import_pages,
        save_fetches,
        refresh_catalog,
        follow_pages,
    ):
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            required = parameter.default is parameter.empty
            arg_type = datetime.date.fromisoformat if name == "last_month" else str
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                required=required,
                help=_OPTIONS[name],
            )
    return parser
