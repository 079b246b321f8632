"""Ingestion and extraction queries for the archive of scraped pages."""

from pyspark.sql import DataFrame, SparkSession

from wishlens.jobs import catalog, ingest
from wishlens.operators import knowledge, listings, pages
from wishlens.plans.dataset import Dataset
from wishlens.scaling.scratch import new_scratch_path
from wishlens.sources.tables import write_table


def write_snapshots(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the page archive, ingest the pending scraping run, and return the updated archive."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "archive")
    ingest.initialize_archive(data.snapshots(), target)
    return ingest.write_snapshots(data.table("page_fetches"), target)


def weekly_catalog_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the archive, lines, listings and facets, apply the pending scraping run, and return a report."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "catalog")
    registry = data.table("page_sources")
    before = catalog.initialize_catalog(data.snapshots(), registry, target)
    return catalog.build_catalog_report(
        before, catalog.refresh_catalog(data.table("page_fetches"), registry, target)
    )


def skipped_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches in the pending scraping run that will be skipped, with the reason for each."""
    return pages.skipped_fetches(Dataset(spark, data_dir).table("page_fetches"))


def explode_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the snapshots into the table ``page_lines``, one row per line, and return it."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "archive")
    return write_table(
        pages.explode_lines(data.spread_snapshots(), data.table("page_sources")),
        f"{target}/page_lines",
    )


def snapshot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived file with its site, date and size."""
    data = Dataset(spark, data_dir)
    return pages.snapshot_index(data.snapshots(), data.table("page_sources"))


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources return error pages, never change or are stale."""
    data = Dataset(spark, data_dir)
    return pages.source_health(data.spread_snapshots(), data.table("page_sources"))


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every priced product card from the archive, with its claim and review count."""
    return listings.extract_listings(Dataset(spark, data_dir).spread_snapshots())


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product count for each facet (filter link) in each snapshot."""
    return listings.facet_counts(Dataset(spark, data_dir).spread_snapshots())


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect launches, delistings and price changes between consecutive snapshots."""
    return listings.listing_changes(extract_listings(spark, data_dir))


def search_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the latest snapshots for the ten most relevant pages per theme."""
    data = Dataset(spark, data_dir)
    return knowledge.search_snapshots(
        pages.get_latest_snapshots(data.snapshots()), data.terms
    )


def knowledge_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive in five statements per theme, each citing a snapshot."""
    data = Dataset(spark, data_dir)
    return knowledge.knowledge_digest(
        data.spread_snapshots(), data.table("page_sources"), data.terms
    )
