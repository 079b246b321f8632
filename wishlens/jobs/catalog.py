"""Weekly catalog job: archive fetched pages and derive the line, listing and facet tables.

Every table is keyed by snapshot and updated incrementally from newly saved snapshots. Each update is atomic
and idempotent, so an interrupted run can be completed by rerunning it.

Pages are repartitioned based on their measured size before parsing. The exploded lines are many times larger,
so they are written by the task that produces them and never shuffled.
"""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wishlens.functions.text import fingerprint
from wishlens.jobs import ingest
from wishlens.operators import listings, pages, staging
from wishlens.operators.arrivals import mark_changes
from wishlens.operators.pages import SNAPSHOT_KEY
from wishlens.scaling.parallel import run_in_parallel
from wishlens.scaling.scratch import materialize, release
from wishlens.scaling.sizes import estimate_partitions
from wishlens.sources.tables import StoredTable, read_table, register_views

PAGE_LINES = "page_lines"
STAGED_LINES = "staged_lines"
LISTINGS = "listings"
FACETS = "facets"

# Per-line overhead added to the text size, so pages with many short lines do not create oversized partitions.
_LINE_BYTES = 32

_TABLES = (ingest.SNAPSHOTS, PAGE_LINES, LISTINGS, FACETS)
_COUNT_COLUMNS = {
    PAGE_LINES: "line_count",
    STAGED_LINES: "staged_count",
    LISTINGS: "listing_count",
    FACETS: "facet_count",
}


def initialize_catalog(
    snapshots: DataFrame, registry: DataFrame, target: str
) -> DataFrame:
    """Overwrite the archive and its derived tables under ``target``, and return the archive."""
    spark = snapshots.sparkSession
    num_partitions = _estimate_page_tasks(snapshots)
    archive = ingest.initialize_archive(
        _repartition_by_date(snapshots, num_partitions), target, laid_out=True
    )
    derived_tables = _build_derived_tables(
        _repartition_by_date(archive, num_partitions), registry
    )

    def overwrite_table(name: str) -> None:
        table = StoredTable(spark, f"{target}/{name}")
        table.replace(
            derived_tables[name],
            SNAPSHOT_KEY,
            split_by=ingest.SNAPSHOT_MONTH,
            laid_out=True,
        )

    run_in_parallel(spark, derived_tables, overwrite_table)
    return archive


def is_catalog_initialized(spark: SparkSession, target: str) -> bool:
    """Return whether :func:`initialize_catalog` has completed."""
    return all(StoredTable(spark, f"{target}/{name}").exists() for name in _TABLES)


def refresh_catalog(
    fetches: DataFrame, registry: DataFrame, target: str
) -> dict[str, DataFrame]:
    """Upsert a scraping run into an initialized catalog and register its views.

    All previous rows of a replaced snapshot are deleted.
    """
    spark = fetches.sparkSession
    ingest.write_snapshots(fetches, target)
    snapshots = materialize(pages.get_latest_valid_fetches(fetches))
    derived_tables = _build_derived_tables(
        _repartition_by_date(snapshots, _estimate_page_tasks(snapshots)), registry
    )

    def upsert_table(name: str) -> None:
        StoredTable(spark, f"{target}/{name}").upsert(
            derived_tables[name], remove=snapshots, laid_out=True
        )

    run_in_parallel(spark, derived_tables, upsert_table)
    release(snapshots)
    return register_catalog_views(spark, target)


def register_catalog_views(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Register the catalog tables and ``staged_lines`` as SQL views, and return them by name."""
    relations = {name: read_table(spark, f"{target}/{name}") for name in _TABLES}
    relations[STAGED_LINES] = staging.stg_catalog(
        relations[PAGE_LINES], "snapshot_date"
    )
    register_views(relations)
    return relations


def build_catalog_report(
    previous_archive: DataFrame, relations: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per snapshot: its change type, whether it is its source's latest, and row counts per table."""
    before, after = (
        archive.select(*SNAPSHOT_KEY, fingerprint("content").alias("content"))
        for archive in (previous_archive, relations[ingest.SNAPSHOTS])
    )
    tagged_keys = (
        relations[name]
        .withColumnRenamed("source_name", "source")
        .select(*SNAPSHOT_KEY, F.lit(name).alias("table"))
        for name in _COUNT_COLUMNS
    )
    row_counts = (
        functools.reduce(DataFrame.union, tagged_keys)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *(
                F.count_if(F.col("table") == name).alias(count_col)
                for name, count_col in _COUNT_COLUMNS.items()
            )
        )
    )
    return (
        mark_changes(before, after, SNAPSHOT_KEY)
        .drop("content")
        .withColumn(
            "is_current",
            F.col("snapshot_date")
            == F.max("snapshot_date").over(Window.partitionBy("source")),
        )
        .join(row_counts, list(SNAPSHOT_KEY), "left")
        .fillna(0)
    )


def _estimate_page_tasks(snapshots: DataFrame) -> int:
    newline_count = F.regexp_count("content", F.lit("\n")).cast("bigint")
    (total_bytes,) = snapshots.agg(
        F.sum(F.octet_length("content") + newline_count * _LINE_BYTES)
    ).first()
    return estimate_partitions(snapshots.sparkSession, total_bytes)


def _repartition_by_date(snapshots: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition by date so each task spans few months, then by source hash to spread out skewed dates."""
    return snapshots.repartitionByRange(
        num_partitions, "snapshot_date", F.xxhash64("source")
    )


def _build_derived_tables(
    snapshots: DataFrame, registry: DataFrame
) -> dict[str, DataFrame]:
    snapshots = snapshots.select(*SNAPSHOT_KEY, "content")
    return {
        PAGE_LINES: pages.explode_lines(snapshots, registry),
        LISTINGS: listings.extract_listings(snapshots),
        FACETS: listings.facet_counts(snapshots),
    }
