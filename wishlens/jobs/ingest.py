"""Ingest review exports into the raw table, and page files and scraping runs into the snapshot archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wishlens.operators import pages
from wishlens.scaling.parallel import run_in_parallel
from wishlens.sources.review_csv import (
    get_accepted_reviews,
    read_reviews_csv,
    rejected_records,
)
from wishlens.sources.tables import StoredTable, month_partition_expr, write_table
from wishlens.sources.text_files import read_text_files

RAW_REVIEWS = "raw_reviews"
REJECTED_RECORDS = "rejected_records"
SNAPSHOTS = "snapshots"
SKIPPED_FETCHES = "skipped_fetches"

SNAPSHOT_MONTH = month_partition_expr("snapshot_date")


def load_review_files(
    spark: SparkSession, folder: str, target: str, run_id: str | None = None
) -> DataFrame:
    """Overwrite the raw review table under ``target`` from a folder of CSV exports, and return its rows.

    Records with more fields than their header are quarantined in ``rejected_records`` with their file and position.
    The load is skipped if ``run_id`` has already written both tables.
    """
    tables = {
        name: StoredTable(spark, f"{target}/{name}")
        for name in (RAW_REVIEWS, REJECTED_RECORDS)
    }
    if not all(table.written_by(run_id) for table in tables.values()):
        records = read_reviews_csv(spark, folder)

        def overwrite_table(name: str) -> None:
            df = (
                rejected_records(records)
                if name == REJECTED_RECORDS
                else get_accepted_reviews(records)
            )
            tables[name].replace(df, tag=run_id)

        run_in_parallel(spark, tables, overwrite_table)
    return tables[RAW_REVIEWS].read()


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read snapshots from a folder of SOURCE-yyyy-MM-dd.md files. Other files are skipped."""
    return pages.snapshots_from_files(read_text_files(spark, folder))


def initialize_archive(
    snapshots: DataFrame, target: str, laid_out: bool = False
) -> DataFrame:
    """Overwrite the archive under ``target``, partitioned by month, and return its rows.

    ``laid_out`` is passed through to :meth:`StoredTable.replace`.
    """
    archive = StoredTable(snapshots.sparkSession, f"{target}/{SNAPSHOTS}")
    df = snapshots.withColumn("fetch_id", F.lit(None).cast("bigint"))
    archive.replace(df, pages.SNAPSHOT_KEY, split_by=SNAPSHOT_MONTH, laid_out=laid_out)
    return archive.read()


def write_snapshots(fetches: DataFrame, target: str) -> DataFrame:
    """Upsert a scraping run into the archive under ``target``, and return the archive.

    Only the (source, date) pairs with a valid fetch are written; all other snapshots are left untouched.
    The remaining fetches are logged to ``skipped_fetches`` with a skip reason.
    """
    archive = StoredTable(fetches.sparkSession, f"{target}/{SNAPSHOTS}")
    snapshots = pages.get_latest_valid_fetches(fetches)
    if not archive.exists():
        initialize_archive(snapshots.limit(0), target)
    write_table(pages.skipped_fetches(fetches), f"{target}/{SKIPPED_FETCHES}")
    archive.upsert(snapshots)
    return archive.read()
