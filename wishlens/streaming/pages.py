"""Streaming jobs over page files, read as (file_name, content) rows. Each file is delivered only once."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wishlens.operators.listings import extract_listings, listing_prices
from wishlens.operators.pages import drop_short_pages, snapshots_from_files
from wishlens.scaling.scratch import materialize, release
from wishlens.sources.text_files import register_new_files, stream_text_files
from wishlens.streaming.sinks import (
    BucketedTable,
    Stream,
    append_to_parquet,
    apply_batches,
)

SNAPSHOT_LOG = "snapshot_log"
LISTING_PRICES = "listing_prices"

_PRODUCT_KEY_COLUMNS = ["source", "product_key"]


def stream_snapshots(spark: SparkSession, folder: str, target: str) -> Stream:
    """Append new page snapshots from ``folder`` to ``snapshot_log``, skipping nearly empty pages."""
    manifest_path = f"{target}/checkpoints/page_files"
    snapshots = drop_short_pages(
        snapshots_from_files(stream_text_files(spark, folder, manifest_path))
    )
    stream = append_to_parquet(snapshots, target, SNAPSHOT_LOG)
    return replace(
        stream, look_for_input=lambda: register_new_files(spark, folder, manifest_path)
    )


def read_snapshot_log(spark: SparkSession, target: str) -> DataFrame:
    """Read the snapshots that :func:`stream_snapshots` has appended so far."""
    return spark.read.schema(
        "source string, snapshot_date date, content string"
    ).parquet(f"{target}/{SNAPSHOT_LOG}")


def stream_listing_prices(files: DataFrame, target: str) -> Stream:
    """Maintain the ``listing_prices`` table of listing dates and prices per product.

    The table itself holds the state. Each micro-batch is merged with the existing rows for its products, and
    the batch ID is committed with the result to make replays idempotent.
    """
    price_table = BucketedTable(
        files.sparkSession, f"{target}/{LISTING_PRICES}", _PRODUCT_KEY_COLUMNS
    )

    def upsert_batch(batch: DataFrame, tag: str) -> None:
        observations = materialize(_build_price_observations(batch))
        price_table.upsert(
            _merge_price_observations(
                observations.unionByName(price_table.rows_like(observations))
            ),
            tag,
        )
        release(observations)

    listings = extract_listings(snapshots_from_files(files)).select(
        "source", "snapshot_date", "name", "price_low"
    )
    return apply_batches(listings, target, LISTING_PRICES, upsert_batch)


def _build_price_observations(listings: DataFrame) -> DataFrame:
    """Return one single-observation row per product and snapshot, in the ``listing_prices`` table schema."""
    return listing_prices(listings).selectExpr(
        *_PRODUCT_KEY_COLUMNS,
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
        "1L AS times_seen",
        "price AS latest_price",
        "price AS lowest_price",
        "price AS highest_price",
    )


def _merge_price_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy(*_PRODUCT_KEY_COLUMNS).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("times_seen").alias("times_seen"),
        F.max_by("latest_price", "last_seen").alias("latest_price"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
    )
