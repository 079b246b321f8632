"""Run streaming jobs on the available input and return their tables. Reruns on a ``target`` read only new files."""

from pyspark.sql import DataFrame, SparkSession

from wishlens.operators.staging import stg_products
from wishlens.plans.dataset import Dataset
from wishlens.scaling.scratch import materialize, new_scratch_path
from wishlens.sources.inputs import stream_input
from wishlens.sources.tables import read_table
from wishlens.streaming import pages, reviews


def stream_review_signals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Label incoming reviews and return the signal log."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "streams")
    arrivals = stream_input(spark, data_dir, "review_arrivals")
    reviews.stream_review_signals(
        arrivals, _materialize_products(data), data.terms, data.brands, target
    ).drain()
    return spark.read.parquet(f"{target}/{reviews.SIGNAL_LOG}")


def stream_whitespace_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the live ranking of unmet needs from incoming reviews and return it."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "streams")
    arrivals = stream_input(spark, data_dir, "review_arrivals")
    reviews.stream_whitespace_summary(
        arrivals, _materialize_products(data), data.terms, data.brands, target
    ).drain()
    return read_table(spark, f"{target}/{reviews.LIVE_SUMMARY}")


def stream_weekly_sentiment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate weekly sentiment by brand, with a count of late-arriving reviews."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "streams")
    arrivals = stream_input(spark, data_dir, "review_arrivals")
    reviews.stream_weekly_sentiment(
        arrivals, _materialize_products(data), data.terms, target
    ).drain()
    return read_table(spark, f"{target}/{reviews.WEEKLY_SENTIMENT}")


def stream_complaint_bursts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Detect complaint bursts per product and return the alerts."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "streams")
    reviews.stream_complaint_bursts(
        stream_input(spark, data_dir, "review_arrivals"), data.terms, target
    ).drain()
    return read_table(spark, f"{target}/{reviews.COMPLAINT_BURSTS}")


def stream_listing_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track prices for every product that has ever been listed."""
    target = target or new_scratch_path(spark, "streams")
    pages.stream_listing_prices(
        stream_input(spark, data_dir, "snapshot_files"), target
    ).drain()
    return read_table(spark, f"{target}/{pages.LISTING_PRICES}")


def _materialize_products(data: Dataset) -> DataFrame:
    """Materialize the staged products so stream-static joins do not rescan the raw table in every micro-batch."""
    return materialize(stg_products(data.raw_reviews))
