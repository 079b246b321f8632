"""Incremental loads: write the last full load, merge the reviews that arrived since, and report the changes."""

from pyspark.sql import DataFrame, SparkSession

from wishlens.jobs.incremental import MonthlySentiment, ProductTable, ReviewTable
from wishlens.operators.arrivals import split_into_batches, mark_changes
from wishlens.plans.dataset import Dataset
from wishlens.scaling.scratch import new_scratch_path
from wishlens.sources.inputs import read_input


def merge_review_arrivals(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge new, redelivered and edited reviews into the staged reviews and report the changes."""
    table = ReviewTable(
        spark, f"{target or new_scratch_path(spark, 'incremental')}/reviews"
    )
    full_load = table.start(read_input(spark, data_dir, "raw_reviews"))
    for batch in split_into_batches(
        read_input(spark, data_dir, "review_arrivals"), batches
    ):
        table.merge(batch)
    return table.changes_since(full_load)


def upsert_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the staged products from incoming reviews and report the changes."""
    table = ProductTable(
        spark, f"{target or new_scratch_path(spark, 'incremental')}/products"
    )
    table.start(read_input(spark, data_dir, "raw_reviews"))
    before = table.read()
    table.merge(read_input(spark, data_dir, "review_arrivals"))
    return mark_changes(before, table.read(), ["product_id"])


def refresh_monthly_sentiment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the monthly sentiment mart with new, late-arriving and edited reviews and report the changes."""
    data = Dataset(spark, data_dir)
    mart = MonthlySentiment(
        spark, target or new_scratch_path(spark, "incremental"), data.terms, data.brands
    )
    mart.start(data.raw_reviews)
    before = mart.read()
    mart.refresh(data.table("review_arrivals"))
    return mark_changes(before, mart.read(), ["review_month"])
