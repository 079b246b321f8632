"""Warehouse queries: staging, the star schema and the marts."""

from pyspark.sql import DataFrame, SparkSession

from wishlens.jobs import warehouse as jobs
from wishlens.operators import quality, staging, star
from wishlens.plans.dataset import Dataset, open_dataset
from wishlens.scaling.scratch import new_scratch_path
from wishlens.sources.inputs import read_input


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw reviews, add a review key and cast column types."""
    return staging.stg_reviews(read_input(spark, data_dir, "raw_reviews"))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's name, brand, price and price tier as of its latest review."""
    return staging.stg_products(read_input(spark, data_dir, "raw_reviews"))


def stg_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines of scraped catalog pages."""
    return staging.stg_catalog(read_input(spark, data_dir, "raw_catalog"))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension."""
    return star.dim_products(
        stg_products(spark, data_dir), Dataset(spark, data_dir).brands
    )


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the brand dimension."""
    return star.dim_brands(
        stg_products(spark, data_dir), Dataset(spark, data_dir).brands
    )


def fct_reviews(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the review fact table, with focal brand, sentiment, complaint, wish and theme labels."""
    return open_dataset(spark, data_dir, warehouse).facts()


def whitespace_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the focal brand's unmet needs, scored by volume and dissatisfaction."""
    return open_dataset(spark, data_dir, warehouse).summary()


def product_performance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return volume, satisfaction, wish and complaint metrics for each focal product."""
    return open_dataset(spark, data_dir, warehouse).product_performance()


def sentiment_over_time(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the focal brand's monthly volume, rating, sentiment and wish metrics."""
    return open_dataset(spark, data_dir, warehouse).months()


def competitor_benchmarks(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return rating, recommendation, wish and complaint metrics for each brand with enough reviews."""
    return open_dataset(spark, data_dir, warehouse).benchmarks()


def build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the warehouse views and tables in one run, and list them with their sizes."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "warehouse")
    relations = jobs.build_warehouse(
        data.raw_reviews, data.table("raw_catalog"), data.terms, data.brands, target
    )
    return jobs.build_inventory(relations)


def open_warehouse(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Profile every warehouse column from a new Spark session, building the warehouse first if none is given."""
    if warehouse is None:
        data, warehouse = Dataset(spark, data_dir), new_scratch_path(spark, "warehouse")
        jobs.build_tables(data.raw_reviews, data.terms, data.brands, warehouse)
    session = spark.newSession()
    return quality.profile_columns(
        {
            name: session.table(name)
            for name in jobs.register_warehouse_views(session, warehouse)
        }
    )
