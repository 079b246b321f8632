"""Approximate queries with known error bounds: reach, audience overlap, price quantiles and ranking uncertainty."""

from pyspark.sql import DataFrame, SparkSession

from wishlens.learning import uncertainty
from wishlens.operators import insights, sketches
from wishlens.plans.dataset import Dataset
from wishlens.scaling.scratch import new_scratch_path
from wishlens.sources.tables import write_table


def approx_reviewer_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write ``reviewer_sketches`` and use it to estimate each brand's monthly and trailing-year distinct reviewers."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "sketches")
    sketch_table = write_table(
        sketches.reviewer_sketches(data.ratings(), data.products),
        f"{target}/reviewer_sketches",
    )
    return sketches.reviewer_reach(sketch_table)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for the products whose reviews mention each unmet need."""
    data = Dataset(spark, data_dir)
    return sketches.price_quantiles(data.market_facts(wishes_only=True), data.products)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reviewer overlap between the focal brand and its top competitors."""
    data = Dataset(spark, data_dir)
    peers = insights.focal_and_peers(data.rating_benchmarks())
    return sketches.audience_overlap(data.raw_reviews, data.products, peers)


def opportunity_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an interval for each theme's opportunity score and its probability of ranking first."""
    return uncertainty.opportunity_score_intervals(
        Dataset(spark, data_dir).focal_facts(wishes_only=True)
    )
