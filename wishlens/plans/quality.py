"""Data quality checks, and audits of deduplication, brand spellings and the keyword rules."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wishlens.jobs.warehouse import SUPERSETS, build_warehouse, build_quality_checks
from wishlens.operators import audits, quality, staging
from wishlens.plans.dataset import Dataset
from wishlens.scaling.scratch import new_scratch_path
from wishlens.sources.inputs import read_input


def quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the warehouse and count the failures for each of its data quality checks."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "warehouse")
    relations = build_warehouse(
        data.raw_reviews, data.table("raw_catalog"), data.terms, data.brands, target
    )
    return quality.quality_report(
        relations, build_quality_checks(data.terms), SUPERSETS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged reviews with a null product ID, author ID or rating."""
    required_columns = ("product_id", "author_id", "rating")
    reviews = staging.stg_ratings(read_input(spark, data_dir, "raw_reviews"))
    return quality.check_not_null(
        reviews.select("review_id", *required_columns), *required_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ``review_id`` values in the staged reviews."""
    return quality.check_unique(
        staging.stg_ratings(read_input(spark, data_dir, "raw_reviews")), "review_id"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw ratings, skin types and recommendations outside their documented accepted values."""
    return quality.check_accepted_values(
        read_input(spark, data_dir, "raw_reviews"), quality.RAW_REVIEW_DOMAINS
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity from incoming reviews to products, and catalog lines and snapshots to sources."""
    data = Dataset(spark, data_dir)
    registry = data.table("page_sources")
    foreign_keys = {
        "review_arrivals": (
            data.table("review_arrivals"),
            "product_id",
            data.raw_reviews,
        ),
        "raw_catalog": (data.table("raw_catalog"), "source", registry),
        "snapshots": (data.snapshots(), "source", registry),
    }
    orphans = (
        quality.check_relationships(child, column, parent, column).select(
            F.lit(name).alias("child"), "*"
        )
        for name, (child, column, parent) in foreign_keys.items()
    )
    return functools.reduce(DataFrame.unionByName, orphans)


def review_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the raw reviews through to the unmet-needs summary."""
    data = Dataset(spark, data_dir)
    return audits.review_reconciliation(
        data.raw_reviews, data.products, data.terms, data.brands
    )


def duplicate_review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reviews with conflicting values."""
    return audits.duplicate_review_conflicts(read_input(spark, data_dir, "raw_reviews"))


def shared_review_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how deduplicating reviews across products changes the ranking of unmet needs."""
    return audits.shared_review_impact(
        Dataset(spark, data_dir).focal_facts(wishes_only=True)
    )


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands that appear under multiple spellings."""
    data = Dataset(spark, data_dir)
    return audits.brand_spelling_variants(
        data.ratings(), staging.stg_products(data.raw_reviews), data.brands
    )


def rule_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each classifier term matches, matches only inside other words, or is the sole match."""
    data = Dataset(spark, data_dir)
    return audits.rule_term_audit(data.reviews(), data.table("rule_terms"))


def matching_mode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the desire labels would change under two stricter match modes."""
    data = Dataset(spark, data_dir)
    return audits.matching_mode_impact(data.facts(), data.terms)
