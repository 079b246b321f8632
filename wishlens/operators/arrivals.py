"""Incremental review feed. Delivery is at least once, may be out of order, and may include edits."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.operators.staging import cast_review_fields, review_key
from wishlens.operators.star import label_reviews
from wishlens.rules import TermRules
from wishlens.scaling.joins import join_dimension, join_null_safe
from wishlens.scaling.ranking import first_per_group

# Columns that order the versions of a review; greater values mean a later version.
ARRIVAL_ORDER = ("arrived_at", "arrival_id")


def get_latest_versions(arrivals: DataFrame) -> DataFrame:
    """Return the latest version of each review, with its ``review_key``."""
    return first_per_group(
        arrivals.select("*", review_key()),
        ["review_key"],
        [F.desc(name) for name in ARRIVAL_ORDER],
    )


def label_arrivals(
    arrivals: DataFrame, products: DataFrame, terms: TermRules
) -> DataFrame:
    """Add keys, cast fields and label incoming reviews. Supports batch and streaming DataFrames.

    ``brand_name`` comes from the staged product, falling back to the incoming record's value.
    """
    brands = products.select("product_id", F.col("brand_name").alias("_known_brand"))
    enriched = join_dimension(arrivals, brands, "product_id", "left").withColumn(
        "brand_name", F.coalesce("_known_brand", "brand_name")
    )
    return label_reviews(cast_review_fields(enriched.drop("_known_brand")), terms)


def split_into_batches(arrivals: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog into at most ``num_batches`` batches of similar size by ``arrival_id`` range."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = (
        arrivals.agg(F.percentile_approx("arrival_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [arrivals]
    arrival_id = F.col("arrival_id")
    middle_ranges = [
        (arrival_id > low) & (arrival_id <= high) for low, high in pairwise(bounds)
    ]
    return [
        arrivals.filter(cond)
        for cond in (arrival_id <= bounds[0], *middle_ranges, arrival_id > bounds[-1])
    ]


def mark_changes(
    before: DataFrame, after: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add ``change_type`` (inserted, updated or unchanged) to ``after``, comparing the columns of ``before``."""
    values = F.struct(*(name for name in before.columns if name not in key_columns))
    joined = join_null_safe(
        after, before.select(*key_columns, values.alias("_before")), key_columns, "left"
    )
    change_type = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == values, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("change_type", change_type).drop("_before")
