"""The staging layer: reviews, products and catalog lines, deduplicated and typed."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, nested_literal
from wishlens.functions.fields import (
    RECOMMENDED_VALUES,
    month_number,
    parse_recommended,
    price_tier,
    review_date,
    surrogate_key,
)
from wishlens.functions.text import fingerprint
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import ascending, first_per_group
from wishlens.scaling.scratch import materialize
from wishlens.scaling.sizes import (
    fits_task,
    estimate_partitions,
    estimate_large_shuffle_partitions,
)

# The natural key of a review, and the columns that may differ between its duplicates.
REVIEW_KEY = ("author_id", "product_id", "submission_time", "review_text")
REVIEW_DETAILS = ("rating", "is_recommended", "review_title", "skin_tone", "skin_type")
PRODUCT_DETAILS = ("product_name", "brand_name", "price_usd")

STAGED_REVIEW_COLUMNS = (
    "review_id",
    "product_id",
    "author_id",
    "rating",
    "review_date",
    "is_recommended",
    "review_title",
    "review_text",
    "skin_tone",
    "skin_type",
)

# Skew threshold: the maximum number of duplicates of one review to shuffle into a single task.
MAX_COPIES = 10_000

# Estimated size of a review row in bytes, excluding its text.
_REVIEW_BYTES = 200

# Hash bucket counts for review sizes and products' latest months. They bound the data collected or broadcast.
NUM_REVIEW_BUCKETS = 2**12
PRODUCT_BUCKETS = 2**20


def compute_review_stats(raw: DataFrame) -> DataFrame | None:
    """Compute, in one scan, the statistics staging needs before sorting a large table. Return None for a small table.

    The result holds the size of each review hash bucket and the latest month of each product. A job that calls both
    :func:`stg_reviews` and :func:`stg_products` should pass it as ``weights``; otherwise each runs its own scan.
    """
    if fits_task(raw):
        return None
    null_product_aggregates = (
        F.expr("count_if(product_id IS NULL) AS rows_without_product"),
        F.expr(
            "sum(octet_length(review_text)) FILTER (WHERE product_id IS NULL) AS text_without_product"
        ),
    )
    return materialize(
        raw.withColumns({"bucket": _review_bucket(), "_month": _sortable_month()})
        .groupingSets([["bucket"], ["product_id"]], "bucket", "product_id")
        .agg(
            *_size_aggregates(),
            F.max("_month").alias("_month"),
            *null_product_aggregates,
        )
    )


def stg_reviews_without_product(
    raw: DataFrame, weights: DataFrame | None = None
) -> DataFrame:
    """Return the :func:`stg_reviews` rows with a null ``product_id``. ``weights`` are the full table's statistics."""
    if weights is not None:
        row_count = F.col("rows_without_product")
        size_bytes = F.zeroifnull("text_without_product") + row_count * _REVIEW_BYTES
        weights = weights.withColumns({"rows": row_count, "bytes": size_bytes})
    return stg_reviews(raw.filter("product_id IS NULL"), weights=weights)


def dedup_reviews(
    raw: DataFrame, max_copies: int = MAX_COPIES, weights: DataFrame | None = None
) -> DataFrame:
    """Deduplicate reviews deterministically, keeping the first row in ascending ``REVIEW_DETAILS`` order.

    For a large table, statistics are computed eagerly unless ``weights`` is given, and sorting runs in partitions of
    bounded size. Reviews with more than about ``max_copies`` duplicates are deduplicated before repartitioning.
    """
    reviews = raw.drop(*PRODUCT_DETAILS)
    return _keep_first_per_review(
        reviews
        if fits_task(raw)
        else _repartition_by_review(reviews, max_copies, weights)
    )


def dedup_reviews_by_date(raw: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Return the :func:`dedup_reviews` rows sorted by date, in bounded-size partitions that each cover a month range.

    Duplicates share a date, so the text is shuffled once for both steps. Statistics are computed eagerly in one
    scan. Reviews with more than about ``max_copies`` duplicates are deduplicated before repartitioning.
    """
    reviews = raw.drop(*PRODUCT_DETAILS).withColumn(
        "_date", review_date("submission_time")
    )
    month = F.zeroifnull(month_number("_date"))
    size_stats = (
        reviews.withColumns({"month": month, "bucket": _review_bucket()})
        .groupingSets([["month"], ["bucket"]], "month", "bucket")
        .agg(*_size_aggregates())
        .collect()
    )
    bytes_by_month = {
        stat.month: stat.bytes for stat in size_stats if stat.month is not None
    }
    bucket_counts = {
        stat.bucket: stat.rows for stat in size_stats if stat.bucket is not None
    }
    hashed = _dedup_skewed_buckets(reviews, bucket_counts, max_copies).withColumn(
        "_hash", F.xxhash64(*REVIEW_KEY)
    )
    partitioned = _repartition_by_month(hashed, month, bytes_by_month)
    # Including `_task` in the key tells Spark that duplicates are already co-located, avoiding another shuffle.
    dedup_key = ["_date", "_hash", *REVIEW_KEY, "_task"]
    return first_per_group(partitioned, dedup_key, ascending(*REVIEW_DETAILS)).drop(
        "_date", "_hash", "_task"
    )


def review_key() -> Column:
    """Build a 32-byte review key. Unlike ``review_id``, it distinguishes null from empty and keeps field boundaries."""
    return fingerprint(F.to_json(F.struct(*REVIEW_KEY))).alias("review_key")


def cast_review_fields(
    raw: DataFrame, truthy_values: Sequence[str] = RECOMMENDED_VALUES
) -> DataFrame:
    """Add ``review_id`` and ``review_date``, and parse ``is_recommended`` as a boolean."""
    return raw.withColumns(
        {
            "review_id": surrogate_key(*REVIEW_KEY),
            "review_date": review_date("submission_time"),
            "is_recommended": parse_recommended("is_recommended", truthy_values),
        }
    )


def stg_reviews(
    raw: DataFrame,
    truthy_values: Sequence[str] = RECOMMENDED_VALUES,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated, typed reviews with a surrogate key. For ``weights``, see :func:`compute_review_stats`."""
    return cast_review_fields(
        dedup_reviews(raw, weights=weights), truthy_values
    ).select(*STAGED_REVIEW_COLUMNS)


def stg_ratings(raw: DataFrame) -> DataFrame:
    """Return the :func:`stg_reviews` rows with only their keys, date and rating.

    Intended for jobs that never read the review text, which is replaced by a fingerprint before the shuffle.
    """
    keyed = raw.withColumns(
        {
            "review_id": surrogate_key(*REVIEW_KEY),
            "review_text": fingerprint("review_text"),
        }
    )
    return first_per_group(keyed, _review_dedup_key(), ascending("rating")).select(
        "review_id",
        "product_id",
        "author_id",
        "rating",
        review_date("submission_time").alias("review_date"),
    )


def latest_first() -> list[Column]:
    """Return the sort order for a product's rows: ``submission_time`` descending as text, then details ascending."""
    return [F.desc_nulls_last("submission_time"), *ascending(*PRODUCT_DETAILS)]


def get_latest_product_details(
    raw: DataFrame, weights: DataFrame | None = None
) -> DataFrame:
    """Return the name, brand, price and submission time from each product's latest review row."""
    product_rows = raw.select("product_id", *PRODUCT_DETAILS, "submission_time")
    return first_per_group(
        (
            product_rows
            if fits_task(raw)
            else _prefilter_latest_rows(product_rows, weights)
        ),
        ["product_id"],
        latest_first(),
    )


def with_price_tier(products: DataFrame) -> DataFrame:
    """Add ``price_tier`` to :func:`get_latest_product_details` rows and select the :func:`stg_products` columns."""
    return products.select(
        "product_id", *PRODUCT_DETAILS, price_tier("price_usd").alias("price_tier")
    )


def stg_products(raw: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Return each product's current name, brand, price and tier. For ``weights``, see :func:`compute_review_stats`."""
    return with_price_tier(get_latest_product_details(raw, weights))


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are null, empty or contain only spaces."""
    return lines.filter("trim(content) != ''")


def stg_catalog(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the non-blank lines of scraped pages, untrimmed, with their lengths and any ``extra_columns``."""
    return drop_blank_lines(lines).select(
        "line_number",
        F.col("source").alias("source_name"),
        F.col("url").alias("source_url"),
        F.col("content").alias("content_text"),
        F.length("content").cast("bigint").alias("content_length"),
        *extra_columns,
    )


def _keep_first_per_review(rows: DataFrame) -> DataFrame:
    return first_per_group(rows, _review_dedup_key(), ascending(*REVIEW_DETAILS))


def _repartition_by_review(
    rows: DataFrame, max_copies: int, weights: DataFrame | None
) -> DataFrame:
    """Repartition by review key to co-locate duplicates, deriving the partition count from the uncompressed size."""
    if weights is None:
        weights = rows.groupBy(_review_bucket().alias("bucket")).agg(
            *_size_aggregates()
        )
    else:
        weights = weights.filter("bucket IS NOT NULL")
    bucket_stats = weights.select("bucket", "rows", "bytes").collect()
    num_partitions = estimate_large_shuffle_partitions(
        rows.sparkSession, sum(stat.bytes for stat in bucket_stats)
    )
    return _dedup_skewed_buckets(
        rows, {stat.bucket: stat.rows for stat in bucket_stats}, max_copies
    ).repartition(num_partitions, *REVIEW_KEY)


def _repartition_by_month(
    rows: DataFrame, month: Column, bytes_by_month: Mapping[int, int]
) -> DataFrame:
    """Range-partition rows by month into evenly sized partitions, storing the partition ID in ``_task``.

    ``_hash`` sets a row's offset within its month, so a large month spans many partitions. ``repartitionByRange``
    would need an extra scan to find the partition boundaries.
    """
    months = sorted(bytes_by_month)
    *offsets, total_bytes = accumulate(
        (bytes_by_month[month_no] for month_no in months), initial=0
    )
    num_partitions = estimate_partitions(rows.sparkSession, total_bytes)
    month_offset = nested_literal(
        dict(zip(months, offsets)), "map<string,bigint>"
    ).cast("map<int,bigint>")[month]
    month_size = nested_literal(bytes_by_month, "map<string,bigint>").cast(
        "map<int,bigint>"
    )[month]
    partition_id = (month_offset + F.pmod("_hash", month_size)) / max(
        1, math.ceil(total_bytes / num_partitions)
    )
    return rows.withColumn("_task", partition_id.cast("int")).repartitionById(
        num_partitions, "_task"
    )


def _dedup_skewed_buckets(
    rows: DataFrame, bucket_counts: Mapping[int, int], max_copies: int
) -> DataFrame:
    """Deduplicate buckets that exceed the mean row count by more than ``max_copies``, leaving the rest unchanged."""
    mean_count = sum(bucket_counts.values()) / NUM_REVIEW_BUCKETS
    skewed_buckets = [
        bucket
        for bucket, count in bucket_counts.items()
        if count > mean_count + max_copies
    ]
    if not skewed_buckets:
        return rows
    is_skewed = _review_bucket().isin(skewed_buckets)
    return rows.filter(~is_skewed).unionByName(
        _keep_first_per_review(rows.filter(is_skewed))
    )


def _review_bucket() -> Column:
    return F.pmod(F.xxhash64(*REVIEW_KEY), F.lit(NUM_REVIEW_BUCKETS))


def _size_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's row count and estimated uncompressed size."""
    row_bytes = F.zeroifnull(F.octet_length("review_text")) + _REVIEW_BYTES
    return [F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")]


def _prefilter_latest_rows(rows: DataFrame, weights: DataFrame | None) -> DataFrame:
    """Drop rows that cannot be their product's latest, without sorting or shuffling them.

    Spark uses a sort aggregate for the max of a string, but not of a number. The timestamp's first seven bytes (the
    year and month of an ISO date) are therefore encoded as an order-preserving integer. Products that share a bucket
    use the earliest of their latest months as the cutoff.
    """
    month = _sortable_month()
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(PRODUCT_BUCKETS))
    if weights is None:
        latest_months = rows.groupBy("product_id").agg(F.max(month).alias("_month"))
    else:
        latest_months = weights.filter("bucket IS NULL")
    cutoffs = latest_months.groupBy(bucket.alias("_bucket")).agg(
        F.min("_month").alias("_since")
    )
    return rows.join(
        F.broadcast(cutoffs),
        (bucket == F.col("_bucket")) & (month >= F.col("_since")),
        "left_semi",
    )


def _sortable_month() -> Column:
    return F.expr(
        "zeroifnull(bigint(conv(hex(rpad(binary(submission_time), 7, X'00')), 16, 10)))"
    )


def _review_dedup_key() -> list[ColumnOrName]:
    """Return the review key prefixed with its hash, so most sort comparisons only need the hash."""
    return [F.xxhash64(*REVIEW_KEY), *REVIEW_KEY]
