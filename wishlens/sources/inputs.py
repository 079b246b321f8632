"""Schemas and readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

RAW_REVIEW_TYPES = {
    "author_id": "string",
    "rating": "int",
    "is_recommended": "string",
    "review_text": "string",
    "review_title": "string",
    "skin_tone": "string",
    "skin_type": "string",
    "product_id": "string",
    "product_name": "string",
    "brand_name": "string",
    "price_usd": "double",
    "submission_time": "string",
}
_RAW_REVIEW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RAW_REVIEW_TYPES.items()
)

SCHEMAS = {
    "raw_reviews": _RAW_REVIEW_SCHEMA,
    "review_arrivals": f"arrival_id bigint, arrived_at timestamp_ntz, {_RAW_REVIEW_SCHEMA}",
    "review_files": "file_name string, content string",
    "page_sources": "source string, url string, brand_name string",
    "snapshot_files": "file_name string, content string",
    "page_fetches": (
        "fetch_id bigint, source string, fetched_at timestamp_ntz, content string, error_message string"
    ),
    "raw_catalog": "line_number int, source string, url string, content string",
    "rule_terms": "rule_set string, label string, priority int, term string",
    "brand_rules": "spelling string, division string, is_focal boolean",
    "theme_concepts": (
        "desire_category string, product_name string, positioning string, consumer string, "
        "price_tier string, gap string"
    ),
    "curated_quotes": "desire_category string, quote_text string",
}

# Approximate micro-batch size when processing a backlog. This also bounds how much data a hot key can
# send to a single task.
BYTES_PER_BATCH = 16 * 2**30

# By default, a file stream ignores files more than a week older than the latest one, such as restored files.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream, so that each run processes only new files."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The streaming file source accepts a single file only through a glob, hence the braces.
    return reader.options(**MAX_FILE_AGE_OPTIONS).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
