"""Operators for the page archive, which holds (source, snapshot_date, content) snapshots.

A source has at most one snapshot per day, so every per-source window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName
from wishlens.functions.text import parse_date, fingerprint, lines
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import first_per_group

SNAPSHOT_KEY = ("source", "snapshot_date")
MIN_PAGE_CHARS = 100

_FILE_NAME_PATTERN = r"(?s)\A(.+)-(\d{4}-\d{2}-\d{2})\.md\z"
_SITE_PATTERN = r"\A[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
_ERROR_HEADING_PATTERN = r"(?dim)^# .*(?:404|page not found|access denied)"


def snapshots_from_files(files: DataFrame) -> DataFrame:
    """Parse (file_name, content) rows into snapshots, dropping files that are empty or not named SOURCE-DATE.md."""
    return files.select(
        F.regexp_extract("file_name", _FILE_NAME_PATTERN, 1).alias("source"),
        parse_date(F.regexp_extract("file_name", _FILE_NAME_PATTERN, 2)).alias(
            "snapshot_date"
        ),
        "content",
    ).filter("snapshot_date IS NOT NULL AND content != ''")


def snapshot_file_name() -> Column:
    """Build a snapshot's file name in the form SOURCE-DATE.md."""
    return F.expr("concat(source, '-', snapshot_date, '.md')")


def is_error_page(content: ColumnOrName) -> Column:
    """Check whether a top-level heading indicates a not-found or access-denied error."""
    return F.rlike(content, F.lit(_ERROR_HEADING_PATTERN))


def drop_short_pages(pages: DataFrame, min_chars: int = MIN_PAGE_CHARS) -> DataFrame:
    """Drop pages whose content is null or shorter than ``min_chars``."""
    return pages.filter(F.length("content") >= min_chars)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each source."""
    return first_per_group(snapshots, ["source"], [F.desc("snapshot_date")])


def get_latest_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Convert a scraping run into snapshots, keeping the latest valid fetch per source and day."""
    valid_fetches = drop_short_pages(fetches.filter("error_message IS NULL"))
    with_date = valid_fetches.withColumn("snapshot_date", F.to_date("fetched_at"))
    latest_fetches = first_per_group(
        with_date, SNAPSHOT_KEY, [F.desc("fetched_at"), F.desc("fetch_id")]
    )
    return latest_fetches.select(*SNAPSHOT_KEY, "content", "fetch_id")


def skipped_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches that produced no snapshot, each with a ``reason``: failed, too_short or superseded."""
    reason = (
        F.when(F.isnotnull("error_message"), "failed")
        .when(F.length("content") >= MIN_PAGE_CHARS, "superseded")
        .otherwise("too_short")
    )
    with_reason = fetches.select(
        "fetch_id", "source", "fetched_at", reason.alias("reason"), "error_message"
    )
    return with_reason.join(
        get_latest_valid_fetches(fetches).select("fetch_id"), "fetch_id", "left_anti"
    )


def explode_lines(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per line, including blank lines, and add the URL from the registry."""
    return (
        _with_url(snapshots, registry)
        .select(*SNAPSHOT_KEY, "url", F.posexplode(lines("content")))
        .selectExpr(*SNAPSHOT_KEY, "pos + 1 AS line_number", "url", "col AS content")
    )


def snapshot_index(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each snapshot's file name, site, date and character count."""
    sizes = snapshots.select(
        *SNAPSHOT_KEY, F.length("content").cast("bigint").alias("n_chars")
    )
    site = F.nullif(F.regexp_extract(F.lower("url"), _SITE_PATTERN, 1), F.lit(""))
    return _with_url(sizes, registry).select(
        snapshot_file_name().alias("file_name"),
        *SNAPSHOT_KEY,
        site.alias("site"),
        "n_chars",
    )


def source_health(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Report error pages, content changes and the last valid snapshot date for each registered or archived source."""
    previous_fingerprint = F.lag("text_key").over(
        Window.partitionBy("source").orderBy("snapshot_date")
    )
    source_stats = (
        snapshots.select(
            *SNAPSHOT_KEY,
            fingerprint("content").alias("text_key"),
            is_error_page("content").alias("is_error"),
            (F.length("content") >= MIN_PAGE_CHARS).alias("has_substance"),
        )
        .withColumn("changed", F.col("text_key") != previous_fingerprint)
        .groupBy("source")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_if("is_error").alias("error_pages"),
            F.count_distinct("text_key").alias("distinct_contents"),
            F.count_if("changed").alias("changes"),
            F.max("snapshot_date").alias("last_date"),
            F.expr(
                "max(IF(has_substance AND NOT is_error, snapshot_date, NULL)) AS last_good_date"
            ),
        )
    )
    registered_sources = registry.select("source", F.lit(True).alias("registered"))
    return (
        registered_sources.join(source_stats, "source", "full").fillna(False).fillna(0)
    )


def _with_url(pages: DataFrame, registry: DataFrame) -> DataFrame:
    return join_dimension(pages, registry.select("source", "url"), "source", "left")
