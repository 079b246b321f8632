"""Weekly end-to-end pipeline, from review exports to ranked unmet needs."""

from pyspark.sql import DataFrame

from wishlens.jobs.ingest import load_review_files
from wishlens.jobs.warehouse import (
    build_warehouse,
    build_quality_checks,
    write_tables_concurrently,
)
from wishlens.operators.marts import with_opportunity_rank
from wishlens.operators.quality import quality_report
from wishlens.rules import BrandRules, TermRules


def weekly_refresh(
    review_folder: str,
    raw_catalog: DataFrame,
    terms: TermRules,
    brands: BrandRules,
    target: str,
    run_id: str | None = None,
) -> DataFrame:
    """Load the exports, rebuild the warehouse under ``target``, run quality checks, and return the ranked summary.

    Failed checks are recorded in the ``quality_report`` table and do not fail the run. Each table is overwritten
    atomically, so an interrupted run is safe to retry. Reusing a ``run_id``, such as the week's date, skips
    the tables already written; a new or omitted ``run_id`` overwrites them all.
    """
    raw_reviews = load_review_files(
        raw_catalog.sparkSession, review_folder, target, run_id
    )
    relations = build_warehouse(raw_reviews, raw_catalog, terms, brands, target, run_id)
    write_tables_concurrently(
        {"quality_report": quality_report(relations, build_quality_checks(terms))},
        target,
        run_id,
    )
    return with_opportunity_rank(relations["whitespace_summary"])
