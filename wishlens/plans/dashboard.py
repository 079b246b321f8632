"""Dashboard queries: headline KPIs, peer benchmarks, review evidence and the launch brief.

When ``warehouse`` is set to the path of a built warehouse, queries read its tables instead of the raw reviews.
"""

import functools

from pyspark.sql import DataFrame, SparkSession

from wishlens.jobs.dashboard import unpivot_panel, publish_extracts
from wishlens.jobs.warehouse import build_tables
from wishlens.operators import evidence, insights, marts
from wishlens.plans.dataset import Dataset, open_dataset
from wishlens.plans.warehouse import whitespace_summary
from wishlens.scaling.scratch import new_scratch_path


def headline_kpis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the focal brand's review count, rating and "one in N wants more" ratio."""
    return insights.headline_kpis(
        open_dataset(spark, data_dir, warehouse).focal_facts()
    )


def rating_distribution(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count the focal brand's reviews by star rating."""
    return insights.rating_distribution(
        open_dataset(spark, data_dir, warehouse).focal_ratings()
    )


def sentiment_breakdown(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate the focal brand's rated reviews by sentiment: positive, neutral or negative."""
    return insights.sentiment_breakdown(rating_distribution(spark, data_dir, warehouse))


def supported_months(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the months in which the focal brand has enough reviews to plot."""
    return insights.filter_months_by_volume(
        open_dataset(spark, data_dir, warehouse).months()
    )


def top_competitors(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return benchmarks for the top five competitors by review count."""
    return insights.top_competitors(
        open_dataset(spark, data_dir, warehouse).benchmarks()
    )


def peer_set(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank the focal brand and its top five competitors by rating and by complaints."""
    return insights.peer_set(open_dataset(spark, data_dir, warehouse).benchmarks())


def peer_rating_delta(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the rating difference between the focal brand and its top competitors."""
    return insights.peer_rating_delta(
        open_dataset(spark, data_dir, warehouse).rating_benchmarks()
    )


def top_volume_theme(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the unmet need with the highest review count."""
    return insights.top_volume_theme(open_dataset(spark, data_dir, warehouse).summary())


def most_frustrated_theme(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the unmet need with the lowest rating."""
    return insights.most_frustrated_theme(
        open_dataset(spark, data_dir, warehouse).summary()
    )


def theme_share_of_reviews(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each unmet need's share of the focal brand's wish reviews and of all its reviews."""
    facts = open_dataset(spark, data_dir, warehouse).focal_overview()
    shares = insights.theme_share_of_reviews(
        marts.whitespace_summary(facts), insights.headline_kpis(facts)
    )
    return shares.select(
        "desire_category", "desire_count", "pct_of_all_desires", "pct_of_reviews"
    )


def theme_rating_gap(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare each theme's rating with the brand's, and rank themes by volume, frustration and opportunity."""
    facts = open_dataset(spark, data_dir, warehouse).focal_overview()
    return insights.theme_rating_gap(
        marts.whitespace_summary(facts), insights.headline_kpis(facts)
    )


def product_gap_ranking(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank the focal products by whitespace score, overall and within their main theme."""
    return insights.product_gap_ranking(
        open_dataset(spark, data_dir, warehouse).product_performance()
    )


def demand_projection(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate buyers, first-year customers and revenue for a launch targeting each unmet need."""
    return insights.demand_projection(
        open_dataset(spark, data_dir, warehouse).summary()
    )


def desire_evidence(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return all focal-brand reviews that express a wish."""
    return open_dataset(spark, data_dir, warehouse).evidence()


def evidence_sample(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return a deterministic sample of 2,000 evidence reviews."""
    return evidence.evidence_sample(desire_evidence(spark, data_dir, warehouse))


def stratified_evidence_sample(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return a weighted random sample, stratified by theme and sentiment, for manual label validation."""
    return evidence.stratified_evidence_sample(
        desire_evidence(spark, data_dir, warehouse)
    )


def browse_theme(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return 50 evidence reviews per theme, formatted for display."""
    return evidence.preview_theme_reviews(desire_evidence(spark, data_dir, warehouse))


def best_quote(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the most relevant critical review for each theme."""
    data = open_dataset(spark, data_dir, warehouse)
    return evidence.best_quote(data.evidence(), data.terms)


def lowest_rated_quote(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the lowest-rated review for each theme."""
    return evidence.lowest_rated_quote(desire_evidence(spark, data_dir, warehouse))


def opportunity_brief(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build a launch brief for each unmet need: size, rating, product concept and a quote."""
    data = open_dataset(spark, data_dir, warehouse)
    facts = data.focal_overview()
    quotes = evidence.best_quote(
        evidence.desire_evidence(facts, data.products), data.terms
    )
    return evidence.opportunity_brief(
        marts.whitespace_summary(facts),
        insights.headline_kpis(facts),
        evidence.override_quotes(quotes, data.table("curated_quotes")),
        data.table("theme_concepts"),
    )


def dashboard_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the warehouse tables, publish the six dashboard extracts, and return a listing of the extracts."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "warehouse")
    build_tables(data.raw_reviews, data.terms, data.brands, target)
    return publish_extracts(spark, target, f"{target}/dashboard")


def serve_dashboard(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Unpivot the nine dashboard panels to one row per cell, building the warehouse first if none is given."""
    if warehouse is None:
        data, warehouse = Dataset(spark, data_dir), new_scratch_path(spark, "warehouse")
        build_tables(data.raw_reviews, data.terms, data.brands, warehouse)
    panel_keys = {
        headline_kpis: [],
        rating_distribution: ["rating"],
        sentiment_breakdown: ["sentiment"],
        supported_months: ["review_month"],
        whitespace_summary: ["desire_category"],
        browse_theme: ["desire_category", "review_rank"],
        peer_set: ["brand_name"],
        peer_rating_delta: [],
        opportunity_brief: ["desire_category"],
    }
    cells = (
        unpivot_panel(panel.__name__, panel(spark, data_dir, warehouse), key)
        for panel, key in panel_keys.items()
    )
    return functools.reduce(DataFrame.union, cells)
