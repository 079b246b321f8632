"""Queries on the brands' current product catalogs and how well they cover reviewer demand."""

from pyspark.sql import DataFrame, SparkSession

from wishlens.operators import catalog, insights, matching, staging, star
from wishlens.operators.listings import extract_listings, facet_counts
from wishlens.plans.dataset import Dataset
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.scratch import materialize


def price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focal brand's lowest and highest price per product category."""
    dataset = Dataset(spark, data_dir)
    return catalog.price_ladder(extract_listings(_focal_pages(dataset)), dataset.terms)


def catalog_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the focal brand's current products that address each unmet need."""
    dataset = Dataset(spark, data_dir)
    return catalog.catalog_gap(
        dataset.summary(), extract_listings(_focal_pages(dataset)), dataset.terms
    )


def competitive_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmet needs by consumer demand, dissatisfaction and coverage by the top competitors."""
    dataset = Dataset(spark, data_dir)
    peers = insights.top_competitors(dataset.rating_benchmarks())
    peer_pages = catalog.get_current_pages(
        dataset.snapshots(), catalog.peer_sources(dataset.table("page_sources"), peers)
    )
    return catalog.competitive_whitespace(
        dataset.summary(),
        extract_listings(_focal_pages(dataset)),
        extract_listings(peer_pages),
        dataset.terms,
    )


def ingredient_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ingredients requested in the focal brand's reviews with those offered on its pages."""
    dataset = Dataset(spark, data_dir)
    pages = _focal_pages(dataset)
    return catalog.ingredient_gap(
        dataset.focal_facts(wishes_only=True),
        extract_listings(pages),
        facet_counts(pages),
        dataset.terms,
    )


def flagship_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's ten most-reviewed current products, merged across sites."""
    return catalog.flagship_listings(
        extract_listings(_branded_pages(Dataset(spark, data_dir)))
    )


def match_listings_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scraped product name to the reviewed product with the most similar name."""
    dataset = Dataset(spark, data_dir)
    pages = catalog.get_source_snapshots(
        dataset.spread_snapshots(),
        catalog.branded_sources(dataset.table("page_sources")),
    )
    return matching.match_listings_to_products(
        extract_listings(pages), staging.stg_products(dataset.raw_reviews)
    )


def claim_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often products receive complaints about the themes their current listings claim to address."""
    dataset = Dataset(spark, data_dir)
    listings = materialize(extract_listings(_branded_pages(dataset)))
    matches = materialize(
        matching.match_listings_to_products(
            listings, staging.stg_products(dataset.raw_reviews)
        )
    )
    matched_reviews = join_dimension(
        dataset.raw_reviews,
        matches.select("product_id").distinct(),
        "product_id",
        "left_semi",
    )
    facts = star.label_reviews(staging.stg_reviews(matched_reviews), dataset.terms)
    return catalog.claim_complaints(listings, matches, facts, dataset.terms)


def _branded_pages(dataset: Dataset) -> DataFrame:
    return catalog.get_current_pages(
        dataset.snapshots(), catalog.branded_sources(dataset.table("page_sources"))
    )


def _focal_pages(dataset: Dataset) -> DataFrame:
    return catalog.get_current_pages(
        dataset.snapshots(),
        catalog.focal_sources(dataset.table("page_sources"), dataset.brands),
    )
