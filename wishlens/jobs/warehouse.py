"""Warehouse build: three staging views, the star schema, four marts and their data quality checks."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wishlens.functions.brands import DIVISIONS
from wishlens.functions.fields import PRICE_TIERS, SENTIMENTS
from wishlens.operators import marts, staging, star
from wishlens.operators.quality import Check, Domain, Superset
from wishlens.rules import BrandRules, TermRules
from wishlens.scaling.parallel import run_in_parallel
from wishlens.sources.tables import StoredTable, read_table, register_views

VIEWS = ("stg_reviews", "stg_products", "stg_catalog")
TABLES = (
    "fct_reviews",
    "dim_products",
    "dim_brands",
    "whitespace_summary",
    "product_performance",
    "sentiment_over_time",
    "competitor_benchmarks",
)

# The stg_reviews view reads from the fact table, so their quality checks can share one scan.
SUPERSETS = {"stg_reviews": Superset(of="fct_reviews", own_rows="product_id IS NULL")}

# The focal brand is a small share of the market, and most queries on the fact table need only that partition.
_PARTITION_COLUMNS = {"fct_reviews": ["is_focal"]}

# Non-nullable columns of each relation, followed by the unique keys.
_REQUIRED_COLUMNS = {
    "stg_catalog": ("line_number", "source_name", "source_url", "content_text"),
    "stg_reviews": ("review_id", "product_id", "author_id", "rating"),
    "stg_products": ("product_id", "product_name", "price_tier"),
    "fct_reviews": (
        "review_id",
        "product_id",
        "author_id",
        "rating",
        "is_focal",
        "sentiment_bucket",
        "complaint_flag",
        "desire_flag",
    ),
    "dim_products": ("product_id", "product_name", "brand", "price_tier", "division"),
    "dim_brands": ("brand_id", "brand_name", "division"),
    "whitespace_summary": ("desire_category", "desire_count", "opportunity_score"),
    "product_performance": ("product_id", "product_name", "review_count", "avg_rating"),
    "sentiment_over_time": ("review_month", "review_count"),
    "competitor_benchmarks": ("brand_name", "is_focal", "review_count"),
}
_UNIQUE_KEYS = {
    "stg_reviews": "review_id",
    "stg_products": "product_id",
    "fct_reviews": "review_id",
    "dim_products": "product_id",
    "dim_brands": "brand_id",
    "whitespace_summary": "desire_category",
    "product_performance": "product_id",
    "sentiment_over_time": "review_month",
    "competitor_benchmarks": "brand_name",
}


def build_warehouse(
    raw_reviews: DataFrame,
    raw_catalog: DataFrame,
    terms: TermRules,
    brands: BrandRules,
    target: str,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Build all ten relations, register them as SQL views, and return them by name.

    Staging is computed once while building the tables. The staging views then read from those tables,
    so querying or validating a view does not deduplicate the whole raw table again.
    """
    review_stats = staging.compute_review_stats(raw_reviews)
    tables = build_tables(raw_reviews, terms, brands, target, run_id, review_stats)
    reviews_without_product = staging.stg_reviews_without_product(
        raw_reviews, review_stats
    )
    relations = {
        "stg_reviews": tables["fct_reviews"]
        .select(reviews_without_product.columns)
        .union(reviews_without_product),
        "stg_products": star.to_staged_products(tables["dim_products"]),
        "stg_catalog": staging.stg_catalog(raw_catalog),
        **tables,
    }
    register_views(relations)
    return relations


def build_tables(
    raw_reviews: DataFrame,
    terms: TermRules,
    brands: BrandRules,
    target: str,
    run_id: str | None = None,
    review_stats: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the fact, dimension and mart tables under ``target``, and return the written tables.

    Reviews are profiled, deduplicated and labelled once: the marts read the stored fact table without its text
    columns. Tables already written by ``run_id`` are skipped, so a retry resumes where the run stopped. Pass
    ``review_stats`` to reuse precomputed statistics.
    """
    if review_stats is None:
        review_stats = staging.compute_review_stats(raw_reviews)
    latest_products = staging.stg_products(raw_reviews, review_stats)
    tables = write_tables_concurrently(
        {"dim_products": star.dim_products(latest_products, brands)}, target, run_id
    )
    products = star.to_staged_products(tables["dim_products"])
    dependent_tables = {
        "fct_reviews": star.fct_reviews(
            staging.stg_reviews(raw_reviews, weights=review_stats),
            products,
            terms,
            brands,
        ),
        "dim_brands": star.dim_brands(products, brands),
    }
    tables |= write_tables_concurrently(dependent_tables, target, run_id)
    facts = tables["fct_reviews"]
    dim_products = tables["dim_products"]
    dim_brands = tables["dim_brands"]
    mart_tables = {
        "whitespace_summary": marts.whitespace_summary(facts),
        "product_performance": marts.product_performance(facts, dim_products),
        "sentiment_over_time": marts.sentiment_over_time(facts),
        "competitor_benchmarks": marts.competitor_benchmarks(
            facts, dim_products, dim_brands, brands
        ),
    }
    return tables | write_tables_concurrently(mart_tables, target, run_id)


def register_warehouse_views(
    spark: SparkSession, warehouse_path: str
) -> dict[str, DataFrame]:
    """Register the tables of an existing warehouse as SQL views, and return them by name.

    This is read-only and works in any session, without a server or metastore. Call it again to pick up a rebuild.
    """
    tables = {name: read_table(spark, f"{warehouse_path}/{name}") for name in TABLES}
    register_views(tables)
    return tables


def write_tables_concurrently(
    relations: Mapping[str, DataFrame], target: str, run_id: str | None = None
) -> dict[str, DataFrame]:
    """Overwrite independent tables in parallel and return the written tables."""
    spark = next(iter(relations.values())).sparkSession

    def overwrite_table(name: str) -> DataFrame:
        table = StoredTable(spark, f"{target}/{name}")
        if not table.written_by(run_id):
            table.replace(
                relations[name],
                partition_by=_PARTITION_COLUMNS.get(name, []),
                tag=run_id,
            )
        return table.read()

    return run_in_parallel(spark, relations, overwrite_table)


def build_inventory(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per warehouse relation with its layer, materialization and row count."""

    def describe_relation(name: str) -> DataFrame:
        layer, materialization = (
            ("staging", "view") if name in VIEWS else ("mart", "table")
        )
        return relations[name].agg(
            F.lit(name).alias("relation"),
            F.lit(layer).alias("layer"),
            F.lit(materialization).alias("materialized"),
            F.count("*").alias("row_count"),
        )

    return functools.reduce(DataFrame.unionByName, map(describe_relation, relations))


def build_quality_checks(terms: TermRules) -> list[Check]:
    """Return the data quality checks for the warehouse."""
    domains = {
        ("stg_products", "price_tier"): PRICE_TIERS,
        ("fct_reviews", "sentiment_bucket"): SENTIMENTS,
        ("fct_reviews", "desire_category"): tuple(terms.theme_terms),
        ("dim_products", "price_tier"): PRICE_TIERS,
        ("dim_products", "division"): DIVISIONS,
        ("dim_brands", "division"): DIVISIONS,
    }
    return [
        *(
            Check(relation, column, "not_null")
            for relation, columns in _REQUIRED_COLUMNS.items()
            for column in columns
        ),
        *(
            Check(relation, column, "unique")
            for relation, column in _UNIQUE_KEYS.items()
        ),
        *(
            Check(*column_ref, "accepted_values", domain=Domain(values))
            for column_ref, values in domains.items()
        ),
        Check(
            "fct_reviews",
            "product_id",
            "relationships",
            parent=("dim_products", "product_id"),
        ),
        Check(
            "dim_products",
            "brand",
            "relationships",
            parent=("dim_brands", "brand_name"),
        ),
    ]
