"""Catalog gap analysis: compare the brands' current listings with what reviewers ask for."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions import signals
from wishlens.functions.brands import focal_flag
from wishlens.functions.expressions import ColumnOrName, literal_table
from wishlens.functions.terms import lowercase_once, matching_terms
from wishlens.operators.marts import filter_focal_cohort, rate
from wishlens.operators.pages import get_latest_snapshots
from wishlens.rules import BrandRules, TermRules
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import top_per_group

INGREDIENT_THEME = "Key Ingredients"


def branded_sources(registry: DataFrame) -> DataFrame:
    """Return (source, brand_key) for the registered pages that list a brand's products."""
    return registry.filter("brand_name IS NOT NULL").select(
        "source", F.lower("brand_name").alias("brand_key")
    )


def focal_sources(registry: DataFrame, brands: BrandRules) -> DataFrame:
    """Return :func:`branded_sources` filtered to the focal brand."""
    return branded_sources(registry.filter(focal_flag("brand_name", brands)))


def peer_sources(registry: DataFrame, peers: DataFrame) -> DataFrame:
    """Return :func:`branded_sources` filtered to the ``brand_name`` values in ``peers``."""
    peer_keys = peers.select(F.lower("brand_name").alias("brand_key"))
    return branded_sources(registry).join(peer_keys, "brand_key", "left_semi")


def get_source_snapshots(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Return all snapshots of the given sources, with their brands."""
    return join_dimension(snapshots, sources, "source")


def get_current_pages(snapshots: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the latest snapshot of each given source, with its brand. Older pages are never parsed."""
    return get_latest_snapshots(get_source_snapshots(snapshots, sources))


def price_ladder(listings: DataFrame, terms: TermRules) -> DataFrame:
    """Return the minimum price, maximum price and product count for each product category."""
    keyed = listings.withColumn("product_key", lowercase_once("name"))
    return keyed.groupBy(
        signals.product_category("product_key", terms).alias("category")
    ).agg(
        F.min("price_low").alias("min_price"),
        F.max("price_high").alias("max_price"),
        F.count_distinct("product_key").alias("product_count"),
    )


def flagship_listings(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each brand's most-reviewed products, with prices and claim aggregated across sources."""
    products = listings.groupBy("brand_key", F.lower("name").alias("product_key")).agg(
        F.max("review_count").alias("review_count"),
        F.min("price_low").alias("min_price"),
        F.max("price_high").alias("max_price"),
        F.min("claim").alias("claim"),
        F.count_distinct("source").alias("source_count"),
    )
    order = [F.desc("review_count"), F.asc("product_key")]
    ranked = top_per_group(
        products.filter("review_count IS NOT NULL"),
        ["brand_key"],
        order,
        top_n,
        "flagship_rank",
    )
    return ranked.select("brand_key", "flagship_rank", *products.columns[1:])


def theme_coverage(listings: DataFrame, terms: TermRules) -> DataFrame:
    """Count the ``brands`` and ``products`` that mention each theme in a listing's name or claim."""
    return (
        _explode_listing_themes(listings, terms)
        .groupBy("desire_category")
        .agg(
            F.count_distinct("brand_key").alias("brands"),
            F.count_distinct("brand_key", "product_key").alias("products"),
        )
    )


def catalog_gap(summary: DataFrame, listings: DataFrame, terms: TermRules) -> DataFrame:
    """Count the focal brand's listed products that address each unmet need, flagging zero counts as gaps."""
    return _with_catalog_products(summary, listings, terms).selectExpr(
        "desire_category",
        "desire_count",
        "opportunity_score",
        "catalog_products",
        "catalog_products = 0 AS is_gap",
    )


def competitive_whitespace(
    summary: DataFrame,
    focal_listings: DataFrame,
    peer_listings: DataFrame,
    terms: TermRules,
) -> DataFrame:
    """Rank unmet needs by most unique reviewers, lowest average rating and lowest competitor coverage."""

    def rank(order: Column) -> Column:
        return F.rank().over(Window.orderBy(order))

    peer_coverage = theme_coverage(peer_listings, terms).toDF(
        "desire_category", "peers_covering", "peer_products"
    )
    return (
        _with_catalog_products(summary, focal_listings, terms)
        .select("desire_category", "unique_reviewers", "avg_rating", "catalog_products")
        .join(peer_coverage, "desire_category", "left")
        .fillna(0, ["peers_covering", "peer_products"])
        .withColumns(
            {
                "demand_rank": rank(F.desc("unique_reviewers")),
                "frustration_rank": rank(F.asc_nulls_last("avg_rating")),
                "coverage_rank": rank(F.asc("peers_covering")),
            }
        )
    )


def ingredient_gap(
    facts: DataFrame,
    listings: DataFrame,
    facets: DataFrame,
    terms: TermRules,
    theme: str = INGREDIENT_THEME,
) -> DataFrame:
    """Count the focal desire mentions, listed products and facet SKUs for each ingredient."""
    ingredients = terms.theme_terms.get(theme, ())

    def agg_by_term(texts: DataFrame, agg_expr: Column) -> DataFrame:
        ingredient = F.explode(matching_terms("text", ingredients, terms.mode))
        return (
            texts.withColumn("ingredient", ingredient)
            .groupBy("ingredient")
            .agg(agg_expr)
        )

    mentions = agg_by_term(
        _with_text(filter_focal_cohort(facts), "desire_text"),
        F.count("*").alias("desire_mentions"),
    )
    product_counts = agg_by_term(
        _listing_texts(listings),
        F.count_distinct("product_key").alias("listed_products"),
    )
    sku_counts = agg_by_term(
        _with_text(facets, "facet"), F.max("sku_count").alias("facet_skus")
    )
    return (
        literal_table(
            facts.sparkSession,
            ({"ingredient": name} for name in ingredients),
            "ingredient string",
        )
        .join(mentions, "ingredient", "left")
        .join(product_counts, "ingredient", "left")
        .join(sku_counts, "ingredient", "left")
        .fillna(0)
    )


def claim_complaints(
    listings: DataFrame, matches: DataFrame, facts: DataFrame, terms: TermRules
) -> DataFrame:
    """Count complaints about the themes that each product's listings claim to address.

    Returns one row per reviewed product and claimed theme. ``matches`` maps listings to products.
    A need covered by the catalog is still unmet if the products covering it receive these complaints.
    """
    product_lookup = matches.selectExpr(
        "brand_key", "listing_name AS product_key", "product_id"
    )
    claims = (
        _explode_listing_themes(listings, terms)
        .groupBy("brand_key", "product_key", "desire_category")
        .agg(F.min("wording").alias("wording"))
        .join(product_lookup, ["brand_key", "product_key"])
        .groupBy("product_id", "brand_key", "desire_category")
        .agg(F.min("wording").alias("promise"))
    )
    complaint_text = F.expr("IF(complaint_flag, review_text, NULL)")
    review_counts = (
        _with_text(facts, complaint_text)
        .groupBy("product_id", signals.mentioned_themes("text", terms).alias("themes"))
        .count()
    )
    return (
        claims.join(review_counts, "product_id")
        .groupBy(*claims.columns)
        .agg(
            F.sum("count").alias("review_count"),
            F.expr(
                "sum(IF(array_contains(themes, desire_category), count, 0)) AS theme_complaints"
            ),
        )
        .select("*", rate("theme_complaints", "theme_complaint_rate"))
    )


def _explode_listing_themes(listings: DataFrame, terms: TermRules) -> DataFrame:
    return _listing_texts(listings).withColumn(
        "desire_category", F.explode(signals.mentioned_themes("text", terms))
    )


def _with_catalog_products(
    summary: DataFrame, listings: DataFrame, terms: TermRules
) -> DataFrame:
    # Use a constant key so that all spellings of the focal brand count as one brand.
    coverage = theme_coverage(listings.withColumn("brand_key", F.lit("focal")), terms)
    counts = coverage.select(
        "desire_category", F.col("products").alias("catalog_products")
    )
    return summary.join(counts, "desire_category", "left").fillna(
        0, ["catalog_products"]
    )


def _with_text(df: DataFrame, column: ColumnOrName) -> DataFrame:
    return df.withColumn("text", lowercase_once(column))


def _listing_texts(listings: DataFrame) -> DataFrame:
    """Explode each listing's name and claim into separate rows so that a term cannot match across both."""
    exploded = listings.selectExpr(
        "*", "lower(name) AS product_key", "explode(array(name, claim)) AS wording"
    )
    return _with_text(exploded, "wording")
