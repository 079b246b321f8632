"""The star schema: the review fact table and its product and brand dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.functions import signals
from wishlens.functions.brands import brand_division, focal_flag, product_division
from wishlens.functions.expressions import ColumnOrName, evaluate_once
from wishlens.functions.fields import sentiment_bucket
from wishlens.functions.terms import lowercase_once
from wishlens.rules import BrandRules, TermRules
from wishlens.scaling.joins import join_dimension


def dim_products(products: DataFrame, brands: BrandRules) -> DataFrame:
    """Build the product dimension from staged products."""
    return products.select(
        "product_id",
        "product_name",
        F.col("brand_name").alias("brand"),
        "price_usd",
        "price_tier",
        product_division("brand_name", brands).alias("division"),
    )


def to_staged_products(product_dim: DataFrame) -> DataFrame:
    """Convert the output of :func:`dim_products` back to the staged product schema."""
    return product_dim.drop("division").withColumnRenamed("brand", "brand_name")


def distinct_brands(products: DataFrame) -> DataFrame:
    """Return the distinct, unnormalized brand names of the staged products, including null."""
    return products.select("brand_name").distinct()


def dim_brands(products: DataFrame, brands: BrandRules) -> DataFrame:
    """Build the brand dimension: one row per distinct brand name, with its surrogate key and division."""
    return distinct_brands(products).select(
        F.md5("brand_name").alias("brand_id"),
        "brand_name",
        brand_division("brand_name", brands).alias("division"),
    )


def join_products(
    reviews: DataFrame, products: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Join the given product columns onto reviews. Reviews without a matching product are dropped."""
    return join_dimension(
        reviews, products.select("product_id", *columns), "product_id"
    )


def with_brand_key(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``brand_key``, the lowercased brand of the staged product. Reviews without a brand are dropped."""
    branded_products = products.filter("brand_name IS NOT NULL")
    return join_products(
        reviews, branded_products, F.lower("brand_name").alias("brand_key")
    )


def focal_product_ids(products: DataFrame, brands: BrandRules) -> DataFrame:
    """Return the ``product_id`` of each staged product of the focal brand."""
    return products.filter(focal_flag("brand_name", brands)).select("product_id")


def filter_focal_products(
    reviews: DataFrame, products: DataFrame, brands: BrandRules
) -> DataFrame:
    """Keep reviews of products that currently belong to the focal brand, regardless of the brand on the review row.

    Duplicates of a review share the same product, so this can run before deduplication.
    """
    return join_dimension(
        reviews, focal_product_ids(products, brands), "product_id", "left_semi"
    )


def filter_wishes(reviews: DataFrame, terms: TermRules) -> DataFrame:
    """Keep reviews that express a wish. Duplicates share the same text, so this can run before deduplication."""
    lowercased = reviews.withColumn("_text", lowercase_once("review_text"))
    return lowercased.filter(signals.desire_flag("_text", terms)).drop("_text")


def label_reviews(
    reviews: DataFrame, terms: TermRules, theme_if: str | None = None
) -> DataFrame:
    """Add sentiment, complaint, desire and theme labels to each row. Column pruning skips unused labels.

    The theme is by far the most expensive label. Queries that always read it should pass a SQL predicate such as
    ``desire_flag`` as ``theme_if``. Matching rows evaluate it exactly once, even if it is filtered on; others get null.
    """
    theme = signals.desire_category("_text", terms)
    label_columns = {
        "sentiment_bucket": sentiment_bucket("rating"),
        "complaint_flag": signals.complaint_flag("rating", "_text", terms),
        "desire_flag": signals.desire_flag("_text", terms),
    }
    return (
        reviews.withColumn("_text", lowercase_once("review_text"))
        .withColumns(label_columns)
        .withColumn(
            "desire_category",
            evaluate_once(F.when(F.expr(theme_if), theme)) if theme_if else theme,
        )
        .withColumn("desire_text", signals.desire_text("desire_flag", "review_text"))
        .drop("_text")
    )


def fct_reviews(
    reviews: DataFrame, products: DataFrame, terms: TermRules, brands: BrandRules
) -> DataFrame:
    """Build the fact table of labelled reviews that have a product. Filters on other columns run before labelling."""
    focal_flags = products.select(
        "product_id", focal_flag("brand_name", brands).alias("is_focal")
    )
    joined = join_dimension(reviews, focal_flags, "product_id", spread_by="review_id")
    return label_reviews(
        joined.select(*reviews.columns, "is_focal"), terms, theme_if="true"
    )
