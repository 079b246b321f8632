"""Machine learning models trained on the reviews."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from wishlens.learning import (
    classifiers,
    clusters,
    forecast,
    ratings,
    suggestions,
    topics,
)
from wishlens.plans.dataset import Dataset
from wishlens.scaling.scratch import new_scratch_path
from wishlens.sources.tables import write_table


def cluster_desires(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group all wish reviews into 20 clusters by text and write cluster summaries to ``desire_clusters``."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "models")
    clustered = clusters.cluster_desires(
        data.market_facts(wishes_only=True), data.terms
    )
    write_table(clusters.describe_clusters(clustered), f"{target}/desire_clusters")
    return clustered.drop("words")


def learned_theme_labels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save ``theme_model``, then predict a theme for each wish review that matches no theme rule."""
    data = Dataset(spark, data_dir)
    target = target or new_scratch_path(spark, "models")
    return classifiers.train_and_label_themes(
        data.market_facts(wishes_only=True), data.terms, f"{target}/theme_model"
    )


def negative_review_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save the ``negative_model`` text classifier and predict P(negative) for each held-out review."""
    target = target or new_scratch_path(spark, "models")
    return classifiers.train_and_score_negative_reviews(
        Dataset(spark, data_dir).reviews(), f"{target}/negative_model"
    )


def theme_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each theme's effect on the star rating, controlling for other factors."""
    data = Dataset(spark, data_dir)
    return ratings.theme_rating_drivers(data.reviews(), data.terms)


def adjusted_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for reviewer bias."""
    return ratings.adjusted_product_ratings(Dataset(spark, data_dir).ratings())


def forecast_theme_demand(
    spark: SparkSession,
    data_dir: str,
    last_month: datetime.date = datetime.date(2025, 9, 1),
) -> DataFrame:
    """Forecast six months of market-wide wish counts per theme from the history up to ``last_month``."""
    return forecast.forecast_theme_demand(
        Dataset(spark, data_dir).market_facts(wishes_only=True), last_month
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from complaints, with each topic's terms and its weight per brand."""
    data = Dataset(spark, data_dir)
    return topics.complaint_topics(data.market_facts(), data.products)


def rule_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest misspellings and related words to add to each theme's terms."""
    data = Dataset(spark, data_dir)
    return suggestions.rule_term_suggestions(data.reviews(), data.terms)
