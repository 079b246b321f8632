"""Market analysis queries: competitor brands, segments, trends, phrases and reviewer switching."""

from pyspark.sql import DataFrame, SparkSession

from wishlens.functions.brands import focal_flag
from wishlens.operators import journeys, lines, market, phrases, staging, star, trends
from wishlens.plans.dataset import Dataset
from wishlens.sources.inputs import read_input


def all_brand_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each brand's unmet needs and compare them with the overall market."""
    data = Dataset(spark, data_dir)
    return market.all_brand_whitespace(
        data.market_facts(wishes_only=True), data.products
    )


def merged_brand_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand benchmarks, grouping brands case-insensitively and ignoring missing recommendations."""
    data = Dataset(spark, data_dir)
    products = staging.stg_products(data.raw_reviews)
    return market.merged_brand_benchmarks(
        data.raw_reviews, products, data.terms, data.brands
    )


def category_unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unmet demand by product category and price tier, with subtotals."""
    data = Dataset(spark, data_dir)
    facts = data.market_facts(theme_if="desire_flag")
    products = staging.stg_products(data.raw_reviews)
    return market.category_unmet_demand(facts, products, data.terms, data.brands)


def skin_segment_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the focal brand's unmet needs by skin type and tone."""
    return market.skin_segment_needs(
        Dataset(spark, data_dir).focal_facts(theme_if="desire_flag")
    )


def theme_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute theme co-occurrence at the review and reviewer level."""
    data = Dataset(spark, data_dir)
    return market.theme_cooccurrence(data.market_facts(wishes_only=True), data.terms)


def theme_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each unmet need by month, with its trailing-year rate and the change in that rate."""
    return trends.theme_monthly_trend(
        Dataset(spark, data_dir).focal_facts(theme_if="desire_flag")
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a product's complaint rate is at least double its rate over the previous year."""
    return trends.complaint_spikes(
        Dataset(spark, data_dir).market_facts(theme_if="complaint_flag")
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each product's name, brand and price."""
    return trends.product_history(read_input(spark, data_dir, "raw_reviews"))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings and complaints in windows of up to 90 days before and after each product price change."""
    data = Dataset(spark, data_dir)
    return trends.price_change_impact(
        trends.product_history(data.raw_reviews), data.market_facts()
    )


def product_line_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each brand's named product lines by their fit for a launch targeting each unmet need."""
    data = Dataset(spark, data_dir)
    product_lines = lines.product_lines(data.products, data.terms)
    return lines.product_line_needs(
        data.market_facts(theme_if="desire_flag"), product_lines, data.brands
    )


def wish_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sentences that express a wish, with their sentence-level and review-level themes."""
    data = Dataset(spark, data_dir)
    wishes = star.fct_reviews(
        data.reviews(wishes_only=True), data.products, data.terms, data.brands
    )
    return phrases.wish_sentences(wishes, data.terms)


def unthemed_wish_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phrases characteristic of wish reviews that match no theme."""
    return phrases.unthemed_wish_phrases(
        Dataset(spark, data_dir).market_facts(wishes_only=True)
    )


def frequent_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the word trigrams that occur in at least 1% of complaints."""
    return phrases.frequent_complaint_phrases(Dataset(spark, data_dir).market_facts())


def complaint_defections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the competitors that reviewers switch to after complaining about the focal brand."""
    data = Dataset(spark, data_dir)
    rival_products = data.products.filter(~focal_flag("brand_name", data.brands))
    return journeys.complaint_defections(
        data.focal_facts(theme_if="complaint_flag"), data.ratings(), rival_products
    )


def product_switching_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products as destinations for reviewers switching to a product they rate higher."""
    return journeys.product_switching_rank(Dataset(spark, data_dir).ratings())


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share reviews into families."""
    return journeys.product_families(read_input(spark, data_dir, "raw_reviews"))
