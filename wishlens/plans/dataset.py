"""Access to a data directory's input tables and the derived relations shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wishlens.operators import evidence, marts, pages, staging, star
from wishlens.rules import MAX_RULES, BrandRules, TermRules
from wishlens.scaling.sizes import repartition_if_small, materialize_if_large
from wishlens.sources.inputs import read_input
from wishlens.sources.tables import read_table


class Dataset:
    """A data directory whose inputs are loaded lazily, once, on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def raw_reviews(self) -> DataFrame:
        """The raw review table."""
        return self.table("raw_reviews")

    @cached_property
    def terms(self) -> TermRules:
        """The keyword rules."""
        return TermRules.from_table(self.table("rule_terms"), self._max_rules())

    @cached_property
    def brands(self) -> BrandRules:
        """The brand rules."""
        return BrandRules.from_table(self.table("brand_rules"), self._max_rules())

    @cached_property
    def products(self) -> DataFrame:
        """The staged products, materialized for reuse across joins unless the raw table is small."""
        return materialize_if_large(staging.stg_products(self.raw_reviews))

    def reviews(self, wishes_only: bool = False) -> DataFrame:
        """Return the staged reviews that have a ``product_id`` and therefore appear in the fact table."""
        return self._stage(
            self.raw_reviews.filter("product_id IS NOT NULL"), wishes_only
        )

    def ratings(self) -> DataFrame:
        """Return the same rows as ``reviews`` without the text columns."""
        return staging.stg_ratings(self.raw_reviews.filter("product_id IS NOT NULL"))

    def facts(self) -> DataFrame:
        """Return the review fact table."""
        return star.fct_reviews(self.reviews(), self.products, self.terms, self.brands)

    def market_facts(
        self, wishes_only: bool = False, theme_if: str | None = None
    ) -> DataFrame:
        """Return the facts without ``is_focal``, avoiding the join to products."""
        return self._label(self.reviews(wishes_only), wishes_only, theme_if)

    def focal_ratings(self) -> DataFrame:
        """Return the focal brand's staged reviews without the text columns."""
        return staging.stg_ratings(self._focal_rows()).withColumn(
            "is_focal", F.lit(True)
        )

    def focal_facts(
        self, wishes_only: bool = False, theme_if: str | None = None
    ) -> DataFrame:
        """Return the focal brand's facts, filtering out other rows before the deduplication shuffle."""
        reviews = self._stage(self._focal_rows(), wishes_only).withColumn(
            "is_focal", F.lit(True)
        )
        return self._label(reviews, wishes_only, theme_if)

    def summary(self) -> DataFrame:
        """Summarize the focal brand's unmet needs by theme."""
        return marts.whitespace_summary(self.focal_facts(wishes_only=True))

    def months(self) -> DataFrame:
        """Return the focal brand's monthly sentiment mart."""
        return marts.sentiment_over_time(self.focal_facts())

    def product_performance(self) -> DataFrame:
        """Return the focal brand's product performance mart."""
        return marts.product_performance(self.focal_facts(), self.products)

    def focal_overview(self) -> DataFrame:
        """Return the focal facts with text and theme set only for wish reviews, materialized for reuse if large."""
        facts = self.focal_facts(theme_if="desire_flag").withColumn(
            "review_text", F.col("desire_text")
        )
        return materialize_if_large(
            facts.drop("desire_text", "review_title", "complaint_flag")
        )

    def evidence(self) -> DataFrame:
        """Return the focal brand's wish reviews with their product names."""
        return evidence.desire_evidence(
            self.focal_facts(wishes_only=True), self.products
        )

    def benchmarks(self) -> DataFrame:
        """Return the competitor benchmarks mart."""
        return self._benchmark(self.market_facts())

    def rating_benchmarks(self) -> DataFrame:
        """Return only the review count and rating benchmarks, which do not require review text."""
        placeholder_flags = dict.fromkeys(
            ["is_recommended", "desire_flag", "complaint_flag"], F.lit(False)
        )
        benchmarks = self._benchmark(self.ratings().withColumns(placeholder_flags))
        return benchmarks.select("brand_name", "is_focal", "review_count", "avg_rating")

    def snapshots(self) -> DataFrame:
        """Return the archived page snapshots."""
        return pages.snapshots_from_files(self.table("snapshot_files"))

    def spread_snapshots(self) -> DataFrame:
        """Return the snapshots, repartitioned if small so that queries parsing every page use all cores."""
        return pages.snapshots_from_files(
            repartition_if_small(self.table("snapshot_files"), "file_name")
        )

    def _max_rules(self) -> int:
        return int(self.spark.conf.get("spark.wishlens.maxRules", str(MAX_RULES)))

    def _benchmark(self, facts: DataFrame) -> DataFrame:
        products = star.dim_products(self.products, self.brands)
        brands = star.dim_brands(self.products, self.brands)
        return marts.competitor_benchmarks(facts, products, brands, self.brands)

    def _focal_rows(self) -> DataFrame:
        return star.filter_focal_products(self.raw_reviews, self.products, self.brands)

    def _stage(self, raw_reviews: DataFrame, wishes_only: bool) -> DataFrame:
        return staging.stg_reviews(
            star.filter_wishes(raw_reviews, self.terms) if wishes_only else raw_reviews
        )

    def _label(
        self, reviews: DataFrame, wishes_only: bool, theme_if: str | None
    ) -> DataFrame:
        return star.label_reviews(
            reviews, self.terms, "true" if wishes_only else theme_if
        )


class StoredDataset(Dataset):
    """A dataset that reads facts, products and marts from a built warehouse instead of relabelling reviews."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str):
        super().__init__(spark, data_dir)
        self._warehouse = warehouse

    @cached_property
    def products(self) -> DataFrame:
        return star.to_staged_products(self._stored("dim_products"))

    def facts(self) -> DataFrame:
        return self._stored("fct_reviews")

    def market_facts(
        self, wishes_only: bool = False, theme_if: str | None = None
    ) -> DataFrame:
        facts = self.facts().filter("desire_flag" if wishes_only else "true")
        return facts.withColumn(
            "desire_category",
            F.expr(f"IF({theme_if or 'true'}, desire_category, NULL)"),
        )

    def focal_facts(
        self, wishes_only: bool = False, theme_if: str | None = None
    ) -> DataFrame:
        return self.market_facts(wishes_only, theme_if).filter("is_focal")

    def focal_ratings(self) -> DataFrame:
        return self.focal_facts()

    def focal_overview(self) -> DataFrame:
        return self.focal_facts()

    def summary(self) -> DataFrame:
        return self._stored("whitespace_summary")

    def months(self) -> DataFrame:
        return self._stored("sentiment_over_time")

    def product_performance(self) -> DataFrame:
        return self._stored("product_performance")

    def benchmarks(self) -> DataFrame:
        return self._stored("competitor_benchmarks")

    def rating_benchmarks(self) -> DataFrame:
        return self.benchmarks()

    def _stored(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self._warehouse}/{name}")


def open_dataset(spark: SparkSession, data_dir: str, warehouse: str | None) -> Dataset:
    """Return a dataset for ``data_dir``, backed by the tables in ``warehouse`` if one is given."""
    return (
        StoredDataset(spark, data_dir, warehouse)
        if warehouse
        else Dataset(spark, data_dir)
    )
