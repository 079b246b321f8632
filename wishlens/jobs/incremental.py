"""Incrementally update the staged reviews, products and monthly mart between full loads.

Each update writes only the changed rows and commits atomically. Stored rows track their version, so merges
are idempotent and do not depend on how arrivals are batched or ordered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wishlens.functions.brands import focal_flag
from wishlens.operators import marts, staging, star
from wishlens.operators.arrivals import ARRIVAL_ORDER, get_latest_versions, mark_changes
from wishlens.rules import BrandRules, TermRules
from wishlens.scaling.joins import split_by_bloom_filter
from wishlens.scaling.ranking import first_per_group
from wishlens.scaling.scratch import materialize, release
from wishlens.sources.tables import StoredTable, month_partition_expr, anti_join_keys

_HAS_ARRIVAL_ID = "arrival_id IS NOT NULL"


class ReviewTable:
    """Staged reviews with a fixed-width key, partitioned by month. A batch reads only the months it touches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def start(self, raw_reviews: DataFrame) -> DataFrame:
        """Overwrite the table with a full load and return the stored rows. Any arrival can supersede them."""
        null_arrival_cols = {
            "arrived_at": F.lit(None).cast("timestamp_ntz"),
            "arrival_id": F.lit(None).cast("bigint"),
        }
        keyed_reviews = staging.dedup_reviews_by_date(raw_reviews).select(
            "*", staging.review_key()
        )
        reviews = self._stage(keyed_reviews.withColumns(null_arrival_cols))
        self._table.replace(
            reviews,
            ["review_key", "review_date"],
            split_by=month_partition_expr("review_date"),
            laid_out=True,
        )
        return self._table.read()

    def merge(self, arrivals: DataFrame) -> None:
        """Upsert a batch of reviews, skipping those already stored at the same or a newer version."""
        latest = self._stage(get_latest_versions(arrivals))
        version = F.struct(*ARRIVAL_ORDER)
        existing = self._table.read(
            around=staging.cast_review_fields(arrivals), updated_or=_HAS_ARRIVAL_ID
        ).filter(_HAS_ARRIVAL_ID)
        candidates = latest.join(
            existing.select("review_key", version.alias("stored")), "review_key", "left"
        )
        self._table.upsert(
            candidates.filter(F.isnull("stored") | (version > F.col("stored"))).drop(
                "stored"
            )
        )

    def read(
        self, product_ids: DataFrame | None = None, months: DataFrame | None = None
    ) -> DataFrame:
        """Return the current reviews, optionally filtered by product or month."""
        month_filter = None if months is None else months.toDF("review_date")
        return self._table.read(product_ids, month_filter).select(
            *staging.STAGED_REVIEW_COLUMNS
        )

    def changes_since(self, full_load: DataFrame) -> DataFrame:
        """Return the current reviews with their ``change_type`` since ``full_load``, the last :meth:`start` result.

        Only incrementally merged rows are compared. The baseline rows they may have replaced are looked up once
        and reused, both for the comparison and to identify the untouched reviews.
        """
        key_cols = ["review_key"]
        upserted = materialize(self._table.read(updated_or=_HAS_ARRIVAL_ID))
        partition_filter = self._table.in_parts_of(upserted)
        pruned_load = full_load.filter(partition_filter)
        baseline = materialize(
            split_by_bloom_filter(pruned_load, upserted, key_cols)[0]
        )
        candidate_updates, inserts = split_by_bloom_filter(upserted, baseline, key_cols)
        compared = mark_changes(
            baseline.select(*key_cols, *staging.REVIEW_DETAILS),
            candidate_updates,
            key_cols,
        )
        unchanged = full_load.filter(~partition_filter).union(
            anti_join_keys(pruned_load, upserted.select(key_cols), baseline)
        )
        return (
            unchanged.withColumn("change_type", F.lit("unchanged"))
            .unionByName(compared)
            .unionByName(inserts.withColumn("change_type", F.lit("inserted")))
            .select(*staging.STAGED_REVIEW_COLUMNS, "change_type")
        )

    def _stage(self, reviews: DataFrame) -> DataFrame:
        return staging.cast_review_fields(reviews).select(
            "review_key", *staging.STAGED_REVIEW_COLUMNS, *ARRIVAL_ORDER
        )


class ProductTable:
    """Staged products, each versioned by the ``submission_time`` of its source review row."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def start(self, raw_reviews: DataFrame) -> None:
        """Overwrite the table with the products from a full load."""
        self._table.replace(
            staging.get_latest_product_details(raw_reviews), ["product_id"]
        )

    def merge(self, arrivals: DataFrame) -> None:
        """Insert new products and update those with a newer row in the batch. Stale rows are ignored."""
        self._table.upsert(self._combined(arrivals).filter("is_new").drop("is_new"))

    def preview(self, arrivals: DataFrame) -> DataFrame:
        """Return the products as they would be after :meth:`merge`, without updating the table."""
        return staging.with_price_tier(self._combined(arrivals))

    def read(self) -> DataFrame:
        """Return the current products."""
        return staging.with_price_tier(self._table.read())

    def _combined(self, arrivals: DataFrame) -> DataFrame:
        existing = self._table.read()
        incoming = arrivals.select(*existing.columns, F.lit(True).alias("is_new"))
        candidates = existing.withColumn("is_new", F.lit(False)).unionByName(incoming)
        return first_per_group(
            candidates, ["product_id"], [*staging.latest_first(), F.asc("is_new")]
        )


class MonthlySentiment:
    """The focal brand's monthly sentiment mart and its upstream review and product tables."""

    def __init__(
        self, spark: SparkSession, target: str, terms: TermRules, brands: BrandRules
    ):
        self.reviews = ReviewTable(spark, f"{target}/reviews")
        self.products = ProductTable(spark, f"{target}/products")
        self._mart = StoredTable(spark, f"{target}/monthly_sentiment")
        self._terms = terms
        self._brands = brands

    def exists(self) -> bool:
        """Return whether a full load has completed."""
        return self._mart.exists()

    def start(self, raw_reviews: DataFrame) -> None:
        """Overwrite all three tables from a full load."""
        self.reviews.start(raw_reviews)
        self.products.start(raw_reviews)
        self._mart.replace(
            self._summarize(self._focal_reviews(self.products.read())), ["review_month"]
        )

    def refresh(self, arrivals: DataFrame) -> None:
        """Merge a batch, recompute the affected months, and delete any months left empty.

        Products are written last so that a retry after an interrupted refresh can still detect which products
        move into or out of the focal brand.
        """
        self.reviews.merge(arrivals)
        products = materialize(self.products.preview(arrivals))
        months = materialize(self._affected_months(arrivals, products))
        self._mart.upsert(
            self._summarize(self._focal_reviews(products, months)), remove=months
        )
        self.products.merge(arrivals)
        release(products, months)

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._mart.read()

    def _affected_months(self, arrivals: DataFrame, products: DataFrame) -> DataFrame:
        """Return the months of the batch's focal reviews and of all reviews of products whose focal flag changes."""
        is_focal = F.coalesce(focal_flag("brand_name", self._brands), F.lit(False))
        previous_flags = self.products.read().select(
            "product_id", is_focal.alias("was_focal")
        )
        reclassified = products.join(previous_flags, "product_id").filter(
            is_focal != F.col("was_focal")
        )
        reclassified_ids = materialize(reclassified.select("product_id"))
        focal_arrivals = star.filter_focal_products(
            staging.cast_review_fields(arrivals), products, self._brands
        )
        months = focal_arrivals.select(marts.review_month())
        if not reclassified_ids.isEmpty():
            months = months.union(
                self.reviews.read(reclassified_ids).select(marts.review_month())
            )
        return months.dropna().distinct()

    def _focal_reviews(
        self, products: DataFrame, months: DataFrame | None = None
    ) -> DataFrame:
        focal_ids = star.focal_product_ids(products, self._brands)
        return self.reviews.read(focal_ids, months).withColumn("is_focal", F.lit(True))

    def _summarize(self, reviews: DataFrame) -> DataFrame:
        return marts.sentiment_over_time(star.label_reviews(reviews, self._terms))
