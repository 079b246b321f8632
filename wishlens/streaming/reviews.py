"""Streaming jobs over review arrivals.

``products`` is always a static table of staged products, used to look up brands.
"""

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wishlens.functions.brands import focal_flag
from wishlens.functions.scores import avg_rating, rating_totals
from wishlens.operators import marts, star
from wishlens.operators.arrivals import ARRIVAL_ORDER, label_arrivals
from wishlens.operators.staging import review_key
from wishlens.rules import BrandRules, TermRules
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.scratch import materialize, release
from wishlens.sources.tables import StoredTable
from wishlens.streaming.sinks import (
    BucketedTable,
    Stream,
    append_to_parquet,
    apply_batches,
)

SIGNAL_LOG = "review_signals"
LIVE_WISHES = "live_wishes"
LIVE_MEMBERS = "live_theme_members"
LIVE_TOTALS = "live_theme_totals"
LIVE_SUMMARY = "live_whitespace_summary"
WEEKLY_SENTIMENT = "weekly_sentiment"
COMPLAINT_PERIODS = "complaint_periods"
COMPLAINT_BURSTS = "complaint_bursts"

_MEMBER_KEY_COLUMNS = ["desire_category", "kind", "member"]


def stream_review_signals(
    arrivals: DataFrame,
    products: DataFrame,
    terms: TermRules,
    brands: BrandRules,
    target: str,
) -> Stream:
    """Deduplicate and label arrivals, then append them to the ``review_signals`` Parquet directory."""
    signals = label_arrivals(_deduplicate_arrivals(arrivals), products, terms).select(
        "arrival_id",
        "review_id",
        "product_id",
        "brand_name",
        focal_flag("brand_name", brands).alias("is_focal"),
        "rating",
        "review_date",
        "sentiment_bucket",
        "complaint_flag",
        "desire_flag",
        "desire_category",
    )
    return append_to_parquet(signals, target, SIGNAL_LOG)


def stream_whitespace_summary(
    arrivals: DataFrame,
    products: DataFrame,
    terms: TermRules,
    brands: BrandRules,
    target: str,
) -> Stream:
    """Maintain the ``live_whitespace_summary`` table. An edited review replaces its previous version.

    The state holds the latest version of each themed wish that may be for a focal brand, without its text. The text
    and the product are part of the review key, so an edit cannot make an excluded review qualify.
    """
    version = F.struct(
        "author_id",
        "product_id",
        "rating",
        "sentiment_bucket",
        "desire_category",
        "is_focal",
    )
    non_focal_products = products.filter(~focal_flag("brand_name", brands)).select(
        "product_id"
    )
    focal_candidates = join_dimension(
        arrivals, non_focal_products, "product_id", "left_anti"
    )
    latest_wishes = (
        label_arrivals(star.filter_wishes(focal_candidates, terms), products, terms)
        .filter(f"product_id IS NOT NULL AND {marts.IS_THEMED_WISH}")
        .withColumn("is_focal", focal_flag("brand_name", brands))
        .groupBy(review_key())
        .agg(F.max_by(version, F.struct(*ARRIVAL_ORDER)).alias("latest"))
        .select("review_key", "latest.*")
    )
    return apply_batches(
        latest_wishes,
        target,
        LIVE_SUMMARY,
        _IncrementalSummaryUpdater(arrivals.sparkSession, target).update,
    )


def stream_weekly_sentiment(
    arrivals: DataFrame,
    products: DataFrame,
    terms: TermRules,
    target: str,
    late_after_days: int = 7,
) -> Stream:
    """Maintain the ``weekly_sentiment`` table. A late-arriving review updates the week in which it was written."""
    key_columns = ["brand_key", "week_start"]
    is_late = F.datediff(F.to_date("arrived_at"), "review_date") > late_after_days
    weekly_metrics = (
        label_arrivals(_deduplicate_arrivals(arrivals), products, terms)
        .filter("brand_name IS NOT NULL AND review_date IS NOT NULL")
        .groupBy(
            F.lower("brand_name").alias("brand_key"),
            F.date_sub("review_date", F.weekday("review_date")).alias("week_start"),
        )
        .agg(
            F.count("*").alias("arrival_count"),
            *rating_totals(),
            F.count_if("desire_flag").alias("desire_count"),
            F.count_if("complaint_flag").alias("complaint_count"),
            F.count_if(is_late).alias("late_count"),
        )
        .select(
            *key_columns,
            "arrival_count",
            avg_rating(),
            "desire_count",
            "complaint_count",
            "late_count",
        )
    )
    table = BucketedTable(
        arrivals.sparkSession, f"{target}/{WEEKLY_SENTIMENT}", key_columns
    )
    return apply_batches(weekly_metrics, target, WEEKLY_SENTIMENT, table.upsert)


def stream_complaint_bursts(
    arrivals: DataFrame,
    terms: TermRules,
    target: str,
    gap_hours: int = 72,
    min_complaints: int = 3,
) -> Stream:
    """Maintain the ``complaint_bursts`` alert table by sessionizing each product's complaints.

    The state counts complaints per product in tumbling windows (periods) of ``gap_hours``. All complaints in a period
    belong to one session, so sessions can be built from periods, which are few even for a hot key. Each
    micro-batch recomputes the sessions of the affected products, so a late complaint can merge two sessions.
    """
    period = F.expr(
        f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', arrived_at) DIV {gap_hours} AS period"
    )
    complaints = star.label_reviews(
        arrivals.filter("product_id IS NOT NULL"), terms
    ).filter("complaint_flag")
    period_metrics = (
        _deduplicate_arrivals(
            complaints.select("arrival_id", "arrived_at", "product_id", "rating")
        )
        .groupBy("product_id", period)
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            F.count("*").alias("complaint_count"),
            F.min("rating").alias("lowest_rating"),
        )
    )
    spark = arrivals.sparkSession
    product_key = ["product_id"]
    periods_table = BucketedTable(
        spark,
        f"{target}/{COMPLAINT_PERIODS}",
        [*product_key, "period"],
        bucket_by=product_key,
    )
    bursts_table = BucketedTable(spark, f"{target}/{COMPLAINT_BURSTS}", product_key)

    def upsert_batch(batch: DataFrame, tag: str) -> None:
        periods_table.upsert(batch, tag)
        sessions = _sessionize_periods(periods_table.rows_like(batch), gap_hours)
        # Sessions only grow, so a product with existing alerts always has new rows to overwrite them.
        bursts_table.upsert(
            sessions.filter(sessions.complaint_count >= min_complaints), tag
        )

    return apply_batches(period_metrics, target, COMPLAINT_BURSTS, upsert_batch)


class _IncrementalSummaryUpdater:
    """Apply each micro-batch's deltas to the per-theme totals, avoiding a scan of unchanged wishes.

    Distinct counts are kept exact by tracking the number of wishes per member (product or author) in each theme.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._wishes = BucketedTable(spark, f"{target}/{LIVE_WISHES}", ["review_key"])
        self._members = BucketedTable(
            spark, f"{target}/{LIVE_MEMBERS}", _MEMBER_KEY_COLUMNS
        )
        self._totals = StoredTable(spark, f"{target}/{LIVE_TOTALS}")
        self._summary = StoredTable(spark, f"{target}/{LIVE_SUMMARY}")

    def update(self, latest_wishes: DataFrame, tag: str) -> None:
        """Apply a micro-batch, writing downstream tables first so that a replay computes the same deltas."""
        retractions = self._wishes.rows_like(latest_wishes).withColumn(
            "sign", F.lit(-1)
        )
        wish_deltas = materialize(
            latest_wishes.withColumn("sign", F.lit(1))
            .unionByName(retractions)
            .filter("is_focal")
        )
        member_counts = materialize(self._recount_members(wish_deltas))
        if not self._totals.written_by(tag):
            self._totals.replace(self._new_totals(wish_deltas, member_counts), tag=tag)
        self._summary.replace(
            marts.sort_by_opportunity(
                marts.score_themes(self._totals.read().filter("desire_count > 0"))
            )
        )
        self._members.upsert(member_counts.drop("entered"), tag)
        self._wishes.upsert(latest_wishes, tag)
        release(wish_deltas, member_counts)

    def _recount_members(self, wish_deltas: DataFrame) -> DataFrame:
        """Recount ``wishes`` per affected member. ``entered`` is 1 if added to the theme, -1 if removed, else 0."""
        member_deltas = (
            wish_deltas.selectExpr(
                "*",
                "stack(2, 'product', product_id, 'author', author_id) AS (kind, member)",
            )
            .filter("member IS NOT NULL")
            .groupBy(*_MEMBER_KEY_COLUMNS)
            .agg(F.sum("sign").alias("wishes"))
        )
        return (
            member_deltas.join(
                self._members.rows_like(member_deltas).withColumnRenamed(
                    "wishes", "before"
                ),
                _MEMBER_KEY_COLUMNS,
                "left",
            )
            .withColumn("wishes", F.expr("zeroifnull(before) + wishes"))
            .selectExpr(
                *_MEMBER_KEY_COLUMNS,
                "wishes",
                "int(wishes > 0) - int(zeroifnull(before) > 0) AS entered",
            )
        )

    def _new_totals(
        self, wish_deltas: DataFrame, member_counts: DataFrame
    ) -> DataFrame:
        additive_deltas = wish_deltas.selectExpr(
            "desire_category",
            "sign AS desire_count",
            "sign * bigint(rating) AS rating_sum",
            "sign * int(rating IS NOT NULL) AS rated",
            "sign * int(sentiment_bucket = 'negative') AS negative_review_count",
        )
        distinct_count_deltas = member_counts.selectExpr(
            "desire_category",
            "IF(kind = 'product', entered, 0) AS product_count",
            "IF(kind = 'author', entered, 0) AS unique_reviewers",
        )
        dfs = [
            additive_deltas,
            distinct_count_deltas,
            *([self._totals.read()] if self._totals.exists() else []),
        ]
        combined = functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        return combined.groupBy("desire_category").agg(
            *(F.sum(column).alias(column) for column in combined.columns[1:])
        )


def _deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.dropDuplicates(["arrival_id"])


def _sessionize_periods(periods: DataFrame, gap_hours: int) -> DataFrame:
    product_window = Window.partitionBy("product_id").orderBy("period")
    session_cutoff = F.lag("ended_at").over(product_window) + F.lit(
        datetime.timedelta(hours=gap_hours)
    )
    return (
        periods.withColumn("opens_run", F.col("started_at") > session_cutoff)
        .withColumn("run", F.count_if("opens_run").over(product_window))
        .groupBy("product_id", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("complaint_count").alias("complaint_count"),
            F.min("lowest_rating").alias("lowest_rating"),
        )
        .drop("run")
    )
