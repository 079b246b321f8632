"""Time series analysis. Rows are aggregated by day or month first, so the date range bounds every window's size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.fields import month_number, review_date
from wishlens.functions.rounding import percentage, rounded_ratio, widen_count
from wishlens.operators import marts
from wishlens.operators.staging import PRODUCT_DETAILS
from wishlens.scaling.ranking import ascending, first_per_group
from wishlens.scaling.scratch import materialize_with_totals

MONTHS_PER_YEAR = 12


def theme_monthly_trend(facts: DataFrame) -> DataFrame:
    """Compute the focal brand's trailing 12-month wish rate and its year-over-year change per theme and month."""
    counts, month_range = materialize_with_totals(
        marts.filter_focal_cohort(facts)
        .groupBy(marts.wish_theme().alias("desire_category"), marts.review_month())
        .count(),
        first=F.min("review_month"),
        last=F.max("review_month"),
    )
    months = F.sequence(
        F.lit(month_range["first"]).cast("date"),
        F.lit(month_range["last"]).cast("date"),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_spine = (
        counts.select("desire_category")
        .dropna()
        .distinct()
        .withColumn("review_month", F.explode(months))
    )
    monthly_totals = counts.groupBy("review_month").agg(F.sum("count").alias("reviews"))
    theme_window = Window.partitionBy("desire_category").orderBy("review_month")
    trailing_year_window = theme_window.rowsBetween(
        1 - MONTHS_PER_YEAR, Window.currentRow
    )
    return (
        month_spine.join(counts, ["desire_category", "review_month"], "left")
        .join(monthly_totals, "review_month", "left")
        .fillna(0)
        .select(
            "desire_category",
            "review_month",
            F.col("count").alias("desire_count"),
            F.sum("count").over(trailing_year_window).alias("desires_12m"),
            F.sum("reviews").over(trailing_year_window).alias("reviews_12m"),
        )
        .withColumn("rate_12m", percentage("desires_12m", "reviews_12m", 2))
        .withColumn(
            "rate_change",
            F.round(
                F.col("rate_12m")
                - F.lag("rate_12m", MONTHS_PER_YEAR).over(theme_window),
                2,
            ),
        )
    )


def complaint_spikes(
    facts: DataFrame,
    min_reviews: int = 10,
    min_complaints: int = 5,
    spike_factor: int = 2,
) -> DataFrame:
    """Find the months when a product's complaint rate was at least ``spike_factor`` times its prior 12-month rate."""
    complaint_theme = F.expr("IF(complaint_flag, desire_category, NULL) AS theme")
    monthly_counts = (
        facts.filter("review_date IS NOT NULL")
        .groupBy("product_id", marts.review_month(), complaint_theme)
        .agg(
            F.count("*").alias("reviews"),
            F.count_if("complaint_flag").alias("complaints"),
        )
        .groupBy("product_id", "review_month")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.sum("complaints").alias("complaint_count"),
            marts.most_frequent("theme", "complaints").alias("top_theme"),
        )
    )
    baseline_window = (
        Window.partitionBy("product_id")
        .orderBy(month_number("review_month"))
        .rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    with_baseline = monthly_counts.select(
        "product_id",
        "review_month",
        "review_count",
        "complaint_count",
        F.sum("review_count").over(baseline_window).alias("baseline_reviews"),
        F.sum("complaint_count").over(baseline_window).alias("baseline_complaints"),
        "top_theme",
    )
    scaled_baseline = widen_count("baseline_complaints") * F.col("review_count")
    return with_baseline.filter(
        (F.least("review_count", F.zeroifnull("baseline_reviews")) >= min_reviews)
        & (F.col("complaint_count") >= min_complaints)
        & (
            widen_count("complaint_count") * F.col("baseline_reviews")
            >= scaled_baseline * spike_factor
        )
    )


def product_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's name, brand and price, with ``valid_from`` and ``valid_to``."""
    dated_rows = raw.select(
        "product_id",
        *PRODUCT_DETAILS,
        review_date("submission_time").alias("valid_from"),
    )
    complete_rows = dated_rows.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in dated_rows.columns)
    )
    daily_snapshots = first_per_group(
        complete_rows, ["product_id", "valid_from"], ascending(*PRODUCT_DETAILS)
    )
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    attributes = F.struct(*PRODUCT_DETAILS)
    return (
        daily_snapshots.withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(product_window))
        )
        .filter("NOT unchanged")
        .select(
            "product_id",
            F.row_number().over(product_window).alias("version"),
            *PRODUCT_DETAILS,
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
        )
    )


def price_change_impact(
    history: DataFrame, facts: DataFrame, period_days: int = 90
) -> DataFrame:
    """Compare review count, average rating and complaint rate over ``period_days`` before and after each price change.

    The change date belongs to the after period. Periods are truncated at adjacent price changes, so each covers
    a single price. An empty period has 0 reviews and a null rating and complaint rate.
    """
    previous_price = F.lag("price_usd").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    changes = history.select(
        "product_id", "valid_from", previous_price, "price_usd"
    ).toDF("product_id", "day", "old_price", "new_price")
    lookback_window = Window.partitionBy("product_id").orderBy("day")
    lookahead_window = (
        Window.partitionBy("product_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    change_date = F.expr("IF(old_price IS NULL, NULL, day)")

    def build_period_metrics(period: str) -> list[Column]:
        totals = {
            name: F.expr(f"sum(IF(side = '{period}', {name}, NULL))")
            for name in marts.REVIEW_TOTALS
        }
        return [
            F.zeroifnull(totals["review_count"]).alias(f"reviews_{period}"),
            rounded_ratio(totals["rating_sum"], totals["rated"], 2).alias(
                f"rating_{period}"
            ),
            percentage(totals["complaint_count"], totals["review_count"]).alias(
                f"complaint_rate_{period}"
            ),
        ]

    price_aggregates = (
        F.expr(f"max(IF(side = 'after', {name}, NULL)) AS {name}")
        for name in ("old_price", "new_price")
    )
    return (
        facts.filter("review_date IS NOT NULL")
        .groupBy("product_id", F.col("review_date").alias("day"))
        .agg(*marts.review_totals())
        .join(
            changes.filter("old_price != new_price").dropna(),
            ["product_id", "day"],
            "full",
        )
        .withColumns(
            {
                "last_change": F.max(change_date).over(lookback_window),
                "next_change": F.min(change_date).over(lookahead_window),
            }
        )
        .selectExpr(
            "*",
            "stack(2, 'after', last_change, 'before', next_change) AS (side, changed_on)",
        )
        .filter(F.datediff("day", "changed_on").between(-period_days, period_days - 1))
        .groupBy("product_id", "changed_on")
        .agg(
            *price_aggregates,
            *build_period_metrics("before"),
            *build_period_metrics("after"),
        )
    )
