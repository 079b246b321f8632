"""Forecast monthly desire counts per theme."""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wishlens.operators import marts
from wishlens.scaling.scratch import materialize

MONTHS_PER_YEAR = 12

# Pseudocount for additive smoothing, which shrinks growth rates and seasonal indices towards 1.
PRIOR_DESIRE_COUNT = 20


def forecast_theme_demand(
    facts: DataFrame,
    last_month: datetime.date,
    horizon: int = 6,
    half_life: float = MONTHS_PER_YEAR,
) -> DataFrame:
    """Forecast desire counts per theme for ``horizon`` months after ``last_month``, with actuals where available.

    The forecast is theme level * market growth * the theme's monthly seasonal index. Growth is measured year
    over year and pooled across themes to stabilize low-volume ones. The model is fitted on every month up to
    and including ``last_month``, with exponentially decaying weights that halve every ``half_life`` months.
    """
    cutoff = F.lit(last_month.replace(day=1))
    monthly_counts = materialize(
        facts.filter(f"{marts.IS_THEMED_WISH} AND review_date IS NOT NULL")
        .groupBy("desire_category", marts.review_month())
        .agg(F.count("*").alias("actual_count"))
    )
    market_window = Window.partitionBy()
    theme_window = Window.partitionBy("desire_category")
    season_window = Window.partitionBy("desire_category", F.month("review_month"))
    # One row per theme and month, starting at the first month with data. `step` is the month offset from the cutoff.
    date_spine = (
        monthly_counts.filter(F.col("review_month") <= cutoff)
        .groupBy("desire_category")
        .agg(F.min("review_month").alias("first_month"))
        .withColumn("first_month", F.min("first_month").over(market_window))
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    F.months_between("first_month", cutoff).cast("int"), F.lit(horizon)
                )
            ),
        )
        .withColumn("review_month", F.add_months(cutoff, "step"))
        .withColumn("weight", F.expr(f"IF(step <= 0, pow(2, step / {half_life}), 0)"))
    )
    prior_year_count = F.lag("seen", MONTHS_PER_YEAR).over(theme_window.orderBy("step"))
    time_series = (
        date_spine.join(monthly_counts, ["desire_category", "review_month"], "left")
        .fillna(0, ["actual_count"])
        .withColumn("seen", F.expr("IF(step <= 0, actual_count, 0)"))
        .withColumn(
            "year_ago",
            F.when(F.col("step").between(1 - MONTHS_PER_YEAR, 0), prior_year_count),
        )
    )
    yoy_growth = _smoothed_ratio(
        "IF(year_ago IS NULL, 0, seen)", "year_ago", market_window
    )
    observed_sum, trend_sum = (
        F.sum(F.col("weight") * F.col(name)).over(theme_window)
        for name in ("seen", "trend")
    )
    level = F.zeroifnull(F.try_divide(observed_sum, trend_sum))
    return (
        time_series.withColumn(
            "years_back", F.expr(f"greatest(-step, 0) DIV {MONTHS_PER_YEAR}")
        )
        .withColumn(
            "slope",
            F.pow(yoy_growth, F.col("step") / MONTHS_PER_YEAR + F.col("years_back")),
        )
        .withColumn("trend", F.col("slope") * _year_scale())
        .withColumn("expected", F.col("trend") * level)
        .withColumn(
            "forecast",
            F.col("expected")
            * _smoothed_ratio("weight * seen", "weight * expected", season_window),
        )
        .filter("step > 0")
        .select("desire_category", "review_month", "actual_count", "forecast")
    )


def _year_scale() -> Column:
    """Return the factor that scales ``slope`` to each past year's volume, to avoid backcasting current growth."""
    year_window = Window.partitionBy("years_back")
    return F.sum("seen").over(year_window) / F.sum(
        F.expr("IF(step <= 0, slope, 0)")
    ).over(year_window)


def _smoothed_ratio(observed: str, expected: str, window: WindowSpec) -> Column:
    def smoothed_sum(expression: str) -> Column:
        return F.zeroifnull(F.sum(F.expr(expression)).over(window)) + PRIOR_DESIRE_COUNT

    return smoothed_sum(observed) / smoothed_sum(expected)
