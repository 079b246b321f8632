"""Bootstrap uncertainty estimates for the ranking of unmet needs."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.scores import TOP_RATING
from wishlens.operators.marts import filter_focal_cohort

RESAMPLES_PER_BLOCK = 500


def opportunity_score_intervals(
    facts: DataFrame, num_blocks: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each theme's score, and its probability of ranking first.

    Reviews with the same theme and rating are interchangeable, so resampling them is equivalent to one multinomial
    draw over the (theme, rating) counts. The reviews are scanned once, regardless of the number of resamples.
    """

    def resample(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values(["desire_category", "missing_stars"])
        sample_size = counts["count"].sum()
        rng = np.random.default_rng([seed, counts["block"].iloc[0]])
        samples = rng.multinomial(
            sample_size, counts["count"] / sample_size, RESAMPLES_PER_BLOCK
        )
        shortfalls = pd.DataFrame(
            (samples * counts["missing_stars"].to_numpy()).T,
            index=counts["desire_category"],
        )
        scores = shortfalls.groupby(level=0).sum() / sample_size
        result = scores.melt(
            var_name="resample", value_name="resampled", ignore_index=False
        ).reset_index()
        result["is_top"] = result["desire_category"] == result["resample"].map(
            scores.idxmax()
        )
        return result.drop(columns="resample")

    rating_counts = (
        filter_focal_cohort(facts, desires_only=True)
        .where("rating IS NOT NULL")
        .groupBy(
            "desire_category",
            (TOP_RATING - F.col("rating").cast("bigint")).alias("missing_stars"),
        )
        .count()
    )
    observed_scores = (
        rating_counts.groupBy("desire_category")
        .agg(
            F.sum("count").alias("rated_count"),
            F.expr("sum(count * missing_stars) AS shortfall"),
        )
        .withColumn(
            "score",
            F.col("shortfall") / F.sum("rated_count").over(Window.partitionBy()),
        )
        .drop("shortfall")
    )
    intervals = (
        rating_counts.withColumn(
            "block", F.explode(F.sequence(F.lit(1), F.lit(num_blocks)))
        )
        .groupBy("block")
        .applyInPandas(
            resample, "desire_category string, resampled double, is_top boolean"
        )
        .groupBy("desire_category")
        .agg(
            F.percentile("resampled", 0.025).alias("score_low"),
            F.percentile("resampled", 0.975).alias("score_high"),
            F.expr("avg(int(is_top)) AS top_share"),
        )
    )
    return observed_scores.join(intervals, "desire_category")
