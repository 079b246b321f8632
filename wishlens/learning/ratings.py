"""Estimate product, reviewer and theme effects on star ratings."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.expressions import literal_table
from wishlens.functions.terms import lowercase_once, matching_labels
from wishlens.rules import TermRules
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.scratch import (
    cached,
    materialize,
    materialize_with_totals,
    release,
)
from wishlens.scaling.sizes import get_shuffle_partitions
from wishlens.scaling.skew import (
    SHARD_ROWS,
    assign_shards,
    hot_keys_from_counts,
    join_sharded,
)

_VALID_RATING = "rating BETWEEN 1 AND 5"
_AUTHOR_SHARD = ("author_id", "shard")


def theme_rating_drivers(
    reviews: DataFrame, terms: TermRules, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of the rating on theme and desire indicators.

    The normal equations are built in one pass over the reviews and solved exactly on the driver. They have one row
    and column per feature, so the rule table bounds their size. The intercept is not penalised.
    """
    rules = [*terms.theme_terms.items(), ("desire", terms.desire)]
    feature_names = [*(name for name, _ in rules), "intercept"]
    intercept_index = len(rules)
    matched = matching_labels(
        "text",
        {str(index): keywords for index, (_, keywords) in enumerate(rules)},
        terms.mode,
    )
    moments = (
        reviews.filter(_VALID_RATING)
        .withColumn("text", lowercase_once("review_text"))
        .groupBy(
            F.array_append(matched.cast("array<int>"), intercept_index).alias(
                "features"
            )
        )
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
        .withColumn("row", F.explode_outer("features"))
        .withColumn("column", F.explode_outer("features"))
        .groupBy("row", "column")
        .agg(F.sum("reviews"), F.sum("stars"))
        .collect()
    )
    gram = np.zeros((len(feature_names), len(feature_names)))
    rating_sums = np.zeros(len(feature_names))
    for row, column, review_count, rating_sum in moments:
        gram[row, column] = review_count
        if row == column:
            rating_sums[row] = rating_sum
    coefficients = (
        np.linalg.solve(gram + np.diag([penalty] * intercept_index + [0]), rating_sums)
        if moments
        else []
    )
    result_rows = (
        {
            "feature": feature_names[index],
            "review_count": int(gram[index, index]),
            "coefficient": coefficient,
        }
        for index, coefficient in enumerate(coefficients)
    )
    return literal_table(
        reviews.sparkSession,
        result_rows,
        "feature string, review_count bigint, coefficient double",
    )


def adjusted_product_ratings(
    ratings: DataFrame,
    penalty: float = 5.0,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
    pairs_per_shard: int = SHARD_ROWS,
) -> DataFrame:
    """Adjust product ratings for reviewer bias, shrinking products with few reviews towards the global mean.

    Fits rating = mean + author offset + product offset by ridge regression. Given the product offsets, the optimal
    author offsets are regularized means, so they can be eliminated, leaving one linear equation per product.
    That system is solved by the conjugate gradient method, with the vectors stored in DataFrames.

    Only authors of multiple products couple the equations. Their author-product pairs are partitioned by author once,
    with hot keys such as shared accounts sharded, and are not reshuffled while a vector is small enough to broadcast.
    """
    pairs, totals = materialize_with_totals(
        ratings.filter(
            f"author_id IS NOT NULL AND product_id IS NOT NULL AND {_VALID_RATING}"
        )
        .groupBy("author_id", "product_id")
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars")),
        mean=F.expr("zeroifnull(sum(stars) / sum(reviews))"),
        count=F.count("*"),
    )
    mean = F.lit(totals["mean"])
    centered_sum = F.col("stars") - F.col("reviews") * mean
    smoothed_count = F.sum("reviews") + penalty
    authors = materialize(
        pairs.groupBy("author_id").agg(
            F.count("*").alias("products"),
            smoothed_count.alias("author_weight"),
            F.sum(centered_sum).alias("author_surplus"),
        )
    )
    hot_keys = hot_keys_from_counts(
        authors.select("author_id", "products"), totals["count"], pairs_per_shard
    )
    pair_weight = F.expr("reviews / author_weight")
    weighted_pairs = materialize(
        join_sharded(pairs, authors, "author_id", hot_keys).withColumn(
            "pull", pair_weight
        )
    )
    products = materialize(
        weighted_pairs.groupBy("product_id").agg(
            F.sum("reviews").alias("rated_count"),
            F.expr("sum(stars) / sum(reviews) AS mean_rating"),
            (smoothed_count - F.expr("sum(reviews * pull)")).alias("diagonal"),
            F.sum(centered_sum - F.expr("pull * author_surplus")).alias("residual"),
        )
    )
    coupling_pairs = weighted_pairs.filter("products > 1").select(
        "author_id", "product_id", "reviews", "pull"
    )
    num_partitions = min(
        get_shuffle_partitions(ratings.sparkSession),
        totals["count"] // pairs_per_shard + 1,
    )
    pairs_by_author = assign_shards(coupling_pairs, "author_id", hot_keys).repartition(
        num_partitions, *_AUTHOR_SHARD
    )
    with cached(pairs_by_author.sortWithinPartitions(*_AUTHOR_SHARD)) as cached_pairs:
        solved = _solve_offsets(products, cached_pairs, tolerance, max_iterations)
    release(pairs, authors, weighted_pairs, products)
    return solved.select(
        "product_id",
        "rated_count",
        "mean_rating",
        (mean + F.col("offset")).alias("adjusted_rating"),
    )


def _solve_offsets(
    products: DataFrame, pairs: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Solve for each product's ``offset`` to within approximately ``tolerance``.

    Uses the Chronopoulos-Gear conjugate gradient variant with a Jacobi (diagonal) preconditioner. Both inner
    products are computed in the same pass, so each iteration needs only one materialization.
    """
    state = products.selectExpr(
        "*", "0D AS offset", "0D AS direction", "0D AS direction_effect"
    )
    previous_norm = previous_alpha = float("inf")
    materialized_state = state
    for _ in range(max_iterations):
        state, totals = materialize_with_totals(
            _add_correction_effect(
                state.withColumn("correction", F.expr("residual / diagonal")), pairs
            ),
            norm=F.expr("sum(residual * correction)"),
            curvature=F.expr("sum(effect * correction)"),
            largest=F.expr("zeroifnull(max(abs(correction)))"),
        )
        release(materialized_state)
        materialized_state = state
        if totals["largest"] < tolerance:
            return state.withColumn("offset", F.col("offset") + F.col("correction"))
        beta = totals["norm"] / previous_norm
        alpha = totals["norm"] / (
            totals["curvature"] - beta * totals["norm"] / previous_alpha
        )
        previous_norm = totals["norm"]
        previous_alpha = alpha
        direction = F.col("correction") + beta * F.col("direction")
        direction_effect = F.col("effect") + beta * F.col("direction_effect")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_effect": direction_effect,
                "offset": F.col("offset") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_effect,
            }
        ).drop("effect")
    raise RuntimeError(
        f"The product offsets did not converge in {max_iterations} steps"
    )


def _add_correction_effect(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``effect``: the reduced system matrix (author offsets eliminated) multiplied by ``correction``.

    There are fewer multi-shard authors than shuffle partitions, so their sums are safe to broadcast.
    """
    corrections = join_dimension(
        pairs, state.select("product_id", "correction"), "product_id"
    )
    contribution = F.expr("reviews * correction")
    hot_key_sums = (
        corrections.filter("shards > 1")
        .groupBy("author_id")
        .agg(F.sum(contribution).alias("across_shards"))
    )
    author_total = F.coalesce(
        "across_shards", F.sum(contribution).over(Window.partitionBy(*_AUTHOR_SHARD))
    )
    off_diagonal_sums = (
        corrections.join(F.broadcast(hot_key_sums), "author_id", "left")
        .withColumn("from_others", author_total - contribution)
        .groupBy("product_id")
        .agg(F.expr("sum(pull * from_others) AS feedback"))
    )
    effect = F.expr("diagonal * correction - zeroifnull(feedback)")
    return (
        state.join(off_diagonal_sums, "product_id", "left")
        .withColumn("effect", effect)
        .drop("feedback")
    )
