"""Reviewer switching between products and brands, and product families based on shared reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.signals import UNTHEMED
from wishlens.functions.text import fingerprint
from wishlens.operators.graphs import connected_components, page_rank
from wishlens.operators.star import with_brand_key
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import ascending, first_per_group
from wishlens.scaling.scratch import materialize


def complaint_defections(
    facts: DataFrame, ratings: DataFrame, competitors: DataFrame, max_days: int = 365
) -> DataFrame:
    """Count which competitors authors review next after their first focal complaint, and how many rate higher.

    ``facts`` must contain the focal facts, ``ratings`` all staged reviews, and ``competitors`` the staged
    products of the other brands.
    """
    has_author_and_date = "author_id IS NOT NULL AND review_date IS NOT NULL"
    order = ascending("review_date", "review_id", "product_id", "rating")
    complaints = first_per_group(
        facts.filter(f"is_focal AND complaint_flag AND {has_author_and_date}"),
        ["author_id"],
        [*order, *ascending("desire_category")],
    ).select(
        "author_id",
        F.coalesce("desire_category", F.lit(UNTHEMED)).alias("theme"),
        F.col("review_date").alias("complaint_date"),
        F.col("rating").alias("complaint_rating"),
    )
    competitor_reviews = with_brand_key(
        ratings.filter(has_author_and_date), competitors
    )
    # Only a day's first review can be the next one, so keep one row per day to limit skew from shared accounts.
    first_daily_reviews = first_per_group(
        competitor_reviews, ["author_id", "review_date"], order
    )
    subsequent_reviews = (
        first_daily_reviews.join(complaints, "author_id")
        .withColumn("days", F.datediff("review_date", "complaint_date"))
        .filter(F.col("days").between(1, max_days))
    )
    return (
        first_per_group(subsequent_reviews, ["author_id"], order)
        .groupBy("theme", "brand_key")
        .agg(
            F.count("*").alias("authors"),
            F.expr("count_if(rating > complaint_rating) AS happier_authors"),
            F.avg("days").alias("avg_days"),
        )
    )


def upgrades(ratings: DataFrame) -> DataFrame:
    """Return (origin, target, weight) edges counting how often an author's next review rates another product higher.

    A shared account can own a large fraction of all reviews, so its history is never sorted in one task. It is
    partitioned by day and by the prefix of the hashed ``review_id``, which preserves review order.
    Consecutive reviews are paired within each partition, then across partition boundaries.
    """
    partition_key = ["author_id", "review_date", "id_range"]
    partition_window = Window.partitionBy(*partition_key).orderBy(
        "review_id", "product_id", "rating"
    )
    partitioned = materialize(
        ratings.dropna(subset=["author_id", "product_id", "review_date", "rating"])
        .withColumns(
            {
                "id_range": F.substring("review_id", 1, 2),
                "review": F.struct("product_id", "rating"),
            }
        )
        .select(
            *partition_key,
            "review",
            F.lead("review").over(partition_window).alias("next"),
            (F.row_number().over(partition_window) == 1).alias("opens_slice"),
        )
    )
    within_partition_pairs = partitioned.filter("next IS NOT NULL")
    author_window = Window.partitionBy("author_id").orderBy(
        "review_date", "id_range", F.desc("opens_slice")
    )
    boundary_pairs = (
        partitioned.filter("opens_slice OR next IS NULL")
        .withColumn("following", F.lead("review").over(author_window))
        .filter("next IS NULL")
    )
    return (
        within_partition_pairs.select("review", "next")
        .union(boundary_pairs.select("review", "following"))
        .filter("next.product_id != review.product_id AND next.rating > review.rating")
        .groupBy(
            F.expr("review.product_id AS origin"), F.expr("next.product_id AS target")
        )
        .agg(F.count("*").alias("weight"))
    )


def product_switching_rank(ratings: DataFrame, damping: float = 0.85) -> DataFrame:
    """Rank products by PageRank over reviewers' switches to products they rate higher."""
    edges = materialize(upgrades(ratings))
    switch_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, origin, 0L, weight) AS (product_id, arrived, departed)"
        )
        .groupBy("product_id")
        .agg(F.sum("arrived").alias("moves_in"), F.sum("departed").alias("moves_out"))
    )
    return switch_counts.join(
        page_rank(edges, damping).withColumnRenamed("node", "product_id"), "product_id"
    )


def product_families(raw: DataFrame) -> DataFrame:
    """Group products that share review postings, such as a full-size product and its mini.

    A posting is identified by author, submission time and text. Each of its products is linked to its minimum
    ``product_id``, which yields the same connected components as linking all pairs.
    """
    posting_key = ["author_id", "submission_time", "review_text"]
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in posting_key))
    postings = materialize(
        raw.filter("product_id IS NOT NULL")
        .select(
            "product_id",
            F.when(has_key, fingerprint(F.to_json(F.array(*posting_key)))).alias(
                "posting"
            ),
        )
        .distinct()
    )
    canonical = materialize(
        postings.dropna()
        .groupBy("posting")
        .agg(F.min("product_id").alias("home"), F.count("*").alias("products"))
    )
    edges = postings.join(canonical.filter("products > 1"), "posting").selectExpr(
        "product_id AS node", "home AS other"
    )
    members = materialize(
        postings.select("product_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "product_id"),
            "product_id",
            "left",
        )
        .join(
            canonical.groupBy(F.col("home").alias("product_id")).count(),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "coalesce(component, product_id) AS family_id",
            "zeroifnull(count) AS postings",
        )
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"), F.sum("postings").alias("family_postings")
    )
    return join_dimension(members, families, "family_id").select(
        "product_id", "family_id", "family_size", "family_postings"
    )
