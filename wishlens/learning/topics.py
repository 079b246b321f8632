"""Topic modelling for complaints.

Complaints are too short for per-document mixture models such as LDA to find clear topics. Following Yan et al.,
"Learning Topics in Short Texts by Non-negative Matrix Factorization on Term Correlation Matrix", topics are
learned from word co-occurrence. The sparse correlation matrix is factorized on the executors, so the vocabulary
can be any size; only a topic-by-topic matrix is collected to the driver.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.expressions import nested_literal
from wishlens.learning.features import distinct_words, stop_words
from wishlens.operators.star import join_products
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import position, top_per_group
from wishlens.scaling.scratch import materialize, materialize_with_totals, release

# Vocabulary thresholds: minimum lift over other reviews, and minimum document frequency among complaints.
MIN_LIFT = 1.5
MIN_SHARE = 0.002
MIN_COMPLAINTS = 3

WORDS_PER_TOPIC = 8
FACTORIZATION_STEPS = 6

# Placeholder topic for complaints that contain no topic words.
UNASSIGNED_ID, UNASSIGNED = -1, "(unassigned)"


def complaint_topics(
    facts: DataFrame, products: DataFrame, topics: int = 16
) -> DataFrame:
    """Return each topic's top words and its weight per brand. A null ``brand_key`` means no brand.

    The vocabulary is limited to words overrepresented in complaints, which filters out routines and small talk. Each
    complaint is split across topics by its words, or left unassigned. ``complaint_count`` is the number of a
    brand's complaints that have text, ``topic_weight`` is the topic's mean share of them, and ``market_weight`` is
    the same mean across all brands.
    """
    reviews, totals = materialize_with_totals(
        facts.filter("review_text IS NOT NULL").select(
            F.monotonically_increasing_id().alias("review"),
            "product_id",
            "complaint_flag",
            distinct_words("review_text").alias("words"),
        ),
        complaints=F.expr("count_if(complaint_flag)"),
        others=F.expr("count_if(NOT complaint_flag)"),
    )
    complaints = reviews.filter("complaint_flag")
    vocabulary = materialize(
        _select_complaint_words(reviews, totals["complaints"], totals["others"])
    )
    complaint_words = complaints.select("review", F.explode("words").alias("word"))
    occurrences = materialize(join_dimension(complaint_words, vocabulary, "word"))
    loadings = _factorize(
        materialize(_compute_word_correlations(occurrences, totals["complaints"])),
        topics,
    )

    with_brand = join_products(
        complaints, products, F.lower("brand_name").alias("brand_key")
    )
    unassigned_defaults = {"topic_id": UNASSIGNED_ID, "share": 1}
    shares = with_brand.join(
        _compute_topic_shares(occurrences, loadings), "review", "left"
    ).fillna(unassigned_defaults)
    by_brand = materialize(
        shares.groupBy("brand_key", "topic_id").agg(F.sum("share").alias("share"))
    )
    market_weight = F.try_divide(F.sum("share"), F.lit(totals["complaints"])).alias(
        "market_weight"
    )
    topic_summary = (
        by_brand.groupBy("topic_id")
        .agg(market_weight)
        .join(_get_top_words(loadings), "topic_id", "left")
    )
    brand_total = F.round(F.sum("share").over(Window.partitionBy("brand_key")))
    return by_brand.join(F.broadcast(topic_summary), "topic_id").select(
        "brand_key",
        "topic_id",
        F.coalesce("topic_words", F.lit(UNASSIGNED)).alias("topic_words"),
        brand_total.cast("bigint").alias("complaint_count"),
        (F.col("share") / brand_total).alias("topic_weight"),
        "market_weight",
    )


def _select_complaint_words(
    reviews: DataFrame, num_complaints: int, num_other_reviews: int
) -> DataFrame:
    """Return (word, rate) for words overrepresented in complaints, with the fraction of complaints containing each."""
    counts = (
        reviews.select("complaint_flag", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.expr("count_if(complaint_flag) AS complaints"),
            F.expr("count_if(NOT complaint_flag) AS others"),
        )
    )
    expected_count = F.col("others") * (num_complaints / max(num_other_reviews, 1))
    min_count = F.greatest(
        expected_count * MIN_LIFT,
        F.lit(max(MIN_SHARE * num_complaints, MIN_COMPLAINTS)),
    )
    # Use a single predicate so the stop word lookup runs once per distinct word instead of once per occurrence.
    is_complaint_word = F.when(
        F.col("complaints") >= min_count, ~F.array_contains(stop_words(), F.col("word"))
    )
    return counts.filter(is_complaint_word).select(
        "word", (F.col("complaints") / max(num_complaints, 1)).alias("rate")
    )


def _compute_word_correlations(
    occurrences: DataFrame, num_complaints: int
) -> DataFrame:
    """Return (word, other, correlation) for pairs of distinct words that are positively correlated in complaints."""
    covariance = F.col("count") / max(num_complaints, 1) - F.expr("rate * other_rate")
    correlation = F.try_divide(
        covariance, F.expr("sqrt(rate * (1 - rate) * other_rate * (1 - other_rate))")
    )
    return (
        occurrences.groupBy("review")
        .agg(F.expr("collect_list(struct(word, rate)) AS own"))
        .selectExpr("own", "inline(own)")
        .selectExpr("word", "rate", "inline(own) AS (other, other_rate)")
        .filter("word != other")
        .groupBy("word", "rate", "other", "other_rate")
        .count()
        .select("word", "other", F.round(correlation, 9).alias("correlation"))
        .filter("correlation > 0")
    )


def _factorize(correlations: DataFrame, topics: int) -> DataFrame:
    """Factorize the correlation matrix with symmetric NMF and return (word, topic_id, loading)."""
    loadings = materialize(_init_anchor_loadings(correlations, topics))
    for _ in range(FACTORIZATION_STEPS):
        entries = loadings.selectExpr(
            "loadings", "posexplode(loadings) AS (topic_id, loading)"
        )
        gram_rows = (
            entries.groupBy("topic_id")
            .agg(F.expr(_weighted_sum_sql("loading", topics)))
            .collect()
        )
        numerators = (
            join_dimension(
                correlations, loadings.withColumnRenamed("word", "other"), "other"
            )
            .groupBy("word")
            .agg(F.expr(_weighted_sum_sql("correlation", topics)).alias("pull"))
        )
        denominator = "aggregate(zip_with(loadings, overlaps[topic], (a, b) -> a * b), 1e-12, (total, x) -> total + x)"
        update_expr = f"transform(loadings, (loading, topic) -> loading * (0.5 + 0.5 * pull[topic] / {denominator}))"
        previous_loadings = loadings
        loadings = materialize(
            loadings.join(numerators, "word")
            .withColumn(
                "overlaps",
                nested_literal(
                    [row for _, row in sorted(gram_rows)], "array<array<double>>"
                ),
            )
            .selectExpr("word", f"{update_expr} AS loadings")
        )
        release(previous_loadings)
    entries = loadings.selectExpr("word", "posexplode(loadings) AS (topic_id, loading)")
    return entries.withColumn("loading", F.round("loading", 2)).filter("loading > 0")


def _init_anchor_loadings(correlations: DataFrame, topics: int) -> DataFrame:
    """Return initial (word, loadings), seeding each topic with a strong anchor word dissimilar to any stronger word.

    With random initialization, several topics would converge on the strongest word group and miss the weaker ones.
    """
    strengths = materialize(
        correlations.groupBy("word").agg(
            F.expr("round(sum(correlation * correlation), 6) AS strength"),
            F.max("correlation").alias("closest"),
        )
    )
    is_other_stronger = "(other_strength, word) > (strength, other)"
    candidates = (
        join_dimension(
            correlations,
            strengths.selectExpr("word AS other", "strength AS other_strength"),
            "other",
        )
        .join(strengths, "word")
        .groupBy("word", "strength", "closest")
        .agg(
            F.expr(
                f"strength * pow(1 - max(IF({is_other_stronger}, correlation, 0)) / closest, 2) AS prominence"
            )
        )
        .filter("prominence > 0")
    )
    order = [F.desc("prominence"), F.asc("word")]
    anchors = materialize(
        candidates.orderBy(*order)
        .limit(topics)
        .withColumn("topic_id", position(*order) - 1)
    )
    return (
        correlations.join(F.broadcast(anchors), "word")
        .select("other", "topic_id", "correlation")
        .union(anchors.select("word", "topic_id", "closest"))
        .groupBy(F.col("other").alias("word"))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(topic_id, sqrt(correlation)))) AS near"
            )
        )
        .selectExpr(
            "word",
            f"transform(sequence(0, {topics - 1}), topic -> zeroifnull(near[topic])) AS loadings",
        )
    )


def _weighted_sum_sql(weight_col: str, topics: int) -> str:
    return f"array({', '.join(f'sum({weight_col} * loadings[{topic}])' for topic in range(topics))})"


def _get_top_words(loadings: DataFrame) -> DataFrame:
    top_words = top_per_group(
        loadings,
        ["topic_id"],
        [F.desc("loading"), F.asc("word")],
        WORDS_PER_TOPIC,
        "rank",
    )
    return (
        top_words.groupBy("topic_id")
        .agg(F.expr("sort_array(collect_list(struct(rank, word, loading))) AS own"))
        .withColumn(
            "telling",
            F.expr("filter(own, entry -> entry.loading > own[0].loading / 5)"),
        )
        .select("topic_id", F.array_join("telling.word", ", ").alias("topic_words"))
    )


def _compute_topic_shares(occurrences: DataFrame, loadings: DataFrame) -> DataFrame:
    """Compute (review, topic_id, share) for each complaint that contains at least one topic word."""
    loadings_by_word = loadings.groupBy("word").agg(
        F.expr("collect_list(struct(topic_id, loading)) AS loadings")
    )
    return (
        join_dimension(occurrences, loadings_by_word, "word")
        .repartition("review")
        .select("review", F.inline("loadings"))
        .groupBy("review", "topic_id")
        .agg(F.sum("loading").alias("strength"))
        .withColumn(
            "share",
            F.col("strength") / F.sum("strength").over(Window.partitionBy("review")),
        )
    )
