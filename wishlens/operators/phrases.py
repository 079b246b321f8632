"""Text mining on reviews: wish sentences, and frequent phrases that suggest new term rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.functions import signals
from wishlens.functions.rounding import widen_count
from wishlens.functions.terms import lowercase_once
from wishlens.functions.text import word_ngrams, sentences, words
from wishlens.rules import TermRules
from wishlens.scaling.ranking import position
from wishlens.scaling.scratch import materialize_with_totals


def wish_sentences(facts: DataFrame, terms: TermRules) -> DataFrame:
    """Extract wish sentences and classify each one separately, to distinguish requested themes from mentions."""
    sentence_array = F.array_remove(
        F.transform(sentences("review_text"), lambda sentence: F.trim(sentence)), ""
    )
    review_columns = ["review_id", "product_id", "is_focal", "rating"]
    return (
        facts.filter("desire_flag")
        .select(
            *review_columns,
            F.posexplode(sentence_array).alias("sentence_no", "sentence"),
            "desire_category"
        )
        .withColumnRenamed("desire_category", "review_theme")
        .withColumn("sentence_no", F.col("sentence_no") + 1)
        .withColumn("_text", lowercase_once("sentence"))
        .filter(signals.desire_flag("_text", terms))
        .withColumn("sentence_theme", signals.desire_category("_text", terms))
        .drop("_text")
    )


def unthemed_wish_phrases(
    facts: DataFrame, top_n: int = 100, min_lift: int = 5
) -> DataFrame:
    """Return the top bigrams that are at least ``min_lift`` times as frequent in unthemed wishes as in themed ones."""
    wishes, totals = materialize_with_totals(
        facts.filter("desire_flag").selectExpr(
            "review_text", "desire_category IS NOT NULL AS themed"
        ),
        themed=F.expr("count_if(themed)"),
        unthemed=F.expr("count_if(NOT themed)"),
    )
    meets_min_lift = widen_count("unthemed_reviews") * totals["themed"] >= widen_count(
        "themed_reviews"
    ) * (min_lift * totals["unthemed"])
    sort_order = [F.desc("unthemed_reviews"), F.asc("phrase")]
    return (
        _distinct_phrases(wishes, 2)
        .groupBy("phrase")
        .agg(
            F.expr("count_if(NOT themed) AS unthemed_reviews"),
            F.expr("count_if(themed) AS themed_reviews"),
        )
        .filter((F.col("unthemed_reviews") > 0) & meets_min_lift)
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            "phrase",
            position(*sort_order).alias("phrase_rank"),
            "unthemed_reviews",
            "themed_reviews",
        )
    )


def frequent_complaint_phrases(
    facts: DataFrame, min_share: float = 0.01, ngram_size: int = 3
) -> DataFrame:
    """Return the phrases found in at least ``min_share`` of the complaints with non-null text.

    Counts are exact. Thanks to partial aggregation, even a phrase that appears in every complaint is
    shuffled only once per task.
    """
    complaints, totals = materialize_with_totals(
        facts.filter("complaint_flag AND review_text IS NOT NULL").select(
            "review_text"
        ),
        complaints=F.count("*"),
    )
    return (
        _distinct_phrases(complaints, ngram_size)
        .groupBy("phrase")
        .agg(F.count("*").alias("review_count"))
        .withColumn("complaint_total", F.lit(totals["complaints"]).cast("bigint"))
        .filter(F.try_divide("review_count", "complaint_total") >= min_share)
    )


def _distinct_phrases(reviews: DataFrame, ngram_size: int) -> DataFrame:
    """Explode each review into one row per distinct word n-gram."""
    tokenized = reviews.withColumn("words", words("review_text"))
    return tokenized.withColumn(
        "phrase", F.explode(F.array_distinct(word_ngrams("words", ngram_size)))
    )
