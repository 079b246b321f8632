"""Data quality audits for deduplication, brand spellings and keyword rules."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions import signals
from wishlens.functions.brands import focal_flag
from wishlens.functions.expressions import nested_literal
from wishlens.functions.fields import surrogate_key
from wishlens.functions.terms import lowercase_once, matching_terms, term_pattern
from wishlens.functions.text import fingerprint, normalize_name
from wishlens.operators import marts
from wishlens.operators.staging import REVIEW_DETAILS, REVIEW_KEY
from wishlens.operators.star import label_reviews
from wishlens.rules import BrandRules, MatchMode, TermRules
from wishlens.scaling.joins import join_dimension
from wishlens.scaling.ranking import ascending, first_per_group
from wishlens.scaling.scratch import materialize

NO_DESIRE = "No desire"

# Row count for each stage from the raw table to the unmet-needs summary, as an aggregate over distinct reviews.
_STAGES = {
    "raw": "zeroifnull(sum(copies))",
    "distinct": "zeroifnull(sum(versions))",
    "staged": "count(*)",
    "fact": "count(product_id)",
    "focal": "count_if(is_focal)",
    "desire": "count_if(is_focal AND desire_flag)",
    "themed": f"count_if(is_focal AND {marts.IS_THEMED_WISH})",
}


def review_reconciliation(
    raw: DataFrame, products: DataFrame, terms: TermRules, brands: BrandRules
) -> DataFrame:
    """Count the rows retained and dropped at each stage from the raw table to the unmet-needs summary."""
    focal_flags = products.select(
        "product_id", focal_flag("brand_name", brands).alias("is_focal")
    )
    # Only focal reviews need labels, so shuffle just the text fingerprint for the rest.
    joined = join_dimension(raw, focal_flags, "product_id", "left").withColumns(
        {
            "text_key": fingerprint("review_text"),
            "review_text": F.expr("IF(is_focal, review_text, NULL)"),
        }
    )
    reviews = (
        joined.groupBy(*joined.columns)
        .count()
        .groupBy(*REVIEW_KEY, "text_key", "is_focal")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.min("rating").alias("rating"),
        )
    )
    stages = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.expr(count_expr).alias("row_count"),
        )
        for stage_no, (name, count_expr) in enumerate(_STAGES.items(), start=1)
    )
    totals = label_reviews(reviews, terms, theme_if="desire_flag").agg(
        F.array(*stages).alias("stages")
    )
    counts = totals.select(F.inline_outer("stages"))
    previous_count = F.lag("row_count").over(Window.orderBy("stage_no"))
    return counts.withColumn(
        "dropped", F.zeroifnull(previous_count - F.col("row_count"))
    )


def duplicate_review_conflicts(raw: DataFrame) -> DataFrame:
    """Find reviews with conflicting duplicates, where the version kept by deduplication affects results."""
    keyed = raw.withColumns(
        {
            "review_id": surrogate_key(*REVIEW_KEY),
            "review_text": fingerprint("review_text"),
        }
    )
    return (
        keyed.groupBy("review_id", *REVIEW_KEY, *REVIEW_DETAILS)
        .count()
        .groupBy("review_id", *REVIEW_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .filter("versions > 1")
        .select(
            "review_id",
            "product_id",
            "author_id",
            "copies",
            "versions",
            "min_rating",
            "max_rating",
        )
    )


def shared_review_impact(facts: DataFrame) -> DataFrame:
    """Compare each unmet need's count, score and rank before and after deduplicating reviews across products.

    A retailer shows the same review under every size of a product, which inflates the counts for those
    products. Desire reviews are duplicates if they share a non-null author, a non-null date and the same text.
    """
    desire_reviews = materialize(
        marts.filter_focal_cohort(facts, desires_only=True).select(
            "desire_category",
            "rating",
            "sentiment_bucket",
            "product_id",
            "author_id",
            "review_date",
            fingerprint("review_text").alias("text_key"),
        )
    )
    has_key = F.expr("author_id IS NOT NULL AND review_date IS NOT NULL")
    deduped = first_per_group(
        desire_reviews.filter(has_key),
        ["author_id", "review_date", "text_key"],
        ascending("rating"),
    )

    def rank_themes(cohort: DataFrame) -> DataFrame:
        summary = marts.with_opportunity_rank(marts.summarize_themes(cohort))
        return summary.select(
            "desire_category", "desire_count", "opportunity_score", "opportunity_rank"
        )

    deduped_ranks = rank_themes(deduped.unionByName(desire_reviews.filter(~has_key)))
    return rank_themes(desire_reviews).join(
        deduped_ranks.toDF(
            "desire_category", "unshared_count", "unshared_score", "unshared_rank"
        ),
        "desire_category",
    )


def brand_spelling_variants(
    reviews: DataFrame, products: DataFrame, brands: BrandRules
) -> DataFrame:
    """Find brand names that differ only in case, accents, whitespace or punctuation."""
    spellings = materialize(
        products.filter("brand_name IS NOT NULL")
        .join(reviews.groupBy("product_id").count(), "product_id", "left")
        .groupBy("brand_name")
        .agg(F.zeroifnull(F.sum("count")).alias("review_count"))
        .withColumn("folded_name", normalize_name("brand_name"))
    ).filter("folded_name != ''")
    duplicate_names = spellings.groupBy("folded_name").count().filter("count > 1")
    canonical = first_per_group(
        spellings, ["folded_name"], [F.desc("review_count"), F.asc("brand_name")]
    )
    return (
        spellings.join(duplicate_names, "folded_name", "left_semi")
        .join(
            canonical.select("folded_name", F.col("brand_name").alias("main_spelling")),
            "folded_name",
        )
        .select("brand_name", "folded_name", "review_count", "main_spelling")
        .withColumn("is_focal", focal_flag("brand_name", brands))
    )


def rule_term_audit(reviews: DataFrame, rule_terms: DataFrame) -> DataFrame:
    """Count the reviews each classifier term matches: in total, only mid-word, and as its label's only match."""
    terms = TermRules.from_table(rule_terms)
    rule_key = ["rule_set", "label", "term"]
    rules = (
        rule_terms.filter("rule_set IN ('complaint', 'desire', 'theme')")
        .select(*rule_key)
        .distinct()
        .withColumn(
            "label_terms",
            F.collect_set("term").over(Window.partitionBy("rule_set", "label")),
        )
    )
    all_terms = sorted({*terms.complaint, *terms.desire, *terms.all_theme_terms})
    word_start_patterns = nested_literal(
        {term: term_pattern(term, MatchMode.WORD_START) for term in all_terms},
        "map<string,string>",
    )
    match_counts = (
        reviews.select(lowercase_once("review_text").alias("text"))
        .withColumn("matched", matching_terms("text", all_terms))
        .withColumn(
            "inside",
            F.filter(
                "matched", lambda term: ~F.rlike("text", word_start_patterns[term])
            ),
        )
        .groupBy("matched", "inside")
        .count()
    )
    # Safe to broadcast: TermRules has already validated the size of the rules table.
    totals = (
        match_counts.withColumn("term", F.explode_outer("matched"))
        .join(F.broadcast(rules), "term")
        .groupBy(*rule_key)
        .agg(
            F.expr("sum(count) AS hits"),
            F.expr(
                "sum(IF(array_contains(inside, term), count, 0)) AS inside_word_hits"
            ),
            F.expr(
                "sum(IF(size(array_intersect(matched, label_terms)) = 1, count, 0)) AS sole_hits"
            ),
        )
    )
    return rules.select(*rule_key).join(totals, rule_key, "left").fillna(0)


def matching_mode_impact(facts: DataFrame, terms: TermRules) -> DataFrame:
    """Count reviews by their current desire label and their label under each stricter match mode."""
    # Stricter modes only remove matches, so reviews without a desire need no reclassification.
    desire_texts = facts.select("is_focal", lowercase_once("desire_text").alias("text"))
    transitions = desire_texts.groupBy(
        _desire_label("text", terms).alias("old_label"),
        _desire_label("text", replace(terms, mode=MatchMode.WORD_START)).alias(
            "word_start"
        ),
        F.contains("text", F.lit("\n")).alias("has_line_break"),
    ).agg(F.count("*").alias("reviews"), F.count_if("is_focal").alias("focal"))
    return (
        transitions.withColumn(
            "single_line",
            F.when(F.col("has_line_break"), NO_DESIRE).otherwise(F.col("old_label")),
        )
        .unpivot(
            ["old_label", "reviews", "focal"],
            ["word_start", "single_line"],
            "match_mode",
            "new_label",
        )
        .groupBy("match_mode", "old_label", "new_label")
        .agg(
            F.sum("reviews").alias("review_count"), F.sum("focal").alias("focal_count")
        )
    )


def _desire_label(text_column: str, terms: TermRules) -> Column:
    theme = F.coalesce(
        signals.desire_category(text_column, terms), F.lit(signals.UNTHEMED)
    )
    return F.when(signals.desire_flag(text_column, terms), theme).otherwise(NO_DESIRE)
