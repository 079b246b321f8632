"""Suggest new theme terms based on word usage in reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.terms import matches_any, matching_terms
from wishlens.functions.text import sentences, words
from wishlens.learning.features import distinct_words, stop_words
from wishlens.rules import MatchMode, TermRules
from wishlens.scaling.ranking import first_per_group, top_per_group
from wishlens.scaling.scratch import materialize

MIN_SCORE = 0.3

# Minimum number of sentences a word must appear in for its co-occurrence score to be meaningful.
MIN_SENTENCES = 5

# An n-gram only counts as a typo if it is at least this many times rarer than the term it resembles.
TYPO_RARITY_FACTOR = 3

_CANDIDATE_COLUMNS = [
    "desire_category",
    "suggested_term",
    "nearest_term",
    "score",
    "new_matches",
]
_NEIGHBOUR_OFFSETS = {"before": -1, "next": 1, "after": 2}


def rule_term_suggestions(
    reviews: DataFrame, terms: TermRules, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` suggestions per theme and ``kind`` among n-grams that no theme term matches yet.

    A ``related`` word co-occurs with the theme's terms, and its ``score`` is the fraction of its sentences that
    contain such a term. A ``misspelling`` has a similar spelling to a term and appears between the same
    neighbouring words; its score is the Bhattacharyya coefficient of the two context distributions.
    ``new_matches`` is how often the suggestion would match where the theme's terms do not.
    """
    sentence_counts = materialize(
        reviews.select(F.explode(sentences(F.lower("review_text"))).alias("sentence"))
        .groupBy("sentence")
        .count()
        .withColumn(
            "terms",
            matching_terms("sentence", terms.all_theme_terms, MatchMode.WORD_START),
        )
    )
    related = _find_related_words(sentence_counts, terms).select(
        *_CANDIDATE_COLUMNS, F.lit("related").alias("kind")
    )
    typos = _find_misspellings(sentence_counts, terms).select(
        *_CANDIDATE_COLUMNS, F.lit("misspelling").alias("kind")
    )
    candidates = related.unionByName(typos).filter(
        (F.col("score") >= MIN_SCORE)
        & (F.col("new_matches") > 0)
        & ~F.array_contains(stop_words(), F.col("suggested_term"))
        & ~matches_any("suggested_term", terms.all_theme_terms)
    )
    deduplicated = first_per_group(
        candidates.withColumn("score", F.round("score", 4)),
        ["desire_category", "suggested_term"],
        [F.asc("kind"), F.desc("score"), F.asc("nearest_term")],
    )
    rank_order = [
        F.desc(F.expr("score * ln(1 + new_matches)")),
        F.asc("suggested_term"),
    ]
    top_suggestions = top_per_group(
        deduplicated, ["desire_category", "kind"], rank_order, top_n, "suggestion_rank"
    )
    return top_suggestions.select(
        "desire_category", "kind", "suggestion_rank", *_CANDIDATE_COLUMNS[1:]
    )


def _find_related_words(sentence_counts: DataFrame, terms: TermRules) -> DataFrame:
    word_counts = materialize(
        sentence_counts.select(
            F.explode(distinct_words("sentence")).alias("suggested_term"),
            "terms",
            "count",
        )
        .groupBy("suggested_term", "terms")
        .agg(F.sum("count").alias("count"))
    )
    word_totals = word_counts.groupBy("suggested_term").agg(
        F.sum("count").alias("sentences")
    )
    themes = (
        terms.theme_table(sentence_counts.sparkSession)
        .groupBy("desire_category")
        .agg(F.collect_set("term").alias("own"))
    )
    # Count a sentence once per theme, attributing it to the first matching term.
    cooccurrences = (
        word_counts.withColumn("term", F.explode("terms"))
        .join(F.broadcast(themes.withColumn("term", F.explode("own"))), "term")
        .filter("term = get(array_intersect(terms, own), 0)")
        .groupBy("suggested_term", "desire_category", "term")
        .agg(F.sum("count").alias("count"))
        .groupBy("suggested_term", "desire_category")
        .agg(
            F.sum("count").alias("shared"),
            F.min_by("term", F.expr("struct(-count, term)")).alias("nearest_term"),
        )
    )
    return cooccurrences.join(
        word_totals.filter(F.col("sentences") >= MIN_SENTENCES), "suggested_term"
    ).withColumns(
        {
            "score": F.expr("shared / sentences"),
            "new_matches": F.expr("sentences - shared"),
        }
    )


def _find_misspellings(sentence_counts: DataFrame, terms: TermRules) -> DataFrame:
    """Score typos by context. Matching distinct n-grams first means each typo context joins at most one term row."""
    contexts = materialize(_count_ngram_contexts(sentence_counts))
    ngram_counts = materialize(
        contexts.groupBy("wording").agg(F.sum("count").alias("uses"))
    )
    column_renames = {"wording": "correct", "uses": "term_uses"}
    variants = materialize(
        _get_top_term_variants(ngram_counts, terms).withColumnsRenamed(column_renames)
    )
    term_contexts = contexts.toDF("correct", "context", "term_count").join(
        F.broadcast(variants), "correct", "left_semi"
    )
    return (
        contexts.join(
            materialize(_find_typo_candidates(ngram_counts, variants)), "wording"
        )
        .join(term_contexts, ["correct", "context"])
        .groupBy(
            "desire_category",
            F.expr("wording AS suggested_term"),
            F.expr("term AS nearest_term"),
        )
        .agg(
            F.expr("sum(sqrt(count / uses * term_count / term_uses)) AS score"),
            F.max("uses").alias("new_matches"),
        )
    )


def _find_typo_candidates(ngram_counts: DataFrame, variants: DataFrame) -> DataFrame:
    """Pair each n-gram with terms one edit or transposition away, comparing only pairs that share a blocking key."""
    # A transposition has Levenshtein distance 2 but preserves the letters.
    is_single_typo = """
        CASE levenshtein(wording, correct, 2)
            WHEN 1 THEN true
            WHEN 2 THEN sort_array(split(wording, '')) = sort_array(split(correct, ''))
        END
    """
    keyed_terms = variants.withColumn(
        "key", F.explode(_spelling_blocking_keys("correct"))
    )
    return (
        ngram_counts.withColumn("key", F.explode(_spelling_blocking_keys("wording")))
        .join(F.broadcast(keyed_terms), "key")
        .filter(F.col("uses") * TYPO_RARITY_FACTOR <= F.col("term_uses"))
        .filter(is_single_typo)
        .drop("key")
        .distinct()
    )


def _spelling_blocking_keys(ngram_col: str) -> Column:
    """Return order-independent hashes of an n-gram's characters and of each single-character deletion."""
    char_hashes = F.transform(
        F.split(ngram_col, ""), lambda char: F.hash(char).cast("bigint")
    )
    return F.aggregate(
        char_hashes,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
        lambda total: F.array_distinct(
            F.array_append(F.transform(char_hashes, lambda x: total - x), total)
        ),
    )


def _count_ngram_contexts(sentence_counts: DataFrame) -> DataFrame:
    """Return (wording, context, count) for unigrams and bigrams, where context is a hash of the two adjacent words."""
    return (
        sentence_counts.select("count", words("sentence").alias("words"))
        .selectExpr("*", "posexplode_outer(words) AS (index, word)")
        .withColumns(
            {
                name: F.expr(f"get(words, index + {offset})")
                for name, offset in _NEIGHBOUR_OFFSETS.items()
            }
        )
        .selectExpr(
            "before",
            "count",
            "stack(2, word, next, concat(word, ' ', next), after) AS (wording, behind)",
        )
        .filter("wording IS NOT NULL")
        .groupBy(
            "wording",
            F.expr("xxhash64(coalesce(before, ''), coalesce(behind, '')) AS context"),
        )
        .agg(F.sum("count").alias("count"))
    )


def _get_top_term_variants(ngram_counts: DataFrame, terms: TermRules) -> DataFrame:
    """Return the most frequent variant for each one- or two-word rule, such as "irritation" for "irritat"."""
    matched_term = F.explode(
        matching_terms("wording", terms.all_theme_terms, MatchMode.WORD_START)
    )
    matches = ngram_counts.filter(F.col("uses") >= TYPO_RARITY_FACTOR).withColumn(
        "term", matched_term
    )
    variants = matches.filter(F.size(words("term")) == F.size(words("wording")))
    top_variants = first_per_group(
        variants, ["term"], [F.desc("uses"), F.asc("wording")]
    )
    return top_variants.join(terms.theme_table(ngram_counts.sparkSession), "term")
