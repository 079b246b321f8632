"""Market context from the page archive: BM25 search and extractive summaries for each theme."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.expressions import evaluate_once, nested_literal
from wishlens.functions.terms import lowercase_once, matching_terms
from wishlens.functions.text import lines, sentences, words
from wishlens.operators.pages import SNAPSHOT_KEY, is_error_page, snapshot_file_name
from wishlens.rules import MatchMode, TermRules
from wishlens.scaling.ranking import top_per_group
from wishlens.scaling.scratch import materialize, materialize_with_totals

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

MIN_STATEMENT_WORDS = 4

# Boilerplate lines to exclude: headings, links, list items, tables, prices and product tile fragments.
_BOILERPLATE_PATTERN = r"\A *(?:[#\[|$]|[-*] \[|\*\*\$|Old price)|\\\\\z"
_LINK_PATTERN = r"!?\[([^\[\]]*)\]\([^()]*\)"
_NUMBER_OR_NAME_PATTERN = r"\d+|(?<= )\p{Lu}\p{Ll}+"


def search_snapshots(pages: DataFrame, terms: TermRules, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` pages per theme by BM25 score, using the words in the theme's terms as the query.

    Pages are scanned once. Non-query tokens are aggregated under a single null key, so only a few rows per page
    are shuffled. The query words and their weights are bounded by the rule table, so they are safe to broadcast.
    """
    rules = terms.theme_table(pages.sparkSession)
    query_words = rules.select(
        "desire_category", F.explode(words("term")).alias("word")
    ).distinct()
    term_counts, corpus_stats = materialize_with_totals(
        pages.select(*SNAPSHOT_KEY, F.explode_outer(words("content")).alias("token"))
        .join(
            F.broadcast(query_words.select("word").distinct()),
            F.expr("token = word"),
            "left",
        )
        .groupBy(*SNAPSHOT_KEY, "word")
        .agg(F.count("token").alias("times"))
        .withColumn("length", F.sum("times").over(Window.partitionBy(*SNAPSHOT_KEY))),
        pages=F.count_distinct(*SNAPSHOT_KEY),
        mean_length=F.zeroifnull(
            F.try_divide(F.sum("times"), F.count_distinct(*SNAPSHOT_KEY))
        ),
    )
    doc_freq = F.count("*")
    idf = F.log1p((corpus_stats["pages"] - doc_freq + 0.5) / (doc_freq + 0.5))
    weights = (
        term_counts.groupBy("word").agg(idf.alias("rarity")).join(query_words, "word")
    )
    tf = F.col("times")
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / corpus_stats["mean_length"]
    )
    scores = (
        term_counts.join(F.broadcast(weights), "word")
        .groupBy("desire_category", *SNAPSHOT_KEY)
        .agg(
            F.sum(F.col("rarity") * (BM25_K1 + 1) * tf / (tf + length_norm)).alias(
                "score"
            )
        )
    )
    # Round the score so that floating-point summation order cannot affect tie-breaking.
    sort_order = [F.desc(F.round("score", 6)), F.asc("source")]
    hits = top_per_group(scores, ["desire_category"], sort_order, top_k, "hit_rank")
    return hits.select("desire_category", "hit_rank", *SNAPSHOT_KEY, "score")


def knowledge_digest(
    snapshots: DataFrame, registry: DataFrame, terms: TermRules, max_points: int = 5
) -> DataFrame:
    """Return up to ``max_points`` verbatim statements per theme, each citing an archived snapshot.

    A statement is a prose sentence or product claim from a non-error page. It matches a theme if one of the
    theme's terms occurs at the start of a word. Statements that differ only in numbers and names are deduplicated
    into one point, keeping the latest wording. Points are ranked by distinct source count and selected round-robin
    across terms, so that the digest covers different aspects of each theme.
    ``source_count`` counts the sources for the point, and ``theme_sources`` counts all sources that mention the theme.
    """
    point_key = ["desire_category", "term", "gist"]
    mentions = materialize(_find_theme_mentions(snapshots, terms))
    point_stats = mentions.groupBy(*point_key).agg(
        F.count_distinct("source").alias("source_count"),
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("snapshot_date", "source", "statement")).alias("latest"),
    )
    sort_order = [F.desc("source_count"), F.desc("latest")]
    top_per_term = top_per_group(
        point_stats, ["desire_category", "term"], sort_order, max_points, "turn"
    )
    theme_source_counts = mentions.groupBy("desire_category").agg(
        F.count_distinct("source").alias("theme_sources")
    )
    return (
        top_per_group(
            top_per_term,
            ["desire_category"],
            [F.asc("turn"), *sort_order],
            max_points,
            "point_no",
        )
        .select("*", "latest.*")
        .join(theme_source_counts, "desire_category")
        .join(registry.select("source", "url"), "source", "left")
        .select(
            "desire_category",
            "point_no",
            "term",
            "statement",
            "source_count",
            "theme_sources",
            "first_seen",
            F.col("snapshot_date").alias("last_seen"),
            snapshot_file_name().alias("cited_file"),
            F.col("url").alias("cited_url"),
        )
    )


def _find_theme_mentions(snapshots: DataFrame, terms: TermRules) -> DataFrame:
    """Return one row per source, statement and matching theme, tagged with the theme's longest matching term."""
    theme_rules = [
        {"theme": theme, "terms": sorted(keywords, key=len, reverse=True)}
        for theme, keywords in terms.theme_terms.items()
    ]
    theme_matches = F.transform(
        nested_literal(theme_rules, "array<struct<theme string, terms array<string>>>"),
        lambda rule: F.struct(
            rule["theme"].alias("desire_category"),
            F.get(F.array_intersect(rule["terms"], "matched"), 0).alias("term"),
        ),
    )
    return (
        _extract_statements(snapshots)
        .withColumn("text", lowercase_once("statement"))
        .withColumn(
            "matched",
            evaluate_once(
                matching_terms("text", terms.all_theme_terms, MatchMode.WORD_START)
            ),
        )
        .filter("size(matched) > 0")
        .withColumn(
            "gist",
            F.array_join(
                words(F.regexp_replace("statement", _NUMBER_OR_NAME_PATTERN, "")), " "
            ),
        )
        .select(
            *SNAPSHOT_KEY, "first_seen", "statement", "gist", F.inline(theme_matches)
        )
        .filter("term IS NOT NULL")
    )


def _extract_statements(snapshots: DataFrame) -> DataFrame:
    """Extract the distinct statements per source, with their earliest and latest snapshot dates."""
    return (
        snapshots.filter(~is_error_page("content"))
        .select(*SNAPSHOT_KEY, F.explode(lines("content")).alias("line"))
        .filter(
            F.contains("line", F.lit(" "))
            & ~F.rlike("line", F.lit(_BOILERPLATE_PATTERN))
        )
        .withColumn(
            "sentence",
            F.explode(sentences(F.regexp_replace("line", _LINK_PATTERN, "$1"))),
        )
        .filter(F.size(F.split(F.trim("sentence"), " ")) >= MIN_STATEMENT_WORDS)
        .groupBy(F.trim("sentence").alias("statement"), "source")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("snapshot_date"),
        )
    )
