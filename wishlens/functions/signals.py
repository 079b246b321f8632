"""Keyword-based classification. Input text and names must already be lowercased."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, as_column, nested_literal
from wishlens.functions.terms import first_matching_label, matches_any, matching_labels
from wishlens.rules import MatchMode, TermRules

COMPLAINT_RATING = 2
OTHER_CATEGORY = "Other"
UNTHEMED = "Unthemed"


def complaint_flag(
    rating: ColumnOrName, text: ColumnOrName, rules: TermRules
) -> Column:
    """Return whether the review is rated two stars or lower, or matches a complaint term. Never null."""
    is_low_rating = as_column(rating) <= COMPLAINT_RATING
    return F.when(is_low_rating, True).otherwise(
        matches_any(text, rules.complaint, rules.mode)
    )


def desire_flag(text: ColumnOrName, rules: TermRules) -> Column:
    """Return whether the text matches a desire term. Never null."""
    return matches_any(text, rules.desire, rules.mode)


def desire_category(text: ColumnOrName, rules: TermRules) -> Column:
    """Return the highest-priority theme that matches the text, regardless of the desire flag."""
    return first_matching_label(text, rules.themes, rules.mode)


def desire_text(has_desire: ColumnOrName, review_text: ColumnOrName) -> Column:
    """Return the original review text if the desire flag is set, otherwise null."""
    return F.when(as_column(has_desire), as_column(review_text))


def mentioned_themes(text: ColumnOrName, rules: TermRules) -> Column:
    """Return all themes that match the text, in alphabetical order."""
    return matching_labels(text, rules.theme_terms, rules.mode)


def product_category(product_name: ColumnOrName, rules: TermRules) -> Column:
    """Return the first category with a term in the product name, falling back to ``OTHER_CATEGORY``."""
    return F.coalesce(
        first_matching_label(product_name, rules.categories, MatchMode.LITERAL),
        F.lit(OTHER_CATEGORY),
    )


def keyword_score(text: ColumnOrName, theme: ColumnOrName, rules: TermRules) -> Column:
    """Count the theme's quote keywords found in the text. Return null if the theme has none configured."""
    keywords = nested_literal(dict(rules.quote_keywords), "map<string,array<string>>")
    return F.array_size(
        F.filter(
            F.try_element_at(keywords, theme), lambda keyword: F.contains(text, keyword)
        )
    )
