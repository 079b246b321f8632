"""Analyst-maintained configuration: keyword rules and brand spellings.

Both are small, manually edited tables. They are collected once, subject to a row limit, and compiled into column
expressions, so that labelling a review requires no join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import DataFrame, Row, SparkSession

from wishlens.functions.expressions import literal_table

MAX_RULES = 10_000

Terms = tuple[str, ...]
LabelledTerms = tuple[tuple[str, Terms], ...]


class MatchMode(StrEnum):
    """Strategy for matching terms against text.

    ``ANYWHERE`` matches substrings, including inside words. ``WORD_START`` ignores matches directly preceded by a
    letter (a-z). ``SINGLE_LINE`` never matches text containing a line feed. ``LITERAL`` disables the dot wildcard.
    """

    ANYWHERE = "anywhere"
    WORD_START = "word_start"
    SINGLE_LINE = "single_line"
    LITERAL = "literal"


@dataclass(frozen=True)
class TermRules:
    """Lower-case keyword rules.

    In ``complaint``, ``desire`` and ``themes`` a dot matches any character except a line feed;
    ``quote_keywords`` and ``categories`` are literal. ``themes`` and ``categories`` are (label, terms)
    pairs in priority order: the first matching pair determines the label.
    """

    complaint: Terms = ()
    desire: Terms = ()
    themes: LabelledTerms = ()
    quote_keywords: Mapping[str, Terms] = field(default_factory=dict)
    categories: LabelledTerms = ()
    mode: MatchMode = MatchMode.ANYWHERE

    @classmethod
    def from_table(cls, rule_terms: DataFrame, max_rules: int = MAX_RULES) -> TermRules:
        """Load a (rule_set, label, priority, term) table. Raise ``ValueError`` if it exceeds ``max_rules`` rows."""
        rows = sorted(
            _collect_rules(
                rule_terms.select("rule_set", "priority", "label", "term"), max_rules
            )
        )

        def get_labelled_terms(rule_set: str) -> LabelledTerms:
            groups: dict[tuple[int, str], list[str]] = {}
            for row in rows:
                if row.rule_set == rule_set:
                    groups.setdefault((row.priority, row.label), []).append(row.term)
            return tuple((label, tuple(terms)) for (_, label), terms in groups.items())

        def get_distinct_terms(rule_set: str) -> Terms:
            return tuple(sorted({row.term for row in rows if row.rule_set == rule_set}))

        return cls(
            complaint=get_distinct_terms("complaint"),
            desire=get_distinct_terms("desire"),
            themes=get_labelled_terms("theme"),
            quote_keywords=_merge_terms_by_label(get_labelled_terms("quote")),
            categories=get_labelled_terms("category"),
        )

    @property
    def theme_terms(self) -> dict[str, Terms]:
        """The distinct terms of each theme, ignoring priority, with themes sorted alphabetically."""
        return _merge_terms_by_label(self.themes)

    @property
    def all_theme_terms(self) -> Terms:
        """The distinct terms across all themes."""
        return tuple(sorted({term for _, terms in self.themes for term in terms}))

    def theme_table(self, spark: SparkSession) -> DataFrame:
        """Return the distinct (desire_category, term) pairs as a DataFrame, bounded by the rule table's row limit."""
        rows = (
            {"desire_category": theme, "term": term}
            for theme, terms in self.theme_terms.items()
            for term in terms
        )
        return literal_table(spark, rows, "desire_category string, term string")


@dataclass(frozen=True)
class BrandRules:
    """Lower-case brand rules: the focal brand's spellings and a mapping from each listed spelling to its division."""

    focal: tuple[str, ...] = ()
    divisions: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_table(
        cls, brand_rules: DataFrame, max_rules: int = MAX_RULES
    ) -> BrandRules:
        """Load a (spelling, division, is_focal) table. Raise ``ValueError`` if it exceeds ``max_rules`` rows."""
        rows = sorted(
            _collect_rules(
                brand_rules.select("spelling", "division", "is_focal"), max_rules
            )
        )
        return cls(
            focal=tuple(row.spelling for row in rows if row.is_focal),
            divisions={row.spelling: row.division for row in rows},
        )


def _collect_rules(table: DataFrame, max_rules: int) -> list[Row]:
    rows = table.take(max_rules + 1)
    if len(rows) > max_rules:
        raise ValueError(
            f"A rule table may hold at most {max_rules:,} rows; see spark.wishlens.maxRules"
        )
    return rows


def _merge_terms_by_label(groups: Iterable[tuple[str, Terms]]) -> dict[str, Terms]:
    merged: dict[str, set[str]] = {}
    for label, terms in groups:
        merged.setdefault(label, set()).update(terms)
    return {label: tuple(sorted(merged[label])) for label in sorted(merged)}
