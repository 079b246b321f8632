"""Keyword matching on lowercased text; see :func:`lowercase_once`.

Terms are packed into one array literal and matched against each row with substring searches, which the JVM runs
several times faster than the equivalent regex alternation. A term's regex is evaluated only after its longest
literal substring has been found. The query plan size is independent of the number of terms.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, evaluate_once, nested_literal
from wishlens.rules import LabelledTerms, MatchMode

# Regex prefixes that constrain where a term can match in each mode.
_MATCH_MODE_PREFIXES = {
    MatchMode.WORD_START: "(?<![a-z])",
    MatchMode.SINGLE_LINE: r"\A(?=[^\n]*+\z)[^\n]*",
}

_SEARCH_SPECS_TYPE = "array<struct<piece string, pattern string>>"
_TERM_GROUPS_TYPE = f"array<struct<label string, searches {_SEARCH_SPECS_TYPE}>>"


def lowercase_once(text: ColumnOrName) -> Column:
    """Lowercase the text once per row, regardless of how many terms are matched against it."""
    return evaluate_once(F.lower(text))


def term_pattern(term: str, mode: MatchMode = MatchMode.ANYWHERE) -> str:
    """Build a term's regex. Outside ``LITERAL`` mode a dot matches any character but LF; the rest is escaped."""
    return _MATCH_MODE_PREFIXES.get(mode, "") + r"[^\n]".join(
        map(re.escape, _pieces(term, mode))
    )


def matches_any(
    text: ColumnOrName, terms: Iterable[str], mode: MatchMode = MatchMode.ANYWHERE
) -> Column:
    """Return whether any term matches the text. Null text returns false."""
    specs = nested_literal(
        [_build_search_spec(term, mode) for term in terms], _SEARCH_SPECS_TYPE
    )
    return F.coalesce(_matches_any_spec(text, specs), F.lit(False))


def first_matching_label(
    text: ColumnOrName, groups: LabelledTerms, mode: MatchMode = MatchMode.ANYWHERE
) -> Column:
    """Return the label of the first group with a matching term, or null. Short-circuits on the first match."""
    return F.aggregate(
        _build_groups_literal(groups, mode),
        F.lit(None).cast("string"),
        lambda acc, group: F.coalesce(
            acc, F.when(_matches_any_spec(text, group["searches"]), group["label"])
        ),
    )


def matching_labels(
    text: ColumnOrName,
    groups: Mapping[str, Iterable[str]],
    mode: MatchMode = MatchMode.ANYWHERE,
) -> Column:
    """Return an array of the labels of all groups with a matching term, in input order."""
    return F.filter(
        _build_groups_literal(groups.items(), mode),
        lambda group: _matches_any_spec(text, group["searches"]),
    )["label"]


def matching_terms(
    text: ColumnOrName, terms: Iterable[str], mode: MatchMode = MatchMode.ANYWHERE
) -> Column:
    """Return an array of the distinct matching terms, in input order."""
    return matching_labels(text, {term: [term] for term in terms}, mode)


def mask_terms(text: ColumnOrName, terms: Iterable[str]) -> Column:
    """Replace every term match with a space, including overlapping matches.

    The text is split at the start of each match, and each segment drops the prefix covered by its own match
    or an earlier overlapping one. Each row's regex includes only the terms that occur in that row.
    """
    patterns = {
        term_pattern(term): [term]
        for term in sorted(terms, key=len, reverse=True)
        if term
    }

    def mask_matches(pattern: Column) -> Column:
        lookahead = F.concat(F.lit("(?=("), pattern, F.lit("))"))
        segments = F.split(F.concat(F.lit(" "), text), lookahead)
        matches = F.array_prepend(F.regexp_extract_all(text, lookahead, 1), "")
        initial = F.struct(F.lit("").alias("kept"), F.lit(0).alias("overhang"))
        return F.aggregate(
            F.arrays_zip(segments.alias("piece"), matches.alias("match")),
            initial,
            append_unmasked,
        )["kept"]

    def append_unmasked(acc: Column, segment: Column) -> Column:
        mask_length = F.greatest(acc["overhang"], F.length(segment["match"]))
        output = F.concat_ws(
            " ", acc["kept"], F.substr(segment["piece"], mask_length + 1)
        )
        return F.struct(
            output.alias("kept"),
            (mask_length - F.length(segment["piece"])).alias("overhang"),
        )

    no_match_pattern = "(?!)"
    row_pattern = F.array_join(
        F.array_append(matching_labels(text, patterns), no_match_pattern), "|"
    )
    return F.transform(F.array(row_pattern), mask_matches)[0]


def _pieces(term: str, mode: MatchMode) -> list[str]:
    return [term] if mode is MatchMode.LITERAL else term.split(".")


def _build_search_spec(term: str, mode: MatchMode) -> dict[str, str | None]:
    """Return the term's longest literal substring, plus a regex if a substring match is not sufficient."""
    substrings = _pieces(term, mode)
    is_literal = len(substrings) == 1 and mode not in _MATCH_MODE_PREFIXES
    return {
        "piece": max(substrings, key=len),
        "pattern": None if is_literal else term_pattern(term, mode),
    }


def _build_groups_literal(
    groups: Iterable[tuple[str, Iterable[str]]], mode: MatchMode
) -> Column:
    rows = [
        {"label": label, "searches": [_build_search_spec(term, mode) for term in terms]}
        for label, terms in groups
    ]
    return nested_literal(rows, _TERM_GROUPS_TYPE)


def _matches_any_spec(text: ColumnOrName, specs: Column) -> Column:
    def matches_spec(spec: Column) -> Column:
        return F.contains(text, spec["piece"]) & F.coalesce(
            F.rlike(text, spec["pattern"]), F.lit(True)
        )

    return F.exists(specs, matches_spec)
