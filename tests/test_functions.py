"""Test column expressions on edge cases."""

import random
import re
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.builders import BRANDS, TERMS, day, table, values
from wishlens import MatchMode, TermRules, rules
from wishlens.functions import brands, fields, rounding, scores, terms, text
from wishlens.operators.star import label_reviews


def evaluate_expression(spark, data_type: str, inputs, expression) -> list:
    """Load the inputs into a ``value`` column and return the expression's result for each row."""
    return values(
        table(spark, f"value {data_type}", [(value,) for value in inputs]), expression
    )


def assert_expression_results(
    spark, data_type: str, expression, expected: dict
) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, data_type, expected, expression)))
        == expected
    )


def test_reviews_are_labelled_by_rating_and_substrings(spark):
    cases = [
        ("I WISH it had SPF", 5, "positive", False, True, "Sun"),
        ("Need a cheaper sunscreen", 4, "positive", False, True, "Sun"),
        ("Want it fragrance-free", 3, "neutral", False, True, "Scent"),
        ("Want it fragrance\nfree", 3, "neutral", False, True, None),
        ("Wish it were longer lasting", 5, "positive", True, True, "Sensitive"),
        ("It faded", 2, "negative", True, False, "Wear"),
        ("Nice black bottle", 10, "positive", False, True, "Packaging"),
        ("Doesn’t work, too expensive", 3, "neutral", True, False, "Price"),
        ("Good.\nNeeds a pump", 4, "positive", False, True, "Packaging"),
        ("x" * 20_000 + " hope", 4, "positive", False, True, None),
        (None, 1, "negative", True, False, None),
        ("Fine", None, "negative", False, False, None),
    ]
    labelled = label_reviews(
        table(spark, "review_text string, rating int", [case[:2] for case in cases]),
        TERMS,
    )
    assert labelled.collect() == [
        (*case, case[0] if case[4] else None) for case in cases
    ]


def test_empty_rules_match_nothing(spark):
    labelled = label_reviews(
        table(spark, "review_text string, rating int", [("I wish", 5)]), TermRules()
    )
    assert labelled.first()[3:] == (False, False, None, None)


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (MatchMode.ANYWHERE, [True, True, True, True, False]),
        (MatchMode.WORD_START, [False, True, True, True, False]),
        (MatchMode.SINGLE_LINE, [True, True, True, False, False]),
    ],
)
def test_match_modes(spark, mode, expected):
    reviews = [
        (review_text, 5)
        for review_text in ("black", "black, lacks", "élack\r", "a\nlack", None)
    ]
    labelled = label_reviews(
        table(spark, "review_text string, rating int", reviews),
        replace(TERMS, mode=mode),
    )
    assert values(labelled, "desire_flag") == expected


@pytest.mark.parametrize(
    "term",
    ["a+b", "(c", "it's", "back\\slash", "${x}", "') or true --", "\\e.[x]", "100%_"],
)
def test_special_characters_except_dot_match_literally(spark, term):
    assert evaluate_expression(
        spark, "string", [f"<{term}>", "aab 1000"], terms.matches_any("value", [term])
    ) == [True, False]


def test_mask_terms_masks_exactly_the_matched_characters(spark):
    rng = random.Random(5)
    terms_to_mask = ["aba", "ab", "b.c", "cc", "a cab"]
    texts = ["".join(rng.choices("abc \n😀", k=rng.randrange(25))) for _ in range(300)]

    def get_unmasked_words(raw_text: str) -> list[str]:
        starts = [
            (match.start(), term)
            for term in terms_to_mask
            for match in re.finditer(f"(?={term})", raw_text)
        ]
        masked_indices = {
            start + offset for start, term in starts for offset in range(len(term))
        }
        return "".join(
            " " if index in masked_indices else char
            for index, char in enumerate(raw_text)
        ).split()

    result = evaluate_expression(
        spark, "string", texts, terms.mask_terms("value", terms_to_mask)
    )
    assert [masked_text.split() for masked_text in result] == [
        get_unmasked_words(raw_text) for raw_text in texts
    ]


def test_rules_are_ordered_by_priority_then_label(spark):
    rows = [
        ("theme", "B", 2, "x"),
        ("theme", "A", 2, "y"),
        ("theme", "B", 1, "z"),
        ("desire", "desire", 1, "wish"),
    ]
    term_rules = TermRules.from_table(table(spark, "rule_terms", rows))
    assert term_rules.themes == (("B", ("z",)), ("A", ("y",)), ("B", ("x",)))
    assert term_rules.theme_terms == {
        "A": ("y",),
        "B": ("x", "z"),
    } and term_rules.desire == ("wish",)


def test_oversized_rule_table_is_rejected(spark):
    oversized_rules = table(
        spark,
        "rule_terms",
        [("theme", "A", 1, str(term)) for term in range(rules.MAX_RULES + 1)],
    )
    with pytest.raises(ValueError, match="at most"):
        TermRules.from_table(oversized_rules)


def test_ratios_round_half_away_from_zero_without_precision_loss(spark):
    pairs = [
        (803, 200),
        (-803, 200),
        (1, 3),
        (-1, 1000),
        (9 * 10**18, 8 * 10**18),
        *((num, 80) for num in range(81)),
    ]
    counts = table(spark, "a bigint, b bigint", [*pairs, (1, 0), (None, 2)])
    result = values(counts, rounding.rounded_ratio("a", "b", 2))
    expected = [
        int(Fraction(100 * num, denom) + Fraction(1 if num > 0 else -1, 2)) / 100
        for num, denom in pairs
    ]
    assert result == [*expected, None, None]


def test_scores_do_not_overflow_on_trillions_of_reviews(spark):
    large_counts = table(spark, "part bigint, whole bigint", [(10**12, 4 * 10**12)])
    assert values(large_counts, scores.whitespace_score("part", "part", "whole")) == [
        6.25
    ]
    assert values(
        large_counts, scores.opportunity_score("part", "whole", "whole", "part")
    ) == [0.25]


def test_one_in_n_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        "double",
        scores.desire_one_in_n("value"),
        {15.0: 7, 8.0: 12, 1.6: 62, 0.0: None, None: None},
    )


def test_review_date_parses_only_valid_date_prefixes(spark):
    valid_cases = dict.fromkeys(
        ["2020-02-29", "2020-02-29 10:00:00", "2020-02-29Tjunk"], day("2020-02-29")
    )
    invalid_cases = dict.fromkeys(
        [
            "2021-02-29",
            "2020",
            "2020-2-3",
            "2020-02-03\n",
            "2020-02-031",
            "0000-01-01",
            None,
        ]
    )
    assert_expression_results(
        spark, "string", fields.review_date("value"), valid_cases | invalid_cases
    )


def test_parse_recommended_is_strict_by_default(spark):
    strict = {
        "true": True,
        "1": True,
        "1.0": False,
        " 1": False,
        "0": False,
        None: False,
    }
    assert_expression_results(
        spark, "string", fields.parse_recommended("value"), strict
    )
    assert_expression_results(
        spark,
        "string",
        fields.parse_recommended("value", fields.RECOMMENDED_VALUES_LENIENT),
        strict | {"1.0": True},
    )


def test_price_tiers(spark):
    tiers = evaluate_expression(
        spark,
        "double",
        [24.99, 25, 50, 50.01, float("nan"), None],
        fields.price_tier("value"),
    )
    assert tiers == ["budget", "mid", "mid", "premium", "premium", "premium"]


def test_brand_matching_normalizes_case_only(spark):
    focal_flags = {"MAÏSON": True, "Maison ": False, "Maîson": False, None: None}
    assert_expression_results(
        spark, "string", brands.focal_flag("value", BRANDS), focal_flags
    )
    divisions = {
        "DERMIX": "Dermatological",
        "Maison": "Luxe",
        None: "Consumer Products",
    }
    assert_expression_results(
        spark, "string", brands.brand_division("value", BRANDS), divisions
    )
    assert_expression_results(
        spark,
        "string",
        brands.product_division("value", BRANDS),
        divisions | {"DERMIX": "Consumer Products"},
    )


def test_normalize_name_strips_precomposed_and_combining_accents(spark):
    expected = {
        "Maïson & Co. 2": "maisonco2",
        "MAI\N{COMBINING DIAERESIS}SON": "maison",
        "Ø": "ø",
        "—": "",
        None: None,
    }
    assert_expression_results(spark, "string", text.normalize_name("value"), expected)


def test_word_ngrams_span_any_separator(spark):
    texts = table(spark, "value string", [("It's 2\nGOOD",), ("Two words",), ("",)])
    tokenized = texts.select(text.words("value").alias("words"))
    assert values(tokenized, text.word_ngrams("words", 3)) == [
        ["it s 2", "s 2 good"],
        [],
        [],
    ]


def test_sentences_split_on_punctuation_and_line_breaks(spark):
    sentences = F.array_remove(text.sentences("value"), "")
    assert_expression_results(
        spark,
        "string",
        sentences,
        {"It is $4.50.  Wow!\r\nOk": ["It is $4.50.", "Wow!", "Ok"]},
    )
