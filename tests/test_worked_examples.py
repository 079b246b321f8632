"""Test named queries against hand-computed results, covering thresholds, ties and nulls. All data is synthetic."""

import math

import pytest

from tests.builders import BRANDS, TERMS, day, timestamp_at_hour, review
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables
from wishlens.plans import catalog, dashboard, market, pages, quality
from wishlens.sources.inputs import SCHEMAS


@pytest.fixture
def folder(tmp_path):
    """Return a factory that writes a data directory with the test rules. Unspecified tables are empty."""
    rule_sets = {
        "complaint": [("complaint", TERMS.complaint)],
        "desire": [("desire", TERMS.desire)],
        "theme": TERMS.themes,
        "quote": TERMS.quote_keywords.items(),
        "category": TERMS.categories,
    }
    rule_tables = {
        "rule_terms": [
            (rule_set, label, priority, term)
            for rule_set, labelled_terms in rule_sets.items()
            for priority, (label, terms) in enumerate(labelled_terms)
            for term in terms
        ],
        "brand_rules": [(spelling, "Luxe", True) for spelling in BRANDS.focal],
    }
    return lambda **tables: write_tables(
        tmp_path, dict.fromkeys(SCHEMAS, []) | rule_tables | tables
    )


def rival(brand, text="Fine.", rating=5, **fields):
    return review(text, rating, product_id=f"of {brand}", brand_name=brand, **fields)


def make_focal_reviews():
    """Build reviews with six focal wishes: two sun care, two packaging, one unrated on price and one unthemed."""
    return [
        review("I wish it had SPF", 4, author_id="ann"),
        review("Needs sunscreen", 1, author_id="ann"),
        review("I want a pump, it leaks", 3),
        review("Needs a better bottle", 2),
        review("Wish it were cheaper, $", None),
        review("I hope for more", 5),
        *(review() for _ in range(10)),
        rival("Acme", "I wish it had SPF", 1),
    ]


def test_headline_kpis_and_theme_rankings(spark, folder):
    data_dir = folder(raw_reviews=make_focal_reviews())
    assert dashboard.headline_kpis(spark, data_dir).collect() == [
        (16, 4.33, 37.5, 6, 3)
    ]
    top_after_name_tiebreak = [("Packaging", 2, 40.0, 2.5, 1, 1, 2, 1.0)]
    assert (
        dashboard.top_volume_theme(spark, data_dir).collect() == top_after_name_tiebreak
    )
    assert (
        dashboard.most_frustrated_theme(spark, data_dir).collect()
        == top_after_name_tiebreak
    )
    assert_same_rows(
        dashboard.theme_share_of_reviews(spark, data_dir).collect(),
        [("Sun", 2, 40.0, 12.5), ("Packaging", 2, 40.0, 12.5), ("Price", 1, 20.0, 6.3)],
    )


def test_one_in_n_ratio_rounds_half_to_even(spark, folder):
    data_dir = folder(
        raw_reviews=[review("I wish" if i < 2 else None, None) for i in range(25)]
    )
    assert dashboard.headline_kpis(spark, data_dir).collect() == [
        (25, None, 8.0, 2, 12)
    ]


def test_opportunity_brief(spark, folder):
    data_dir = folder(
        raw_reviews=make_focal_reviews(),
        theme_concepts=[("Sun", "Veil", None, "", "mid", "No SPF"), ("sun", *"abcde")],
        curated_quotes=[("Sun", "Picked."), ("Wear", "No such need.")],
    )
    assert_same_rows(
        dashboard.opportunity_brief(spark, data_dir).collect(),
        [
            (
                "Sun",
                2,
                1,
                2.5,
                12.5,
                "Veil",
                "—",
                "",
                "mid",
                "No SPF",
                "Picked.",
                False,
                False,
            ),
            (
                "Packaging",
                2,
                2,
                2.5,
                12.5,
                *"—" * 5,
                "I want a pump, it leaks",
                True,
                True,
            ),
            ("Price", 1, 1, None, 6.3, *"—" * 5, "", False, False),
        ],
    )


def test_top_competitors_require_50_reviews_and_break_ties_by_name(spark, folder):
    review_counts = {
        "A": 49,
        "B": 50,
        "C": 50,
        "D": 50,
        "E": 50,
        "F": 50,
        "G": 51,
        "Maison": 99,
        None: 99,
    }
    data_dir = folder(
        raw_reviews=[
            rival(brand) for brand, count in review_counts.items() for _ in range(count)
        ]
    )
    competitors = dashboard.top_competitors(spark, data_dir).select(
        "brand_name", "review_count"
    )
    assert competitors.collect() == [
        ("G", 51),
        ("B", 50),
        ("C", 50),
        ("D", 50),
        ("E", 50),
    ]


def test_shared_reviews_are_deduplicated_only_when_author_is_known(spark, folder):
    product_ids = ("P1", "P2", "P3")
    shared = [
        review("Needs SPF", 3, author_id="ann", product_id=product_id)
        for product_id in product_ids
    ]
    anonymous = [
        review("Needs a pump", 3, author_id=None, product_id=product_id)
        for product_id in product_ids[:2]
    ]
    assert_same_rows(
        quality.shared_review_impact(
            spark, folder(raw_reviews=shared + anonymous)
        ).collect(),
        [("Sun", 3, 1.2, 1, 1, 0.6667, 2), ("Packaging", 2, 0.8, 2, 2, 1.3333, 1)],
    )


def test_every_price_change_is_reported_with_windows_bounded_by_adjacent_changes(
    spark, folder
):
    history = [
        ("2020-01-01", 10.0, 5),
        ("2023-01-01", 20.0, 1),
        ("2023-01-10", 20.0, 4),
        ("2023-01-11", 30.0, None),
        ("2023-04-10", 30.0, 3),
        ("2023-04-11", 30.0, 1),
        ("2023-10-02", 30.0, 1),
        ("2023-10-03", 30.0, 4),
        ("2024-01-01", 20.0, 2),
    ]
    rows = [
        review("Ok", rating, submission_time=date, price_usd=price)
        for date, price, rating in history
    ]
    assert_same_rows(
        market.price_change_impact(spark, folder(raw_reviews=rows)).collect(),
        [
            ("P1", day("2023-01-01"), 10.0, 20.0, 0, None, None, 2, 2.5, 50.0),
            ("P1", day("2023-01-11"), 20.0, 30.0, 2, 2.5, 50.0, 2, 3.0, 0.0),
            ("P1", day("2024-01-01"), 30.0, 20.0, 1, 4.0, 0.0, 1, 2.0, 100.0),
        ],
    )


def test_complaint_spike_requires_double_the_trailing_12_month_rate(spark, folder):
    def make_reviews(product_id, date, complaints, review_count=10):
        texts = [*complaints, *[None] * (review_count - len(complaints))]
        return [
            review(text, 1 if text else 5, product_id=product_id, submission_time=date)
            for text in texts
        ]

    spike_texts = ["spf", "spf", "pump", "pump", "bad", "bad"]
    baselines = [
        ("exact", "2023-06-30", 3, 10),
        ("mild", "2023-06-30", 4, 10),
        ("old", "2023-05-31", 0, 10),
    ]
    rows = [
        row
        for product_id, date, complaint_count, review_count in [
            *baselines,
            ("thin", "2024-05-01", 0, 9),
        ]
        for row in make_reviews(
            product_id, date, ["bad"] * complaint_count, review_count
        )
        + make_reviews(product_id, "2024-06-01", spike_texts)
    ]
    spikes = market.complaint_spikes(spark, folder(raw_reviews=rows))
    assert spikes.collect() == [("exact", day("2024-06-01"), 10, 6, 10, 3, "Packaging")]


def test_defection_must_occur_1_to_365_days_after_first_complaint(spark, folder):
    cases = [
        ("same day", "Acme", "2023-01-01", 5),
        ("next day", "Acme", "2023-01-02", 5),
        ("next day", "Zeta", "2023-01-03", 5),
        ("a year", "ACME", "2024-01-01", 2),
        ("too late", "Acme", "2024-01-02", 5),
        ("no brand", None, "2023-01-02", 5),
    ]
    rows = [
        review("No spf", 2, author_id=author, submission_time="2023-01-01")
        for author, *_ in cases
    ]
    rows += [
        rival(brand, rating=rating, author_id=author, submission_time=date)
        for author, brand, date, rating in cases
    ]
    rows += [
        review("Bad", 1, author_id="bo"),
        rival("Zeta", rating=None, author_id="bo", submission_time="2024-03-09"),
    ]
    assert_same_rows(
        market.complaint_defections(spark, folder(raw_reviews=rows)).collect(),
        [("Sun", "acme", 2, 1, 183.0), ("Unthemed", "zeta", 1, 0, 4.0)],
    )


def test_wish_sentence_themes_are_assigned_independently(spark, folder):
    text = "Love the SPF!  \r\n\n Wish it had a 1.5 oz pump. I hope so?I do "
    rows = market.wish_sentences(
        spark, folder(raw_reviews=[review(text, None), review("No spf.")])
    ).collect()
    assert [row[1:] for row in rows] == [
        ("P1", True, None, 2, "Wish it had a 1.5 oz pump.", "Sun", "Packaging"),
        ("P1", True, None, 3, "I hope so?I do", "Sun", None),
    ]


def test_product_lines_are_names_shared_across_categories(spark, folder):
    ratings_by_product = {
        "Ana Pale Fern Serum": [5],
        "Bel Pale Fern SPF Cream Jumbo": [5],
        "Cor Tide SPF Serum Jumbo": [1],
        "Dax Tide Cream": [1],
        "Eos SPF Serum": [5, 5, 5],
        "Eos SPF Serum Jumbo": [5],
    }
    rows = [
        review("Needs a pump", rating, product_id=name, product_name=name)
        for name, ratings in ratings_by_product.items()
        for rating in ratings
    ]
    assert_same_rows(
        market.product_line_needs(spark, folder(raw_reviews=rows)).collect(),
        [
            (
                "maison",
                True,
                "Packaging",
                "pale fern",
                2,
                "Moisturizer, Serum",
                2,
                5.0,
                2,
                100.0,
                1.33,
                1,
            ),
            (
                "maison",
                True,
                "Packaging",
                "tide",
                2,
                "Moisturizer, Serum",
                2,
                1.0,
                2,
                100.0,
                1.07,
                2,
            ),
        ],
    )


def test_supply_counts_only_current_focal_listings(spark, folder):
    data_dir = folder(
        raw_reviews=make_focal_reviews(),
        page_sources=[
            ("own", "u", "MAISON"),
            ("shop", "u", "Maison"),
            ("dead", "u", "Maison"),
            ("acme", "u", "Acme"),
        ],
        snapshot_files=[
            ("own-2026-01-01.md", "### Pump Gel\n$5.00"),
            (
                "own-2026-01-08.md",
                "### Day Cream\nNow cheaper, with SPF\n$5.00\n### Sunscreen\n$6.00",
            ),
            ("shop-2026-01-01.md", "### SUNSCREEN\n$7.00"),
            ("dead-2026-01-01.md", "### Pump Gel\n$5.00"),
            ("dead-2026-01-08.md", "# 404"),
            ("acme-2026-01-08.md", "### Pump Gel\n$5.00"),
        ],
    )
    assert_same_rows(
        catalog.catalog_gap(spark, data_dir).collect(),
        [
            ("Sun", 2, 1.0, 2, False),
            ("Packaging", 2, 1.0, 0, True),
            ("Price", 1, None, 1, False),
        ],
    )
    assert_same_rows(
        catalog.claim_complaints(spark, data_dir).drop("promise").collect(),
        [("P1", "maison", "Sun", 16, 1, 6.3), ("P1", "maison", "Price", 16, 0, 0.0)],
    )


def test_source_health(spark, folder):
    versions = [
        "é" * 100,
        "é" * 99,
        "é" * 100,
        "é" * 100,
        "x" * 100 + "\n# Access DENIED",
        "## 404",
    ]
    data_dir = folder(
        page_sources=[("shop", "u", None), ("Stray", "u", None)],
        snapshot_files=[
            *((f"shop-2026-01-0{i}.md", text) for i, text in enumerate(versions, 1)),
            ("stray-2026-01-01.md", "# 404"),
        ],
    )
    assert_same_rows(
        pages.source_health(spark, data_dir).collect(),
        [
            ("shop", True, 6, 1, 4, 4, day("2026-01-06"), day("2026-01-04")),
            ("Stray", True, 0, 0, 0, 0, None, None),
            ("stray", False, 1, 1, 1, 0, day("2026-01-01"), None),
        ],
    )


def test_search_scores_latest_pages_by_bm25_and_breaks_ties_by_source(spark, folder):
    texts = {
        "b-2026-01-01": "SPF a",
        "a-2026-01-01": "b, spf",
        "c-2026-01-01": "spf",
        "c-2026-01-02": "v w x y z",
    }
    data_dir = folder(
        snapshot_files=[(f"{name}.md", text) for name, text in texts.items()]
    )
    score = math.log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / 3))
    assert_same_rows(
        pages.search_snapshots(spark, data_dir).collect(),
        [
            ("Sun", 1, "a", day("2026-01-01"), score),
            ("Sun", 2, "b", day("2026-01-01"), score),
        ],
    )


def test_each_skipped_fetch_has_one_reason(spark, folder):
    fetches = [
        (1, "x" * 100, None),
        (2, "x" * 100, None),
        (3, "x" * 99, None),
        (4, None, None),
        (5, None, ""),
    ]
    data_dir = folder(
        page_fetches=[
            (fetch_id, "shop", timestamp_at_hour(9), *outcome)
            for fetch_id, *outcome in fetches
        ]
    )
    skipped = pages.skipped_fetches(spark, data_dir).select("fetch_id", "reason")
    assert dict(skipped.collect()) == {
        1: "superseded",
        3: "too_short",
        4: "too_short",
        5: "failed",
    }
