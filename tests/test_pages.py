"""Tests for product card extraction, link parsing, name matching and the knowledge digest on synthetic pages."""

import random
from fractions import Fraction

import pytest

from tests.builders import TERMS, day, snapshots, table
from tests.comparison import assert_same_rows, connect
from wishlens.operators import knowledge, listings, matching
from wishlens.plans import pages

PAGE = r"""# Shop
###  Night   Cream

 Soft all night
$60.00 VALUE
$1,041.00
$5.00
### No Price
## Keep in touch
$9.00
## [Gel (Boxed)](https://shop.example/1)
Pick a size:
Old price$41.00New price$32.80
## [Bare](https://shop.example/2)
Old priceNew price$8.00
[![Maison - Tint - Limited](https://shop.example/1.jpg)\\
Peek\\
4.5(10.7K)\\
**$19.00 - $41.00**](https://shop.example/3)
[![Maison - Gone](https://shop.example/2.jpg)\\
**Sold out**](https://shop.example/4)
[![Maison - New](https://shop.example/3.jpg)\\
**$7.00** \\"""


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_extract_listings_parses_all_card_layouts(spark, line_end):
    cards = listings.extract_listings(
        snapshots(spark, ("shop", "2026-01-05", PAGE.replace("\n", line_end)))
    )
    assert [row[2:] for row in cards.collect()] == [
        (2, "editorial", "Night Cream", "Soft all night", 1041.0, 1041.0, None),
        (11, "grid", "Gel (Boxed)", None, 32.8, 32.8, None),
        (14, "grid", "Bare", None, 8.0, 8.0, None),
        (16, "tile", "Tint - Limited", None, 19.0, 41.0, 10700),
        (22, "tile", "New", None, 7.0, 7.0, None),
    ]


def test_inline_links_are_not_parsed_as_facets_or_cards(spark):
    lines = [
        "- [Vitamin C (Pure) (12)](https://shop.example/c_(pure))",
        "- [Retinol (7)](url) is popular (see below)",
        "- [A (1)](url) and [B (2)](url)",
        "- [Too many (1234567890)](url)",
        "## [Gel](url) is back (at last)\n" + "Old priceNew price$8.00",
        "## [Gel](url) and [Balm](url)\n" + "Old priceNew price$8.00",
        "[![Logo](image) - [Gel](url)\\\\\n" + "**$8.00**",
    ]
    page = snapshots(spark, ("shop", "2026-01-05", "\n".join(lines)))
    assert [row[2:] for row in listings.facet_counts(page).collect()] == [
        ("Vitamin C (Pure)", 12)
    ]
    assert listings.extract_listings(page).collect() == []


def test_large_page_is_parsed_without_truncation(spark):
    links = "[![" + "a - b](c) " * 20_000
    page = "\n".join(
        [links, f"## [{links}", *(f"### Cream {i}\n$5.00" for i in range(50_000))]
    )
    cards = listings.extract_listings(snapshots(spark, ("shop", "2026-01-05", page)))
    assert cards.selectExpr("count(*)", "max(line_number)").first() == (50_000, 100_001)


def test_extract_listings_supports_custom_layout(spark):
    bullet_layout = listings.CardLayout(
        "bullet",
        opener=r"\* (.+)",
        price=r"Now (\$[\d.]+)",
        review_count=r"(\d+) reviews",
    )
    page = snapshots(
        spark, ("shop", "2026-01-05", "* Balm\nVery calm\n12 reviews\nNow $3.50")
    )
    assert listings.extract_listings(page, [bullet_layout]).first()[2:] == (
        1,
        "bullet",
        "Balm",
        "Very calm",
        3.5,
        3.5,
        12,
    )


def test_listing_changes_ignore_error_pages_and_mark_relisted_products_as_added(spark):
    history = snapshots(
        spark,
        ("shop", "2026-01-01", "### A\n$1.00\n### B\n$2.00"),
        ("shop", "2026-01-02", "# 404"),
        ("shop", "2026-01-03", "### a\n$3.00\n### A\n$1.50"),
        ("shop", "2026-01-04", "### A\n$1.50\n### B\n$2.00"),
    )
    assert_same_rows(
        listings.listing_changes(listings.extract_listings(history)).collect(),
        [
            ("shop", day("2026-01-03"), "a", day("2026-01-01"), "price_up", 1.0, 1.5),
            ("shop", day("2026-01-03"), "b", day("2026-01-01"), "removed", 2.0, None),
            ("shop", day("2026-01-04"), "b", day("2026-01-03"), "added", None, 2.0),
        ],
    )


@pytest.mark.parametrize(
    ("max_short_name", "threshold"),
    [(0, Fraction(3, 5)), (5, Fraction(3, 5)), (10, Fraction(1, 2))],
)
def test_name_matching_agrees_with_brute_force_jaccard(
    spark, max_short_name, threshold
):
    rng = random.Random(max_short_name)

    def generate_name() -> str:
        return " ".join(rng.sample("abcdefghijklmn", rng.randint(0, 13)))

    products = [(f"P{i:03}", generate_name(), rng.choice("xy")) for i in range(150)]
    listing_rows = {(rng.choice("xyz"), generate_name()) for _ in range(200)}

    def find_best_match(brand: str, listing_name: str) -> tuple:
        listing_tokens = set(listing_name.split())
        negated_scores = [
            (
                -Fraction(
                    len(listing_tokens & set(product_name.split())),
                    len(listing_tokens | set(product_name.split())),
                ),
                product_id,
            )
            for product_id, product_name, product_brand in products
            if listing_tokens and product_brand == brand
        ]
        negated_score, product_id = min(negated_scores, default=(0, None))
        return (
            (product_id, float(-negated_score))
            if -negated_score >= threshold
            else (None, None)
        )

    result = matching.match_listings_to_products(
        table(spark, "brand_key string, name string", listing_rows),
        table(
            spark,
            "product_id string, product_name string, brand_name string",
            [*products, ("P", None, "x")],
        ),
        threshold,
        max_short_name,
    )
    assert_same_rows(
        result.collect(),
        [(*listing, *find_best_match(*listing)) for listing in listing_rows],
    )


def test_digest_ranks_by_source_count_and_diversifies_terms(spark):
    template = "Every [cream](https://news.example/spf) in {} has SPF {}. Few serums have SPF though."
    archive = snapshots(
        spark,
        (
            "news",
            "2026-01-01",
            template.format("Oslo", 15) + " This is long lasting stuff.",
        ),
        ("wire", "2026-01-01", "Every cream in Rome has SPF 30."),
        (
            "blog",
            "2026-01-08",
            f"### All about our sunscreen\n{template.format('Lima', 50)}\nSunscreen sales are up.",
        ),
        ("dead", "2026-01-09", f"# Page not found\n{template.format('Bonn', 20)}"),
    )
    registry = table(spark, "page_sources", [("blog", "https://blog.example", None)])
    digest = (
        knowledge.knowledge_digest(archive, registry, TERMS)
        .orderBy("point_no")
        .collect()
    )
    assert [(row.statement, row.source_count) for row in digest] == [
        ("Every cream in Lima has SPF 50.", 3),
        ("Sunscreen sales are up.", 1),
        ("Few serums have SPF though.", 2),
    ]
    citations = {
        (row.desire_category, row.theme_sources, row.cited_file, row.cited_url)
        for row in digest
    }
    assert citations == {("Sun", 3, "blog-2026-01-08.md", "https://blog.example")}


def test_digest_statements_appear_in_cited_files(spark, sample_dir):
    file_contents = dict(connect(sample_dir).sql("FROM snapshot_files").fetchall())
    digest = pages.knowledge_digest(spark, sample_dir).collect()
    assert digest and all(
        row.statement in file_contents[row.cited_file] and row.point_no <= 5
        for row in digest
    )
