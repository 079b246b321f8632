"""Generate a complete set of small input tables by sampling from pools of edge-case values.

All data is synthetic, and much of it is intentionally malformed. The pools are small so
that ties, duplicates and key collisions are common.
"""

import datetime
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import build_arrow_table, timestamp_at_hour
from wishlens.sources.inputs import SCHEMAS

RULE_TERMS = [
    *(
        ("complaint", "complaint", 1, term)
        for term in ("doesn.t work", "sting", "rash", "ужас")
    ),
    *(
        ("desire", "desire", 1, term)
        for term in ("wish", "need", "lack", "i'd love", "(please)")
    ),
    ("theme", "Sun", 1, "spf"),
    ("theme", "Sun", 1, "no spf"),
    ("theme", "Sun", 7, "uv+"),
    ("theme", "Key Ingredients", 2, "vitamin.c"),
    ("theme", "Key Ingredients", 2, "aha"),
    ("theme", "Key Ingredients", 5, "aha"),
    ("theme", "Key Ingredients", 2, "unobtainium"),
    ("theme", "Sensitive", 3, "sting"),
    ("theme", "Kid's \\ ${size}", 3, "mini"),
    ("theme", "Éclat", 6, "éclat"),
    ("quote", "Sun", 1, "no spf"),
    ("quote", "Sun", 1, "$"),
    ("quote", "Sun", 2, "$"),
    ("quote", "Sensitive", 3, "it stings"),
    ("quote", "Éclat", 6, "never said"),
    ("category", "Serum", 1, "serum"),
    ("category", "Cream", 1, "cream"),
    ("category", "Numbered", 2, "no. 5"),
]
BRAND_RULES = [
    ("maison", "Luxe", True),
    ("maïson", "Professional", True),
    ("dermix", "Dermatological", False),
]

SENTENCES = [
    "I WISH it had SPF.",
    "There is no spf for $40.",
    "Needs vitamin-c!",
    "I need vitamin\nc.",
    "I'd love vitamin😀c",
    "Nice black mini bottle.",
    "It stings, haha.",
    "Longer lasting (please)",
    "Doesn’t work\r\nat all.",
    "Quel ÉCLAT, wish for uv+",
    "УЖАС",
    "Wish for a bigger jar.",
    "Fine overall.",
]
NAMES = [
    "Day Cream",
    "day  cream",
    "Night Serum Cream",
    "Rose Night Serum SPF 30",
    "No. 5 Mini",
    "Éclat AHA",
    "™",
    None,
]
BRANDS = [
    "Maison",
    "MAISON",
    "Maïson",
    "Maïson",
    "Maison ",
    "Dermix",
    "DERMIX",
    "Acme",
    "A.C.M.E.",
    "&",
    None,
]
TIMES = [
    "unknown",
    "2021-02-30",
    "2020",
    "03/14/2024",
    "2024-03-05x",
    " 2024-03-05",
    "2024-3-5",
    "",
    None,
]
LINES = [
    "",
    "   ",
    "# Shop",
    "# Error 404",
    "## Page Not Found",
    "Now with vitamin c and no spf. See [the mini range](https://shop.example/mini) today.",
    "- [AHA (7)](https://shop.example/a)",
    "- [AHA (7)](https://shop.example/b)",
    "- [Vitamin C (Pure) (12)](https://shop.example/c)",
    "- [Huge (1234567890)](https://shop.example/d)",
    "See - [Inline (3)](https://shop.example/e)",
    "$12.00",
]
CLAIMS = [
    "  Soft veil with SPF  ",
    "Éclat in one sweep",
    "Pick a size:",
    "One size only",
    "[15 ml](/small)",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    reviews = _generate_reviews(rng, 900)
    redelivered = [
        {**rng.choice(reviews), "rating": rng.choice([None, 1, 5])} for _ in range(80)
    ]
    arrivals = [
        {
            **row,
            "arrival_id": arrival_id,
            "arrived_at": timestamp_at_hour(rng.randrange(0, 1500, 12)),
        }
        for arrival_id, row in enumerate(
            _generate_reviews(rng, 200, products=16) + redelivered + redelivered[:20]
        )
    ]
    sources = ["shop", "Shop", "shop-2025-01-01", "press", "rival", "retired"]
    dates = ["2026-01-05", "2026-01-12", "2026-01-19", "2026-02-02"]
    invalid_names = [
        "notes.md",
        "-2026-01-05.md",
        "shop-2026-02-30.md",
        "shop-2026-03-02.MD",
        "shop-2026-03-02 copy.md",
    ]
    return {
        "raw_reviews": reviews,
        "review_arrivals": arrivals + rng.sample(arrivals, 30),
        "snapshot_files": [
            *(
                (f"{source}-{date}.md", _generate_page(rng))
                for source in sources
                for date in dates
            ),
            *((name, _generate_page(rng)) for name in invalid_names),
            ("shop-2026-03-09.md", ""),
        ],
        "page_sources": [
            ("shop", "https://WWW.Shop.example:8443/a?b=c", "MAISON"),
            ("Shop", "https://user@www.www.example/", "Maïson"),
            ("shop-2025-01-01", "shop.example/no-scheme", "Acme"),
            ("press", "http://news.example", None),
            ("rival", "https://eu.rival.example#top", "Dermix"),
            ("never-saved", "https://never.example/", "Maison"),
        ],
        "page_fetches": [
            (
                fetch_id,
                rng.choice([*sources[:3], "new"]),
                timestamp_at_hour(rng.choice([100, 101, 2000])),
                rng.choice([None, "", "😀" * 99, "😀" * 100, _generate_page(rng)]),
                rng.choice([None, None, None, "timed out", ""]),
            )
            for fetch_id in range(40)
        ],
        "raw_catalog": [
            (
                rng.choice([None, 1, 2, 9]),
                rng.choice([None, *sources]),
                rng.choice([None, "https://shop.example"]),
                rng.choice([None, "", "  ", "\t", "\N{NO-BREAK SPACE}", " a ", "😀"]),
            )
            for _ in range(60)
        ],
        "rule_terms": RULE_TERMS,
        "brand_rules": BRAND_RULES,
        "theme_concepts": [
            ("Sun", "Veil", None, "", "$60", "None yet"),
            ("Unknown", "a", "b", "c", "d", "e"),
        ],
        "curated_quotes": [
            ("Sensitive", "Picked by an editor."),
            ("Unknown", "Not a theme."),
        ],
    }


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, rows in tables.items():
        pq.write_table(
            build_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_reviews(rng: random.Random, count: int, products: int = 14) -> list[dict]:
    rows = []
    for _ in range(count):
        # Simulate key skew: one product and one author each account for about a third of the rows.
        product = rng.choice([0, rng.randrange(products), rng.randrange(products)])
        date = datetime.date(2023, 1, 1) + datetime.timedelta(
            days=rng.choice([rng.randrange(700), 500])
        )
        text = " ".join(rng.sample(SENTENCES, rng.randint(1, 2)))
        rows.append(
            {
                "author_id": rng.choice(
                    ["0"] * 6 + [None, "", "007"] + [str(rng.randrange(90))] * 9
                ),
                "product_id": rng.choice([None, ""] + [f"P{product}"] * 30),
                "submission_time": rng.choice(
                    [rng.choice(TIMES), f"{date} 10:00", f"{date}T08"]
                    + [f"{date}"] * 12
                ),
                "review_text": rng.choice([None, "", " "] + [text] * 20),
                "product_name": rng.choice(
                    [rng.choice(NAMES)] + [NAMES[product % len(NAMES)]] * 9
                ),
                "brand_name": rng.choice(
                    [rng.choice(BRANDS)] + [BRANDS[product % len(BRANDS)]] * 40
                ),
                "price_usd": rng.choice([None, float("nan"), 24.99, 25.0, 50.0, 50.01]),
                **_generate_review_fields(rng),
            }
        )
    duplicates = rng.sample(rows, count // 10)
    edits = [
        {**row, **_generate_review_fields(rng)} for row in rng.sample(rows, count // 10)
    ]
    cross_posted = [
        {**row, "product_id": f"{row['product_id']}-mini"}
        for row in rng.sample(rows, 4)
    ]
    key_collisions = [{**rows[0], "review_text": None}, {**rows[0], "review_text": ""}]
    return rows + duplicates + edits + cross_posted + key_collisions


def _generate_review_fields(rng: random.Random) -> dict:
    return {
        "rating": rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 5, 10]),
        "is_recommended": rng.choice(
            [None, "1", "0", "1.0", "true", "False", " 1", "yes"]
        ),
        "review_title": rng.choice([None, "", "I wish", "😀", "ｚ"]),
        "skin_tone": rng.choice([None, "", "fair", " Fair "]),
        "skin_type": rng.choice([None, "dry", "Dry", "oily", "unknown", "\t"]),
    }


def _generate_page(rng: random.Random) -> str:
    lines = []
    for _ in range(rng.randint(1, 14)):
        name = rng.choice([*NAMES[:-1], " ROSE night serum - SPF ", "Cream (Boxed)"])
        price = rng.choice(
            ["$9.50", "$41.00", "$41.00", "$1,200.00", "$41.0", "Sold out"]
        )
        count = rng.choice(["882", "10.7K", "4.5(1K)", "4.1(23)", "Peek"])
        tile_price = rng.choice(
            [f"**{price}**](https://x.example)", f"**{price} - $2,000.00** \\\\"]
        )
        cards = [
            [
                f"### {name}",
                "",
                rng.choice(CLAIMS),
                rng.choice(["", "$60.00 VALUE"]),
                price,
            ],
            [
                f"## [{name}](https://x.example)",
                rng.choice(CLAIMS),
                f"Old price$99.00New price{price}",
            ],
            [
                f"[![Maison - {name}](https://x.example/1.jpg)\\\\",
                "\\\\",
                f"{count}\\\\",
                tile_price,
            ],
        ]
        lines += rng.choice(cards) + rng.sample(LINES, rng.randint(0, 2))
    return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n", "\r"])
