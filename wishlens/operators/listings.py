"""Extract product cards and facet links from Markdown pages.

Each page is parsed within its own row, so extraction needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.expressions import evaluate_once
from wishlens.functions.text import lines
from wishlens.operators.pages import SNAPSHOT_KEY
from wishlens.scaling.scratch import materialize


@dataclass(frozen=True)
class CardLayout:
    """A product card layout, defined by Java regular expressions that match whole lines.

    ``opener`` captures the product name, ``price`` a single amount or a range, and ``review_count`` a
    number with an optional K suffix. A card extends from its opener to the next opener or heading.
    """

    name: str
    opener: str
    price: str
    review_count: str | None = None
    has_claim: bool = True


_AMOUNT = r"\$(?:\d{1,3}(?:,\d{3})+|\d+)\.\d{2}"

# Link text must not extend into another link, and the target ends at its matching closing parenthesis.
_LINK_TEXT = r"(?:(?!\]\().)++"
_LINK_TARGET = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"

LAYOUTS = (
    CardLayout("editorial", opener=r"### (.+)", price=rf"({_AMOUNT})"),
    CardLayout(
        "grid",
        opener=rf"## \[({_LINK_TEXT})\]{_LINK_TARGET}",
        price=rf"Old price.*New price({_AMOUNT})",
    ),
    CardLayout(
        "tile",
        opener=rf"\[!\[(?:(?! - |\]\().)*+ - ({_LINK_TEXT})\]{_LINK_TARGET}\\\\",
        price=rf"\*\*({_AMOUNT}(?: - {_AMOUNT})?)\*\*.*",
        # Match a standalone count, or a count in parentheses after the star rating.
        review_count=r"(?:[\d.]+\((?=.*\))|(?!.*\)))(\d+(?:\.\d+)?K?)\)?\\\\",
        has_claim=False,
    ),
)

# Lines that can follow a product name but are not claims: links, prompts and the size notice.
_NOT_A_CLAIM = r"(?s)\A(?:\[.*|.*:|One size only|)\z"
_FIRST_TEXT = r"(?dm)^ *([^ \n].*)$"
_FACET = rf"- \[((?:(?!\]\(| \(\d+\)\]\().)++) \((\d{{1,9}})\)\]{_LINK_TARGET}"


def extract_listings(
    snapshots: DataFrame, layouts: Sequence[CardLayout] = LAYOUTS
) -> DataFrame:
    """Return one row per product card that has a price, preserving all input columns except ``content``."""
    passthrough_cols = [name for name in snapshots.columns if name != "content"]

    def dispatch_layout(expr_fn: Callable[[CardLayout], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("layout") == layout.name, expr_fn(layout))
                for layout in layouts
            )
        )

    layout_name = F.coalesce(
        *(
            F.when(_matches_line("opener", layout.opener), layout.name)
            for layout in layouts
        )
    )
    parsed_cards = (
        _split_into_cards(snapshots, layouts)
        .withColumn("layout", evaluate_once(layout_name))
        .filter("layout IS NOT NULL")
        .withColumns(
            {
                "name": dispatch_layout(
                    lambda layout: _extract_group("opener", layout.opener)
                ),
                "price": evaluate_once(
                    dispatch_layout(lambda layout: _extract_group("body", layout.price))
                ),
                "count": dispatch_layout(
                    lambda layout: _extract_group("body", layout.review_count)
                ),
                "first_text": F.regexp_extract("body", _FIRST_TEXT, 1),
            }
        )
        .filter("price != ''")
    )
    is_claim = dispatch_layout(
        lambda layout: (
            ~_matches_line("first_text", layout.price)
            if layout.has_claim
            else F.lit(False)
        )
    )
    claim = F.trim("first_text")
    return parsed_cards.select(
        *passthrough_cols,
        "line_number",
        "layout",
        F.regexp_replace(F.trim("name"), " +", " ").alias("name"),
        F.when(is_claim & ~claim.rlike(_NOT_A_CLAIM), claim).alias("claim"),
        F.expr(
            "try_cast(translate(substring_index(price, ' - ', 1), '$,', '') AS double) AS price_low"
        ),
        F.expr(
            "try_cast(translate(substring_index(price, ' - ', -1), '$,', '') AS double) AS price_high"
        ),
        F.expr(
            "try_cast(try_cast(replace(count, 'K', 'E3') AS decimal(38,0)) AS bigint) AS review_count"
        ),
    )


def facet_counts(snapshots: DataFrame) -> DataFrame:
    """Extract the product count from each facet link on a page, deduplicating repeated lists."""
    return (
        snapshots.select(*SNAPSHOT_KEY, F.explode(lines("content")).alias("line"))
        .filter(F.startswith("line", F.lit("- [")) & _matches_line("line", _FACET))
        .select(
            *SNAPSHOT_KEY,
            _extract_group("line", _FACET).alias("facet"),
            _extract_group("line", _FACET, 2).try_cast("bigint").alias("sku_count"),
        )
        .distinct()
    )


def listing_prices(listings: DataFrame) -> DataFrame:
    """Return the minimum price per snapshot and product, using the lowercased name as the product key."""
    product_key = F.lower("name").alias("product_key")
    return listings.groupBy(*SNAPSHOT_KEY, product_key).agg(
        F.min("price_low").alias("price")
    )


def listing_changes(listings: DataFrame) -> DataFrame:
    """Detect added, removed and repriced products between a source's consecutive snapshots that have listings."""
    prices = materialize(listing_prices(listings))
    snapshot_pairs = (
        prices.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn(
            "previous_date",
            F.lag("snapshot_date").over(
                Window.partitionBy("source").orderBy("snapshot_date")
            ),
        )
        .filter("previous_date IS NOT NULL")
    )
    previous_prices = prices.withColumnsRenamed(
        {"snapshot_date": "previous_date", "price": "old_price"}
    )
    before = previous_prices.join(snapshot_pairs, ["source", "previous_date"])
    after = prices.withColumnRenamed("price", "new_price").join(
        snapshot_pairs, list(SNAPSHOT_KEY)
    )
    change_type = F.expr("""
        CASE
            WHEN old_price IS NULL THEN 'added'
            WHEN new_price IS NULL THEN 'removed'
            WHEN new_price > old_price THEN 'price_up'
            ELSE 'price_down'
        END
        """)
    join_keys = [*SNAPSHOT_KEY, "product_key", "previous_date"]
    return (
        before.join(after, join_keys, "full")
        .filter("NOT old_price <=> new_price")
        .select(*join_keys, change_type.alias("change_type"), "old_price", "new_price")
    )


def _split_into_cards(snapshots: DataFrame, layouts: Sequence[CardLayout]) -> DataFrame:
    """Split each page into (line_number, opener, body) rows, starting a new row at every opener or heading."""
    openers = "|".join(layout.opener for layout in layouts)
    boundary_re = rf"(?s)\A(?:#|(?:{openers})\z)"
    start_lines = F.array_compact(
        F.transform(
            "lines", lambda line, index: F.when(line.rlike(boundary_re), index + 1)
        )
    )
    cards_expr = """
        inline(transform(starts, (start, index) -> named_struct(
            'line_number', start,
            'opener', element_at(lines, start),
            'body', array_join(
                slice(lines, start + 1, coalesce(get(starts, index + 1) - 1, size(lines)) - start), chr(10)
            )
        )))
    """
    return (
        snapshots.withColumn("lines", lines("content"))
        .withColumn("starts", start_lines)
        .selectExpr("*", cards_expr)
        .drop("content", "lines", "starts")
    )


def _matches_line(column: str, pattern: str) -> Column:
    return F.rlike(column, F.lit(rf"(?d)\A(?:{pattern})\z"))


def _extract_group(column: str, pattern: str | None, group: int = 1) -> Column:
    """Extract a capture group from the first line that fully matches, or return an empty string if none does."""
    return (
        F.regexp_extract(column, f"(?dm)^(?:{pattern})$", group)
        if pattern
        else F.lit("")
    )
