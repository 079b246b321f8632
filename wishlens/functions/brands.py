"""Brand name classification. Matching is case-insensitive but sensitive to accents and whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName, nested_literal
from wishlens.rules import BrandRules

DIVISIONS = ("Luxe", "Consumer Products", "Dermatological", "Professional")
FOCAL_DIVISION = "Luxe"
DEFAULT_DIVISION = "Consumer Products"


def focal_flag(brand: ColumnOrName, rules: BrandRules) -> Column:
    """Return whether the name matches the focal brand, or null if the name is null."""
    return F.array_contains(
        nested_literal(rules.focal, "array<string>"), F.lower(brand)
    )


def product_division(brand: ColumnOrName, rules: BrandRules) -> Column:
    """Return a product's division: ``FOCAL_DIVISION`` for the focal brand, otherwise ``DEFAULT_DIVISION``."""
    return F.when(focal_flag(brand, rules), FOCAL_DIVISION).otherwise(DEFAULT_DIVISION)


def brand_division(brand: ColumnOrName, rules: BrandRules) -> Column:
    """Look up the brand's division in the rules, falling back to ``DEFAULT_DIVISION``."""
    mapped_division = F.try_element_at(
        nested_literal(dict(rules.divisions), "map<string,string>"), F.lower(brand)
    )
    return F.coalesce(mapped_division, F.lit(DEFAULT_DIVISION))
