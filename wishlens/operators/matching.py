"""Match scraped product names to reviewed products by the Jaccard similarity of their tokens.

Names within a brand share most of their tokens, so even a filtered pairwise comparison is quadratic in the
size of the brand. Short names are therefore matched with an equi-join on token subsets, and only the
rare long names go through a prefix filter. Both methods are exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wishlens.functions.expressions import nested_literal
from wishlens.functions.text import words
from wishlens.scaling.joins import join_in_blocks
from wishlens.scaling.ranking import first_per_group
from wishlens.scaling.scratch import materialize, materialize_with_totals
from wishlens.scaling.sizes import estimate_partitions

# At a similarity threshold of 3/5, a ten-token name expands to 386 candidate subsets.
MAX_SHORT_NAME = 10

# Approximate size of one exploded subset row.
_SUBSET_BYTES = 128

_LISTING_KEY = ["brand_key", "listing_name"]


def match_listings_to_products(
    listings: DataFrame,
    products: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    max_short_name: int = MAX_SHORT_NAME,
) -> DataFrame:
    """Match each distinct listing (brand_key, name) to the most similar staged product of the same brand.

    Ties go to the smallest ``product_id``. Product ID and similarity are null if no product meets the threshold.
    """
    names, max_listing_tokens = _materialize_with_words(
        listings.select("brand_key", F.lower("name").alias("listing_name")).distinct(),
        "listing_name",
    )
    catalog, max_product_tokens = _materialize_with_words(
        products.filter("product_id IS NOT NULL AND brand_name IS NOT NULL").select(
            F.lower("brand_name").alias("brand_key"), "product_id", "product_name"
        ),
        "product_name",
    )
    is_short = F.col("size") <= max_short_name
    candidates = _subset_join_candidates(
        names.filter(is_short), catalog.filter(is_short), threshold, max_short_name
    )
    if max_listing_tokens > max_short_name:
        candidates = candidates.unionByName(
            prefix_filter_candidates(names.filter(~is_short), catalog, threshold)
        )
    if max_product_tokens > max_short_name:
        long_products = catalog.filter(~is_short)
        candidates = candidates.unionByName(
            prefix_filter_candidates(names.filter(is_short), long_products, threshold)
        )

    overlap = F.col("shared")
    union_size = F.expr("size + product_size - shared")
    matches = candidates.filter(
        overlap * threshold.denominator >= union_size * threshold.numerator
    )
    scored = matches.select(
        *_LISTING_KEY, "product_id", (overlap / union_size).alias("similarity")
    )
    best_matches = first_per_group(
        scored, _LISTING_KEY, [F.desc("similarity"), F.asc("product_id")]
    )
    return names.select(*_LISTING_KEY).join(best_matches, _LISTING_KEY, "left")


def _materialize_with_words(df: DataFrame, name_col: str) -> tuple[DataFrame, int]:
    """Add sorted distinct ``words`` and their count, ``size``. Return the materialized result and the maximum size."""
    tokenized = df.withColumn("words", F.sort_array(F.array_distinct(words(name_col))))
    result, totals = materialize_with_totals(
        tokenized.withColumn("size", F.array_size("words")), longest=F.max("size")
    )
    return result, totals["longest"] or 0


def _subset_join_candidates(
    names: DataFrame, catalog: DataFrame, threshold: Fraction, max_tokens: int
) -> DataFrame:
    """Generate candidates by joining on every token subset large enough to meet the threshold.

    Among products that contain a subset, the one with the fewest tokens is the most similar to any listing
    that also contains it, so only one product per subset is needed. A subset smaller than the true intersection
    can only underestimate a pair's similarity, and the true intersection is among the subsets.

    Spark's size estimate does not account for exploding names into subsets, so use a merge hint to prevent a
    broadcast and repartition explicitly to control how many products each task explodes.
    """
    masks = _subset_masks(threshold, max_tokens)
    (estimated_bytes,) = catalog.agg(F.sum(F.array_size(masks)) * _SUBSET_BYTES).first()
    products = catalog.repartition(
        estimate_partitions(catalog.sparkSession, estimated_bytes), "product_id"
    )
    shortest_per_subset = first_per_group(
        _explode_subsets(products, masks),
        ["brand_key", "subset"],
        [F.asc("size"), F.asc("product_id")],
    ).select("brand_key", "subset", "product_id", F.col("size").alias("product_size"))
    joined = _explode_subsets(names, masks).join(
        shortest_per_subset.hint("merge"), ["brand_key", "subset"]
    )
    return joined.select(*_LISTING_KEY, "size", "product_id", "product_size", "shared")


def _subset_masks(threshold: Fraction, max_tokens: int) -> Column:
    """Return the bitmasks that select at least a ``threshold`` fraction of a row's ``size`` tokens."""
    masks = [
        [mask for mask in range(1, 2**size) if mask.bit_count() >= size * threshold]
        for size in range(max_tokens + 1)
    ]
    return F.get(nested_literal(masks, "array<array<int>>"), "size")


def _explode_subsets(df: DataFrame, masks: Column) -> DataFrame:
    """Explode each row into one row per bitmask, with the token subset that the mask selects."""
    return (
        df.withColumn("mask", F.explode(masks))
        .withColumn("shared", F.bit_count("mask"))
        .withColumn(
            "subset",
            F.expr(
                "array_join(filter(words, (word, index) -> getbit(mask, index) = 1), ' ')"
            ),
        )
    )


def prefix_filter_candidates(
    names: DataFrame, catalog: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidates with a prefix filter: similar names must share one of their least frequent tokens.

    A positional filter also requires enough tokens from the rarest shared token onward to reach the minimum overlap.
    Tokens that appear in many of a brand's prefixes are joined in blocks to mitigate skew.
    """
    catalog_tokens = catalog.select("brand_key", F.explode("words").alias("word"))
    token_counts = materialize(catalog_tokens.groupBy("brand_key", "word").count())

    def explode_prefix(df: DataFrame, key_col: str) -> DataFrame:
        sorted_tokens = F.sort_array(
            F.collect_list(F.struct(F.zeroifnull("count"), "word"))
        )["word"]
        prefix = F.slice("by_rarity", 1, F.col("size") - _min_overlap(threshold) + 1)
        return materialize(
            df.withColumn("word", F.explode("words"))
            .join(token_counts, ["brand_key", "word"], "left")
            .groupBy("brand_key", key_col, "words", "size")
            .agg(sorted_tokens.alias("by_rarity"))
            .select(
                "brand_key",
                key_col,
                "words",
                "size",
                F.posexplode(prefix).alias("skipped", "word"),
            )
        )

    deduped_catalog = first_per_group(
        catalog, ["brand_key", "words"], [F.asc("product_id")]
    )
    product_prefixes = explode_prefix(deduped_catalog, "product_id").withColumnsRenamed(
        {name: f"product_{name}" for name in ("words", "size", "skipped")}
    )
    overlap = F.array_size(F.array_intersect("words", "product_words")).alias("shared")
    max_overlap = F.expr("least(size - skipped, product_size - product_skipped)")
    size_sum = F.expr("size + product_size")
    can_match = (
        max_overlap * threshold.denominator
        >= (size_sum - max_overlap) * threshold.numerator
    )
    joined = join_in_blocks(
        explode_prefix(names, "listing_name"), product_prefixes, ["brand_key", "word"]
    ).filter(can_match)
    return joined.select(*_LISTING_KEY, "size", "product_id", "product_size", overlap)


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of tokens that a name with ``size`` tokens must share with a match."""
    return F.ceil(F.col("size") * threshold.numerator / threshold.denominator).cast(
        "int"
    )
