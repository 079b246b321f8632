"""Joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.scaling.scratch import materialize
from wishlens.scaling.sizes import (
    fits_broadcast,
    get_shuffle_partitions,
    materialize_if_large,
)

MIN_SALT_BUCKETS = 16

# Target rows per block on each side of a many-to-many join.
BLOCK_ROWS = 256

# Bloom filter size in 64-bit words. Only non-zero words are stored.
FILTER_WORDS = 2**20


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join a fact table to a dimension with at most one row per key. ``how`` must be inner or a left join type.

    A dimension within the broadcast threshold is broadcast to avoid shuffling the facts. If its estimate exceeds
    the threshold, it is first materialized to get its actual size, which is cheap compared with that shuffle. If it
    is still too large, the join is salted. The dimension is replicated once per salt bucket, so the bucket count is
    the square root of the shuffle partition count (at least ``MIN_SALT_BUCKETS``), and adaptive query execution
    (AQE) handles any remaining skew.

    The salt defaults to the fact row's source partition ID, which also distributes duplicate rows. Passing a nearly
    unique column as ``spread_by`` allows downstream filters to be pushed down to the fact table scan.
    """
    dim_df = materialize_if_large(dim_df)
    if fits_broadcast(dim_df):
        return fact_df.join(F.broadcast(dim_df), key, how)
    num_salts = max(
        MIN_SALT_BUCKETS, math.isqrt(get_shuffle_partitions(fact_df.sparkSession))
    )
    salt_source = F.hash(spread_by) if spread_by else F.spark_partition_id()
    salted_dim_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return (
        fact_df.withColumn("_salt", F.pmod(salt_source, F.lit(num_salts)))
        .join(salted_dim_df, [key, "_salt"], how)
        .drop("_salt")
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join of two materialized tables.

    Each key's rows are hashed into blocks on both sides, and the join is partitioned by block pair. The cost of
    such a join is driven by its output size, which AQE does not account for.
    """
    tagged_keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    block_counts_df = materialize(
        tagged_keys_df.groupBy(*keys)
        .agg(
            F.expr(f"ceil(count_if(_left) / {block_rows}) AS _rows"),
            F.expr(f"ceil(count_if(NOT _left) / {block_rows}) AS _columns"),
        )
        .filter("_rows > 0 AND _columns > 0")
    )
    block_keys = [*keys, "_row", "_column"]

    def assign_blocks(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(block_counts_df, list(keys))
            .withColumn(
                hash_col, F.pmod(F.xxhash64(*df.columns), F.col(f"{hash_col}s"))
            )
            .withColumn(
                replica_col, F.expr(f"explode(sequence(0, {replica_col}s - 1))")
            )
            .drop("_rows", "_columns")
            .repartition(get_shuffle_partitions(df.sparkSession), *block_keys)
        )

    return (
        assign_blocks(left, "_row", "_column")
        .join(assign_blocks(right, "_column", "_row"), block_keys)
        .drop("_row", "_column")
    )


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``others``, without shuffling ``rows``.

    The keys of ``others`` are broadcast as a Bloom filter of bounded size. It has no false negatives, so only the
    first DataFrame needs an exact join. The false positive rate is about 5% with ten million keys.
    """
    hash_sql = "xxhash64(" + ", ".join(f"`{key}`" for key in keys) + ")"
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_df = others.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed_df = rows.join(F.broadcast(bloom_df), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return probed_df.filter(may_match).drop("_word", "_bits"), probed_df.filter(
        ~may_match
    ).drop("_word", "_bits")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared column names using null-safe equality."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
