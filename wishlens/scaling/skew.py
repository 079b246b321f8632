"""Mitigate data skew by sharding hot keys.

Salting an entire join replicates the lookup side once per salt, which is too expensive for tables as large as a
graph's nodes or a market's reviewers. These helpers shard and replicate only the hot keys, detected by row count.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wishlens.scaling.sizes import get_shuffle_partitions

# Keys with at most this many rows are never sharded.
SHARD_ROWS = 100_000


def hot_keys_from_counts(
    counts_df: DataFrame, total_rows: int, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return the keys whose row count exceeds both ``shard_rows`` and the average shuffle partition size.

    ``counts_df`` holds (key, row count) pairs whose counts sum to ``total_rows``. There are fewer hot keys than
    shuffle partitions, which bounds the broadcast size. Null is treated as a regular key.
    """
    threshold = max(
        shard_rows,
        math.ceil(total_rows / get_shuffle_partitions(counts_df.sparkSession)),
    )
    hot_keys_df = counts_df.toDF("_hot_key", "_rows").filter(f"_rows > {threshold}")
    return F.broadcast(
        hot_keys_df.selectExpr(
            "_hot_key", f"int(ceil(_rows / {threshold})) AS _hot_shards"
        )
    )


def find_hot_keys(df: DataFrame, key: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Count the rows per key in a materialized table and return its hot keys. See :func:`hot_keys_from_counts`."""
    return hot_keys_from_counts(df.groupBy(key).count(), df.count(), shard_rows)


def with_shard_count(
    df: DataFrame, key: str, hot_keys_df: DataFrame, output_col: str = "shards"
) -> DataFrame:
    """Add a column with the shard count for each row's key, which is 1 unless the key is hot."""
    joined_df = df.join(hot_keys_df, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
    return joined_df.withColumn(output_col, F.coalesce("_hot_shards", F.lit(1))).drop(
        "_hot_key", "_hot_shards"
    )


def assign_shards(
    df: DataFrame, key: str, hot_keys_df: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Add the ``shards`` count and a ``shard`` ID, hashed from ``spread_by`` if given or else from the whole row."""
    row_hash = F.xxhash64(spread_by) if spread_by else F.xxhash64(*df.columns)
    return with_shard_count(df, key, hot_keys_df).withColumn(
        "shard", F.pmod(row_hash, F.col("shards")).cast("int")
    )


def join_sharded(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys_df: DataFrame,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Perform a many-to-one join, sharding hot keys across tasks. ``how`` must be inner or a left join type."""
    replicated_df = with_shard_count(lookup_df, key, hot_keys_df).withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    sharded_df = assign_shards(df, key, hot_keys_df, spread_by)
    return sharded_df.join(replicated_df.drop("shards"), [key, "shard"], how).drop(
        "shard", "shards"
    )
