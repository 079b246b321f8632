"""Size estimates for partitioning and broadcast decisions."""

import math

from pyspark.sql import DataFrame, SparkSession

from wishlens.scaling.scratch import materialize

BYTES_PER_TASK = 32 * 2**20

# Text compresses so well that Spark would read an input of this size into only a few partitions.
SMALL_INPUT_BYTES = 128 * 2**20

# By default, a map task that writes to more shuffle partitions than this buffers its rows in memory first.
BYPASS_MERGE_THRESHOLD = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, total_bytes: int | None) -> int:
    """Estimate a partition count from the uncompressed size, with at least one per core unless the data is small.

    Spark sizes partitions by compressed bytes, before rows are expanded, so it cannot bound memory use per task.
    """
    partitions_by_size = (total_bytes or 0) / BYTES_PER_TASK
    return max(
        1,
        math.ceil(partitions_by_size),
        min(spark.sparkContext.defaultParallelism, math.ceil(partitions_by_size * 8)),
    )


def estimate_large_shuffle_partitions(spark: SparkSession, total_bytes: int) -> int:
    """Estimate a partition count for a large shuffle.

    Like :func:`estimate_partitions`, but partitions grow up to 8x before their count exceeds
    ``BYPASS_MERGE_THRESHOLD``.
    """
    return max(
        min(estimate_partitions(spark, total_bytes), BYPASS_MERGE_THRESHOLD),
        estimate_partitions(spark, total_bytes // 8),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, based on file sizes. It assumes filters and aggregations drop no rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_task(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for a single task, so its partitioning does not matter."""
    return estimate_size_bytes(df) <= BYTES_PER_TASK


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to get its actual size, unless its estimate is already small enough to broadcast."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work.

    Large DataFrames already have enough partitions and are returned unchanged.
    """
    if estimate_size_bytes(df) >= SMALL_INPUT_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, unique_key)
