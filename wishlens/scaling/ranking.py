"""Ranking and top-N helpers. Strings sort by code point, and nulls always sort last."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wishlens.functions.expressions import ColumnOrName
from wishlens.scaling.joins import join_null_safe
from wishlens.scaling.scratch import materialize


def ascending(*columns: ColumnOrName) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle (a partial
    ``WindowGroupLimit``), so even a skewed group shuffles only a few rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"`{rank_col}` <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group, applying a map-side limit before the shuffle."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def position(*order_by: ColumnOrName) -> Column:
    """Return a global 1-based row number.

    This runs in a single task, so use it only on tables bounded by the rules, the calendar or a limit.
    """
    return F.row_number().over(Window.orderBy(*order_by))


def rank_by(
    df: DataFrame,
    order_by: Sequence[Column],
    rank_col: str,
    within: Sequence[str] = (),
    rank_type: str = "int",
) -> DataFrame:
    """Assign 1-based row numbers by ``order_by``, globally or within groups, to a DataFrame of any size.

    Rows are range-partitioned and numbered in parallel, then offset by the row count of the preceding partitions.
    The partitions are materialized first because their boundaries are sampled and could change on recomputation.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*within, "_range"]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys)
        .count()
        .select(
            *keys, F.zeroifnull(F.sum("count").over(preceding_window)).alias("_offset")
        )
    )
    local_ranks_df = partitioned_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    ranked_df = join_null_safe(local_ranks_df, offsets_df, keys).withColumn(
        rank_col, F.expr(f"`{rank_col}` + _offset").cast(rank_type)
    )
    return ranked_df.drop("_range", "_offset")
