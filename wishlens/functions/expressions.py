"""General helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as the built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def nested_literal(value: object, data_type: str) -> Column:
    """Build a constant array, map or struct. The optimizer constant-folds it into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows embedded in the query plan, so no Python worker is needed."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive expression once per row. The result cannot be nested in another expression.

    Predicate pushdown inlines a projected expression at every reference in the filter, which would
    lowercase a review once per keyword. A single-row generator blocks pushdown only for the filters
    that reference its output; all other filters are still pushed down to the scan.
    """
    return F.explode_outer(F.array(column))
