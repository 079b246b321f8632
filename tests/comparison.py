"""Compare Spark results with DuckDB results or with each other, ignoring row order."""

import contextlib
import io
import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wishlens.plans.sql import build_query
from wishlens.sources.inputs import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return conn


def fetch_reference_rows(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named relation's SQL definition in DuckDB and return the sorted rows."""
    relation = connect(data_dir).sql(build_query(name))
    return pd.DataFrame(_sort_rows(relation.fetchall()), columns=relation.columns)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets. Floats use a tolerance because summation order can differ."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``query`` run in DuckDB on the tables in ``data_dir``."""
    conn = connect(data_dir)
    expected_schema = conn.sql(f"DESCRIBE {query}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(df.collect(), conn.sql(query).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_exchange_row_counts(df: DataFrame, exchange_type: str) -> list[float]:
    """Execute ``df`` and return the row count of each exchange of the given type: Shuffle or Broadcast."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            rf"{exchange_type}QueryStage .*rowCount=([\d.E+]+)", plan.getvalue()
        )
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of rows its Spark jobs read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stage_ids
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
