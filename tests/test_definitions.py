"""Check that each query exactly matches its reference SQL on sample, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from wishlens.plans import named_queries, sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.load_statements()]

# Session and data fixtures per case. Edge-case data runs without broadcasts to cover the large-dimension code paths.
CASES = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark_without_broadcasts", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def compare(spark, data_dir: str, name: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, sql.build_query(name), data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since one small query leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (params["case"], params["name"]): pool.submit(
            compare,
            *map(request.getfixturevalue, CASES[params["case"]]),
            params["name"]
        )
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
