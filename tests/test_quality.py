"""Tests that each data quality check passes on valid rows and reports the correct failure count on invalid rows."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.builders import TERMS, review, table
from tests.comparison import assert_same_rows, get_exchange_row_counts
from tests.odd_tables import generate_edge_case_tables, write_tables
from wishlens.jobs.warehouse import build_quality_checks
from wishlens.operators import quality
from wishlens.operators.quality import Check, Domain, Superset
from wishlens.plans.quality import quality_report
from wishlens.plans.sql import build_query

CHECKS = [
    Check("child", "value", "not_null"),
    Check("child", "value", "unique"),
    Check("child", "value", "accepted_values", domain=Domain(["a"])),
    Check("child", "value", "relationships", parent=("parent", "value")),
]
VALUES_WITH_VIOLATIONS = [
    "a",
    "a",
    "a",
    "A",
    "b",
    "b",
    "",
    None,
    None,
    None,
    None,
    None,
]


def column(spark, entries):
    return table(spark, "value string", [(entry,) for entry in entries])


@pytest.mark.parametrize(
    ("entries", "failures"),
    [([], [0] * 4), (["a"], [0] * 4), (VALUES_WITH_VIOLATIONS, [5, 2, 3, 4])],
)
def test_report_counts_failing_rows_or_distinct_values_by_check_type(
    spark, entries, failures
):
    relations = {
        "child": column(spark, entries),
        "parent": column(spark, ["a", "a", None, "unused"]),
    }
    expected = [
        ("child", "value", check.name, count, count == 0)
        for check, count in zip(CHECKS, failures)
    ]
    assert_same_rows(quality.quality_report(relations, CHECKS).collect(), expected)


def test_individual_checks_return_violations(spark):
    child = column(spark, VALUES_WITH_VIOLATIONS)
    parent = column(spark, ["a", None])
    assert quality.check_not_null(child, "value").collect() == [(None, "value")] * 5
    assert dict(quality.check_unique(child, "value").collect()) == {"a": 3, "b": 2}
    assert dict(
        quality.check_relationships(child, "value", parent, "value").collect()
    ) == {"A": 1, "b": 2, "": 1}
    invalid_values = quality.check_accepted_values(
        child, {"value": Domain(["A"], ignore_case=True)}
    )
    assert_same_rows(invalid_values.collect(), [("value", "b", 2), ("value", "", 1)])


def test_incomplete_check_raises_value_error(spark):
    with pytest.raises(ValueError, match="incomplete"):
        quality.quality_report(
            {"child": column(spark, [])}, [Check("child", "value", "relationships")]
        )


def test_warehouse_declares_56_checks():
    check_counts = Counter(check.name for check in build_quality_checks(TERMS))
    assert check_counts == {
        "not_null": 39,
        "unique": 9,
        "accepted_values": 6,
        "relationships": 2,
    }


@pytest.mark.parametrize(
    ("common", "own"),
    [
        ([], []),
        ([], VALUES_WITH_VIOLATIONS),
        (VALUES_WITH_VIOLATIONS, []),
        (["a", "c", None], ["a", "b", "b", "c", None]),
    ],
)
def test_superset_failure_counts_match_full_scan(spark, common, own):
    child = column(spark, common)
    superset = child.selectExpr("value", "false AS own").union(
        column(spark, own).selectExpr("value", "true")
    )
    relations = {
        "child": child,
        "wider": superset,
        "second": superset,
        "outer": superset,
        "parent": column(spark, ["a"]),
    }
    checks = [
        replace(check, relation=name)
        for name in ("outer", "wider", "child", "second")
        for check in CHECKS
    ]
    superset_specs = dict.fromkeys(("wider", "second"), Superset("child", "own")) | {
        "outer": Superset("wider", "false")
    }
    shared_scan_report = quality.quality_report(relations, checks, superset_specs)
    assert_same_rows(
        shared_scan_report.collect(),
        quality.quality_report(relations, checks).collect(),
    )


def test_warehouse_report_shuffles_each_review_id_once(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        generate_edge_case_tables() | {"raw_reviews": [review() for _ in range(1_000)]},
    )
    assert (
        max(get_exchange_row_counts(quality_report(spark, input_dir), "Shuffle"))
        < 1_100
    )
