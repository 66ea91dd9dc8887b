"""Tests for how each type of data quality check detects and counts known violations."""

import pytest

from boardtrail.operators.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    list_violations,
    run_checks,
)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (1, "ok"),
        (1, "ok"),
        (1, "OK"),
        (9, "OK"),
        (9, ""),
        (None, None),
        (None, None),
    ]
    return {
        "child": spark.createDataFrame(rows, "id int, status string"),
        "parent": spark.createDataFrame([(1,), (1,), (None,)], "id int"),
    }


@pytest.mark.parametrize(
    ("check", "violations", "rows_by_id"),
    [
        (NotNull("child", ["status"]), 2, {None: 2}),
        (Unique("child", ["id"]), 2, {1: 3, 9: 2}),
        (Unique("child", ["id", "status"]), 2, {1: 2, None: 2}),
        (AcceptedValues("child", ["status"], ["ok"]), 2, {1: 1, 9: 2}),
        (Relationship("child", ["id"], parent="parent"), 2, {9: 2}),
        (Relationship("parent", ["id"], parent="child"), 0, {}),
    ],
)
def test_violations_are_counted_and_listed(tables, check, violations, rows_by_id):
    [result] = run_checks([check], tables)
    assert (result.violations, result.passed) == (violations, violations == 0)
    violation_rows = list_violations([check], tables, ["id"]).collect()
    assert {row.id: row.violating_rows for row in violation_rows} == rows_by_id
