"""Tests that every query runs on empty tables, as in a new deployment with no collected data."""

import pytest

from boardtrail.queries.catalog import QUERIES

EMPTY_INPUT_ROW_COUNTS = {
    "hiring_rollup": 1,
    "quality_check_suite": 22,
    "warehouse_gated_build": 6,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(result_of, empty_dir, name):
    assert result_of(name, empty_dir).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
