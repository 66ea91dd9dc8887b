"""Tests that every query with reference SQL exactly matches DuckDB's result on the same tables."""

import pytest

from boardtrail.queries.catalog import QUERIES
from boardtrail.queries.warehouse import job_postings_mart
from tests.support import STATEMENTS, assert_matches_arrow, assert_same_rows, sql


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(result_of, data_dir, name):
    result = result_of(name, data_dir)
    expected = sql(data_dir, STATEMENTS[name])
    assert expected.num_rows > 0 and result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())


def test_warehouse_built_from_archive_files_matches_reference_sql(spark, data_dir):
    postings_df = job_postings_mart(spark, data_dir)
    assert_matches_arrow(
        postings_df.drop("built_at"), sql(data_dir, STATEMENTS["postings"])
    )
    assert postings_df.select("built_at").dropna().distinct().count() == 1
