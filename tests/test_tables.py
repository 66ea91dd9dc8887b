"""Tests for table write modes."""

import pyarrow.parquet as pq
import pytest

from boardtrail.session import checkpoint
from boardtrail.sources.tables import Table
from tests.support import day, collect_sorted_tuples

SCHEMA = "key int, dt date, value string"


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        [(key, day(day_num), text) for key, day_num, text in records], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, by_date="dt")


def test_missing_or_empty_table_has_no_rows_or_high_water_mark(table, rows):
    assert table.read().isEmpty() and table.high_water_mark("dt") is None
    table.replace(rows())
    assert table.read().isEmpty() and table.high_water_mark("dt") is None


def test_partition_overwrite_keeps_other_dates_and_full_overwrite_drops_them(
    table, rows
):
    table.replace(rows((1, 1, "old"), (2, 2, "old")))
    table.replace_dates(rows((3, 2, "new")))
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "old"),
        (3, "new"),
    ]
    assert table.high_water_mark("dt") == day(2)
    table.replace(rows((4, 1, "only")))
    assert collect_sorted_tuples(table.read(), "key") == [(4,)]


def test_append_new_keys_skips_existing_rows_and_upsert_updates_them(table, rows):
    table.append(rows((1, 1, "first")))
    table.append_new_keys(rows((1, 2, "second"), (2, 1, "second")), ["key"])
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "first"),
        (2, "second"),
    ]
    table.upsert(checkpoint(rows((1, 1, "third"), (3, 3, "third"))), ["key"])
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "third"),
        (2, "second"),
        (3, "third"),
    ]


def test_ignores_uncommitted_files_from_killed_append(table, rows):
    # Simulate leftover task output from a killed job by writing to the committer's temporary directory.
    rows((1, 1, "a")).write.partitionBy("dt").parquet(
        f"{table.path}/_temporary/0/task_202501010000_0001_m_000000"
    )
    table.append_new_keys(rows((1, 1, "a")), ["key"])
    assert collect_sorted_tuples(table.read(), "key") == [(1,)]


@pytest.mark.parametrize("load", ["replace", "replace_dates", "append"])
def test_writes_use_zstd_compression(table, rows, tmp_path, load):
    getattr(table, load)(rows((1, 1, "a")))
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
