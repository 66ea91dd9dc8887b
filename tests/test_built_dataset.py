"""Tests that reports on an exported archive and a built warehouse match those on the original tables."""

import shutil

import pytest

from boardtrail.plans.compaction import export_archive
from boardtrail.plans.dataset import Dataset, WarehouseBackedSource, open_dataset
from boardtrail.plans.warehouse import Warehouse, refresh_warehouse
from boardtrail.queries import history
from boardtrail.queries.skills import skill_demand_weekly
from boardtrail.sources.archive import Archive, ArchiveTables
from tests.support import (
    assert_same_rows,
    make_raw_df,
    job,
    make_log_record,
    make_snapshot,
    run_sql_statement,
    collect_sorted_tuples,
    write_tables,
)

REPORTS = [
    "board_size_drops",
    "body_line_changes",
    "bulk_touch_days",
    "hiring_rollup",
    "leftover_entities",
    "posting_events",
    "posting_field_changes",
    "posting_search",
    "postings_as_of",
    "skill_demand_weekly",
    "stale_open_postings",
]


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory):
    archive = Archive(spark, str(tmp_path_factory.mktemp("archive")))
    output_dir = str(tmp_path_factory.mktemp("built"))
    archive.restore(Dataset(spark, awkward_dir).archive)
    export_archive(archive, output_dir)
    refresh_warehouse(spark, archive.root, output_dir)
    shutil.copy(f"{awkward_dir}/skill_catalog.parquet", output_dir)
    return WarehouseBackedSource(raw=output_dir, warehouse=output_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(result_of, built_dir, awkward_dir, name):
    assert_same_rows(
        result_of(name, built_dir).to_pylist(), run_sql_statement(awkward_dir, name)
    )


def test_warehouse_backed_report_does_not_scan_raw_snapshots(spark, built_dir):
    assert not [
        path
        for path in skill_demand_weekly(spark, built_dir).inputFiles()
        if "board_snapshots" in path
    ]


def test_warehouse_backed_dataset_rejects_raw_snapshot_reads(spark, built_dir):
    with pytest.raises(ValueError, match="must not also read"):
        open_dataset(spark, built_dir).table("board_snapshots")


@pytest.mark.parametrize(
    "loaded_days", [(1, 2), (1, 3)], ids=["a day behind", "a late file missed"]
)
def test_stale_warehouse_does_not_mark_postings_closed(spark, tmp_path, loaded_days):
    def make_tables(days):
        return {
            "board_snapshots": [
                make_snapshot(day_number, "acme", [job(1)]) for day_number in days
            ],
            "run_log": [make_log_record(day_number, "acme") for day_number in days],
        }

    data_dir = write_tables(tmp_path, **make_tables([1, 2, 3]))
    Warehouse(spark, data_dir).refresh(
        ArchiveTables(
            *(make_raw_df(spark, *table) for table in make_tables(loaded_days).items())
        )
    )
    for source in (data_dir, WarehouseBackedSource(data_dir, data_dir)):
        assert collect_sorted_tuples(
            history.posting_events(spark, source), "event"
        ) == [("opened",)]
        assert (
            collect_sorted_tuples(
                history.open_postings_daily(spark, source), "open_postings"
            )
            == [(1,)] * 3
        )
        assert (
            history.board_reopen_rates(spark, source).filter("closures > 0").isEmpty()
        )
