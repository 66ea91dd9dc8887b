"""Tests for refreshes, quality gates, backfills and recovery of a warehouse loaded from archive files."""

import json
import shutil
import uuid
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from boardtrail.operators.staging import explode_jobs
from boardtrail.plans.backfill import backfill
from boardtrail.plans.dataset import Dataset
from boardtrail.plans.parity import check_replica_parity
from boardtrail.plans.quarantine import build_with_quarantine, triage_jobs, triage_log
from boardtrail.plans.warehouse import BODIES, TEXTS, Warehouse
from boardtrail.session import materialize
from boardtrail.sources.archive import Archive, ArchiveTables
from tests.support import (
    assert_same_rows,
    day,
    make_raw_df,
    job,
    make_log_record,
    collect_records,
    make_snapshot,
    serialize_snapshot,
    collect_sorted_tuples,
    write_files,
)


def add(archive, *snapshots):
    log_records = [
        make_log_record(row["dt"].day - 2, row["company"], run=row["run_id"])
        for row in snapshots
    ]
    archive.add_snapshots(make_raw_df(archive.spark, "board_snapshots", snapshots))
    archive.add_log(make_raw_df(archive.spark, "run_log", log_records))


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("two_days")
    archive = Archive(spark, str(base_dir / "archive"))
    add(
        archive,
        make_snapshot(1, "acme", [job(1)]),
        make_snapshot(2, "acme", [job(1), job(2)]),
    )
    build = Warehouse(spark, str(base_dir / "warehouse")).refresh(archive)
    assert build.succeeded and len(build.checks) == 22
    return base_dir


@pytest.fixture
def archive(spark, two_days, tmp_path):
    return Archive(
        spark, str(shutil.copytree(two_days / "archive", tmp_path / "the archive"))
    )


@pytest.fixture
def warehouse(spark, two_days, tmp_path):
    return Warehouse(
        spark, str(shutil.copytree(two_days / "warehouse", tmp_path / "warehouse"))
    )


def contents(warehouse):
    return {
        name: collect_sorted_tuples(table.read().drop("built_at"))
        for name, table in warehouse.models.items()
    }


def count_spark_stages(spark, step) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        step()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    return sum(
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(group_id)
    )


def test_restores_archive_without_shuffle(spark, tmp_path):
    history = [
        make_snapshot(day_num, board, [job(day_num)])
        for board in ("acme", "other")
        for day_num in (1, 2, 3)
    ]
    tables = ArchiveTables(
        make_raw_df(spark, "board_snapshots", history),
        make_raw_df(spark, "run_log", [make_log_record(1, "acme")]),
    )
    archive = Archive(spark, str(tmp_path))
    assert count_spark_stages(spark, lambda: archive.restore(tables)) == 2
    assert collect_sorted_tuples(
        archive.snapshots().drop("landed_at")
    ) == collect_sorted_tuples(tables.snapshots.drop("landed_at"))


def test_refresh_is_idempotent(archive, warehouse):
    contents_before = contents(warehouse)
    warehouse.refresh(archive)
    assert contents(warehouse) == contents_before


def test_refresh_loads_from_high_water_mark_and_skips_earlier_partitions(
    archive, warehouse, tmp_path
):
    add(
        archive,
        make_snapshot(2, "acme", [job(1)], run="again"),
        make_snapshot(3, "acme", [job(1, title="Edited")]),
    )
    # Write a synthetic corrupt file to an earlier date partition so that any read of it fails.
    write_files(
        tmp_path / "the archive",
        {f"extracted/packed/dt={day(1)}/part-9.json.gz": b"rubbish"},
    )
    old_files = {
        *tmp_path.glob(f"warehouse/*/dt={day(1)}/*.parquet"),
        *tmp_path.glob(f"warehouse/{BODIES}/*.parquet"),
    }

    assert warehouse.refresh(archive).succeeded
    sightings = collect_sorted_tuples(warehouse.sightings.read(), "run_id", "job_id")
    assert sightings == [
        ("again", 1),
        ("run-1", 1),
        ("run-2", 1),
        ("run-2", 2),
        ("run-3", 1),
    ]
    assert collect_sorted_tuples(warehouse.bodies.read(), "first_seen_dt") == [
        (day(1),),
        (day(2),),
        (day(3),),
    ]
    postings = collect_sorted_tuples(
        warehouse.postings.read(),
        "job_id",
        "title",
        "is_closed",
        "days_observed",
        "content_text",
    )
    assert postings == [
        (1, "Edited", False, 3, "Hello world\n\n"),
        (2, "Data Engineer", True, 1, "Hello world\n\n"),
    ]
    assert len(old_files) >= 2 and all(file.exists() for file in old_files)


@pytest.fixture
def long_lived(spark):
    """Return archive tables in which the same 3 MB of randomly generated bodies appear on each of five days."""
    jobs = [
        job(job_id, content=Random(job_id).randbytes(5000).hex())
        for job_id in range(300)
    ]
    jobs_by_board = {"acme": jobs[:10], "acme-group": jobs}
    history = [
        make_snapshot(day_num, *board)
        for day_num in range(1, 6)
        for board in jobs_by_board.items()
    ]
    return ArchiveTables(
        make_raw_df(spark, "board_snapshots", history).coalesce(1),
        make_raw_df(spark, "run_log", []),
    )


@pytest.fixture
def written_sizes(monkeypatch):
    """Capture the size in bytes of each Parquet table written during a test, including intermediate tables."""
    sizes = []
    original_write = DataFrameWriter.parquet

    def write_and_measure(writer, path, **options):
        original_write(writer, path, **options)
        sizes.append(
            sum(
                file.stat().st_size
                for file in Path(path.removeprefix("file:")).rglob("*.parquet")
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    return sizes


def test_build_does_not_write_body_per_sighting(
    spark, tmp_path, long_lived, written_sizes
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.refresh(long_lived, full=True)
    assert warehouse.postings.read().count() == 300 and max(written_sizes) < 4_000_000


def test_late_file_requires_backfill(spark, archive, warehouse, tmp_path):
    add(archive, make_snapshot(1, "late", [job(7)]))
    warehouse.refresh(archive)
    assert collect_sorted_tuples(warehouse.postings.read(), "job_id") == [(1,), (2,)]

    report_df = backfill(archive.snapshots(), warehouse)
    assert collect_sorted_tuples(report_df) == [
        (day(1), 1, 2, True, 1),
        (day(2), 2, 2, False, 0),
    ]
    assert backfill(archive.snapshots(), warehouse).filter("reloaded").isEmpty()

    warehouse.refresh(archive)
    backfilled_contents = contents(warehouse)
    warehouse.refresh(archive, full=True)
    assert contents(warehouse) == backfilled_contents


def test_refresh_tolerates_schema_drift_and_records_corrupt_inputs(
    archive, warehouse, tmp_path
):
    drifted_payload = serialize_snapshot(
        make_snapshot(
            3, "acme", [{"id": 5, "title": "New", "departments": ["x"], "surprise": 1}]
        )
    )
    partition_dir = f"extracted/dt={day(3)}"
    log_line = json.dumps(make_log_record(3, "acme"))
    files = {
        f"{partition_dir}/a.json.gz": drifted_payload,
        f"{partition_dir}/b.json.gz.tmp": drifted_payload,
        f"{partition_dir}/c.json.gz": drifted_payload[:20],
    }
    files |= {
        f"{partition_dir}/d.json.gz": b"",
        "runs/3.jsonl": f"{log_line}\n{log_line[:5]}".encode(),
    }
    write_files(tmp_path / "the archive", files)

    warehouse.refresh(archive)
    assert collect_sorted_tuples(warehouse.postings.read(), "job_id", "is_closed") == [
        (1, True),
        (2, True),
        (5, False),
    ]
    corrupt_inputs = [
        (f"{partition_dir}/c.json.gz", ""),
        (f"{partition_dir}/d.json.gz", ""),
        ("runs/3.jsonl", log_line[:5]),
    ]
    assert collect_sorted_tuples(warehouse.damaged_inputs.read()) == corrupt_inputs
    warehouse.refresh(archive)
    assert collect_sorted_tuples(warehouse.damaged_inputs.read()) == corrupt_inputs


def test_failed_check_skips_only_downstream_models(archive, warehouse):
    contents_before = contents(warehouse)
    add(archive, make_snapshot(3, "acme", [job(3, content=None)]))
    build = warehouse.refresh(archive, gated=True)
    assert not build.succeeded
    assert collect_sorted_tuples(warehouse.summary(build)) == [
        ("job_content_text", "skipped", None, None),
        ("job_lifecycle", "passed", 3, 0),
        ("job_postings_mart", "skipped", None, None),
        ("stage_job_content", "failed", 3, 1),
        ("stage_job_snapshots", "passed", 4, 0),
        ("stage_run_log", "passed", 3, 0),
    ]
    assert (
        contents(warehouse)["job_postings_mart"] == contents_before["job_postings_mart"]
    )
    assert collect_sorted_tuples(
        warehouse.check_report.read().filter("NOT passed")
    ) == [(BODIES, "not_null", "content", 1, False)]


def test_loads_sightings_without_shuffle(spark, warehouse):
    jobs_df = explode_jobs(
        make_raw_df(
            spark,
            "board_snapshots",
            [make_snapshot(day_num, "acme", [job(7)]) for day_num in (2, 3)],
        )
    )
    assert (
        count_spark_stages(
            spark, lambda: warehouse.load_sightings(jobs_df, since=day(2))
        )
        == 1
    )
    assert collect_sorted_tuples(warehouse.sightings.read(), "dt", "job_id") == [
        (day(1), 1),
        (day(2), 7),
        (day(3), 7),
    ]


def test_loads_body_from_file_arriving_during_interrupted_refresh(archive, warehouse):
    add(archive, make_snapshot(4, "acme", [job(4)]))
    warehouse.load_bodies(explode_jobs(archive.snapshots()), warehouse.marks().bodies)
    add(archive, make_snapshot(3, "acme", [job(3)]))

    assert warehouse.refresh(archive).succeeded
    assert warehouse.row_counts()[BODIES] == 4


def test_valid_and_quarantined_rows_reconcile_with_input(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    for input_df, triage_fn in (
        (explode_jobs(dataset.snapshots), triage_jobs),
        (dataset.raw_log, triage_log),
    ):
        valid_df, quarantined_df = triage_fn(input_df)
        assert_same_rows(
            collect_records(valid_df) + collect_records(quarantined_df.drop("reason")),
            collect_records(input_df),
        )
        assert quarantined_df.filter("reason IS NULL").isEmpty()


def test_gated_build_passes_after_quarantining_invalid_rows(spark, archive, warehouse):
    add(
        archive,
        make_snapshot(
            3,
            "acme",
            [
                job(3, title="First"),
                job(3, title="Last"),
                job(3, content=None),
                job(None),
            ],
        ),
    )
    assert build_with_quarantine(archive, warehouse).succeeded
    assert collect_sorted_tuples(
        warehouse.postings.read().filter("job_id = 3"), "title"
    ) == [("Last",)]
    reasons = collect_sorted_tuples(
        spark.read.parquet(f"{warehouse.root}/quarantine/sightings"), "reason"
    )
    assert reasons == [("missing content",), ("missing job_id",), ("repeated",)]


def test_quarantine_does_not_write_body_per_sighting(long_lived, written_sizes):
    triage_result = triage_jobs(explode_jobs(long_lived.snapshots))
    assert triage_result.kept.count() == 1550 and max(written_sizes) < 4_000_000


def test_missing_archive_path_leaves_warehouse_unchanged(spark, warehouse, tmp_path):
    counts_before = warehouse.row_counts()
    with pytest.raises(FileNotFoundError):
        warehouse.refresh(Archive(spark, str(tmp_path / "mistyped")))
    assert warehouse.row_counts() == counts_before


def test_recomputes_text_only_when_body_changes(archive, warehouse, tmp_path):
    files = list(tmp_path.glob(f"warehouse/{TEXTS}/*.parquet"))
    warehouse.load_texts()
    assert all(file.exists() for file in files) and warehouse.texts.read().count() == 2

    warehouse.bodies.replace(
        materialize(warehouse.bodies.read().withColumn("content", lit("Rebuilt")))
    )
    warehouse.load_texts()
    assert (
        collect_sorted_tuples(warehouse.texts.read(), "content_text")
        == [("Rebuilt",)] * 2
    )


def test_replica_parity_reports_differences_per_posting(
    spark, archive, two_days, tmp_path
):
    replica = Archive(
        spark, str(shutil.copytree(two_days / "archive", tmp_path / "replica"))
    )
    add(
        archive,
        make_snapshot(3, "acme", [job(1, location="Graz"), job(3)]),
        make_snapshot(3, "both", [job(5)]),
    )
    add(
        replica, make_snapshot(3, "extra", [job(4)]), make_snapshot(3, "both", [job(5)])
    )
    assert collect_sorted_tuples(
        check_replica_parity(archive, replica, str(tmp_path / "parity"))
    ) == [
        (1, "differs", ["days_observed", "last_seen", "location"], False, False),
        (2, "differs", ["is_closed"], True, False),
        (3, "local_only", [], False, None),
        (4, "replica_only", [], None, False),
        (5, "same", [], False, False),
    ]
