"""Tests that streams converge to the batch result regardless of batching, duplicates, replays and restarts."""

import hashlib
import json
import re
from pathlib import Path

import pytest

from boardtrail.cli import main
from boardtrail.sources.archive import Archive, ArchiveTables
from boardtrail.sources.exports import stream_export
from boardtrail.sources.tables import Table
from boardtrail.streaming.monitoring import FetchHealth, SnapshotDelivery
from boardtrail.streaming.postings import (
    BodyStream,
    DataRoleAlerts,
    LifecycleStream,
    SightingStream,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_timestamp,
    day,
    make_raw_df,
    job,
    make_log_record,
    collect_records,
    make_snapshot,
    serialize_snapshot,
    run_sql_statement,
    collect_sorted_tuples,
    write_files,
)

SNAPSHOTS, LOG = "board_snapshots", "run_log"


def ingest_batch(stream_job, **tables):
    """Append one file per table to the job's input directories, then process all available data."""
    spark = stream_job.spark
    input_dir = f"{stream_job.root}/inbox"
    streams = []
    for name, rows in tables.items():
        make_raw_df(spark, name, rows).coalesce(1).write.parquet(
            f"{input_dir}/{name}.parquet", mode="append"
        )
        streams.append(stream_export(spark, input_dir, name))
    stream_job.catch_up(*streams)


def replay_with_failure(stream_job, *table_names):
    """Ingest two overlapping, out-of-order batches. The first fails after writing its rows and is replayed."""
    tables = generate_edge_case_tables(seed=1)
    original_apply = stream_job.apply

    def apply_and_fail(batch_df):
        original_apply(batch_df)
        raise RuntimeError("The job is lost before its progress is saved")

    stream_job.apply = apply_and_fail
    with pytest.raises(Exception, match="before its progress is saved"):
        ingest_batch(stream_job, **{name: tables[name][::2] for name in table_names})
    stream_job.apply = original_apply
    ingest_batch(
        stream_job,
        **{name: tables[name][1::2] + tables[name][:40] for name in table_names},
    )
    assert len(list(Path(stream_job.root).glob("progress/commits/[0-9]*"))) == 2
    return stream_job.result()


def test_each_snapshot_is_staged_once(spark, tmp_path, awkward_dir):
    columns = (
        "run_id",
        "company_slug",
        "job_index",
        "dt",
        "job_id",
        "title",
        "content_hash",
    )
    expected = {
        tuple(row[name] for name in columns)
        for row in run_sql_statement(awkward_dir, "hashed_jobs")
    }
    sightings_df = replay_with_failure(SightingStream(spark, str(tmp_path)), SNAPSHOTS)
    assert collect_sorted_tuples(sightings_df, *columns) == sorted(expected, key=repr)


def test_only_duplicate_snapshots_are_compared_with_stored_sightings(
    spark, tmp_path, monkeypatch
):
    stream_job = SightingStream(spark, str(tmp_path))
    compared_rows = []
    original_unseen = Table.unseen
    stored, duplicate, new = (
        make_snapshot(1, board, [job(1), job(1)])
        for board in ("stored", "twice", "fresh")
    )
    ingest_batch(stream_job, board_snapshots=[stored])

    def record_and_compare(table, df, *args):
        compared_rows.extend(collect_sorted_tuples(df, "company_slug", "job_index"))
        return original_unseen(table, df, *args)

    monkeypatch.setattr(Table, "unseen", record_and_compare)
    ingest_batch(stream_job, board_snapshots=[stored, duplicate, new, duplicate])
    assert compared_rows == [("stored", 1), ("stored", 2), ("twice", 1), ("twice", 2)]
    assert collect_sorted_tuples(stream_job.result(), "company_slug", "job_index") == [
        ("fresh", 1),
        ("fresh", 2),
        *compared_rows,
    ]


def test_each_body_is_stored_once(spark, tmp_path, awkward_dir):
    bodies = collect_records(
        replay_with_failure(BodyStream(spark, str(tmp_path)), SNAPSHOTS)
    )
    sightings = run_sql_statement(awkward_dir, "hashed_jobs")
    assert sorted(body["content_hash"] for body in bodies) == sorted(
        {row["content_hash"] for row in sightings}
    )
    source_bodies = {
        (row["content_hash"], row["dt"], row["content"]) for row in sightings
    }
    for body in bodies:
        assert (
            body["content_hash"],
            body["first_seen_dt"],
            body["content"],
        ) in source_bodies
        normalized = re.sub(
            "[ \t\n\f\r]+", " ", (body["content"] or "").strip(" \u00a0\u2003")
        )
        assert body["normalized_md5"] == hashlib.md5(normalized.encode()).hexdigest()


def test_lifecycle_matches_batch_build(spark, tmp_path, awkward_dir):
    lifecycle_df = replay_with_failure(
        LifecycleStream(spark, str(tmp_path)), SNAPSHOTS, LOG
    )
    assert_same_rows(
        collect_records(lifecycle_df), run_sql_statement(awkward_dir, "job_lifecycle")
    )


def test_emits_one_alert_per_data_role_posting(spark, tmp_path, awkward_dir):
    alerts_df = replay_with_failure(DataRoleAlerts(spark, str(tmp_path)), SNAPSHOTS)
    data_role_titles = {
        row["title"]
        for row in run_sql_statement(awkward_dir, "titles")
        if row["job_role"]
    }
    matches = [
        row
        for row in run_sql_statement(awkward_dir, "raw_jobs")
        if row["title"] in data_role_titles and row["job_id"] is not None
    ]
    assert sorted(collect_sorted_tuples(alerts_df, "job_id")) == sorted(
        {(row["job_id"],) for row in matches}
    )
    assert set(collect_sorted_tuples(alerts_df)) <= {
        tuple(row[name] for name in alerts_df.columns) for row in matches
    }


def test_replayed_log_line_is_counted_once(spark, tmp_path, awkward_dir):
    hourly_metrics = collect_records(
        replay_with_failure(FetchHealth(spark, str(tmp_path)), LOG)
    )
    assert sum(row["attempts"] for row in hourly_metrics) == len(
        run_sql_statement(awkward_dir, "dated_log")
    )


def test_late_log_line_updates_its_hourly_window(spark, tmp_path):
    health_job = FetchHealth(spark, str(tmp_path))
    ingest_batch(
        health_job,
        run_log=[make_log_record(1, "a", "failed"), make_log_record(2, None, "error")],
    )
    assert collect_sorted_tuples(health_job.result()) == [
        (make_timestamp(1), 1, 0, 1, 0, True),
        (make_timestamp(2), 1, 0, 0, 0, False),
    ]
    ingest_batch(
        health_job,
        run_log=[
            make_log_record(1, "a", "failed"),
            make_log_record(1, "b", job_count=4),
        ],
    )
    assert collect_sorted_tuples(health_job.result()) == [
        (make_timestamp(1), 2, 1, 1, 4, False),
        (make_timestamp(2), 1, 0, 0, 0, False),
    ]


def test_snapshot_arrival_clears_missing_state(spark, tmp_path):
    delivery_job = SnapshotDelivery(spark, str(tmp_path))
    first_batch = [
        make_snapshot(1, "first", [], hour=9),
        make_snapshot(1, "unclaimed", [], hour=9),
    ]
    ingest_batch(
        delivery_job,
        board_snapshots=first_batch,
        run_log=[make_log_record(1, slug) for slug in ("punctual", "slow", "lost")],
    )
    assert collect_sorted_tuples(delivery_job.result(), "state") == [("missing",)] * 3

    second_batch = [
        make_snapshot(1, "punctual", [], hour=6.5),
        make_snapshot(1, "slow", [], landed_at=make_timestamp(30)),
    ]
    ingest_batch(
        delivery_job,
        board_snapshots=second_batch,
        run_log=[make_log_record(1, "first"), make_log_record(1, "down", "failed")],
    )
    delivery_issues = collect_sorted_tuples(
        delivery_job.result(), "company_slug", "state"
    )
    assert delivery_issues == [("first", "late"), ("lost", "missing"), ("slow", "late")]


def test_delivery_batch_prunes_other_date_partitions(spark, tmp_path):
    # Write a synthetic corrupt file to another date partition so that any read of it fails.
    write_files(tmp_path, {f"deliveries/run_date={day(1)}/part-0.parquet": b"rubbish"})
    delivery_job = SnapshotDelivery(spark, str(tmp_path))
    ingest_batch(
        delivery_job,
        board_snapshots=[make_snapshot(2, "acme", [])],
        run_log=[make_log_record(2, "acme")],
    )
    assert collect_sorted_tuples(delivery_job.deliveries.read([day(2)]), "state") == [
        ("on_time",)
    ]


def test_matches_snapshot_to_log_record_across_dates(spark, tmp_path):
    delivery_job = SnapshotDelivery(spark, str(tmp_path))
    ingest_batch(delivery_job, board_snapshots=[], run_log=[make_log_record(2, "acme")])
    ingest_batch(
        delivery_job,
        board_snapshots=[make_snapshot(1, "acme", [], run="run-2")],
        run_log=[],
    )
    assert collect_sorted_tuples(delivery_job.deliveries.read(), "state") == [
        ("on_time",)
    ]


def test_batch_affects_only_its_postings_and_open_postings_of_logged_boards(
    spark, tmp_path
):
    stream_job = LifecycleStream(spark, str(tmp_path))
    history = [
        make_snapshot(1, "read", [job(1)]),
        make_snapshot(2, "read", [job(2)]),
        make_snapshot(2, "other", [job(3), job(4)]),
    ]
    ingest_batch(
        stream_job, board_snapshots=history, run_log=[make_log_record(2, "read")]
    )
    snapshots = [make_snapshot(3, "other", [job(3)])]
    log_records = [make_log_record(3, "read")]
    batch_df = stream_job.events(
        make_raw_df(spark, SNAPSHOTS, snapshots), make_raw_df(spark, LOG, log_records)
    )
    assert collect_sorted_tuples(
        stream_job.store.within_reach(batch_df, batch_df), "job_id"
    ) == [(2,), (3,)]


def test_cli_ingests_hidden_logs_skipped_by_file_streams(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"runs/{name}.jsonl": json.dumps(make_log_record(1, name)).encode()
            for name in ("_x", ".x", "x")
        },
    )
    assert (
        main(
            [
                "stream",
                "fetch-health",
                f"--archive={tmp_path}",
                f"--target={tmp_path}/health",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(
        FetchHealth(spark, f"{tmp_path}/health").result(), "attempts"
    ) == [(3,)]


def test_archive_streams_late_files_in_both_layouts(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "the archive"))
    stream_job = LifecycleStream(spark, str(tmp_path / "job"))

    def run_and_collect_states():
        stream_job.catch_up(archive.stream_snapshots(), archive.stream_log())
        return collect_sorted_tuples(
            stream_job.result(), "job_id", "last_seen", "is_closed"
        )

    assert run_and_collect_states() == []
    packed_snapshots = [make_snapshot(5, "acme", [job(1)])]
    log_records = [make_log_record(5, "acme")]
    archive.restore(
        ArchiveTables(
            make_raw_df(spark, SNAPSHOTS, packed_snapshots),
            make_raw_df(spark, LOG, log_records),
        )
    )
    assert run_and_collect_states() == [(1, day(5), False)]

    partition_dir = f"extracted/dt={day(1)}"
    payload = serialize_snapshot(make_snapshot(1, "acme", [job(2)]))
    write_files(
        tmp_path / "the archive",
        {
            f"{partition_dir}/a b.json.gz": payload,
            f"{partition_dir}/cut.json.gz": payload[:30],
        },
    )
    assert run_and_collect_states() == [(1, day(5), False), (2, day(1), True)]
