"""Tests for syncing an archive to its replica."""

from types import SimpleNamespace

import pytest

from boardtrail.cli import main
from boardtrail.plans import retry
from boardtrail.plans.retry import NO_RETRY
from boardtrail.plans.sync import Replica, audit_replica, get_failed_uploads_table, sync
from boardtrail.queries.archive import sync_archive
from boardtrail.sources.archive import Archive
from boardtrail.sources.files import FileTable
from boardtrail.sources.raw_files import ARCHIVE_FILE_PATTERN
from tests.support import (
    make_raw_df,
    collect_records,
    run_sql_statement,
    collect_sorted_tuples,
    write_files,
    write_tables,
)

SNAPSHOT_PATH = "extracted/dt=2025-03-03/a b.json.gz"


def read_folder_contents(folder):
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


@pytest.fixture
def source(spark, tmp_path):
    return Archive(spark, str(tmp_path / "source")).files()


@pytest.fixture
def replica(spark, tmp_path):
    return Replica(Archive(spark, str(tmp_path / "replica")).files())


def test_sync_outcomes_match_reference_sql(spark, data_dir):
    outcomes = collect_records(sync_archive(spark, data_dir))
    expected = {
        (row["path"], row["outcome"], row["copied_md5"])
        for row in run_sql_statement(data_dir, "sync_outcomes")
    }
    assert sorted(
        (row["path"], row["outcome"], row["copied_md5"]) for row in outcomes
    ) == sorted(expected)
    assert all(bool(row["error"]) == (row["outcome"] == "failed") for row in outcomes)


def test_uploads_only_missing_files_and_changed_manifests(tmp_path, source, replica):
    files = {
        SNAPSHOT_PATH: bytes(range(256)) * 9_000,
        "runs/1.jsonl": b"",
        "runs/1.meta.json": b"running",
    }
    write_files(
        tmp_path / "source",
        files | {f"{SNAPSHOT_PATH}.tmp": b"x", "runs/old/1.jsonl": b"x"},
    )
    write_files(tmp_path / "replica", {"runs/0.jsonl": b"older"})

    result = sync(source, replica)
    assert (result.uploaded, result.skipped, result.uploaded_bytes) == (
        3,
        0,
        sum(map(len, files.values())),
    )
    assert read_folder_contents(tmp_path / "replica") == files | {
        "runs/0.jsonl": b"older"
    }
    assert sync(source, replica).uploaded == 0

    write_files(
        tmp_path / "source",
        {"runs/1.jsonl": b"grown", "runs/1.meta.json": b"completed"},
    )
    assert collect_sorted_tuples(
        sync(source, replica).files.filter("outcome = 'uploaded'"), "path"
    ) == [("runs/1.meta.json",)]
    states = dict(
        collect_sorted_tuples(
            audit_replica(source, replica.folder.digests(ARCHIVE_FILE_PATTERN)),
            "path",
            "state",
        )
    )
    assert states == {
        SNAPSHOT_PATH: "same",
        "runs/0.jsonl": "remote_only",
        "runs/1.jsonl": "differs",
        "runs/1.meta.json": "same",
    }


def test_failed_upload_fails_sync_without_blocking_other_files(
    tmp_path, source, replica
):
    write_files(tmp_path / "source", {SNAPSHOT_PATH: b"a", "runs/1.jsonl": b"b"})
    write_files(
        tmp_path / "replica",
        {"extracted/dt=2025-03-03": b"a file where the folder belongs"},
    )
    result = sync(source, replica, NO_RETRY)
    assert (result.uploaded, result.failed, result.succeeded) == (1, 1, False)


def test_rejects_path_traversal_outside_replica(spark, tmp_path, replica):
    files = FileTable(
        make_raw_df(
            spark,
            "spool_files",
            [{"path": "extracted/../../out.json.gz", "content": b"x"}],
        )
    )
    assert sync(files, replica, NO_RETRY).failed == 1
    assert read_folder_contents(tmp_path) == {}


def test_retries_only_failed_uploads_after_delay(
    tmp_path, source, replica, monkeypatch
):
    write_files(tmp_path / "source", {SNAPSHOT_PATH: b"a", "runs/1.jsonl": b"b"})
    write_files(
        tmp_path / "replica",
        {"extracted/dt=2025-03-03": b"in the way until the first pause"},
    )
    retry_delays = []

    def fake_sleep(seconds):
        retry_delays.append(seconds)
        (tmp_path / "replica/extracted/dt=2025-03-03").unlink()

    monkeypatch.setattr(retry, "time", SimpleNamespace(sleep=fake_sleep))
    result = sync(source, replica)
    assert collect_sorted_tuples(result.files, "path", "tries") == [
        (SNAPSHOT_PATH, 2),
        ("runs/1.jsonl", 1),
    ]
    assert result.succeeded and retry_delays == [600]


def test_cli_uses_inventory_and_reports_failed_uploads(spark, tmp_path, caplog):
    write_files(
        tmp_path / "source",
        {
            SNAPSHOT_PATH: b"a",
            "runs/1.meta.json": b"",
            "runs/2.meta.json": b"completed",
        },
    )
    write_files(tmp_path / "replica", {"extracted": b"a file where the folder belongs"})
    empty_files = [
        {"path": f"runs/{run}.meta.json", "md5": "1B2M2Y8AsgTpgAmY7PhCfg=="}
        for run in (1, 2)
    ]
    inventory_arg = f"--inventory={write_tables(tmp_path, bucket_objects=empty_files)}/bucket_objects.parquet"
    path_args = f"--archive={tmp_path}/source", f"--replica={tmp_path}/replica"

    assert main(["sync", *path_args, inventory_arg, "--pause=0"], spark) == 1
    assert sorted(read_folder_contents(tmp_path / "replica")) == [
        "extracted",
        "runs/2.meta.json",
    ]
    assert collect_sorted_tuples(
        get_failed_uploads_table(spark, f"{tmp_path}/source").read().dropna(),
        "path",
        "tries",
    ) == [(SNAPSHOT_PATH, 3)]
    assert f"Could not send {SNAPSHOT_PATH}" in caplog.text
