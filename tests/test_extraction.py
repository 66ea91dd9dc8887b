"""Tests for fetching, archiving and run logging, including board failures and job crashes."""

import gzip
import json
import time
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from boardtrail.plans.extraction import (
    audit_runs,
    get_board_progress,
    extract,
    get_failed_boards_table,
    failed_lists,
)
from boardtrail.plans.retry import NO_RETRY, RetryPolicy
from boardtrail.queries import collection
from boardtrail.sources.archive import Archive
from boardtrail.sources.boards import HttpBoards, RecordedBoards
from boardtrail.sources.company_lists import read_lists, get_verified_boards
from tests.support import (
    assert_same_rows,
    make_timestamp,
    day,
    make_raw_df,
    collect_records,
    run_sql_statement,
    collect_sorted_tuples,
)

API_RESPONSE = {
    "jobs": [
        {"id": 1, "departments": ["drifted"], "extra": {"deep": [1.5, None]}},
        {"id": 2},
    ],
    "meta": "é",
}


def lists(spark, *slug_lists):
    documents = [
        {"companies": [{"slug": slug, "verified": True} for slug in slugs]}
        for slugs in slug_lists
    ]
    return make_raw_df(
        spark,
        "company_lists",
        [{"list_id": n, "list_json": json.dumps(d)} for n, d in enumerate(documents)],
    )


def make_stub_boards(spark, *requests):
    """Return stub boards that respond only to the given ``(list_id, slug, attempt)`` requests."""
    response = {
        "status_code": 200,
        "elapsed_ms": 5_000,
        "body": json.dumps(API_RESPONSE, indent=2),
    }
    rows = [
        dict(zip(("list_id", "slug", "attempt"), request, strict=True)) | response
        for request in requests
    ]
    return RecordedBoards(make_raw_df(spark, "board_responses", rows))


def test_run_log_matches_expected_fetch_outcomes(spark, data_dir):
    log_df = collection.extract_boards(spark, data_dir)
    expected = [
        row
        for row in run_sql_statement(data_dir, "fetch_outcomes")
        if row["attempt"] == 1
    ]
    assert_same_rows(
        collect_records(log_df.drop("run_id", "error").withColumn("attempt", lit(1))),
        expected,
    )
    rows = collect_records(log_df)
    assert all(bool(row["error"]) == (row["status"] == "failed") for row in rows)
    assert len({row["run_id"] for row in rows}) == len({row["list_id"] for row in rows})


def test_failure_report_matches_failed_boards(spark, awkward_dir):
    failed = [
        row
        for row in run_sql_statement(awkward_dir, "fetch_outcomes")
        if (row["attempt"], row["status"]) == (1, "failed")
    ]
    report = collect_sorted_tuples(
        collection.extract_failure_report(spark, awkward_dir).dropna(),
        "list_id",
        "slug",
    )
    assert sorted(report) == sorted((row["list_id"], row["slug"]) for row in failed)


def test_lists_are_retried_until_they_pass(spark, data_dir):
    outcomes = [
        tuple(row.values()) for row in run_sql_statement(data_dir, "attempt_outcomes")
    ]
    passed_attempts = [
        (list_id, attempt) for list_id, attempt, *_, passed in outcomes if passed
    ]
    expected = [
        (
            list_id,
            attempt,
            board_count,
            board_count,
            failed_count,
            board_count - failed_count,
            passed,
        )
        for list_id, attempt, board_count, failed_count, passed in outcomes
        if not any(
            (list_id, prior_attempt) in passed_attempts
            for prior_attempt in range(attempt)
        )
    ]
    attempts_df = collection.extract_with_retries(spark, data_dir)
    assert sorted(collect_sorted_tuples(attempts_df.drop("run_id"))) == sorted(expected)
    assert len(set(collect_sorted_tuples(attempts_df, "run_id"))) == len(expected)


def test_run_passes_only_if_at_most_half_of_boards_fail(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    boards = make_stub_boards(spark, (0, "a", 1), (1, "a", 1), (1, "a", 2), (1, "b", 2))
    result = extract(
        lists(spark, "ab", "abc", "", "z"),
        boards,
        archive,
        RetryPolicy(2, 0),
        make_timestamp(1),
    )
    assert (result.attempts, result.failed_lists, result.succeeded) == (2, 1, False)
    expected = [
        (0, 1, True),
        (1, 1, False),
        (1, 2, True),
        (2, 1, True),
        (3, 1, False),
        (3, 2, False),
    ]
    assert (
        collect_sorted_tuples(audit_runs(archive), "list_id", "attempt", "passed")
        == expected
    )
    assert collect_sorted_tuples(failed_lists(archive).read(), "list_id") == [(3,)]


def test_full_response_is_archived_in_run_start_date_partition(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    extract(
        lists(spark, "a"),
        make_stub_boards(spark, (0, "a", 1)),
        archive,
        NO_RETRY,
        started_at=make_timestamp(1, 23.9999),
    )

    [file] = tmp_path.glob("extracted/**/*.json.gz")
    envelope = json.loads(gzip.decompress(file.read_bytes()))
    assert file.parent.name == f"dt={day(1)}" and envelope["extracted_at"].startswith(
        str(day(2))
    )
    assert (envelope["company"], envelope["data"]) == ("a", API_RESPONSE)
    assert (
        json.loads((tmp_path / f"runs/{envelope['run_id']}.meta.json").read_text())[
            "status"
        ]
        == "completed"
    )
    assert collect_sorted_tuples(archive.snapshots().select("data.jobs.id")) == [
        ([1, 2],)
    ]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "extracted",
        "reports",
        "runs",
    ]


@pytest.mark.parametrize(("step", "snapshots"), [("add_snapshots", 0), ("add_log", 1)])
def test_crashed_run_is_audited_as_incomplete_with_no_log_rows(
    spark, tmp_path, monkeypatch, step, snapshots
):
    def raise_disk_full(_):
        raise OSError("The disk is full")

    archive = Archive(spark, str(tmp_path))
    run_extract = partial(
        extract,
        lists(spark, "ab"),
        make_stub_boards(spark, (0, "a", 1), (0, "a", 2)),
        archive,
        NO_RETRY,
        make_timestamp(1),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive, step, raise_disk_full)
        run_extract()
    run_extract(first_attempt=2)
    audit = collect_sorted_tuples(
        audit_runs(archive),
        "attempt",
        "manifest_status",
        "snapshots",
        "log_rows",
        "is_whole",
    )
    assert audit == [(1, "running", snapshots, 0, False), (2, "completed", 1, 2, True)]


def test_each_board_is_requested_once_and_failures_are_isolated(spark, tmp_path):
    call_log_path = str(tmp_path / "calls")

    def fake_get(url, timeout_seconds):
        with open(call_log_path, "a") as file:
            file.write(f"{url} {timeout_seconds}\n")
        if url.endswith("slow"):
            raise TimeoutError("timed out")
        return (404, None) if url.endswith("gone") else (200, '{"jobs": []}')

    archive = Archive(spark, str(tmp_path / "archive"))
    http_boards = HttpBoards("https://x.example/{slug}", get=fake_get)
    extract(
        lists(spark, ["a/b", "a/b", "gone", "slow"]), http_boards, archive, NO_RETRY
    )
    requested = sorted((tmp_path / "calls").read_text().splitlines())
    assert requested == [
        f"https://x.example/{slug} 10.0" for slug in ("a%2Fb", "gone", "slow")
    ]
    assert collect_sorted_tuples(archive.raw_log(), "slug", "status") == [
        ("a/b", "ok_empty"),
        ("gone", "failed"),
        ("slow", "failed"),
    ]
    errors = dict(
        collect_sorted_tuples(get_failed_boards_table(archive).read(), "slug", "error")
    )
    assert errors["gone"] == "HTTP 404" and errors["slow"].startswith("TimeoutError")


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fake_get(url, timeout_seconds):
        if url.endswith("c") and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("The executor is lost")
        return 200, "{}"

    archive = Archive(spark, str(tmp_path))
    extract(
        lists(spark, "abcde"),
        HttpBoards("https://x.example/{slug}", tasks=2, get=fake_get),
        archive,
        NO_RETRY,
    )
    assert collect_sorted_tuples(
        audit_runs(archive), "snapshots", "log_rows", "failed_companies", "is_whole"
    ) == [(5, 5, 0, True)]


def test_completed_boards_are_archived_incrementally_and_survive_job_crash(
    spark, tmp_path
):
    def fake_get(url, timeout_seconds):
        if not url.endswith("slow"):
            return 200, "{}"
        deadline = time.monotonic() + 120
        while (
            not any(file.stat().st_size for file in tmp_path.glob("runs/*.jsonl"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        time.sleep(0.5)
        raise RuntimeError("The job is lost")

    archive = Archive(spark, str(tmp_path))
    lists_df = lists(spark, ["slow", "quick"])
    with pytest.raises(Exception, match="The job is lost"):
        extract(
            lists_df,
            HttpBoards(
                "https://x.example/{slug}", tasks=1, get=fake_get, wave_seconds=0.1
            ),
            archive,
            NO_RETRY,
        )
    progress = collect_sorted_tuples(
        get_board_progress(lists_df, archive), "slug", "status", "has_snapshot"
    )
    assert progress == [("quick", "ok_empty", True), ("slow", "unfinished", False)]
    assert collect_sorted_tuples(archive.manifests(), "status") == [("running",)]


def test_verified_flag_must_be_json_boolean_true(spark, tmp_path):
    entries = [
        {"slug": repr(flag), "verified": flag}
        for flag in (True, True, False, "true", 1, None)
    ]
    entries.append({"slug": "unflagged"})
    (tmp_path / "companies.json").write_text(
        json.dumps({"companies": entries}, indent=2)
    )
    assert collect_sorted_tuples(
        get_verified_boards(read_lists(spark, str(tmp_path / "companies.json"))),
        "slugs",
    ) == [(["True"],)]
