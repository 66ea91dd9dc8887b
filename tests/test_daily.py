"""Tests for the daily job and the CLI."""

import json

import pytest

from boardtrail.cli import main
from boardtrail.plans import daily
from boardtrail.plans.retry import NO_RETRY, RetryPolicy
from boardtrail.plans.sync import Replica, get_failed_uploads_table
from boardtrail.plans.warehouse import Warehouse
from boardtrail.queries.catalog import QUERIES
from boardtrail.sources.archive import Archive
from boardtrail.sources.boards import RecordedBoards
from boardtrail.sources.exports import read_export
from tests.support import job, collect_sorted_tuples, write_files, write_tables


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    response = {
        "list_id": 1,
        "slug": "acme",
        "attempt": 1,
        "status_code": 200,
        "elapsed_ms": 1,
    }
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        company_lists=[
            {
                "list_id": 1,
                "list_json": '{"companies": [{"slug": "acme", "verified": true}]}',
            }
        ],
        board_responses=[response | {"body": json.dumps({"jobs": [job(1)]})}],
    )


def test_cli_runs_daily_pipeline_end_to_end(spark, inputs, tmp_path, capsys):
    archive_arg = f"--archive={tmp_path}/archive"
    warehouse_arg = f"--warehouse={tmp_path}/warehouse"
    source_args = [
        f"--lists={inputs}/company_lists.parquet",
        f"--recorded={inputs}/board_responses.parquet",
    ]
    assert (
        main(
            [
                "daily",
                *source_args,
                archive_arg,
                warehouse_arg,
                f"--replica={tmp_path}/replica",
            ],
            spark,
        )
        == 0
    )
    assert "new" in capsys.readouterr().out

    assert (
        main(
            [
                "refresh",
                f"--archive={tmp_path}/replica",
                warehouse_arg,
                "--full",
                "--gated",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(
        Warehouse(spark, f"{tmp_path}/warehouse").postings.read(), "job_id", "is_closed"
    ) == [(1, False)]

    assert (
        main(["stream", "alerts", archive_arg, f"--target={tmp_path}/stream"], spark)
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/stream/alerts"), "job_id"
    ) == [(1,)]


def test_cli_lists_and_runs_queries(spark, inputs, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        main(
            [
                "query",
                "company_list_review",
                f"--data={inputs}",
                f"--output={tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "slug", "is_dead"
    ) == [("acme", True)]


@pytest.mark.parametrize(
    ("owner", "broken", "other"),
    [(daily, "sync", "refresh"), (Warehouse, "refresh", "sync")],
)
def test_sync_and_refresh_failures_are_isolated(
    spark, inputs, tmp_path, monkeypatch, owner, broken, other
):
    def raise_storage_error(*_):
        raise OSError("The store is unreachable")

    monkeypatch.setattr(owner, broken, raise_storage_error)
    result = daily.run_daily(
        read_export(spark, inputs, "company_lists"),
        RecordedBoards(read_export(spark, inputs, "board_responses")),
        Archive(spark, f"{tmp_path}/archive"),
        Replica(Archive(spark, f"{tmp_path}/replica").files()),
        Warehouse(spark, f"{tmp_path}/warehouse"),
        NO_RETRY,
    )
    assert (
        isinstance(getattr(result, broken), OSError)
        and getattr(result, other).succeeded
        and not result.succeeded
    )


def test_daily_job_retries_and_reports_failed_uploads(spark, inputs, tmp_path):
    write_files(tmp_path / "replica", {"runs": b"a file where the folder belongs"})
    result = daily.run_daily(
        read_export(spark, inputs, "company_lists"),
        RecordedBoards(read_export(spark, inputs, "board_responses")),
        Archive(spark, f"{tmp_path}/archive"),
        Replica(Archive(spark, f"{tmp_path}/replica").files()),
        Warehouse(spark, f"{tmp_path}/warehouse"),
        RetryPolicy(attempts=2, pause_seconds=0),
    )
    assert (result.sync.uploaded, result.refresh.succeeded, result.succeeded) == (
        1,
        True,
        False,
    )
    assert collect_sorted_tuples(
        get_failed_uploads_table(spark, f"{tmp_path}/archive").read(), "tries"
    ) == [(2,), (2,)]


def test_detect_lifecycle_changes_classifies_each_posting(spark):
    before_df = spark.createDataFrame(
        [(1, False), (2, True), (3, True)], ["job_id", "is_closed"]
    )
    after_df = spark.createDataFrame(
        [(1, True), (2, False), (3, True), (4, True)], ["job_id", "is_closed"]
    )
    changes = collect_sorted_tuples(
        daily.detect_lifecycle_changes(before_df, after_df), "job_id", "change"
    )
    assert changes == [(1, "closed"), (2, "reopened"), (3, "unchanged"), (4, "new")]
