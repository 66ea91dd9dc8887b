"""Fetch the verified boards in each company list, archive the responses and record the runs.

All lists are extracted together, with one run per list. Crash safety depends on the write order:

1. a ``running`` manifest, so that an interrupted run can be identified;
2. the snapshots;
3. the log, so that an ``ok`` row never refers to a missing snapshot;
4. the ``completed`` manifest.

Steps 2 and 3 run for each batch of responses as it arrives, so a slow board does not block the others and a crash
loses only the latest responses. To recover, rerun the extraction. New runs get new ids and overwrite nothing.
"""

from __future__ import annotations

import logging
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from boardtrail.functions.instants import format_instant, utc_date
from boardtrail.functions.runs import (
    is_fetch_failed,
    is_whole,
    is_within_failure_threshold,
)
from boardtrail.operators.fetches import (
    classify_fetches,
    build_failure_report,
    plan_requests,
    plan_runs,
    summarize_runs,
)
from boardtrail.operators.relational import union_with_schema_drift
from boardtrail.plans.retry import RetryPolicy
from boardtrail.schemas import COMPLETED, RUNNING
from boardtrail.session import checkpoint, run_concurrently, materialize
from boardtrail.sources.archive import Archive
from boardtrail.sources.boards import BoardSource
from boardtrail.sources.company_lists import get_verified_boards
from boardtrail.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """The number of extraction attempts made and the number of lists that failed every attempt."""

    attempts: int
    failed_lists: int

    @property
    def succeeded(self) -> bool:
        return self.failed_lists == 0


def get_failed_boards_table(archive: Archive) -> Table:
    """Return the report table of failed fetches."""
    schema = (
        "list_id bigint, run_id string, started_at timestamp, slug string, error string"
    )
    return Table(archive.spark, f"{archive.root}/reports/failed_boards", schema)


def failed_lists(archive: Archive) -> Table:
    """Return the report table of lists that failed their final attempt."""
    schema = "list_id bigint, run_id string, started_at timestamp, expected_companies bigint, failed_companies bigint"
    return Table(archive.spark, f"{archive.root}/reports/failed_lists", schema)


def extract(
    lists: DataFrame,
    source: BoardSource,
    archive: Archive,
    retry: RetryPolicy = RetryPolicy(),
    started_at: datetime | None = None,
    first_attempt: int = 1,
) -> ExtractionResult:
    """Extract ``lists`` (``list_id``, ``list_json``), retrying those that fail.

    ``started_at`` overrides the run start time for replays; by default each attempt uses the current time.
    A scheduler restarting a crashed job can resume the attempt numbering from ``first_attempt``.
    """
    pending = get_verified_boards(lists)
    for attempt in retry.turns(first_attempt):
        summary = _execute_runs(
            plan_runs(pending, attempt, started_at or datetime.now(UTC)),
            source,
            archive,
        )
        totals = summary.agg(
            count("*"), F.sum("failed_companies"), count_if(~col("passed"))
        )
        total_runs, failed_boards, failed_runs = totals.first()
        logger.info(
            "Attempt %d: %d runs, %d failed boards, %d failed runs",
            attempt,
            total_runs,
            failed_boards or 0,
            failed_runs,
        )
        if failed_runs == 0:
            return ExtractionResult(attempt - first_attempt + 1, 0)
        pending = summary.filter("NOT passed").select("list_id", "slugs")

    report = failed_lists(archive)
    report.append(summary.filter("NOT passed"))
    logger.warning(
        "%d lists did not pass in %d attempts; see %s",
        failed_runs,
        retry.attempts,
        report.path,
    )
    return ExtractionResult(retry.attempts, failed_runs)


def read_logged_fetches(archive: Archive) -> DataFrame:
    """Read the archived log, adding each run's ``list_id``."""
    joined = archive.raw_log().join(
        archive.manifests().select("run_id", "list_id"), "run_id", "left"
    )
    return joined.select("list_id", "slug", "run_id", "status", "job_count", "error")


def audit_runs(archive: Archive) -> DataFrame:
    """Return each run's manifest with the actual ``snapshots`` and ``log_rows`` counts from the archive."""
    snapshot_counts = (
        archive.snapshots().groupBy("run_id").agg(count("*").alias("snapshots"))
    )
    log_counts = archive.raw_log().groupBy("run_id").agg(count("*").alias("log_rows"))
    runs = (
        archive.manifests()
        .join(snapshot_counts, "run_id", "left")
        .join(log_counts, "run_id", "left")
    )
    return runs.fillna(0, ["snapshots", "log_rows"]).select(
        "list_id",
        "attempt",
        "run_id",
        col("status").alias("manifest_status"),
        "expected_companies",
        "logged_companies",
        "failed_companies",
        "snapshots",
        "log_rows",
        is_whole(logged="log_rows").alias("is_whole"),
        is_within_failure_threshold("failed_companies", "logged_companies").alias(
            "passed"
        ),
    )


def get_board_progress(lists: DataFrame, archive: Archive) -> DataFrame:
    """Return the fetch status of each board in each archived run of ``lists``.

    Boards with no log row are marked ``unfinished``, which identifies the work left by an interrupted run.
    """
    join_keys = ["run_id", "slug"]
    boards = get_verified_boards(lists).select(
        "list_id", explode("slugs").alias("slug")
    )
    planned = boards.join(archive.manifests().select("list_id", "run_id"), "list_id")
    archived = archive.snapshots().selectExpr(
        "run_id", "company AS slug", "true AS has_snapshot"
    )
    logged = planned.join(
        archive.raw_log().select(*join_keys, "status", "job_count"), join_keys, "left"
    )
    progress = logged.join(archived, join_keys, "left").fillna(
        {"status": "unfinished", "has_snapshot": False}
    )
    return progress.select(
        "run_id", "list_id", "slug", "status", "job_count", "has_snapshot"
    )


def _execute_runs(
    planned_runs: DataFrame, source: BoardSource, archive: Archive
) -> DataFrame:
    """Execute the planned runs and return their summary."""
    runs = checkpoint(planned_runs)
    archive.put_manifests(_build_manifests(runs, RUNNING))

    with closing(source.fetch(plan_requests(runs))) as batches:
        outcomes = [
            _archive_fetches(classify_fetches(responses, source.timeout_ms), archive)
            for responses in batches
        ]
    summary = checkpoint(summarize_runs(runs, union_with_schema_drift(*outcomes)))
    archive.put_manifests(_build_manifests(summary, COMPLETED))
    return summary


def _archive_fetches(classified_fetches: DataFrame, archive: Archive) -> DataFrame:
    """Archive one batch of fetches, materializing it first so that all outputs are consistent."""
    outcomes = materialize(classified_fetches)

    def write_snapshots_then_log() -> None:
        archive.add_snapshots(_build_snapshots(outcomes))
        archive.add_log(_build_log_lines(outcomes))

    run_concurrently(
        archive.spark,
        write_snapshots_then_log,
        lambda: get_failed_boards_table(archive).append(build_failure_report(outcomes)),
    )
    return outcomes


def _build_snapshots(outcomes: DataFrame) -> DataFrame:
    """Build snapshot rows dated by run start, so a run that crosses midnight stays in one partition."""
    return outcomes.filter(~is_fetch_failed()).withColumns(
        {
            "company": col("slug"),
            "extracted_at": format_instant("fetched_at"),
            "dt": utc_date("started_at"),
        }
    )


def _build_log_lines(outcomes: DataFrame) -> DataFrame:
    timestamps = {
        "extracted_at": format_instant("started_at"),
        "logged_at": format_instant("fetched_at"),
    }
    return outcomes.withColumns(timestamps)


def _build_manifests(runs: DataFrame, status: str) -> DataFrame:
    start_columns = [
        format_instant("started_at").alias("extracted_at"),
        "expected_companies",
        lit(status).alias("status"),
    ]
    end_columns = [
        format_instant("finished_at").alias("completed_at"),
        "logged_companies",
        "failed_companies",
    ]
    return runs.select(
        "run_id",
        "list_id",
        "attempt",
        *start_columns,
        *(end_columns if status == COMPLETED else []),
    )
