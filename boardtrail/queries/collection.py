"""Queries that replay extraction against recorded responses and report on past runs and company lists."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from boardtrail.operators.fetches import plan_requests, plan_runs
from boardtrail.plans.dataset import DataDir, Dataset
from boardtrail.plans.extraction import (
    audit_runs,
    extract,
    get_failed_boards_table,
    read_logged_fetches,
)
from boardtrail.plans.retry import NO_RETRY, RetryPolicy
from boardtrail.reports import runs
from boardtrail.session import new_work_folder
from boardtrail.sources.archive import Archive
from boardtrail.sources.boards import RecordedBoards
from boardtrail.sources.company_lists import get_verified_boards

# Capture time of the recorded responses, which have no timestamps of their own.
RECORDED_AT = datetime(2025, 4, 16, 5, tzinfo=UTC)

# Backoff is unnecessary when replaying recorded responses.
IMMEDIATE_RETRY = RetryPolicy(pause_seconds=0)


def extract_dry_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the boards an extraction would request for each company list, without fetching them."""
    planned_runs = plan_runs(
        get_verified_boards(Dataset(spark, data_dir).table("company_lists")),
        1,
        datetime.now(UTC),
    )
    return plan_requests(planned_runs).select("list_id", "slug")


def extract_boards(
    spark: SparkSession, data_dir: DataDir, started_at: datetime = RECORDED_AT
) -> DataFrame:
    """Extract each company list once and return the resulting run log."""
    return read_logged_fetches(
        _replay_extraction(Dataset(spark, data_dir), NO_RETRY, started_at)
    )


def extract_with_retries(
    spark: SparkSession, data_dir: DataDir, started_at: datetime = RECORDED_AT
) -> DataFrame:
    """Extract each list, with up to three attempts if most of its boards fail, and return what each attempt archived."""
    archive = _replay_extraction(Dataset(spark, data_dir), IMMEDIATE_RETRY, started_at)
    return audit_runs(archive).drop("manifest_status", "log_rows", "is_whole")


def extract_failure_report(
    spark: SparkSession, data_dir: DataDir, started_at: datetime = RECORDED_AT
) -> DataFrame:
    """Extract each company list once and return the failed boards with their errors."""
    archive = _replay_extraction(Dataset(spark, data_dir), NO_RETRY, started_at)
    return get_failed_boards_table(archive).read().select("list_id", "slug", "error")


def run_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Distinguish complete runs from aborted or partially recorded ones."""
    data = Dataset(spark, data_dir)
    return runs.check_run_completeness(data.table("run_manifests"), data.raw_log)


def run_failure_gate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each past run's outcomes, its failed boards and whether it exceeded the 50% failure threshold."""
    return runs.evaluate_failure_threshold(Dataset(spark, data_dir).raw_log)


def board_health(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each board's fetch reliability and last successful fetch."""
    return runs.compute_board_health(Dataset(spark, data_dir).raw_log)


def board_outages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find date ranges when a board could not be fetched, leaving closures undetected."""
    return runs.find_board_outages(Dataset(spark, data_dir).raw_log)


def fetch_failure_causes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count failed fetches by day and cause, including how many were recovered by another run."""
    return runs.summarize_failure_causes(Dataset(spark, data_dir).raw_log)


def company_list_review(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate slugs, invalid flags and dead boards in the manually maintained company lists."""
    data = Dataset(spark, data_dir)
    return runs.audit_lists(data.table("company_lists"), data.raw_log)


def _replay_extraction(
    data: Dataset, retry: RetryPolicy, started_at: datetime
) -> Archive:
    archive = Archive(data.spark, new_work_folder(data.spark, "archive"))
    extract(
        data.table("company_lists"),
        RecordedBoards(data.table("board_responses")),
        archive,
        retry,
        started_at,
    )
    return archive
