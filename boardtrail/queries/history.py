"""Queries that track changes to postings and boards over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from boardtrail.operators.history import get_observed_days, build_listing_events
from boardtrail.operators.lifecycle import exclude_preexisting_postings
from boardtrail.plans.dataset import DataDir, Dataset, open_dataset
from boardtrail.queries.outputs import materialize_table
from boardtrail.reports import boards, closures, edits


def posting_events(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build a change feed of openings, closures and relistings, ignoring days when a board was not observed."""
    data = Dataset(spark, data_dir)
    return build_listing_events(
        data.jobs(), get_observed_days(data.snapshots, data.run_log)
    )


def open_postings_daily(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each board's open, added and removed postings per day, with no date gaps."""
    data = Dataset(spark, data_dir)
    return boards.count_daily_postings(
        data.jobs(), get_observed_days(data.snapshots, data.run_log)
    )


def postings_as_of(
    spark: SparkSession, data_dir: DataDir, day: date = date(2025, 3, 23)
) -> DataFrame:
    """Return the point-in-time state of postings as of a given day."""
    data = Dataset(spark, data_dir)
    state = closures.get_state_as_of(
        data.jobs("title", "absolute_url", "location"), data.run_log, day
    )
    lifecycle_columns = (
        "job_id",
        "company_slug",
        "first_seen",
        "last_seen",
        "is_closed",
    )
    return state.selectExpr(
        *lifecycle_columns, "title", "absolute_url", "location AS location_name"
    )


def posting_versions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Materialize each posting's version history with validity ranges."""
    return materialize_table(open_dataset(spark, data_dir).versions, "posting_versions")


def posting_field_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return field-level changes per posting and day, with old and new values."""
    return edits.detect_field_changes(
        Dataset(spark, data_dir).jobs(*edits.TRACKED_FIELDS)
    )


def body_line_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the lines that each edit added to or removed from a posting's text."""
    return edits.detect_line_changes(open_dataset(spark, data_dir).edits)


def bulk_touch_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find days when a board bumped ``updated_at`` on most postings without changing their content."""
    return boards.detect_bulk_timestamp_updates(
        open_dataset(spark, data_dir).sightings("content_hash", "updated_at")
    )


def board_size_drops(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find days when a board lists far fewer postings than usual, suggesting a truncated response or hiring freeze."""
    return boards.detect_size_drops(Dataset(spark, data_dir).snapshots)


def board_alias_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group renamed and affiliated boards so that each employer is counted once."""
    return boards.group_board_aliases(Dataset(spark, data_dir).snapshots)


def closure_evidence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the date of each closure and the strength of its supporting evidence."""
    data = Dataset(spark, data_dir)
    return closures.build_closure_evidence(
        data.spans, data.snapshots, data.run_log, data.table("run_manifests")
    )


def board_reopen_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute how often closed postings reopen on each board, as a measure of closure reliability."""
    return closures.compute_reopen_rates(posting_events(spark, data_dir))


def stale_open_postings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find postings marked as open only because their board has no recent successful fetch."""
    data = Dataset(spark, data_dir)
    return closures.find_stale_postings(data.lifecycle, data.snapshots, data.run_log)


def time_to_close(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute how long closed postings stayed listed, per department."""
    return closures.time_to_close(
        open_dataset(spark, data_dir).postings(
            "departments", "is_closed", "days_observed"
        )
    )


def posting_survival(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate survival curves for data roles and other postings, excluding those with no observed start."""
    data = Dataset(spark, data_dir)
    postings = data.postings("title", "first_seen", "is_closed", "days_observed")
    return closures.estimate_survival_curves(
        exclude_preexisting_postings(postings, data.snapshots)
    )


def repost_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Link vacancies across closures and new job IDs to measure their total time unfilled."""
    data = open_dataset(spark, data_dir)
    return closures.build_repost_chains(
        data.postings("title", "first_seen", "last_seen", "is_closed")
    )
