"""Derive each posting's first and last seen dates and closed status.

A missing posting is only marked closed once its board has been read successfully on a later day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from boardtrail.functions.instants import utc_date
from boardtrail.functions.runs import is_fetch_successful
from boardtrail.operators.relational import salted_join


def get_successful_reads(run_log: DataFrame) -> DataFrame:
    """Return the successful board fetches in a staged run log, with the run's UTC start date as ``read_on``."""
    reads = run_log.filter(is_fetch_successful() & col("company_slug").isNotNull())
    return reads.select(
        "run_id", "company_slug", utc_date("run_started_at").alias("read_on")
    )


def get_last_reads(run_log: DataFrame) -> DataFrame:
    """Return the date of the latest successful read for each board."""
    return (
        get_successful_reads(run_log)
        .groupBy("company_slug")
        .agg(F.max("read_on").alias("last_read"))
    )


def build_observation_spans(sightings: DataFrame) -> DataFrame:
    """Return each job id's first and last seen dates across all boards, and its minimum ``company_slug``."""
    daily_spans = sightings.select(
        "job_id",
        "company_slug",
        col("dt").alias("first_seen"),
        col("dt").alias("last_seen"),
    )
    return merge_spans(daily_spans.filter(col("job_id").isNotNull()))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge the partial spans of each job id. Row order and duplicates do not affect the result."""
    return spans.groupBy("job_id").agg(
        F.min("company_slug").alias("company_slug"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def flag_closed(spans: DataFrame, last_reads: DataFrame) -> DataFrame:
    """Add a non-null ``is_closed`` flag, true when the board's ``last_read`` is after the span's ``last_seen``."""
    is_closed = coalesce(col("last_read") > col("last_seen"), lit(False))
    joined = _join_boards(spans, last_reads, "left")
    return joined.select(*spans.columns, is_closed.alias("is_closed"))


def build_lifecycle(sightings: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return one row per job id with its board, first and last seen dates and ``is_closed`` flag."""
    return flag_closed(build_observation_spans(sightings), get_last_reads(run_log))


def exclude_preexisting_postings(
    postings: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Keep only postings first seen after their board's first snapshot, so their actual start date is known."""
    boards = snapshots.groupBy(col("company").alias("company_slug")).agg(
        F.min("dt").alias("watched_since")
    )
    joined = _join_boards(postings, boards, "inner")
    return joined.filter(col("first_seen") > col("watched_since")).drop("watched_since")


def _join_boards(postings: DataFrame, boards: DataFrame, how: str) -> DataFrame:
    """Join postings to boards with a salted sort-merge join.

    Boards grow with the archive and are never broadcast: Spark would estimate the size of one copy but broadcast
    every salted replica.
    """
    return salted_join(
        postings, boards.hint("merge"), ["company_slug"], spread_by="job_id", how=how
    )
