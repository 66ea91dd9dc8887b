"""Plan extraction runs and classify their fetch results."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    is_variant_null,
    lit,
    md5,
    regexp_replace,
    size,
    when,
)

from boardtrail.functions.documents import field, parse_json_object
from boardtrail.functions.runs import is_fetch_failed, is_within_failure_threshold
from boardtrail.schemas import FAILED, OK, OK_EMPTY


def plan_runs(boards: DataFrame, attempt: int, started_at: datetime) -> DataFrame:
    """Create a run with a new ``run_id`` for each list of board ``slugs``.

    The id is a hash of a driver-generated UUID and ``list_id``, so task retries produce the same ids.
    """
    digest = md5(concat_ws(":", lit(uuid.uuid4().hex), "list_id"))
    return boards.withColumns(
        {
            "attempt": lit(attempt),
            "run_id": regexp_replace(
                digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
            ),
            "started_at": lit(started_at),
            "expected_companies": size("slugs").cast("bigint"),
        }
    )


def plan_requests(runs: DataFrame) -> DataFrame:
    """Explode each run into one request per board."""
    return runs.select(
        "list_id", "attempt", "run_id", "started_at", explode("slugs").alias("slug")
    )


def classify_fetches(responses: DataFrame, timeout_ms: int) -> DataFrame:
    """Derive ``status``, ``job_count`` and ``error`` for each response, with the parsed body as ``data`` if valid.

    A JSON object whose ``jobs`` field is empty, null or missing is treated as an empty board, not a failure.
    """
    parsed = responses.withColumn(
        "data", when(col("status_code") == 200, parse_json_object("body"))
    )
    with_job_counts = parsed.withColumn(
        "listed", array_size(field("data", "$.jobs", "array<variant>"))
    )
    jobs = field("data", "$.jobs")
    error = (
        when(col("status_code").isNull(), coalesce("problem", lit("No answer")))
        .when(col("elapsed_ms") > timeout_ms, f"No answer within {timeout_ms} ms")
        .when(col("status_code") != 200, format_string("HTTP %d", "status_code"))
        .when(col("data").isNull(), "The body is not a JSON object")
        .when(
            col("listed").isNull() & jobs.isNotNull() & ~is_variant_null(jobs),
            "The jobs field is not a list",
        )
    )
    is_valid = col("error").isNull()
    return with_job_counts.withColumn("error", error).select(
        "list_id",
        "run_id",
        "started_at",
        "slug",
        "fetched_at",
        when(~is_valid, FAILED)
        .when(col("listed") > 0, OK)
        .otherwise(OK_EMPTY)
        .alias("status"),
        when(is_valid, coalesce("listed", lit(0))).cast("bigint").alias("job_count"),
        "error",
        when(is_valid, col("data")).alias("data"),
    )


def build_failure_report(fetch_results: DataFrame) -> DataFrame:
    """Return the boards whose fetch failed, with their errors."""
    return fetch_results.filter(is_fetch_failed()).select(
        "list_id", "run_id", "started_at", "slug", "error"
    )


def summarize_runs(runs: DataFrame, fetch_results: DataFrame) -> DataFrame:
    """Add logged and failed fetch counts, the finish time and a ``passed`` flag to each planned run."""
    run_stats = fetch_results.groupBy("run_id").agg(
        count("*").alias("logged_companies"),
        count_if(is_fetch_failed()).alias("failed_companies"),
        F.max("fetched_at").alias("finished_at"),
    )
    summary = runs.join(run_stats, "run_id", "left").fillna(
        0, ["logged_companies", "failed_companies"]
    )
    return summary.withColumns(
        {
            "finished_at": coalesce("finished_at", "started_at"),
            "passed": is_within_failure_threshold(
                "failed_companies", "logged_companies"
            ),
        }
    )
