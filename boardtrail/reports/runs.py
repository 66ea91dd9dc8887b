"""Health reports for collector runs and fetches, built from the raw log and manifests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    equal_null,
    inline,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    when,
)

from boardtrail.functions.instants import days_between, parse_instant, utc_date
from boardtrail.functions.runs import (
    is_fetch_failed,
    is_whole,
    is_within_failure_threshold,
    is_fetch_successful,
)
from boardtrail.operators.relational import first_per_key, scalar_aggregate, salted_join
from boardtrail.schemas import COMPLETED, OK_EMPTY
from boardtrail.sources.company_lists import parse_lists

URL_PATTERN = r"https?://[^ \t\r\n]*"


def check_run_completeness(manifests: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Check whether each run's manifest marks it complete and whether its log has a row for every board.

    A replica can contain both states of a manifest; the completed one takes precedence.
    """
    deduped_manifests = first_per_key(
        manifests, ["run_id"], [col("status") != COMPLETED, asc("status")]
    )
    log_counts = raw_log.distinct().groupBy("run_id").agg(count("*").alias("log_rows"))
    runs = deduped_manifests.join(log_counts, "run_id", "full").fillna(0, ["log_rows"])
    return runs.select(
        "run_id",
        col("status").alias("manifest_status"),
        "expected_companies",
        "logged_companies",
        "log_rows",
        is_whole().alias("is_whole"),
        equal_null("log_rows", "expected_companies").alias("log_complete"),
    )


def evaluate_failure_threshold(raw_log: DataFrame) -> DataFrame:
    """Return each run's outcome counts, failed boards and pass status. Its company list bounds the array size."""
    run_stats = (
        raw_log.distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("attempted"),
            count_if(is_fetch_successful()).alias("succeeded"),
            count_if(is_fetch_failed()).alias("failed"),
            sort_array(collect_set(when(is_fetch_failed(), col("slug")))).alias(
                "failed_slugs"
            ),
        )
    )
    return run_stats.withColumn(
        "passed", is_within_failure_threshold("failed", "attempted")
    )


def compute_board_health(raw_log: DataFrame) -> DataFrame:
    """Compute each board's outcome counts, success rate and days since last success as of the latest log date."""
    board_stats = (
        _with_run_date(raw_log.filter("slug IS NOT NULL").distinct())
        .groupBy(col("slug").alias("company_slug"))
        .agg(
            count("*").alias("attempts"),
            count_if(is_fetch_successful()).alias("successes"),
            count_if(col("status") == OK_EMPTY).alias("empties"),
            count_if(is_fetch_failed()).alias("failures"),
            (count_if(is_fetch_successful()) / count("*")).alias("success_rate"),
            F.max(when(is_fetch_successful(), col("run_date"))).alias("last_success"),
        )
    )
    latest_run_date = scalar_aggregate(_with_run_date(raw_log), F.max("run_date"))
    return board_stats.withColumn(
        "days_since_success", days_between("last_success", latest_run_date)
    )


def find_board_outages(raw_log: DataFrame) -> DataFrame:
    """Find date ranges in which a board had fetch attempts but no successes. Days without attempts do not end an outage."""
    attempts = _with_run_date(raw_log.filter("slug IS NOT NULL"))
    daily_status = attempts.groupBy("slug", "run_date").agg(
        bool_or(is_fetch_successful()).alias("is_up")
    )
    # Gaps and islands: down days with the same next successful date belong to the same outage.
    date_desc_window = Window.partitionBy("slug").orderBy(desc("run_date"))
    with_recovery_date = daily_status.withColumn(
        "recovered_on",
        F.min(when(col("is_up"), col("run_date"))).over(date_desc_window),
    )
    outages = (
        with_recovery_date.filter("NOT is_up")
        .groupBy(col("slug").alias("company_slug"), "recovered_on")
        .agg(
            F.min("run_date").alias("first_day"),
            F.max("run_date").alias("last_day"),
            count("*").alias("down_days"),
        )
    )
    return outages.select(
        "company_slug", "first_day", "last_day", "down_days", "recovered_on"
    )


def summarize_failure_causes(raw_log: DataFrame) -> DataFrame:
    """Count failed fetches and affected boards with a same-day success, by day and error message (URLs masked)."""
    cause = coalesce(
        regexp_replace("error", URL_PATTERN, "<url>"), lit("unknown")
    ).alias("cause")
    failures = (
        _with_run_date(raw_log.filter(is_fetch_failed()).distinct())
        .groupBy("run_date", cause, "slug")
        .count()
    )
    successes = (
        _with_run_date(raw_log.filter(is_fetch_successful()))
        .select("run_date", "slug", lit(True).alias("recovered"))
        .distinct()
    )
    return (
        failures.join(successes, ["run_date", "slug"], "left")
        .groupBy("run_date", "cause")
        .agg(
            F.sum("count").alias("failures"),
            count("slug").alias("boards"),
            count("recovered").alias("recovered_boards"),
        )
    )


def audit_lists(
    company_lists: DataFrame, raw_log: DataFrame, dead_after_days: int = 7
) -> DataFrame:
    """Check each list and slug for duplicates, non-boolean flags and verified boards with no recent successful fetch."""
    slug_stats = (
        parse_lists(company_lists)
        .select("list_id", inline("entries"))
        .groupBy("list_id", "slug")
        .agg(
            count("*").alias("entries"),
            (count_if("verified") > 0).alias("is_verified"),
            bool_or(isnull("verified")).alias("has_odd_flag"),
        )
    )
    log = _with_run_date(raw_log)
    last_successes = (
        log.filter(is_fetch_successful())
        .groupBy("slug")
        .agg(F.max("run_date").alias("last_success"))
    )
    days_since_success = days_between(
        "last_success", scalar_aggregate(log, F.max("run_date"))
    )
    is_inactive = isnull("last_success") | (days_since_success >= dead_after_days)
    joined = salted_join(slug_stats, last_successes, ["slug"], spread_by="list_id")
    return joined.select(
        *slug_stats.columns,
        "last_success",
        (col("is_verified") & is_inactive).alias("is_dead")
    )


def _with_run_date(raw_log: DataFrame) -> DataFrame:
    return raw_log.withColumn("run_date", utc_date(parse_instant("extracted_at")))
