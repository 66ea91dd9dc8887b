"""Closure reports: supporting evidence, time to close and reposts under a new job id."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    median,
    percentile,
    product,
    when,
    zeroifnull,
)

from boardtrail.functions.instants import days_between, utc_date
from boardtrail.functions.postings import (
    distinct_names,
    job_role,
    normalize_title,
    fill_empty_names,
)
from boardtrail.functions.runs import is_fetch_failed, is_whole
from boardtrail.operators.graphs import find_roots
from boardtrail.operators.lifecycle import build_lifecycle, get_successful_reads
from boardtrail.operators.postings import attach_lifecycle, get_latest_sightings
from boardtrail.operators.relational import (
    asof_join,
    scalar_aggregate,
    salted_join,
    adaptive_skew_join,
)
from boardtrail.session import checkpoint, materialize


def build_closure_evidence(
    spans: DataFrame, snapshots: DataFrame, run_log: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Return each closed posting with its closure date and supporting evidence.

    A closure is confirmed by successful reads of the board after ``last_seen``. It is unreliable if none of
    those reads has an archived snapshot, or none belongs to a complete run.
    """
    archived = snapshots.selectExpr(
        "run_id", "company AS company_slug", "1 AS archived"
    ).distinct()
    complete_runs = (
        manifests.filter(is_whole()).selectExpr("run_id", "1 AS whole").distinct()
    )
    reads = (
        get_successful_reads(run_log)
        .distinct()
        .join(archived, ["run_id", "company_slug"], "left")
    )
    read_days = (
        adaptive_skew_join(reads, complete_runs, ["run_id"])
        .groupBy("company_slug", "read_on")
        .agg(F.max("archived").alias("archived"), F.max("whole").alias("whole"))
    )
    date_desc_window = Window.partitionBy("company_slug").orderBy(desc("read_on"))
    evidence = read_days.select(
        "company_slug",
        col("read_on").alias("closed_on"),
        count("*").over(date_desc_window).alias("confirming_days"),
        (count("archived").over(date_desc_window) > 0).alias("has_snapshot"),
        (count("whole").over(date_desc_window) > 0).alias("in_whole_run"),
    )
    postings = checkpoint(spans.select("job_id", "company_slug", "last_seen"))
    joined = asof_join(
        postings, evidence, ["company_slug"], "last_seen", "closed_on", after=True
    )
    return joined.filter("closed_on IS NOT NULL").select(
        *postings.columns, *evidence.columns[1:]
    )


def compute_reopen_rates(events: DataFrame) -> DataFrame:
    """Compute each board's reopen rate and days to reopen from ``build_listing_events`` output.

    A high rate means the board intermittently omits postings from responses, so its recent closures are unreliable.
    """
    is_reopening = col("event") == "reopened"
    gap_days = when(is_reopening, col("days_since_previous"))
    board_stats = (
        events.filter("event != 'opened'")
        .groupBy("company_slug")
        .agg(
            count_if(~is_reopening).alias("closures"),
            count_if(is_reopening).alias("reopened"),
            median(gap_days).alias("median_gap_days"),
            F.max(gap_days).alias("max_gap_days"),
        )
    )
    return board_stats.withColumn("reopen_rate", col("reopened") / col("closures"))


def find_stale_postings(
    lifecycle: DataFrame, snapshots: DataFrame, run_log: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find open postings unseen for at least ``min_days`` as of the latest archive date, and flag failing boards."""
    with_days_unseen = lifecycle.withColumn(
        "days_unseen",
        days_between("last_seen", scalar_aggregate(snapshots, F.max("dt"))),
    )
    is_stale = ~col("is_closed") & (col("days_unseen") >= min_days)
    stale = checkpoint(
        with_days_unseen.filter(is_stale).drop("first_seen", "is_closed")
    )

    failed_on = utc_date("run_started_at").alias("failed_on")
    failures = (
        run_log.filter(is_fetch_failed()).select("company_slug", failed_on).distinct()
    )
    date_desc_window = Window.partitionBy("company_slug").orderBy(desc("failed_on"))
    failure_counts = failures.withColumn(
        "failed_days", count("*").over(date_desc_window)
    )
    joined = asof_join(
        stale, failure_counts, ["company_slug"], "last_seen", "failed_on", after=True
    )
    reason = when(col("failed_days") > 0, "failing").otherwise("not_fetched")
    return joined.fillna(0, ["failed_days"]).select(
        *stale.columns, "failed_days", reason.alias("reason")
    )


def get_state_as_of(
    sightings: DataFrame, run_log: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each posting's lifecycle and latest sighting as of ``as_of_date``, ignoring later runs."""
    sightings_to_date = sightings.filter(col("dt") <= lit(as_of_date))
    log_to_date = run_log.filter(utc_date("run_started_at") <= lit(as_of_date))
    return attach_lifecycle(
        get_latest_sightings(sightings_to_date),
        build_lifecycle(sightings_to_date, log_to_date),
    )


def time_to_close(postings: DataFrame) -> DataFrame:
    """Summarize how many days closed postings stayed listed, per department.

    Percentiles are exact. Spark keeps one count per distinct value, so memory is bounded by the date range.
    """
    department = explode(fill_empty_names(distinct_names("departments"))).alias(
        "department"
    )
    return (
        postings.filter("is_closed")
        .select(department, "days_observed")
        .groupBy("department")
        .agg(
            count("*").alias("postings"),
            avg("days_observed").alias("mean_days"),
            percentile("days_observed", 0.5).alias("median_days"),
            percentile("days_observed", 0.9).alias("p90_days"),
            F.max("days_observed").alias("max_days"),
        )
    )


def estimate_survival_curves(postings: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves per data role or ``other``, treating open postings as censored."""
    role = coalesce(job_role("title"), lit("other")).alias("job_role")
    event_counts = postings.groupBy(role, "days_observed").agg(
        count_if("is_closed").alias("closed"),
        count_if(~col("is_closed")).alias("censored"),
    )
    role_window = Window.partitionBy("job_role")
    at_risk = F.sum(col("closed") + col("censored")).over(
        role_window.orderBy(desc("days_observed"))
    )
    risk_table = event_counts.select(
        "job_role", "days_observed", at_risk.alias("at_risk"), "closed", "censored"
    )
    conditional_survival = 1 - col("closed") / col("at_risk")
    return risk_table.withColumn(
        "survival",
        product(conditional_survival).over(role_window.orderBy("days_observed")),
    )


def build_repost_chains(postings: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Link each posting to the chain of earlier postings for the same vacancy.

    A posting's predecessor is the most recently closed posting with the same board and title, last seen at most
    ``max_gap_days`` before it appeared. ``chain_days`` is measured from the root posting's ``first_seen``.
    """
    vacancy_key = ["company_slug", "title"]
    normalized = postings.withColumn("title", normalize_title("title"))
    postings = materialize(
        normalized.select(
            "job_id", *vacancy_key, "first_seen", "last_seen", "is_closed"
        )
    )

    titled_postings = postings.filter("title != ''")
    closed = titled_postings.filter("is_closed").withColumnRenamed("last_seen", "ended")
    parent_candidates = closed.groupBy(*vacancy_key, "ended").agg(
        F.max("job_id").alias("parent")
    )
    with_parent = asof_join(
        titled_postings,
        parent_candidates,
        vacancy_key,
        "first_seen",
        "ended",
        after=False,
    )
    is_within_max_gap = days_between("ended", "first_seen") <= max_gap_days
    edges = checkpoint(
        with_parent.filter(is_within_max_gap).selectExpr("job_id AS node", "parent")
    )

    chain_starts = postings.selectExpr("job_id AS root", "first_seen AS chain_start")
    with_root = (
        find_roots(edges).join(edges, "node").withColumnRenamed("node", "job_id")
    )
    chains = salted_join(
        with_root, chain_starts, ["root"], spread_by="job_id", how="inner"
    )
    return postings.join(chains, "job_id", "left").select(
        "job_id",
        col("parent").alias("predecessor_id"),
        coalesce("root", "job_id").alias("root_id"),
        zeroifnull("steps").alias("reposts"),
        (days_between(coalesce("chain_start", "first_seen"), "last_seen") + 1).alias(
            "chain_days"
        ),
    )
