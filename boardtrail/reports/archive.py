"""Raw archive audits: late-arriving data, run log reconciliation, schema drift and storage savings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_min,
    bool_and,
    broadcast,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    explode_outer,
    inline,
    isnull,
    map_entries,
    octet_length,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from boardtrail.functions.documents import field, json_type
from boardtrail.functions.instants import days_between, utc_date
from boardtrail.functions.postings import content_hash
from boardtrail.functions.runs import is_fetch_successful
from boardtrail.operators.relational import scalar_aggregate, salted_join
from boardtrail.operators.staging import HASHED_FIELDS, job_count
from boardtrail.session import checkpoint

_SNAPSHOT_KEY = ["run_id", "company_slug"]


def find_missed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find late snapshots that a nightly incremental load would miss, and count the postings seen only in them.

    A snapshot is missed if sightings with a later ``dt`` landed on an earlier day than it did.
    """
    arrivals = snapshots.select(
        "run_id",
        col("company").alias("company_slug"),
        "dt",
        utc_date("landed_at").alias("landed_on"),
        job_count().alias("sightings"),
        array_distinct(array_compact("data.jobs.id")).alias("job_ids"),
    )
    cutoffs = broadcast(_compute_load_cutoffs(arrivals))
    flagged = arrivals.join(cutoffs, "dt", "left").selectExpr(
        "*", "(landed_on > deadline) IS TRUE AS is_missed"
    )

    lost_postings = (
        flagged.select(explode("job_ids").alias("job_id"), "is_missed")
        .groupBy("job_id")
        .agg(bool_and("is_missed").alias("is_lost"))
        .filter("is_lost")
    )
    missed_sightings = (
        flagged.filter("is_missed")
        .distinct()
        .withColumn("job_id", explode_outer("job_ids"))
    )
    return (
        salted_join(missed_sightings, lost_postings, ["job_id"], spread_by="run_id")
        .groupBy(
            *_SNAPSHOT_KEY,
            "dt",
            days_between("dt", "landed_on").alias("days_late"),
            "sightings"
        )
        .agg(count("is_lost").alias("lost_postings"))
    )


def reconcile_snapshots_with_log(snapshots: DataFrame, run_log: DataFrame) -> DataFrame:
    """Report missing snapshots, snapshots with no successful fetch in the log, and job count mismatches."""
    files = snapshots.withColumnRenamed("company", "company_slug")
    archived_counts = files.groupBy(_SNAPSHOT_KEY).agg(
        F.max(job_count()).alias("archived_jobs")
    )
    logged_counts = (
        run_log.filter(is_fetch_successful() & col("company_slug").isNotNull())
        .groupBy(_SNAPSHOT_KEY)
        .agg(F.max("job_count").alias("logged_jobs"), count("*").alias("log_rows"))
    )
    finding = (
        when(isnull("archived_jobs"), "missing_snapshot")
        .when(isnull("log_rows"), "unlogged_snapshot")
        .when(~equal_null("archived_jobs", "logged_jobs"), "count_mismatch")
    )
    joined = archived_counts.join(logged_counts, _SNAPSHOT_KEY, "full")
    findings = joined.select(
        *_SNAPSHOT_KEY, finding.alias("finding"), "archived_jobs", "logged_jobs"
    )
    return findings.filter("finding IS NOT NULL")


def detect_schema_drift(documents: DataFrame) -> DataFrame:
    """Count top-level job fields by day and JSON type in ``parse_snapshot_documents`` output, flagging new fields."""
    job_objects = field("document", "$.data.jobs", "array<map<string, variant>>")
    jobs = documents.select("dt", "path", explode(job_objects).alias("job")).filter(
        "job IS NOT NULL"
    )
    # Append a null sentinel to each job's fields so that jobs are counted in the same file scan.
    fields = jobs.select(
        "dt", "path", explode(array_append(map_entries("job"), None)).alias("entry")
    )
    typed_fields = fields.withColumns(
        {"field_name": col("entry.key"), "json_type": json_type("entry.value")}
    )
    group_cols = ["dt", "field_name", "json_type"]
    per_file = typed_fields.groupBy(*group_cols, "path").count()
    counts = checkpoint(
        per_file.groupBy(group_cols).agg(
            F.sum("count").alias("jobs"), count("*").alias("files")
        )
    )

    totals = counts.filter("field_name IS NULL").select(
        "dt", col("jobs").alias("all_jobs")
    )
    first_seen = F.min("dt").over(Window.partitionBy("field_name"))
    field_stats = (
        counts.filter("field_name IS NOT NULL")
        .join(totals, "dt")
        .withColumn("debut", first_seen)
    )
    is_new = (col("dt") == col("debut")) & (
        col("dt") > scalar_aggregate(totals, F.min("dt"))
    )
    return field_stats.select(
        *counts.columns,
        (col("jobs") / col("all_jobs")).alias("share"),
        is_new.alias("is_new")
    )


def compute_storage_savings(jobs: DataFrame) -> DataFrame:
    """Compare each board's total body size in bytes before and after deduplication by content hash."""
    variant_counts = jobs.groupBy("company_slug", *HASHED_FIELDS).count()
    bodies = variant_counts.groupBy(
        "company_slug", content_hash(*HASHED_FIELDS).alias("content_hash")
    ).agg(
        F.sum("count").alias("sightings"),
        F.sum(col("count") * zeroifnull(octet_length("content"))).alias("raw_bytes"),
        zeroifnull(octet_length(F.min("content"))).alias("stored_bytes"),
    )
    board_stats = bodies.groupBy("company_slug").agg(
        F.sum("sightings").alias("sightings"),
        count("*").alias("bodies"),
        F.sum("raw_bytes").alias("raw_bytes"),
        F.sum("stored_bytes").alias("stored_bytes"),
    )
    return board_stats.withColumn(
        "savings_factor", try_divide("raw_bytes", "stored_bytes")
    )


def _compute_load_cutoffs(arrivals: DataFrame) -> DataFrame:
    """Return the earliest landing day of later-dated sightings per date. Size is bounded by the number of dates."""
    first_arrivals = arrivals.groupBy("dt").agg(
        F.min(when(col("sightings") > 0, col("landed_on"))).alias("landed_on")
    )
    all_dates = first_arrivals.agg(
        collect_list(struct("dt", "landed_on")).alias("dates")
    )
    later_dates = F.filter("dates", lambda entry: entry["dt"] > col("dt"))
    return all_dates.select("*", inline("dates")).select(
        "dt", array_min(later_dates["landed_on"]).alias("deadline")
    )
