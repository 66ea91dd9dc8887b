"""Build one row per posting with its latest attributes, content and lifecycle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, current_timestamp, desc

from boardtrail.functions.instants import days_between
from boardtrail.functions.postings import job_role
from boardtrail.operators.membership import apply_bloom_filter
from boardtrail.operators.relational import first_per_key, adaptive_skew_join


def latest_first_order() -> list[Column]:
    """Return sort keys that order a posting's sightings on one board latest first. Only duplicates can tie."""
    return [desc(name) for name in ("dt", "extracted_at", "run_id", "job_index")]


def get_latest_sightings(sightings: DataFrame) -> DataFrame:
    """Return each job id's latest row for the minimum ``company_slug`` that listed it. Accepts raw or staged rows."""
    valid_sightings = sightings.filter(col("job_id").isNotNull())
    return first_per_key(
        valid_sightings,
        ["job_id"],
        [asc_nulls_last("company_slug"), *latest_first_order()],
    )


def prefilter_latest_days(sightings: DataFrame) -> DataFrame:
    """Keep each job id's rows from the day of its latest sighting, plus any Bloom filter false positives.

    Only the id, board and date columns are shuffled.
    """
    job_days = sightings.select("job_id", "company_slug", "dt").filter(
        col("job_id").isNotNull()
    )
    latest_days = first_per_key(
        job_days, ["job_id"], [asc_nulls_last("company_slug"), desc("dt")]
    )
    return apply_bloom_filter(sightings, latest_days, ["job_id", "dt"])


def attach_lifecycle(latest_sightings: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Add lifecycle columns and ``days_observed``, the inclusive span from first to last sighting, counting gaps."""
    joined = latest_sightings.join(lifecycle.drop("company_slug"), "job_id")
    return joined.withColumn(
        "days_observed", days_between("first_seen", "last_seen") + 1
    )


def attach_content(rows: DataFrame, contents: DataFrame) -> DataFrame:
    """Left join the body or text on ``content_hash``, leaving nulls for unmatched rows.

    Bodies are much larger in memory than on disk, so they are never broadcast or replicated.
    """
    return adaptive_skew_join(rows, contents.hint("merge"), ["content_hash"])


def build_postings(
    sightings: DataFrame, lifecycle: DataFrame, texts: DataFrame
) -> DataFrame:
    """Build the postings table with a ``built_at`` timestamp. ``sightings`` is read twice."""
    postings = attach_lifecycle(
        get_latest_sightings(prefilter_latest_days(sightings)), lifecycle
    )
    return attach_content(postings, texts).withColumn("built_at", current_timestamp())


def filter_data_roles(postings: DataFrame) -> DataFrame:
    """Keep postings whose title matches a data role, and add that role as ``job_role``."""
    return postings.withColumn("job_role", job_role("title")).filter(
        col("job_role").isNotNull()
    )
