"""Daily posting history: content versions and open, close and reopen events.

Rows are first deduplicated to one per posting and day, so each window partition holds at most one row per
calendar day, regardless of how often a board is fetched.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    create_map,
    date_sub,
    equal_null,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    when,
)

from boardtrail.functions.instants import days_between, week_start
from boardtrail.operators.lifecycle import get_successful_reads
from boardtrail.operators.postings import latest_first_order
from boardtrail.operators.relational import first_per_key
from boardtrail.operators.staging import job_count

# A job id's history is tracked separately for each board that lists it.
LISTING_KEY = ("company_slug", "job_id")


def listing_window(order_by: str) -> WindowSpec:
    """Return a window partitioned by listing and ordered by ``order_by``."""
    return Window.partitionBy(*LISTING_KEY).orderBy(order_by)


def deduplicate_daily_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting for each listing and day."""
    return first_per_key(
        sightings.filter("job_id IS NOT NULL"),
        [*LISTING_KEY, "dt"],
        latest_first_order(),
    )


def build_versions(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a listing's content hash was unchanged.

    Days without a sighting do not end a version, and reverting to earlier content starts a new one.
    ``valid_to`` is exclusive, and null for the current version.
    """
    has_changed = ~equal_null(
        "content_hash", lag("content_hash").over(listing_window("dt"))
    )
    versioned = deduplicate_daily_sightings(sightings).withColumn(
        "version_number", F.sum(has_changed.cast("int")).over(listing_window("dt"))
    )
    versions = versioned.groupBy(*LISTING_KEY, "version_number", "content_hash").agg(
        F.min("dt").alias("valid_from"),
        F.max("dt").alias("last_seen"),
        count("*").alias("days_seen"),
        min_by("title", "dt").alias("title"),
    )
    valid_to = (
        lead("valid_from").over(listing_window("version_number")).alias("valid_to")
    )
    validity_columns = ("valid_from", valid_to, "last_seen", "days_seen")
    return versions.select(
        *LISTING_KEY, "version_number", "content_hash", *validity_columns, "title"
    )


def filter_edited_versions(versions: DataFrame) -> DataFrame:
    """Return all versions of the listings that have more than one version."""
    return versions.filter("version_number > 1 OR valid_to IS NOT NULL")


def get_version_date_ranges(versions: DataFrame) -> DataFrame:
    """Return each version's title and text with its ``first_seen`` and ``last_seen`` dates."""
    return versions.select(
        *LISTING_KEY,
        "title",
        "content_text",
        col("valid_from").alias("first_seen"),
        "last_seen"
    )


def get_weekly_version_ranges(versions: DataFrame) -> DataFrame:
    """Return ``get_version_date_ranges`` with the week of each edit attributed only to the newer version."""
    last_seen = coalesce(date_sub(week_start("valid_to"), 1), "last_seen")
    return get_version_date_ranges(versions.withColumn("last_seen", last_seen)).filter(
        "last_seen >= first_seen"
    )


def diff_version_items(versions: DataFrame, array_column: str) -> DataFrame:
    """Diff ``array_column`` against the previous version: one row per ``item``, with ``change`` as added or removed."""
    with_previous = versions.withColumn(
        "earlier", lag(array_column).over(listing_window("version_number"))
    ).filter("version_number > 1")
    added = array_except(array_column, "earlier")
    removed = array_except("earlier", array_column)
    items_by_change = create_map(lit("added"), added, lit("removed"), removed)
    other_columns = [name for name in versions.columns if name != array_column]
    changes = with_previous.select(
        *other_columns, explode(items_by_change).alias("change", "items")
    )
    return changes.select(*other_columns, "change", explode("items").alias("item"))


def get_observed_days(snapshots: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the days each board was observed, based on a snapshot with data or a successful run log entry."""
    # The count is never negative. Referencing it enables nested column pruning; the null check alone reads all fields.
    has_data = isnotnull("data") & (job_count() >= 0)
    snapshot_days = snapshots.filter(has_data).select(
        col("company").alias("company_slug"), "dt"
    )
    return snapshot_days.union(
        get_successful_reads(run_log).select("company_slug", "read_on").dropna()
    ).distinct()


def build_listing_events(sightings: DataFrame, observed_days: DataFrame) -> DataFrame:
    """Build each listing's ``opened``, ``closed`` and ``reopened`` events, using only its board's ``observed_days``."""
    board_window = Window.partitionBy("company_slug").orderBy("dt")
    calendar = observed_days.withColumn("next_known", lead("dt").over(board_window))
    listing_days = (
        sightings.filter("job_id IS NOT NULL").select(*LISTING_KEY, "dt").distinct()
    )
    active_days = listing_days.join(calendar, ["company_slug", "dt"])

    open_event = when(lag("dt").over(listing_window("dt")).isNull(), "opened").when(
        lag("next_known").over(listing_window("dt")) < col("dt"), "reopened"
    )
    close_event = when(
        ~equal_null("next_known", lead("dt").over(listing_window("dt"))), "closed"
    )
    with_events = active_days.withColumns(
        {"arrival": open_event, "departure": close_event}
    )
    events = with_events.selectExpr(
        *LISTING_KEY,
        "stack(2, dt, arrival, next_known, departure) AS (event_date, event)"
    )
    days_since_previous = days_between(
        lag("event_date").over(listing_window("event_date")), "event_date"
    )
    return events.filter("event IS NOT NULL").withColumn(
        "days_since_previous", days_since_previous
    )
