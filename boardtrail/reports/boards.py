"""Board reports: daily posting counts, size drops, bulk timestamp updates and aliases of the same employer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lag,
    lit,
    percentile,
    sequence,
    when,
)

from boardtrail.operators.graphs import connected_components
from boardtrail.operators.history import (
    listing_window,
    deduplicate_daily_sightings,
    build_listing_events,
)
from boardtrail.operators.relational import (
    scalar_aggregate,
    salted_join,
    union_with_schema_drift,
)
from boardtrail.session import checkpoint, materialize


def count_daily_postings(sightings: DataFrame, board_days: DataFrame) -> DataFrame:
    """Count each board's daily open, added and removed postings, from its first date to the latest date overall.

    Dates missing from ``board_days`` are forward-filled with the board's last known state.
    """
    board_days = checkpoint(board_days)
    first_days = board_days.groupBy("company_slug").agg(F.min("dt").alias("first_day"))
    date_ranges = first_days.withColumn(
        "last_day", scalar_aggregate(board_days, F.max("dt"))
    )
    combined = union_with_schema_drift(
        date_ranges.select(
            "company_slug", explode(sequence("first_day", "last_day")).alias("dt")
        ),
        board_days.withColumn("is_known", lit(True)),
        build_listing_events(sightings, board_days).select(
            "company_slug", col("event_date").alias("dt"), "event"
        ),
    )
    daily_counts = combined.groupBy("company_slug", "dt").agg(
        count_if(col("event") != "closed").alias("added"),
        count_if(col("event") == "closed").alias("removed"),
        (count("is_known") == 0).alias("is_carried"),
    )
    running_total = F.sum(col("added") - col("removed")).over(
        Window.partitionBy("company_slug").orderBy("dt")
    )
    return daily_counts.select(
        "company_slug",
        "dt",
        running_total.alias("open_postings"),
        "added",
        "removed",
        "is_carried",
    )


def detect_size_drops(
    snapshots: DataFrame,
    history_days: int = 7,
    min_days: int = 3,
    min_baseline: int = 3,
) -> DataFrame:
    """Find days when a board's posting count is below half the median of its previous ``history_days`` days with data."""
    listed_jobs = snapshots.filter("data IS NOT NULL").select(
        col("company").alias("company_slug"),
        "dt",
        explode_outer("data.jobs.id").alias("job_id"),
    )
    daily_counts = listed_jobs.groupBy("company_slug", "dt").agg(
        count_distinct("job_id").alias("postings")
    )
    trailing_window = (
        Window.partitionBy("company_slug").orderBy("dt").rowsBetween(-history_days, -1)
    )
    baseline = when(
        count("*").over(trailing_window) >= min_days,
        percentile("postings", 0.5).over(trailing_window),
    )
    with_baseline = daily_counts.withColumn("baseline", baseline)
    return with_baseline.filter(
        (col("baseline") >= min_baseline) & (col("postings") * 2 < col("baseline"))
    )


def detect_bulk_timestamp_updates(
    sightings: DataFrame, min_touched: int = 2
) -> DataFrame:
    """Find days when a board changed ``updated_at`` on most of its postings without changing their content."""
    lag_cols = {
        f"earlier_{name}": lag(name).over(listing_window("dt"))
        for name in ("content_hash", "updated_at")
    }
    with_previous = (
        deduplicate_daily_sightings(sightings)
        .withColumns(lag_cols)
        .filter("earlier_content_hash IS NOT NULL")
    )
    content_changed = col("content_hash") != col("earlier_content_hash")
    daily_counts = with_previous.groupBy("company_slug", "dt").agg(
        count("*").alias("compared"),
        count_if(
            ~content_changed & (col("updated_at") != col("earlier_updated_at"))
        ).alias("touched"),
        count_if(content_changed).alias("edited"),
    )
    return daily_counts.filter(
        (col("touched") >= min_touched) & (col("touched") * 2 > col("compared"))
    )


def group_board_aliases(snapshots: DataFrame) -> DataFrame:
    """Assign each board to a group of boards that share job ids, directly or transitively."""
    listed_jobs = snapshots.select(
        col("company").alias("node"), explode_outer("data.jobs.id").alias("job_id")
    )
    board_jobs = materialize(listed_jobs.distinct())
    # Link each board to the minimum board slug for the job id, so each needs only one edge per id.
    owners = (
        board_jobs.dropna()
        .groupBy("job_id")
        .agg(F.min("node").alias("neighbour"), count("*").alias("boards"))
    )
    edges = salted_join(
        board_jobs,
        owners.filter("boards > 1"),
        ["job_id"],
        spread_by="node",
        how="inner",
    )

    ownership = union_with_schema_drift(
        board_jobs.select("node"),
        owners.selectExpr("neighbour AS node", "job_id AS owned"),
    )
    owned_counts = ownership.groupBy("node").agg(count("owned").alias("owned"))
    boards = owned_counts.join(connected_components(edges), "node", "left")
    members = checkpoint(
        boards.selectExpr(
            "node AS company_slug", "coalesce(component, node) AS group_slug", "owned"
        )
    )
    agg_exprs = count("*").alias("group_boards"), F.sum("owned").alias("group_postings")
    groups = members.groupBy("group_slug").agg(*agg_exprs)
    joined = salted_join(
        members, groups, ["group_slug"], spread_by="company_slug", how="inner"
    )
    return joined.select("company_slug", "group_slug", "group_boards", "group_postings")
