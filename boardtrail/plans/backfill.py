"""Backfill an incrementally loaded warehouse with late-arriving files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from boardtrail.operators.staging import (
    explode_jobs,
    hash_jobs,
    job_count,
    stage_sightings,
)
from boardtrail.plans.warehouse import Warehouse
from boardtrail.session import checkpoint, materialized
from boardtrail.sources.tables import collect_distinct_dates


def backfill(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reload dates with more sightings in ``snapshots`` than in the warehouse, and return a per-date report.

    Only sightings and bodies are backfilled; the next refresh rebuilds the downstream tables.
    """

    def count_stored_rows(alias: str) -> DataFrame:
        return warehouse.sightings.read().groupBy("dt").agg(count("*").alias(alias))

    archived_counts = (
        snapshots.groupBy("dt")
        .agg(F.sum(job_count()).alias("archived"))
        .filter("archived > 0")
    )
    counts = archived_counts.join(
        count_stored_rows("rows_before"), "dt", "left"
    ).fillna(0)
    dates = checkpoint(
        counts.withColumn("reloaded", col("archived") > col("rows_before"))
    )

    jobs = explode_jobs(
        snapshots.filter(
            col("dt").isin(collect_distinct_dates(dates.filter("reloaded"), "dt"))
        )
    )
    with materialized(hash_jobs(jobs)) as hashed_jobs:
        new_bodies = checkpoint(warehouse.new_bodies(hashed_jobs))
        warehouse.bodies.append(new_bodies)
        warehouse.sightings.replace_dates(stage_sightings(hashed_jobs))

    added_counts = new_bodies.groupBy(col("first_seen_dt").alias("dt")).agg(
        count("*").alias("bodies_added")
    )
    report = (
        dates.join(count_stored_rows("rows_after"), "dt", "left")
        .join(added_counts, "dt", "left")
        .fillna(0)
    )
    return report.select("dt", "rows_before", "rows_after", "reloaded", "bodies_added")
