"""Streaming jobs that load snapshots into the sightings, bodies, lifecycle and alerts tables."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, md5

from boardtrail import schemas
from boardtrail.functions.postings import normalize_body
from boardtrail.operators.membership import with_bloom_match, apply_bloom_filter
from boardtrail.operators.postings import filter_data_roles
from boardtrail.operators.relational import first_per_key, union_with_schema_drift
from boardtrail.operators.staging import (
    HASHED_FIELDS,
    explode_jobs,
    get_earliest_bodies,
    hash_jobs,
    stage_log,
    stage_sightings,
)
from boardtrail.plans.lifecycle_store import LifecycleStore
from boardtrail.session import materialized
from boardtrail.sources.tables import Table, collect_distinct_dates
from boardtrail.streaming.job import StreamJob

_SNAPSHOT_KEY = ["run_id", "company_slug"]


class SightingStream(StreamJob):
    """Stages each distinct snapshot exactly once, even with late or duplicate deliveries."""

    @cached_property
    def sightings(self) -> Table:
        return self.table("sightings", schemas.SIGHTINGS, by_date="dt")

    def events(self, snapshots: DataFrame) -> DataFrame:
        return stage_sightings(explode_jobs(snapshots))

    def apply(self, batch: DataFrame) -> None:
        # A batch may contain only part of a date partition, so append rather than overwrite. Duplicates of a
        # snapshot share its date, so only the batch's own partitions need checking.
        with materialized(batch, repetitive=True) as rows:
            dates = collect_distinct_dates(rows, "dt")
            with materialized(self._copied(rows, dates)) as duplicate_keys:
                flagged = with_bloom_match(
                    rows, duplicate_keys, _SNAPSHOT_KEY, "is_suspect"
                )
                possible_duplicates = flagged.filter("is_suspect").distinct()
                new_rows = self.sightings.unseen(
                    possible_duplicates, [*_SNAPSHOT_KEY, "job_index"], dates
                )
                self.sightings.append(
                    flagged.filter("NOT is_suspect").unionByName(new_rows)
                )

    def result(self) -> DataFrame:
        return self.sightings.read()

    def _copied(self, rows: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Return the snapshot keys in ``rows`` that are repeated or already stored. Only these need deduplication."""
        incoming_keys = rows.filter("job_index = 1").select(_SNAPSHOT_KEY)
        existing_keys = self.sightings.read(dates).select(_SNAPSHOT_KEY).distinct()
        return (
            incoming_keys.union(existing_keys)
            .groupBy(_SNAPSHOT_KEY)
            .count()
            .filter("count > 1")
        )


class BodyStream(StreamJob):
    """Stores one body per content hash, taken from the earliest sighting in the first batch containing that hash."""

    @cached_property
    def bodies(self) -> Table:
        return self.table("bodies", schemas.BODIES)

    def events(self, snapshots: DataFrame) -> DataFrame:
        hashed = hash_jobs(explode_jobs(snapshots, HASHED_FIELDS))
        return hashed.select("content_hash", "dt", "content", "departments", "offices")

    def apply(self, batch: DataFrame) -> None:
        key = ["content_hash"]
        with materialized(batch) as hashed:
            new_hashes = self.bodies.unseen(hashed.select(key), key)
            self.bodies.append_new_keys(
                get_earliest_bodies(apply_bloom_filter(hashed, new_hashes, key)), key
            )

    def result(self) -> DataFrame:
        """Return the bodies with ``normalized_md5``, a checksum independent of which raw variant arrived first."""
        return self.bodies.read().withColumn(
            "normalized_md5", md5(normalize_body("content"))
        )


class LifecycleStream(StreamJob):
    """Maintains each posting's open or closed state from snapshots and log lines."""

    @cached_property
    def store(self) -> LifecycleStore:
        return LifecycleStore(self.spark, f"{self.root}/lifecycle")

    def events(self, snapshots: DataFrame, raw_log: DataFrame) -> DataFrame:
        sightings = explode_jobs(snapshots, fields=()).select(
            "company_slug", "job_id", "dt"
        )
        return union_with_schema_drift(
            sightings, stage_log(raw_log).drop("job_count", "error")
        )

    def apply(self, batch: DataFrame) -> None:
        # Sightings have no status and log lines have no job id, so each side of the merge filters to its own rows.
        with materialized(batch) as events:
            self.store.merge(sightings=events, run_log=events)

    def result(self) -> DataFrame:
        return self.store.read()


class DataRoleAlerts(StreamJob):
    """Appends one alert per posting, the first time it is seen with a data-role title."""

    @cached_property
    def alerts(self) -> Table:
        return self.table(
            "alerts",
            "job_id bigint, company_slug string, dt date, title string, absolute_url string",
        )

    def events(self, snapshots: DataFrame) -> DataFrame:
        return filter_data_roles(
            explode_jobs(snapshots, ["title", "absolute_url"])
        ).filter("job_id IS NOT NULL")

    def apply(self, batch: DataFrame) -> None:
        oldest_first = [
            asc(name)
            for name in ("dt", "extracted_at", "run_id", "company_slug", "job_index")
        ]
        self.alerts.append_new_keys(
            first_per_key(batch, ["job_id"], oldest_first), ["job_id"]
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
