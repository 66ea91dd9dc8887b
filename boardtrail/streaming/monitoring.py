"""Streaming jobs that monitor the collectors: hourly fetch outcomes and late or missing snapshots."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    struct,
    to_json,
    unix_micros,
    when,
)

from boardtrail.functions.instants import parse_instant, utc_date, utc_hour
from boardtrail.functions.runs import (
    is_fetch_failed,
    is_within_failure_threshold,
    is_fetch_successful,
)
from boardtrail.operators.membership import apply_bloom_filter
from boardtrail.operators.relational import union_with_schema_drift
from boardtrail.session import materialized
from boardtrail.sources.tables import Table, collect_distinct_dates
from boardtrail.streaming.job import StreamJob

DELIVERY_MINUTES = 30

_FETCH_KEY = ["run_id", "company_slug"]
_TIMESTAMP_COLUMNS = ("logged_at", "landed_at")


def compute_hourly_health(fetches: DataFrame) -> DataFrame:
    """Aggregate fetch outcomes by ``hour_start``, setting ``is_alarm`` when more than half of the fetches failed."""
    hourly_stats = fetches.groupBy("hour_start").agg(
        count("*").alias("attempts"),
        count_if(is_fetch_successful()).alias("successes"),
        count_if(is_fetch_failed()).alias("failures"),
        coalesce(F.sum(when(is_fetch_successful(), col("job_count"))), lit(0)).alias(
            "jobs_listed"
        ),
    )
    return hourly_stats.withColumn(
        "is_alarm", ~is_within_failure_threshold("failures", "attempts")
    )


class FetchHealth(StreamJob):
    """Maintains the ``compute_hourly_health`` metrics over deduplicated log lines. Late lines update their own hour."""

    @cached_property
    def lines(self) -> Table:
        """One row per distinct log line, keyed by digest. A batch reads only the date partitions it touches."""
        schema = "digest string, hour_start timestamp, status string, job_count bigint, day date"
        return self.table("lines", schema, by_date="day")

    @cached_property
    def hours(self) -> Table:
        counts = (
            "attempts bigint, successes bigint, failures bigint, jobs_listed bigint"
        )
        return self.table(
            "hours",
            f"hour_start timestamp, {counts}, is_alarm boolean, day date",
            by_date="day",
        )

    def events(self, raw_log: DataFrame) -> DataFrame:
        digest = md5(to_json(struct(*raw_log.columns)))
        hour_start = utc_hour(parse_instant("logged_at"))
        lines = raw_log.select(
            digest.alias("digest"),
            hour_start.alias("hour_start"),
            "status",
            "job_count",
        )
        return lines.withColumn("day", utc_date("hour_start"))

    def apply(self, batch: DataFrame) -> None:
        with materialized(batch.filter("day IS NOT NULL").distinct()) as lines:
            days = collect_distinct_dates(lines, "day")
            self.lines.append_new_keys(lines, ["digest"], days)
        self.hours.replace_dates(
            compute_hourly_health(self.lines.read(days)).withColumn(
                "day", utc_date("hour_start")
            )
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("day")


class SnapshotDelivery(StreamJob):
    """Joins each successful fetch in the log to its snapshot, regardless of arrival order."""

    @cached_property
    def deliveries(self) -> Table:
        """Fetches seen in either stream, partitioned by run date. A batch reads only the partitions of its runs."""
        fetch_schema = "run_id string, company_slug string, logged_at timestamp, landed_at timestamp"
        return self.table(
            "deliveries",
            f"{fetch_schema}, state string, run_date date",
            by_date="run_date",
        )

    @cached_property
    def runs(self) -> Table:
        """The first date recorded for each run. It stays fixed even if later records have a different date."""
        return self.table("runs", "run_id string, run_date date")

    def events(self, snapshots: DataFrame, raw_log: DataFrame) -> DataFrame:
        successes = raw_log.filter(
            is_fetch_successful() & isnotnull("slug")
        ).withColumn("logged_at", parse_instant("logged_at"))
        with_run_date = successes.withColumn(
            "run_date", utc_date(coalesce(parse_instant("extracted_at"), "logged_at"))
        )
        return union_with_schema_drift(
            with_run_date.selectExpr(
                "run_date", "run_id", "slug AS company_slug", "logged_at"
            ),
            snapshots.selectExpr(
                "dt AS run_date", "run_id", "company AS company_slug", "landed_at"
            ),
        ).filter("run_date IS NOT NULL")

    def apply(self, batch: DataFrame) -> None:
        earliest = batch.groupBy(_FETCH_KEY).agg(
            *(F.min(name).alias(name) for name in ("run_date", *_TIMESTAMP_COLUMNS))
        )
        with materialized(earliest) as updates:
            self.runs.append_new_keys(
                updates.groupBy("run_id").agg(F.min("run_date").alias("run_date")),
                ["run_id"],
            )
            with_run_date = updates.drop("run_date").join(
                apply_bloom_filter(self.runs.read(), updates, ["run_id"]), "run_id"
            )
            with materialized(self._changes(with_run_date)) as changes:
                self.deliveries.upsert(changes, _FETCH_KEY)

    def result(self) -> DataFrame:
        """Return the successful fetches whose snapshot is ``missing`` or ``late``."""
        return (
            self.deliveries.read()
            .filter(col("state").isin("missing", "late"))
            .drop("run_date")
        )

    def _changes(self, updates: DataFrame) -> DataFrame:
        existing = self.deliveries.read(collect_distinct_dates(updates, "run_date"))
        joined = updates.join(
            existing.select(*_FETCH_KEY, struct(*_TIMESTAMP_COLUMNS).alias("stored")),
            _FETCH_KEY,
            "left",
        )
        merged = joined.withColumns(
            {name: least(name, f"stored.{name}") for name in _TIMESTAMP_COLUMNS}
        )
        state = (
            when(isnull("logged_at"), "unclaimed")
            .when(isnull("landed_at"), "missing")
            .when(
                unix_micros("landed_at") - unix_micros("logged_at")
                > DELIVERY_MINUTES * 60_000_000,
                "late",
            )
            .otherwise("on_time")
        )
        return merged.withColumn("state", state).filter(
            ~equal_null("stored", struct(*_TIMESTAMP_COLUMNS))
        )
