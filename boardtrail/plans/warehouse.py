"""Build the six warehouse tables, from the raw archive to one row per posting, and run 22 data quality checks.

::

    stage_job_content ---> job_content_text --+
    stage_job_snapshots -+--------------------+--> job_postings_mart
    stage_run_log -------+-> job_lifecycle ---+

Sightings and bodies are loaded incrementally from their own watermarks. They share one materialized batch, so
the archive is parsed and hashed once. The other four tables are small relative to the archive and are rebuilt,
although already cleaned text is reused. Every step is idempotent, so an interrupted refresh can be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardtrail import schemas
from boardtrail.operators.checks import (
    CHECK_REPORT_SCHEMA,
    AcceptedValues,
    CheckResult,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from boardtrail.operators.lifecycle import build_lifecycle
from boardtrail.operators.membership import bloom_semi_join
from boardtrail.operators.postings import build_postings
from boardtrail.operators.staging import (
    explode_jobs,
    hash_jobs,
    stage_bodies,
    stage_log,
    stage_sightings,
    with_body_digest,
    with_text,
)
from boardtrail.session import (
    run_concurrently,
    materialized,
    create_small_df,
    apply_default_conf,
)
from boardtrail.sources.archive import Archive, RawSource, filter_since
from boardtrail.sources.tables import Table

logger = logging.getLogger(__name__)

RUN_LOG = "stage_run_log"
SIGHTINGS = "stage_job_snapshots"
BODIES = "stage_job_content"
TEXTS = "job_content_text"
LIFECYCLE = "job_lifecycle"
POSTINGS = "job_postings_mart"

TABLE_DEPENDENCIES = {
    RUN_LOG: (),
    SIGHTINGS: (),
    BODIES: (),
    TEXTS: (BODIES,),
    LIFECYCLE: (RUN_LOG, SIGHTINGS),
    POSTINGS: (RUN_LOG, SIGHTINGS, BODIES, TEXTS, LIFECYCLE),
}

# Tables in the same step are written concurrently. Bodies load first so that no sighting references a missing body.
BUILD_STEPS = ((BODIES,), (RUN_LOG, SIGHTINGS, TEXTS), (LIFECYCLE,), (POSTINGS,))

CHECKS = (
    Unique(RUN_LOG, ["run_id", "company_slug"]),
    NotNull(RUN_LOG, ["run_id", "company_slug", "status", "run_started_at"]),
    AcceptedValues(RUN_LOG, ["status"], schemas.FETCH_STATUSES),
    Unique(SIGHTINGS, ["run_id", "company_slug", "job_id"]),
    NotNull(
        SIGHTINGS,
        [
            "run_id",
            "company_slug",
            "dt",
            "location",
            "job_id",
            "extracted_at",
            "content_hash",
        ],
    ),
    Relationship(SIGHTINGS, ["content_hash"], parent=BODIES),
    Unique(BODIES, ["content_hash"]),
    NotNull(
        BODIES, ["content_hash", "first_seen_dt", "content", "departments", "offices"]
    ),
    Unique(POSTINGS, ["job_id"]),
)

_TableLoaders = dict[str, Callable[[], None]]
_TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Watermarks:
    """Inclusive start dates for the incremental sightings and bodies loads. None means a full load."""

    sightings: date | None
    bodies: date | None


@dataclass(frozen=True)
class BuildResult:
    """The tables written by a build and the results of its data quality checks."""

    written: Collection[str]
    checks: Collection[CheckResult]

    @property
    def succeeded(self) -> bool:
        return all(check.passed for check in self.checks)

    def failed_checks(self, table: str) -> int:
        """Return the number of failed checks for ``table``."""
        return sum(
            check.table_name == table and not check.passed for check in self.checks
        )

    def allows(self, table: str) -> bool:
        """Return whether all upstream dependencies of ``table`` were written and passed their checks."""
        return all(
            self.state(dependency) == "passed"
            for dependency in TABLE_DEPENDENCIES[table]
        )

    def state(self, table: str) -> str:
        """Return the build state of ``table``: ``skipped``, ``failed`` or ``passed``."""
        if table not in self.written:
            return "skipped"
        return "failed" if self.failed_checks(table) else "passed"


class Warehouse:
    """The warehouse tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_default_conf(spark)
        self.root = root
        self.run_log = self.table(RUN_LOG, schemas.RUN_LOG)
        self.sightings = replace(
            self.table(SIGHTINGS, schemas.SIGHTINGS, by_date="dt"), gathers_dates=False
        )
        self.bodies = self.table(BODIES, schemas.BODIES)
        self.texts = self.table(TEXTS, schemas.TEXTS)
        self.lifecycle = self.table(LIFECYCLE, schemas.LIFECYCLE)
        self.postings = self.table(POSTINGS, schemas.POSTINGS)
        self.check_report = self.table("check_report", CHECK_REPORT_SCHEMA)
        self.damaged_inputs = self.table("damaged_inputs", "path string, line string")
        self.models = {
            RUN_LOG: self.run_log,
            SIGHTINGS: self.sightings,
            BODIES: self.bodies,
            TEXTS: self.texts,
            LIFECYCLE: self.lifecycle,
            POSTINGS: self.postings,
        }

    def table(self, name: str, schema: str, by_date: str | None = None) -> Table:
        """Return the table ``name`` under the warehouse root."""
        return Table(self.spark, f"{self.root}/{name}", schema, by_date)

    def marks(self) -> Watermarks:
        """Return the watermark (latest stored date) of each incremental table.

        The bodies watermark is capped at the sightings watermark. Otherwise, a refresh interrupted between the
        two loads would leave it ahead, and a late file dated in the gap would produce sightings with no body.
        """
        sightings_date = self.sightings.high_water_mark("dt")
        bodies_date = self.bodies.high_water_mark("first_seen_dt")
        return Watermarks(
            sightings_date,
            (
                min(sightings_date, bodies_date)
                if sightings_date and bodies_date
                else None
            ),
        )

    def refresh(
        self, source: RawSource, full: bool = False, gated: bool = False
    ) -> BuildResult:
        """Build or incrementally refresh the warehouse, skipping snapshots dated before the watermarks.

        ``full`` rebuilds everything, which also picks up late-arriving files. With ``gated``, a table that
        fails a check is kept but its downstream tables are skipped; otherwise failures are only reported.
        """
        watermarks = None if full else self.marks()
        batch = source.batch(since=watermarks.bodies if watermarks else None)
        result, _ = run_concurrently(
            self.spark,
            lambda: self.build(
                explode_jobs(batch.snapshots), batch.raw_log, watermarks, gated
            ),
            lambda: self._list_damage(batch.damaged, full),
        )
        return result

    def build(
        self,
        jobs: DataFrame,
        raw_log: DataFrame,
        watermarks: Watermarks | None = None,
        gated: bool = False,
    ) -> BuildResult:
        """Write the six tables and the check report from flattened jobs and a raw log.

        Runs a full rebuild if ``watermarks`` is None.
        """
        stored = cache(lambda table: self.models[table].read())
        with materialized(hash_jobs(jobs), repetitive=True) as hashed_jobs:
            loaders = self._loads(hashed_jobs, raw_log, watermarks, stored)
            result = (
                self._run_gated(loaders, stored)
                if gated
                else self._run_ungated(loaders, stored)
            )

        self.check_report.replace(
            create_small_df(self.spark, result.checks, CHECK_REPORT_SCHEMA).coalesce(1)
        )
        if failed_count := sum(not check.passed for check in result.checks):
            logger.warning(
                "The build failed %d checks; see %s",
                failed_count,
                self.check_report.path,
            )
        return result

    def row_counts(
        self, tables: Collection[str] = tuple(TABLE_DEPENDENCIES)
    ) -> dict[str, int]:
        """Return the row count of each table in ``tables``."""
        counts = run_concurrently(
            self.spark, *(self.models[name].read().count for name in tables)
        )
        return dict(zip(tables, counts, strict=True))

    def summary(self, result: BuildResult) -> DataFrame:
        """Return each table's build state, row count and failed check count. Counts are null for skipped tables."""
        metrics = {
            name: (count, result.failed_checks(name))
            for name, count in self.row_counts(result.written).items()
        }
        rows = [
            (name, result.state(name), *metrics.get(name, (None, None)))
            for name in self.models
        ]
        return create_small_df(
            self.spark,
            rows,
            "table_name string, state string, row_count bigint, failed_checks bigint",
        )

    def load_sightings(self, jobs: DataFrame, since: date | None) -> None:
        """Overwrite date partitions from ``since`` onward, inclusive because a day can have multiple runs."""
        self.sightings.replace_dates(stage_sightings(filter_since(jobs, since)))

    def load_bodies(self, jobs: DataFrame, since: date | None) -> None:
        """Append bodies with a new content hash from ``since`` onward. The first stored variant of each is kept."""
        self.bodies.append(self.new_bodies(filter_since(jobs, since)))

    def new_bodies(self, jobs: DataFrame) -> DataFrame:
        """Return the bodies in ``jobs`` with a new content hash, filtering out known hashes before shuffling bodies."""
        if not self.bodies.exists():
            return stage_bodies(jobs)
        variants = (
            hash_jobs(jobs)
            .groupBy("job_id", "spelling")
            .agg(F.min("dt"), F.min("content_hash"))
        )
        new_variants = self.bodies.unseen(
            variants.toDF("job_id", "spelling", "dt", "content_hash"), ["content_hash"]
        )
        return self.bodies.unseen(stage_bodies(jobs, new_variants), ["content_hash"])

    def load_texts(self) -> None:
        """Append cleaned text for new bodies, or rebuild the text table if any of its bodies changed or was removed."""
        bodies = with_body_digest(self.bodies.read())
        join_keys = ["content_hash", "body_digest"]
        joined = bodies.selectExpr(*join_keys, "1 AS body").join(
            self.texts.read().selectExpr(*join_keys, "1 AS text"), join_keys, "full"
        )
        with materialized(joined.filter("body IS NULL OR text IS NULL")) as unmatched:
            if unmatched.filter("body IS NULL").isEmpty():
                self.texts.append(
                    with_text(bloom_semi_join(bodies, unmatched, ["content_hash"]))
                )
            else:
                self.texts.replace(with_text(bodies))

    def _run_gated(self, loaders: _TableLoaders, stored: _TableReader) -> BuildResult:
        result = BuildResult(written=[], checks=[])
        for step in BUILD_STEPS:
            ready_tables = [table for table in step if result.allows(table)]
            run_concurrently(self.spark, *(loaders[table] for table in ready_tables))
            result = BuildResult(
                [*result.written, *ready_tables],
                [*result.checks, *_run_table_checks(ready_tables, stored)],
            )
        return result

    def _run_ungated(self, loaders: _TableLoaders, stored: _TableReader) -> BuildResult:
        """Load all tables. Checks are non-blocking, so each step's checks run concurrently with the next step."""
        results = []
        for previous_step, step in pairwise([(), *BUILD_STEPS, ()]):
            step_results, *_ = run_concurrently(
                self.spark,
                partial(_run_table_checks, previous_step, stored),
                *(loaders[table] for table in step),
            )
            results += step_results
        return BuildResult(list(TABLE_DEPENDENCIES), results)

    def _loads(
        self,
        jobs: DataFrame,
        raw_log: DataFrame,
        watermarks: Watermarks | None,
        stored: _TableReader,
    ) -> _TableLoaders:
        loaders = {
            BODIES: lambda: self.bodies.replace(stage_bodies(jobs)),
            SIGHTINGS: lambda: self.sightings.replace(stage_sightings(jobs)),
            RUN_LOG: lambda: self.run_log.replace(stage_log(raw_log)),
            TEXTS: lambda: self.texts.replace(
                with_text(with_body_digest(stored(BODIES)))
            ),
            LIFECYCLE: lambda: self.lifecycle.replace(
                build_lifecycle(stored(SIGHTINGS), stored(RUN_LOG))
            ),
            POSTINGS: lambda: self.postings.replace(
                build_postings(*map(stored, (SIGHTINGS, LIFECYCLE, TEXTS)))
            ),
        }
        if watermarks:
            loaders[BODIES] = lambda: self.load_bodies(jobs, watermarks.bodies)
            loaders[SIGHTINGS] = lambda: self.load_sightings(jobs, watermarks.sightings)
            loaders[TEXTS] = self.load_texts
        return loaders

    def _list_damage(self, corrupt_records: DataFrame | None, full: bool) -> None:
        """Record corrupt inputs. A full rebuild overwrites; an incremental refresh reads only recent files, so it appends."""
        if corrupt_records is None:
            return
        if full:
            self.damaged_inputs.replace(corrupt_records)
        else:
            self.damaged_inputs.append_new_keys(corrupt_records, ["path", "line"])


def refresh_warehouse(
    spark: SparkSession,
    archive_root: str,
    warehouse_root: str,
    full: bool = False,
    gated: bool = False,
) -> BuildResult:
    """Run an initial load, incremental refresh or full rebuild of ``warehouse_root`` from ``archive_root``."""
    return Warehouse(spark, warehouse_root).refresh(
        Archive(spark, archive_root), full, gated
    )


def _run_table_checks(
    tables: Collection[str], stored: _TableReader
) -> list[CheckResult]:
    checks = [check for check in CHECKS if check.table in tables]
    return run_checks(
        checks, {table: stored(table) for check in checks for table in check.reads}
    )
