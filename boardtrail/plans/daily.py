"""Daily pipeline: extract, then concurrently sync the archive to its replica and refresh the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from boardtrail.plans.extraction import ExtractionResult, extract
from boardtrail.plans.retry import RetryPolicy
from boardtrail.plans.sync import Replica, Sync, get_failed_uploads_table, sync
from boardtrail.plans.warehouse import BuildResult, Warehouse
from boardtrail.session import checkpoint, run_concurrently
from boardtrail.sources.archive import Archive
from boardtrail.sources.boards import BoardSource

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """The result of each step, or the exception it raised. ``changes`` is None if the refresh raised."""

    extraction: ExtractionResult
    sync: Sync | Exception
    refresh: BuildResult | Exception
    changes: DataFrame | None

    @property
    def succeeded(self) -> bool:
        steps = (self.extraction, self.sync, self.refresh)
        return all(not isinstance(step, Exception) and step.succeeded for step in steps)


def run_daily(
    lists: DataFrame,
    source: BoardSource,
    archive: Archive,
    replica: Replica,
    warehouse: Warehouse,
    retry: RetryPolicy = RetryPolicy(),
    started_at: datetime | None = None,
) -> DailyRunResult:
    """Run the daily pipeline. ``retry`` applies to both failed lists and failed uploads.

    Lists that exhaust their retries, failed uploads and failed checks are reported without aborting the pipeline.
    """
    failed_uploads = get_failed_uploads_table(archive.spark, archive.root)
    before, extraction_result = run_concurrently(
        archive.spark,
        lambda: checkpoint(warehouse.lifecycle.read().select("job_id", "is_closed")),
        lambda: extract(lists, source, archive, retry, started_at),
    )
    sync_result, refresh_result = run_concurrently(
        archive.spark,
        lambda: _run_isolated(
            "sync", lambda: sync(archive.files(), replica, retry, failed_uploads)
        ),
        lambda: _run_isolated("refresh", lambda: warehouse.refresh(archive)),
    )
    changes = (
        None
        if isinstance(refresh_result, Exception)
        else detect_lifecycle_changes(before, warehouse.lifecycle.read())
    )
    return DailyRunResult(extraction_result, sync_result, refresh_result, changes)


def detect_lifecycle_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each posting's ``change`` since ``before``: new, closed, reopened or unchanged."""
    change = (
        when(isnull("was_closed"), "new")
        .when(col("is_closed") == col("was_closed"), "unchanged")
        .when(col("is_closed"), "closed")
        .otherwise("reopened")
    )
    previous_state = before.select("job_id", col("is_closed").alias("was_closed"))
    return after.join(previous_state, "job_id", "left").select(
        *after.columns, change.alias("change")
    )


def _run_isolated[T](name: str, step: Callable[[], T]) -> T | Exception:
    """Run a step, logging and returning any exception so that concurrent steps can finish."""
    try:
        return step()
    except Exception as error:
        logger.exception("The %s broke off", name)
        return error
