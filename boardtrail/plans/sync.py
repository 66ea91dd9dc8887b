"""Sync the archive to a replica and audit the replicated files.

Snapshots and logs are immutable, so they are compared by path only. Manifests are mutable and are compared
by checksum. Sync never deletes files, and an interrupted sync can be resumed by rerunning it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    expr,
    lit,
    min_by,
    when,
)

from boardtrail.operators.relational import union_with_schema_drift
from boardtrail.plans.retry import RetryPolicy
from boardtrail.session import checkpoint
from boardtrail.sources.files import FileSet, Folder, path_matches
from boardtrail.sources.raw_files import ARCHIVE_FILE_PATTERN, MANIFEST_FILE_PATTERN
from boardtrail.sources.tables import Table

logger = logging.getLogger(__name__)

_MAX_LOGGED_FAILURES = 20


@dataclass(frozen=True)
class Replica:
    """A destination folder with an optional object store ``inventory`` (``path``, ``md5``) of its existing files.

    Providing an inventory avoids listing the folder and reading files that the inventory shows are up to date.
    """

    folder: Folder
    inventory: DataFrame | None = None

    def manifest(self, local_manifest: DataFrame, mutable_pattern: str) -> DataFrame:
        """Return the replica's manifest to compare with ``local_manifest``: ``path``, and ``md5`` at least for mutable files."""
        if self.inventory is None:
            return build_file_manifest(
                self.folder, ARCHIVE_FILE_PATTERN, mutable_pattern
            )
        # The inventory may predate the last sync, so recheck the files it reports as missing or changed.
        candidates = plan_sync(local_manifest, self.inventory, mutable_pattern).filter(
            "due IS NOT NULL"
        )
        existing = build_file_manifest(
            self.folder.only(candidates), ARCHIVE_FILE_PATTERN, mutable_pattern
        )
        ranked = existing.withColumn("rank", lit(0)).union(
            self.inventory.select("path", "md5", lit(1))
        )
        return ranked.groupBy("path").agg(min_by("md5", "rank").alias("md5"))


@dataclass(frozen=True)
class Sync:
    """Result of a sync: the final ``outcome``, ``tries``, ``copied_md5`` and ``error`` per ``path``, plus totals."""

    files: DataFrame
    uploaded: int
    skipped: int
    failed: int
    uploaded_bytes: int

    @property
    def succeeded(self) -> bool:
        return self.failed == 0


def build_file_manifest(
    files: FileSet,
    pattern: str = ARCHIVE_FILE_PATTERN,
    mutable_pattern: str = MANIFEST_FILE_PATTERN,
) -> DataFrame:
    """List the ``path`` of each file matching ``pattern``. Only mutable files are read to compute an ``md5``."""
    return (
        files.paths(pattern)
        .join(files.digests(mutable_pattern), "path", "left")
        .select("path", "md5")
    )


def plan_sync(
    local_manifest: DataFrame,
    remote_manifest: DataFrame,
    mutable_pattern: str = MANIFEST_FILE_PATTERN,
) -> DataFrame:
    """Return each local path with its upload reason in ``due``: ``missing``, ``changed``, or null if up to date."""
    remote_files = remote_manifest.select(
        "path", col("md5").alias("remote_md5"), lit(True).alias("is_held")
    )
    checksums_match = coalesce(col("md5") == col("remote_md5"), lit(False))
    reason = when(col("is_held").isNull(), "missing").when(
        path_matches(mutable_pattern) & ~checksums_match, "changed"
    )
    return local_manifest.join(remote_files, "path", "left").select(
        "path", reason.alias("due")
    )


def get_failed_uploads_table(spark: SparkSession, root: str) -> Table:
    """Return the report table, under the archive ``root``, of files that failed every upload attempt."""
    return Table(
        spark,
        f"{root}/reports/failed_uploads",
        "path string, tries int, error string, failed_at timestamp",
    )


def sync(
    files: FileSet,
    replica: Replica,
    retry: RetryPolicy = RetryPolicy(),
    report: Table | None = None,
    pattern: str = ARCHIVE_FILE_PATTERN,
    mutable_pattern: str = MANIFEST_FILE_PATTERN,
) -> Sync:
    """Upload missing or changed files matching ``pattern``. A failed upload does not block the others.

    Only failed files are retried. Files that still fail on the last attempt are appended to ``report``.
    """
    # Checkpoint the plan before the first copy modifies the replica, and the copy results before they are read.
    local_manifest = build_file_manifest(files, pattern, mutable_pattern)
    plan = checkpoint(
        plan_sync(
            local_manifest,
            replica.manifest(local_manifest, mutable_pattern),
            mutable_pattern,
        )
    )
    completed = [
        plan.filter("due IS NULL").selectExpr(
            "path", "'skipped' AS outcome", "0 AS tries"
        )
    ]
    pending = plan.filter("due IS NOT NULL")
    for attempt in retry.turns():
        copy_results = checkpoint(files.copy_to(replica.folder, pending)).withColumn(
            "tries", lit(attempt)
        )
        completed.append(
            copy_results.filter("error IS NULL").withColumn("outcome", lit("uploaded"))
        )
        pending = copy_results.filter("error IS NOT NULL").withColumn(
            "outcome", lit("failed")
        )
        if not (sample_failures := pending.orderBy("path").take(_MAX_LOGGED_FAILURES)):
            break

    results = union_with_schema_drift(*completed, pending)
    counts = [
        count_if(col("outcome") == outcome)
        for outcome in ("uploaded", "skipped", "failed")
    ]
    totals = results.agg(*counts, coalesce(F.sum("size_bytes"), lit(0))).first()
    result = Sync(
        results.select(
            "path", "outcome", "tries", col("md5").alias("copied_md5"), "error"
        ),
        *totals,
    )
    for failure in sample_failures:
        logger.warning("Could not send %s: %s", failure.path, failure.error)
    if report and result.failed:
        report.append(pending.withColumn("failed_at", current_timestamp()))
        logger.warning("All files that could not be sent are named in %s", report.path)
    level, status = (
        (logging.INFO, "succeeded") if result.succeeded else (logging.WARNING, "failed")
    )
    logger.log(
        level, "Sync %s: %d uploaded, %d skipped, %d failed", status, *totals[:3]
    )
    return result


def audit_replica(files: FileSet, inventory: DataFrame) -> DataFrame:
    """Compare every archive file with the object store ``inventory`` by size and checksum, without modifying either.

    This detects what a path-based sync misses: logs copied while still being written, and files corrupted later.
    """

    def prefix_columns(digests: DataFrame, prefix: str) -> DataFrame:
        return digests.selectExpr(
            "path",
            f"md5 AS {prefix}_md5",
            f"size_bytes AS {prefix}_bytes",
            f"true AS is_{prefix}",
        )

    local = prefix_columns(files.digests(ARCHIVE_FILE_PATTERN), "local")
    remote = prefix_columns(
        inventory.filter(path_matches(ARCHIVE_FILE_PATTERN)), "remote"
    )
    state = (
        when(col("is_remote").isNull(), "local_only")
        .when(col("is_local").isNull(), "remote_only")
        .when(col("local_md5").isNull(), "unreadable")
        .when(expr("local_bytes != remote_bytes OR local_md5 != remote_md5"), "differs")
        .when(col("remote_md5").isNull(), "unverified")
        .otherwise("same")
    )
    return (
        local.join(remote, "path", "full")
        .withColumn("state", state)
        .drop("is_local", "is_remote")
    )
