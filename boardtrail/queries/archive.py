"""Queries that sync, compact and audit the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from boardtrail.operators.staging import HASHED_FIELDS
from boardtrail.plans.compaction import compact
from boardtrail.plans.dataset import DataDir, Dataset
from boardtrail.plans.retry import NO_RETRY
from boardtrail.plans.sync import (
    Replica,
    audit_replica,
    build_file_manifest,
    plan_sync,
    sync,
)
from boardtrail.reports import archive
from boardtrail.session import new_work_folder
from boardtrail.sources.archive import Archive
from boardtrail.sources.raw_files import SNAPSHOT_FILE_PATTERN, parse_snapshot_documents


def sync_archive(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Copy spooled files that are missing or outdated in the object store, and return each file's outcome."""
    data = Dataset(spark, data_dir)
    destination = Archive(spark, new_work_folder(spark, "replica")).files()
    return sync(
        data.spool, Replica(destination, data.table("bucket_objects")), NO_RETRY
    ).files.drop("tries")


def sync_dry_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the spooled files a sync would upload, marked as missing or changed, without copying them."""
    data = Dataset(spark, data_dir)
    return plan_sync(
        build_file_manifest(data.spool), data.table("bucket_objects")
    ).filter("due IS NOT NULL")


def replica_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Verify each archive file's checksum against the object store inventory."""
    data = Dataset(spark, data_dir)
    return audit_replica(data.spool, data.table("bucket_objects"))


def compact_archive(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compact the spooled snapshot files into a table and return a summary per date."""
    return compact(Dataset(spark, data_dir).spool, new_work_folder(spark, "compacted"))


def schema_drift_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the job fields and their JSON types in each day's spooled snapshots."""
    return archive.detect_schema_drift(
        parse_snapshot_documents(
            Dataset(spark, data_dir).spool.contents(SNAPSHOT_FILE_PATTERN)
        )
    )


def late_snapshot_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find snapshots that arrived too late for a nightly incremental load, and the postings missed as a result."""
    return archive.find_missed_snapshots(Dataset(spark, data_dir).snapshots)


def archive_log_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile the archive with the run log and return the mismatched fetches."""
    data = Dataset(spark, data_dir)
    return archive.reconcile_snapshots_with_log(data.snapshots, data.run_log)


def body_storage_savings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the storage saved per board by deduplicating posting bodies."""
    return archive.compute_storage_savings(
        Dataset(spark, data_dir).jobs(*HASHED_FIELDS)
    )
