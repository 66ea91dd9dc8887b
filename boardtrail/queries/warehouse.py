"""Queries for warehouse tables, builds and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from boardtrail.operators.checks import CHECK_REPORT_SCHEMA, list_violations, run_checks
from boardtrail.operators.postings import get_latest_sightings
from boardtrail.operators.staging import (
    JOB_FIELDS,
    deduplicate_bodies,
    with_body_digest,
    with_text,
)
from boardtrail.plans.dataset import DataDir, Dataset
from boardtrail.plans.quarantine import build_with_quarantine
from boardtrail.plans.warehouse import (
    BODIES,
    CHECKS,
    POSTINGS,
    RUN_LOG,
    SIGHTINGS,
    Warehouse,
    refresh_warehouse,
)
from boardtrail.queries.outputs import materialize_table
from boardtrail.session import create_small_df, new_work_folder
from boardtrail.sources.archive import Archive
from boardtrail.sources.tables import Table


def stage_run_log(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stage the run log as a typed table of fetch outcomes."""
    return _write_and_read_back(
        create_empty_warehouse(spark).run_log, Dataset(spark, data_dir).run_log
    )


def stage_job_snapshots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stage one narrow row per sighting, with split locations and a content hash in place of the body."""
    return _write_and_read_back(
        create_empty_warehouse(spark).sightings,
        Dataset(spark, data_dir).sightings(*JOB_FIELDS),
    ).drop("job_index")


def stage_job_content(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Stage posting bodies, deduplicated across runs."""
    return _write_and_read_back(
        create_empty_warehouse(spark).bodies, Dataset(spark, data_dir).bodies
    )


def job_content_text(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Convert each body to plain text and add character and word counts."""
    texts = with_text(with_body_digest(Dataset(spark, data_dir).bodies))
    return _write_and_read_back(create_empty_warehouse(spark).texts, texts).drop(
        "body_digest"
    )


def job_lifecycle(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each posting's first and last seen dates and whether it has closed."""
    return _write_and_read_back(
        create_empty_warehouse(spark).lifecycle, Dataset(spark, data_dir).lifecycle
    )


def job_postings_mart(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Restore the archive as gzip JSON files, fully refresh the warehouse and return one row per posting."""
    archive = Archive(spark, new_work_folder(spark, "archive"))
    warehouse = create_empty_warehouse(spark)
    archive.restore(Dataset(spark, data_dir).archive)
    refresh_warehouse(spark, archive.root, warehouse.root, full=True)
    return warehouse.postings.read()


def warehouse_gated_build(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run a build in which failed checks block downstream tables, and return each table's status."""
    warehouse = create_empty_warehouse(spark)
    return warehouse.summary(
        warehouse.refresh(Dataset(spark, data_dir).archive, full=True, gated=True)
    )


def warehouse_quarantine_build(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Quarantine rows that would fail the checks, run a gated build and return its postings."""
    warehouse = create_empty_warehouse(spark)
    build_with_quarantine(Dataset(spark, data_dir).archive, warehouse)
    detail_cols = (
        "title",
        "location",
        "departments",
        "content_word_count",
        "days_observed",
    )
    return warehouse.postings.read().select(*warehouse.lifecycle.columns, *detail_cols)


def quality_check_suite(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the violations of each of the 22 checks without building the warehouse."""
    results = run_checks(CHECKS, _build_views_for_checks(Dataset(spark, data_dir)))
    return materialize_table(
        create_small_df(spark, results, CHECK_REPORT_SCHEMA).coalesce(1), "check_report"
    )


def quality_violations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the runs, boards and job ids that fail run log or sighting checks, to help trace the source files."""
    checks = [check for check in CHECKS if check.table in (RUN_LOG, SIGHTINGS)]
    return list_violations(
        checks,
        _build_views_for_checks(Dataset(spark, data_dir)),
        ["run_id", "company_slug", "job_id"],
    )


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared work folder."""
    return Warehouse(spark, new_work_folder(spark, "warehouse"))


def _write_and_read_back(table: Table, rows: DataFrame) -> DataFrame:
    table.replace(rows)
    return table.read()


def _build_views_for_checks(data: Dataset) -> dict[str, DataFrame]:
    """Build the check inputs. Bodies are only checked for nulls, so one materialized pass without them is enough."""
    sightings = data.sightings("content_hash")
    bodies = deduplicate_bodies(data.jobs("content_hash"))
    return {
        RUN_LOG: data.run_log,
        SIGHTINGS: sightings,
        BODIES: bodies,
        POSTINGS: get_latest_sightings(sightings),
    }
