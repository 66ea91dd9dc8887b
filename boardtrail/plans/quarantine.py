"""Quarantine rows that would fail data quality checks, so that a gated build can complete despite bad input."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from boardtrail.functions.instants import parse_instant
from boardtrail.operators.membership import bloom_anti_join, apply_bloom_filter
from boardtrail.operators.relational import first_per_key
from boardtrail.operators.staging import explode_jobs
from boardtrail.plans.warehouse import BuildResult, Warehouse
from boardtrail.schemas import FETCH_STATUSES
from boardtrail.session import run_concurrently, materialize
from boardtrail.sources.archive import RawSource

REQUIRED_JOB_FIELDS = ("job_id", "location", "content", "departments", "offices")


class QuarantineSplit(NamedTuple):
    """The input split into valid and quarantined rows. Quarantined rows have a ``reason`` column."""

    kept: DataFrame
    quarantined: DataFrame


def triage_log(raw_log: DataFrame) -> QuarantineSplit:
    """Keep the latest log row with a known status per run and board, and quarantine the rest."""
    validation_error = (
        when(isnull("slug"), "missing slug")
        .when(isnull("status"), "missing status")
        .when(~col("status").isin(*FETCH_STATUSES), "unknown status")
    )
    order_by = [
        parse_instant("logged_at").desc(),
        asc("status"),
        struct(*raw_log.columns),
    ]
    return _split_for_quarantine(
        raw_log, validation_error, ["run_id", "slug"], order_by
    )


def triage_jobs(jobs: DataFrame) -> QuarantineSplit:
    """Keep the last sighting with all required fields per run, board and job id, and quarantine the rest."""
    validation_error = coalesce(
        *(when(isnull(name), f"missing {name}") for name in REQUIRED_JOB_FIELDS)
    )
    return _split_for_quarantine(
        jobs,
        validation_error,
        ["run_id", "company_slug", "job_id"],
        [desc("job_index")],
    )


def build_with_quarantine(source: RawSource, warehouse: Warehouse) -> BuildResult:
    """Write rejected rows to ``quarantine/`` and run a gated warehouse rebuild from the valid rows."""
    batch = source.batch()

    def apply_quarantine(name: str, split: QuarantineSplit) -> DataFrame:
        warehouse.table(f"quarantine/{name}", split.quarantined.schema.toDDL()).replace(
            split.quarantined
        )
        return split.kept

    jobs, raw_log = run_concurrently(
        warehouse.spark,
        lambda: apply_quarantine(
            "sightings", triage_jobs(explode_jobs(batch.snapshots))
        ),
        lambda: apply_quarantine("log", triage_log(batch.raw_log)),
    )
    return warehouse.build(jobs, raw_log, gated=True)


def _split_for_quarantine(
    rows: DataFrame,
    validation_error: Column,
    keys: list[str],
    order_by: Sequence[Column],
) -> QuarantineSplit:
    """Keep the first valid row per key by ``order_by``; quarantine duplicates and rows with a ``validation_error``.

    The input is scanned once. Rows are classified using only their keys, sort order and errors, so full rows are
    rarely shuffled unless they are rejected.
    """
    flagged = materialize(
        rows.withColumns(
            {"fault": validation_error, "row_id": monotonically_increasing_id()}
        ),
        repetitive=True,
    )
    valid_rows = first_per_key(flagged.filter("fault IS NULL"), keys, order_by)
    rejected_rows = flagged.join(valid_rows.select("row_id"), "row_id", "left_anti")
    rejections = materialize(
        rejected_rows.select(
            "row_id", coalesce("fault", lit("repeated")).alias("reason")
        )
    )
    quarantine_candidates = apply_bloom_filter(flagged, rejections, ["row_id"])
    return QuarantineSplit(
        kept=bloom_anti_join(flagged, rejections, ["row_id"]).select(*rows.columns),
        quarantined=quarantine_candidates.join(rejections, "row_id").select(
            *rows.columns, "reason"
        ),
    )
