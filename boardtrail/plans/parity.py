"""Verify before cutover that a replica produces the same warehouse as the local archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    isnotnull,
    isnull,
    size,
    struct,
    when,
)

from boardtrail.plans.warehouse import Warehouse
from boardtrail.session import run_concurrently
from boardtrail.sources.archive import Archive


def check_replica_parity(local: Archive, replica: Archive, target: str) -> DataFrame:
    """Build and validate warehouses in ``target/local`` and ``target/replica``, then compare their postings."""

    def build_postings(archive: Archive, side: str) -> DataFrame:
        warehouse = Warehouse(archive.spark, f"{target}/{side}")
        warehouse.refresh(archive, full=True)
        return warehouse.postings.read()

    postings = run_concurrently(
        local.spark,
        lambda: build_postings(local, "local"),
        lambda: build_postings(replica, "replica"),
    )
    return compare_postings(*postings)


def compare_postings(local: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the comparison ``state`` and differing columns for each job id in either table, ignoring ``built_at``."""
    value_columns = sorted(set(local.columns) - {"job_id", "built_at"})
    joined = local.select("job_id", struct(*value_columns).alias("local")).join(
        replica.select("job_id", struct(*value_columns).alias("replica")),
        "job_id",
        "full",
    )
    in_both = isnotnull("local") & isnotnull("replica")
    mismatches = [
        when(in_both & ~equal_null(f"local.{name}", f"replica.{name}"), name)
        for name in value_columns
    ]
    state = (
        when(isnull("replica"), "local_only")
        .when(isnull("local"), "replica_only")
        .when(size("differing_columns") > 0, "differs")
        .otherwise("same")
    )
    closed_flags = [
        col(f"{side}.is_closed").alias(f"{side}_is_closed")
        for side in ("local", "replica")
    ]
    differences = joined.withColumn(
        "differing_columns", array_compact(array(*mismatches))
    )
    return differences.select(
        "job_id", state.alias("state"), "differing_columns", *closed_flags
    )
