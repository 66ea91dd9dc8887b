"""A lifecycle table maintained by incremental upserts instead of full rebuilds.

Its state consists only of min and max aggregates, so merges are idempotent and batches can arrive in any order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, struct, when

from boardtrail import schemas
from boardtrail.functions.instants import week_start
from boardtrail.operators.lifecycle import (
    flag_closed,
    get_last_reads,
    build_observation_spans,
)
from boardtrail.operators.membership import with_bloom_match
from boardtrail.session import checkpoint, materialized
from boardtrail.sources.tables import Table

_VALUE_COLUMNS = ("company_slug", "first_seen", "last_seen", "is_closed")


class LifecycleStore:
    """Stores posting lifecycles and each board's last successful fetch date under ``root``.

    Rows are partitioned by ``cohort``, a week assigned on insert that never changes. Old cohorts consist
    of closed postings, so merges rarely rewrite those partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._postings = Table(
            spark,
            f"{root}/postings",
            f"{schemas.LIFECYCLE}, cohort date",
            by_date="cohort",
        )
        self._boards = Table(
            spark,
            f"{root}/boards",
            "company_slug string, last_read date, cohort date",
            "cohort",
        )

    def read(self) -> DataFrame:
        """Return one row per job id with its board, first-seen date, last-seen date and ``is_closed``."""
        return self._postings.read().drop("cohort")

    def merge(self, sightings: DataFrame, run_log: DataFrame) -> DataFrame:
        """Merge a batch of sightings and staged log rows into the store.

        Returns the ``job_id`` and ``merge_action`` (``inserted`` or ``updated``) of each changed posting.
        """
        self._merge_reads(run_log)
        with materialized(build_observation_spans(sightings)) as spans:
            merged = flag_closed(
                self._widen(spans, run_log), self._boards.read().drop("cohort")
            )
            action = when(isnull("stored"), "inserted").when(
                col("stored") != struct(*_VALUE_COLUMNS), "updated"
            )
            changes = checkpoint(
                merged.withColumn("merge_action", action).filter(
                    "merge_action IS NOT NULL"
                )
            )
        self._postings.upsert(changes, ["job_id"])
        return changes.select("job_id", "merge_action")

    def annotated(self, changes: DataFrame) -> DataFrame:
        """Return the full table with ``merge_action`` from ``changes``, defaulting to ``unchanged``."""
        return (
            self.read()
            .join(changes, "job_id", "left")
            .fillna("unchanged", ["merge_action"])
        )

    def within_reach(self, sightings: DataFrame, run_log: DataFrame) -> DataFrame:
        """Return the stored postings a batch can affect: those it contains, and open ones on the boards it fetched.

        Bloom filters select them during the scan, allowing a few false positives to avoid shuffling the full table.
        """
        with_listed_flag = with_bloom_match(
            self._postings.read(), sightings, ["job_id"], "is_listed"
        )
        flagged = with_bloom_match(
            with_listed_flag, get_last_reads(run_log), ["company_slug"], "was_read"
        )
        return flagged.filter("is_listed OR (was_read AND NOT is_closed)").drop(
            "is_listed", "was_read"
        )

    def _merge_reads(self, run_log: DataFrame) -> None:
        stored_reads = self._boards.read().withColumnRenamed("last_read", "stored_read")
        reads = (
            get_last_reads(run_log).dropna().join(stored_reads, "company_slug", "left")
        )
        newer_reads = reads.filter("stored_read IS NULL OR last_read > stored_read")
        changes = newer_reads.withColumn(
            "cohort", coalesce("cohort", week_start("last_read"))
        )
        self._boards.upsert(checkpoint(changes), ["company_slug"])

    def _widen(self, spans: DataFrame, run_log: DataFrame) -> DataFrame:
        """Return the merged span and ``stored`` values of each posting that the batch contains or could close."""
        affected = self.within_reach(spans, run_log).select(
            "job_id", "cohort", struct(*_VALUE_COLUMNS).alias("stored")
        )
        return spans.join(affected, "job_id", "full").select(
            "job_id",
            least("company_slug", "stored.company_slug").alias("company_slug"),
            least("first_seen", "stored.first_seen").alias("first_seen"),
            greatest("last_seen", "stored.last_seen").alias("last_seen"),
            coalesce("cohort", week_start("first_seen")).alias("cohort"),
            "stored",
        )
