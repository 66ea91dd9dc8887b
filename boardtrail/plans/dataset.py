"""Data access for named queries, backed by raw Parquet tables or an optional warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from boardtrail.operators.history import build_versions, filter_edited_versions
from boardtrail.operators.lifecycle import (
    flag_closed,
    get_last_reads,
    build_observation_spans,
)
from boardtrail.operators.postings import (
    attach_content,
    attach_lifecycle,
    get_latest_sightings,
)
from boardtrail.operators.staging import (
    HASHED_FIELDS,
    explode_jobs,
    deduplicate_bodies,
    strip_job_bodies,
    stage_bodies,
    stage_log,
    stage_sightings,
    with_text,
)
from boardtrail.plans.warehouse import Warehouse
from boardtrail.session import materialize, apply_default_conf
from boardtrail.sources.archive import ArchiveTables
from boardtrail.sources.exports import read_export
from boardtrail.sources.files import FileTable

_LIFECYCLE_COLUMNS = {"first_seen", "last_seen", "is_closed", "days_observed"}
_TEXT_COLUMNS = {"content_text", "content_word_count"}
_BODY_COLUMNS = {"departments", "offices", *_TEXT_COLUMNS}


@dataclass(frozen=True)
class WarehouseBackedSource:
    """Paths to the ``raw`` tables and to a ``warehouse`` that reports may read instead."""

    raw: str
    warehouse: str


type DataDir = str | WarehouseBackedSource


def open_dataset(spark: SparkSession, data_dir: DataDir) -> Dataset:
    """Open the warehouse if one is specified, otherwise the raw tables.

    Use this for reports that a warehouse can serve on its own. A warehouse can lag behind the raw tables, and mixing
    the two would misreport postings as closed. Reports that need raw snapshots must therefore create a plain
    ``Dataset`` and read everything from the raw tables.
    """
    return (
        WarehouseDataset(spark, data_dir)
        if isinstance(data_dir, WarehouseBackedSource)
        else Dataset(spark, data_dir)
    )


class Dataset:
    """Views computed directly from the raw tables.

    The views contain the same rows as the warehouse tables. Callers specify the columns they need, so unused
    fields and joins are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        snapshot_table: str = "board_snapshots",
    ):
        self.spark = apply_default_conf(spark)
        self.folder = (
            data_dir.raw if isinstance(data_dir, WarehouseBackedSource) else data_dir
        )
        self._snapshot_table = snapshot_table

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the data directory."""
        return read_export(self.spark, self.folder, name)

    @cached_property
    def snapshots(self) -> DataFrame:
        """One nested row per board fetched in a run."""
        return self.table(self._snapshot_table)

    @cached_property
    def raw_log(self) -> DataFrame:
        """One raw log row per board attempted in a run."""
        return self.table("run_log")

    @cached_property
    def catalog(self) -> DataFrame:
        """The skill hierarchy and each skill's terms."""
        return self.table("skill_catalog")

    @property
    def archive(self) -> ArchiveTables:
        """The snapshots and raw log as a warehouse source."""
        return ArchiveTables(self.snapshots, self.raw_log)

    @property
    def spool(self) -> FileTable:
        """Raw collector files that have not been ingested yet."""
        return FileTable(self.table("spool_files"))

    @property
    def run_log(self) -> DataFrame:
        """The staged log."""
        return stage_log(self.raw_log)

    @property
    def bodies(self) -> DataFrame:
        """One raw body per content hash."""
        return stage_bodies(self.jobs(*HASHED_FIELDS))

    @property
    def texts(self) -> DataFrame:
        """One plain-text body per content hash."""
        return with_text(self.bodies)

    @property
    def spans(self) -> DataFrame:
        """Each posting's board, first-seen date and last-seen date."""
        return build_observation_spans(self.jobs())

    @property
    def lifecycle(self) -> DataFrame:
        """``spans`` with an ``is_closed`` flag for each posting."""
        return flag_closed(self.spans, get_last_reads(self.run_log))

    @property
    def versions(self) -> DataFrame:
        """The version history of each posting on each board."""
        return build_versions(self.sightings(*HASHED_FIELDS))

    @property
    def version_texts(self) -> DataFrame:
        """Every version with its text."""
        return self.with_text(build_versions(self.sightings("content_hash")))

    @property
    def edits(self) -> DataFrame:
        """The versions of edited postings, each with its text."""
        return self.with_text(
            filter_edited_versions(build_versions(self.sightings("content_hash")))
        )

    def jobs(self, *fields: str) -> DataFrame:
        """Return one row per sighting with its snapshot metadata, job id and raw ``fields``.

        If requested, ``content_hash`` replaces the body.
        """
        return (
            self._outlines
            if "content_hash" in fields
            else explode_jobs(self.snapshots, fields)
        )

    def sightings(self, *columns: str) -> DataFrame:
        """Return staged sightings with their snapshot metadata, job id and at least the given ``columns``."""
        return stage_sightings(self.jobs(*columns))

    def postings(self, *columns: str, where: Column | str = "true") -> DataFrame:
        """Return one row per posting with its id, board and the given ``columns`` of the postings table.

        ``where`` filters on the latest sighting and is applied before any bodies are joined.
        """
        needs_body = not _BODY_COLUMNS.isdisjoint(columns)
        jobs = self.jobs("content_hash") if needs_body else self.jobs(*columns)
        postings = stage_sightings(get_latest_sightings(jobs)).filter(where)
        if not _LIFECYCLE_COLUMNS.isdisjoint(columns):
            postings = attach_lifecycle(
                postings, self.lifecycle if "is_closed" in columns else self.spans
            )
        if not _TEXT_COLUMNS.isdisjoint(columns):
            postings = self.with_text(postings)
        elif needs_body:
            postings = attach_content(postings, deduplicate_bodies(jobs))
        return postings.select("job_id", "company_slug", *columns)

    def with_text(self, rows: DataFrame) -> DataFrame:
        """Add departments, offices and plain text by ``content_hash``, shuffling and cleaning only matching bodies."""
        rows = materialize(rows)
        target_jobs = self._outlines.join(rows, "content_hash", "left_semi")
        return with_text(
            attach_content(rows, stage_bodies(self.jobs(*HASHED_FIELDS), target_jobs))
        )

    @cached_property
    def _outlines(self) -> DataFrame:
        return materialize(strip_job_bodies(explode_jobs(self.snapshots)))


class WarehouseDataset(Dataset):
    """The ``Dataset`` views read from a warehouse, which avoids hashing and cleaning bodies at query time."""

    def __init__(self, spark: SparkSession, data_dir: WarehouseBackedSource):
        super().__init__(spark, data_dir)
        self._warehouse = Warehouse(spark, data_dir.warehouse)
        if not self._warehouse.postings.exists():
            raise FileNotFoundError(
                f"There is no built warehouse at {data_dir.warehouse}"
            )

    def table(self, name: str) -> DataFrame:
        if name in ("board_snapshots", "run_log"):
            raise ValueError(
                f"A report that reads a warehouse must not also read the raw {name}"
            )
        return super().table(name)

    @property
    def run_log(self) -> DataFrame:
        return self._warehouse.run_log.read()

    @property
    def texts(self) -> DataFrame:
        return self._warehouse.texts.read()

    @property
    def spans(self) -> DataFrame:
        return self.lifecycle.drop("is_closed")

    @property
    def lifecycle(self) -> DataFrame:
        return self._warehouse.lifecycle.read()

    def jobs(self, *fields: str) -> DataFrame:
        """Return the stored sightings. Fields that staging transforms or drops cannot be requested."""
        if not {"title", "content_hash"}.issuperset(fields):
            raise ValueError(f"A warehouse does not hold {fields} as they were sent")
        return self.sightings()

    def sightings(self, *columns: str) -> DataFrame:
        return self._warehouse.sightings.read()

    def postings(self, *columns: str, where: Column | str = "true") -> DataFrame:
        return (
            self._warehouse.postings.read()
            .filter(where)
            .select("job_id", "company_slug", *columns)
        )

    def with_text(self, rows: DataFrame) -> DataFrame:
        return attach_content(rows, self.texts)
