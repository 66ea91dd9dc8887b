"""The raw archive: the full history of board responses, run logs and manifests.

::

    extracted/dt=YYYY-MM-DD/<name>.json.gz         one snapshot, written by a stand-alone collector
    extracted/packed/dt=YYYY-MM-DD/part-*.json.gz  snapshots written by Spark, one per line
    runs/<name>.jsonl                              one line per board and run
    runs/<run_id>.meta.json                        the run's manifest

Snapshots and logs are immutable; only manifests are overwritten. Spark packs many snapshots into each
file, because a file of a few kilobytes per board and run would cause a small-files problem at scale.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from boardtrail import schemas
from boardtrail.functions.documents import parse_json_object
from boardtrail.operators.relational import filter_without_pushdown
from boardtrail.session import materialize, create_small_df, apply_default_conf
from boardtrail.sources import folders, raw_files
from boardtrail.sources.files import Folder, path_matches
from boardtrail.sources.tables import isolated_attempt_options

# Gzip is not splittable (one task reads a whole file), so cap the number of snapshots per file.
SNAPSHOTS_PER_FILE = 20_000

_SNAPSHOT_COLUMNS = ("run_id", "company", "extracted_at", "data", "dt", "landed_at")
_LOG_COLUMNS = (
    "run_id",
    "extracted_at",
    "logged_at",
    "slug",
    "status",
    "job_count",
    "error",
)
_PACKED_SCHEMA = f"{schemas.SNAPSHOT}, misfit string"
_PACKED_OPTIONS = {"pathGlobFilter": "*.json.gz", "columnNameOfCorruptRecord": "misfit"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_FILE_PATTERN = r"(?=.*/[._][^/]*\z)"
_LOG_OPTIONS = {
    "pathGlobFilter": "*.jsonl",
    "recursiveFileLookup": "true",
    "lineSep": "\n",
}


@dataclass(frozen=True)
class ArchiveBatch:
    """A point-in-time view of an archive. ``damaged`` lists corrupt input by ``path`` and ``line`` (empty for a whole file)."""

    snapshots: DataFrame
    raw_log: DataFrame
    damaged: DataFrame | None = None


class RawSource(Protocol):
    """A source of raw data for warehouse loads."""

    def batch(self, since: date | None = None) -> ArchiveBatch:
        """Return the full log and the snapshots dated ``since`` or later."""


@dataclass(frozen=True)
class ArchiveTables:
    """An archive backed by existing snapshot and log DataFrames."""

    snapshots: DataFrame
    raw_log: DataFrame

    def batch(self, since: date | None = None) -> ArchiveBatch:
        return ArchiveBatch(filter_since(self.snapshots, since), self.raw_log)


def filter_since(rows: DataFrame, since: date | None) -> DataFrame:
    """Return rows dated ``since`` or later, or all rows if it is None. A literal date enables partition pruning."""
    return rows if since is None else rows.filter(col("dt") >= lit(since))


class Archive:
    """Reads and appends to the archive at ``root``. Date partitions before a given ``since`` are never listed.

    ``runs/`` is a single flat folder, which a store can only list sequentially. If it grows too large for that, pass
    the store's ``inventory``, a table with a ``path`` column, to look up logs and manifests in parallel instead.
    """

    def __init__(
        self, spark: SparkSession, root: str, inventory: DataFrame | None = None
    ):
        self.spark = apply_default_conf(spark)
        self.root = root
        self._run_files = Folder(
            spark, root, (lambda: ["runs"]) if inventory is None else inventory
        )
        self._packed = f"{root}/extracted/packed"
        self._runs = f"{root}/runs"

    def existing(self) -> Archive:
        """Return this archive, or raise if its root is missing, so a mistyped path is not read as an empty archive."""
        if not folders.exists(self.spark, self.root):
            raise FileNotFoundError(f"There is no archive at {self.root}")
        return self

    def files(self) -> Folder:
        """Return all of the archive's files, listed by one task per date partition."""
        return Folder(self.spark, self.root, self._branches)

    def batch(self, since: date | None = None) -> ArchiveBatch:
        """Return the full log and the snapshots dated ``since`` or later, pinned for repeatable reads.

        The log is read first. Runs write snapshots before log lines, so the batch includes the snapshot for
        each of its log lines, and a run in progress cannot make a board appear empty.
        """
        lines = materialize(self.existing().log_lines())
        snapshots = self._packed_snapshots(since)
        corrupt_records = lines.filter("is_damaged").select("path", "line")
        if self._days("extracted", since):
            single_snapshots = materialize(self.snapshot_files(since))
            snapshots = snapshots.union(
                _filter_valid_records(single_snapshots, *_SNAPSHOT_COLUMNS)
            )
            corrupt_records = corrupt_records.union(
                single_snapshots.filter("is_damaged").select("path", lit(""))
            )
        return ArchiveBatch(
            snapshots, _filter_valid_records(lines, *_LOG_COLUMNS), corrupt_records
        )

    def snapshots(self, since: date | None = None) -> DataFrame:
        """Read the valid snapshots from both layouts. ``landed_at`` is the file's modification time."""
        return self.batch(since).snapshots

    def snapshot_files(self, since: date | None = None) -> DataFrame:
        """Read all single-snapshot files, flagging corrupt ones."""
        partitions = Folder(
            self.spark, self.root, lambda: self._days("extracted", since)
        )
        return _parse_single_snapshots(
            partitions.contents(raw_files.SNAPSHOT_FILE_PATTERN)
        )

    def raw_log(self, pattern: str = raw_files.LOG_FILE_PATTERN) -> DataFrame:
        """Read the valid lines of the run logs whose paths match ``pattern``."""
        return _filter_valid_records(self.log_lines(pattern), *_LOG_COLUMNS)

    def log_lines(self, pattern: str = raw_files.LOG_FILE_PATTERN) -> DataFrame:
        """Read all non-blank lines of the run logs whose paths match ``pattern``, flagging malformed ones."""
        return raw_files.parse_log_lines(self._run_files.lines(pattern))

    def manifests(self) -> DataFrame:
        """Read the valid manifests."""
        return _filter_valid_records(self.manifest_files(), "*")

    def manifest_files(self) -> DataFrame:
        """Read all manifest files, flagging corrupt and empty ones."""
        return raw_files.parse_manifests(
            self._run_files.contents(raw_files.MANIFEST_FILE_PATTERN)
        )

    def unstreamed(self) -> ArchiveTables:
        """Read the valid records in hidden files (``_*`` or ``.*``), which Spark's streaming file source ignores."""
        partitions = Folder(
            self.spark, self.root, lambda: self._days("extracted", None)
        )
        snapshots = _parse_single_snapshots(
            partitions.contents(_HIDDEN_FILE_PATTERN + raw_files.SNAPSHOT_FILE_PATTERN)
        )
        return ArchiveTables(
            _filter_valid_records(snapshots, *_SNAPSHOT_COLUMNS),
            self.raw_log(_HIDDEN_FILE_PATTERN + raw_files.LOG_FILE_PATTERN),
        )

    def stream_snapshots(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream valid snapshots from all date partitions as their files arrive."""
        reader = (
            self._stream(files_per_batch)
            .schema(_PACKED_SCHEMA)
            .options(**_PACKED_OPTIONS)
        )
        dt = regexp_extract("_metadata.file_path", "/dt=([^/]*)/[^/]*$", 1).try_cast(
            "date"
        )
        packed = _parse_packed_snapshots(
            reader.json(f"{self._packed}/dt=*").withColumn("dt", dt)
        )

        reader = (
            self._stream(files_per_batch)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        files = reader.load(f"{self.root}/extracted/dt=*", pathGlobFilter="*.json.gz")
        contents = files.select(
            self._relative_path(),
            "content",
            col("modificationTime").alias("modified_at"),
        )
        return packed.union(
            _filter_valid_records(_parse_single_snapshots(contents), *_SNAPSHOT_COLUMNS)
        )

    def stream_log(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream valid log lines as files arrive. Each file is read once, so it must be complete when it appears."""
        lines = self._stream(files_per_batch).text(
            f"{self.root}/{{runs}}", **_LOG_OPTIONS
        )
        with_path = lines.select(self._relative_path(), col("value").alias("line"))
        return _filter_valid_records(
            raw_files.parse_log_lines(
                with_path.filter(path_matches(raw_files.LOG_FILE_PATTERN))
            ),
            *_LOG_COLUMNS,
        )

    def add_snapshots(self, snapshots: DataFrame) -> None:
        """Append snapshots to the archive. A snapshot is visible only after Spark commits its whole file."""
        writer = snapshots.select(
            "run_id", "company", "extracted_at", "data", "dt"
        ).write.partitionBy("dt")
        writer = writer.options(
            maxRecordsPerFile=SNAPSHOTS_PER_FILE, **isolated_attempt_options()
        )
        writer.json(self._packed, mode="append", compression="gzip")

    def add_log(self, lines: DataFrame) -> None:
        """Append log lines. Archive their snapshots first: a log line acts as its snapshot's commit marker."""
        with folders.staging_folder(self.spark, self.root) as staging:
            lines.select(*_LOG_COLUMNS).write.json(
                staging, compression="none", ignoreNullFields=False
            )
            for name in folders.list_children(self.spark, staging):
                stem, _, extension = name.rpartition(".")
                if extension == "json":
                    folders.move(
                        self.spark, f"{staging}/{name}", f"{self._runs}/{stem}.jsonl"
                    )

    def put_manifests(self, manifests: DataFrame) -> None:
        """Write each row as its run's manifest, atomically replacing any existing one."""
        document = to_json(struct("*"), {"pretty": "true", "ignoreNullFields": "false"})
        path = format_string("runs/%s.meta.json", "run_id")
        self.files().write(
            manifests.select(
                path.alias("path"), document.cast("binary").alias("content")
            )
        )

    def restore(self, tables: ArchiveTables) -> None:
        """Write snapshot and log tables out as archive files.

        Each task writes a file for every date that it reads. Repartitioning by date first would shuffle all bodies.
        """
        self.add_snapshots(tables.snapshots)
        self.add_log(tables.raw_log)

    def _branches(self) -> list[str]:
        single_paths = [
            name
            for name in folders.list_children(self.spark, f"{self.root}/extracted")
            if name != "packed"
        ]
        packed_paths = [
            f"packed/{name}"
            for name in folders.list_children(self.spark, self._packed)
            if name.startswith("dt=")
        ]
        return ["runs", *(f"extracted/{name}" for name in single_paths + packed_paths)]

    def _days(self, parent: str, since: date | None) -> list[str]:
        dates = folders.list_partition_dates(self.spark, f"{self.root}/{parent}", "dt")
        return [f"{parent}/dt={day}" for day in dates if since is None or day >= since]

    def _packed_snapshots(self, since: date | None) -> DataFrame:
        paths = [
            f"{self.root}/{partition}"
            for partition in self._days("extracted/packed", since)
        ]
        if not paths:
            return create_small_df(self.spark, [], schemas.LANDED_SNAPSHOT)
        reader = self.spark.read.schema(f"{_PACKED_SCHEMA}, dt date").options(
            basePath=self._packed, **_PACKED_OPTIONS
        )
        return _parse_packed_snapshots(reader.json(paths))

    def _relative_path(self) -> Column:
        """Return the input file's path relative to the root. Spark reports it as a URI, where ``+`` is not a space."""
        root = folders.qualify_path(self.spark, self.root).partition(":")[2].lstrip("/")
        decoded_uri = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        return substr(
            regexp_replace(decoded_uri, "^[^:]*:/+", ""), lit(len(root) + 2)
        ).alias("path")

    def _stream(self, files_per_batch: int | None) -> DataStreamReader:
        """Create a stream reader. Pass it folders as glob patterns, so they need not exist when the stream starts."""
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        )


def _parse_packed_snapshots(packed: DataFrame) -> DataFrame:
    """Select the snapshot columns, reparsing field by field the few records where the JSON reader hit a type mismatch."""
    data = when(isnull("misfit"), col("data")).otherwise(
        raw_files.cast_board_response(parse_json_object("misfit"))
    )
    landed_at = col("_metadata.file_modification_time")
    return packed.withColumns({"data": data, "landed_at": landed_at}).select(
        *_SNAPSHOT_COLUMNS
    )


def _parse_single_snapshots(contents: DataFrame) -> DataFrame:
    documents = raw_files.parse_snapshot_documents(
        contents.withColumnRenamed("modified_at", "landed_at")
    )
    return raw_files.apply_snapshot_schema(documents)


def _filter_valid_records(records: DataFrame, *columns: str) -> DataFrame:
    return filter_without_pushdown(records, ~col("is_damaged")).select(*columns)
