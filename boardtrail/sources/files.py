"""DataFrame access to files stored in a folder or as the rows of a table.

Spark's ``binaryFile`` source collects its listing on the driver and skips empty files, which here
indicate a crash. A ``Folder`` is therefore listed, read and copied on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import base64, col, explode, md5, octet_length, split, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardtrail.sources import folders
from boardtrail.sources.file_io import DIGEST_SCHEMA, Store

_ROWS_PER_BATCH = 256
_BYTES_PER_BATCH = 8 << 20


class FileSet(Protocol):
    """Files addressed by relative ``path``. A ``pattern`` is a regular expression that must match the whole path."""

    def paths(self, pattern: str) -> DataFrame:
        """Return the ``path`` of each matching file without reading its content."""

    def contents(self, pattern: str) -> DataFrame:
        """Return ``path``, ``content`` and ``modified_at`` for each matching file. Content is null if unreadable."""

    def digests(self, pattern: str) -> DataFrame:
        """Return ``path``, ``md5`` and ``size_bytes`` for each matching file. MD5 and size are null if unreadable."""

    def copy_to(self, target: Folder, paths: DataFrame) -> DataFrame:
        """Lazily copy ``paths``, returning ``path`` with the copy's ``md5`` and ``size_bytes``, or an ``error``."""


@dataclass(frozen=True)
class Folder:
    """The files under ``root``, accessed through a ``store``.

    ``branches`` returns the subfolders to list, one per task. It can also be a DataFrame with a ``path`` column,
    such as an object store inventory. In that case listing is skipped and the file lookups are spread across tasks.
    """

    spark: SparkSession
    root: str
    branches: Callable[[], Sequence[str]] | DataFrame
    store: Callable[[str], Store] = Store

    def only(self, paths: DataFrame) -> Folder:
        """Return a view of this folder restricted to the ``paths`` that exist in it."""
        return replace(self, branches=paths)

    def paths(self, pattern: str) -> DataFrame:
        if isinstance(self.branches, DataFrame):
            prefixes = _repartition_files(
                self.branches.select("path").where(path_matches(pattern))
            )
        else:
            # Use an RDD: Spark would estimate the listing's size from a tiny local relation and broadcast it.
            prefix_rows = [(prefix,) for prefix in self.branches()]
            prefixes = self.spark.sparkContext.parallelize(
                prefix_rows, max(len(prefix_rows), 1)
            ).toDF("path string")
        listing = self._visit(
            prefixes,
            "path string",
            lambda store, prefix: ((path,) for path in store.walk(prefix)),
        )
        return listing.where(path_matches(pattern))

    def contents(self, pattern: str) -> DataFrame:
        paths = _repartition_files(self.paths(pattern))
        schema = "path string, content binary, modified_at timestamp"
        return self._visit(
            paths, schema, lambda store, path: [(path, *store.read(path))]
        )

    def lines(self, pattern: str) -> DataFrame:
        """Return ``path`` and ``line`` for every line of each matching file, including blank lines."""
        paths = _repartition_files(self.paths(pattern))
        schema = "path string, block binary"
        blocks = self._visit(
            paths,
            schema,
            lambda store, path: ((path, block) for block in store.line_blocks(path)),
        )
        return blocks.select(
            "path", explode(split(col("block").cast("string"), "\n")).alias("line")
        )

    def digests(self, pattern: str) -> DataFrame:
        paths = _repartition_files(self.paths(pattern))
        digests = self._visit(
            paths,
            f"path string, {DIGEST_SCHEMA}",
            lambda store, path: [(path, *store.digest(path))],
        )
        return digests.drop("error")

    def copy_to(self, target: Folder, paths: DataFrame) -> DataFrame:
        return _map_files(
            _repartition_files(paths.select("path")),
            [self, target],
            f"path string, {DIGEST_SCHEMA}",
            lambda source, sink, path: [(path, *sink.copy_from(source, path))],
        )

    def put(self, files: DataFrame) -> DataFrame:
        """Lazily write each row's ``content`` to its ``path``, returning the same columns as ``copy_to``."""
        return self._visit(
            files.select("path", "content"),
            f"path string, {DIGEST_SCHEMA}",
            lambda store, path, content: [(path, *store.put(path, content))],
        )

    def write(self, files: DataFrame) -> None:
        """Eagerly write each row's ``content`` to its ``path``. Raise ``OSError`` if any write fails."""
        error = self.put(files).agg(F.max("error")).first()[0]
        if error:
            raise OSError(f"Could not write to {self.root}: {error}")

    def _visit(
        self, rows: DataFrame, schema: str, func: Callable[..., Iterable[tuple]]
    ) -> DataFrame:
        return _map_files(rows, [self], schema, func)


@dataclass(frozen=True)
class FileTable:
    """Files stored as rows with a unique ``path``, ``modified_at`` and ``content`` (null if unreadable)."""

    rows: DataFrame

    def paths(self, pattern: str) -> DataFrame:
        return self.contents(pattern).select("path")

    def contents(self, pattern: str) -> DataFrame:
        return self.rows.where(path_matches(pattern)).select(
            "path", "content", "modified_at"
        )

    def digests(self, pattern: str) -> DataFrame:
        return self.contents(pattern).select(
            "path",
            base64(unhex(md5("content"))).alias("md5"),
            octet_length("content").cast("bigint").alias("size_bytes"),
        )

    def copy_to(self, target: Folder, paths: DataFrame) -> DataFrame:
        return target.put(
            _repartition_files(self.rows.join(paths, "path", "left_semi"))
        )


def path_matches(pattern: str) -> Column:
    """Return whether the ``path`` column fully matches ``pattern``."""
    return col("path").rlike(rf"(?s)\A(?:{pattern})\z")


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition by path across all cores. The rows are tiny, so Spark would otherwise use only a few tasks."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def _map_files(
    rows: DataFrame,
    locations: Sequence[Folder],
    schema: str,
    func: Callable[..., Iterable[tuple]],
) -> DataFrame:
    """Flat-map ``func(*stores, *row)`` over ``rows``, opening each location's store once per task."""
    store_specs = [
        (folder.store, folders.qualify_path(folder.spark, folder.root))
        for folder in locations
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stores = [store_factory(root) for store_factory, root in store_specs]
        inputs = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        results = (result for row in inputs for result in func(*stores, *row))
        while chunk := _next_batch(results):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _next_batch(rows: Iterator[tuple]) -> list[tuple]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if len(batch) == _ROWS_PER_BATCH or size >= _BYTES_PER_BATCH:
            break
    return batch
