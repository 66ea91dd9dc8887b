"""Path-based Parquet tables with support for idempotent loads.

Parquet has no transactions, so a table must have one writer at a time.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.types import StructType

from boardtrail.operators.membership import bloom_anti_join
from boardtrail.session import create_small_df
from boardtrail.sources import folders


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, optionally partitioned by the date column ``by_date``.

    If ``gathers_dates`` is false, rows are not shuffled on write, and each task writes a file per date in its input.
    """

    spark: SparkSession
    path: str
    schema: str
    by_date: str | None = None
    gathers_dates: bool = True

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return folders.exists(self.spark, self.path)

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the table, which is empty before the first write. With ``dates``, only those partitions are scanned."""
        if dates is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{self.by_date}={day}"
                for day in self.dates()
                if day in dates
            ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.columns)

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return folders.list_partition_dates(self.spark, self.path, self.by_date)

    def high_water_mark(self, column: str) -> date | None:
        """Return the latest date in ``column``. For the partition column, only the folder names are read."""
        if column == self.by_date:
            return max(self.dates(), default=None)
        return self.read().agg(F.max(column)).first()[0] if self.exists() else None

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``. Other partitions are neither read nor rewritten."""
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        self._write(rows, "append", **isolated_attempt_options())

    def unseen(
        self, rows: DataFrame, keys: Sequence[str], dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the ``rows`` whose (non-null) key is not in the table. ``dates`` limits the partitions checked."""
        return rows.join(self.read(dates).select(*keys), list(keys), "left_anti")

    def append_new_keys(
        self, rows: DataFrame, keys: Sequence[str], dates: Sequence[date] | None = None
    ) -> None:
        """Insert only the rows with new keys, leaving existing rows unchanged."""
        self.append(self.unseen(rows, keys, dates))

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by key, rewriting only the date partitions present in ``changes``.

        A key must never move between partitions. ``changes`` is read several times, so checkpoint it.
        """
        if dates := collect_distinct_dates(changes, self.by_date):
            unchanged = bloom_anti_join(self.read(dates), changes, keys)
            self.replace_dates(unchanged.unionByName(changes.select(*self.columns)))

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows = rows.selectExpr(*self.columns)
        if self.by_date and self.gathers_dates:
            # Rebalance by date to avoid small files while still splitting skewed dates across tasks.
            rows = rows.hint("rebalance", self.by_date)
        rows.write.options(**options).parquet(
            self.path, mode=mode, partitionBy=self.by_date, compression="zstd"
        )


def isolated_attempt_options() -> dict[str, str]:
    """Return write options that stop an append from committing files left behind by a killed job.

    Hadoop's committer commits all completed task output in the job attempt's folder, and the attempt id defaults to 0.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(30) + 1)}


def collect_distinct_dates(rows: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates to the driver. This is safe because dates have low cardinality."""
    return rows.agg(sort_array(collect_set(column))).first()[0]
