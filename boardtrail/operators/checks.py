"""Data quality checks on named tables. Each check returns its violating rows and passes if there are none."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, isnull, lit, when

from boardtrail.operators.relational import adaptive_skew_join, union_with_schema_drift

Tables = Mapping[str, DataFrame]

CHECK_REPORT_SCHEMA = "table_name string, check_name string, column_names string, violations bigint, passed boolean"
_CHECK_ID_COLUMNS = ("table_name", "check_name", "column_names")


class CheckResult(NamedTuple):
    """One row of the check report."""

    table_name: str
    check_name: str
    column_names: str
    violations: int
    passed: bool


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality constraint on ``columns`` of a ``table``."""

    name: ClassVar[str]
    table: str
    columns: Sequence[str]

    @property
    def subjects(self) -> Sequence[str]:
        """The ``column_names`` value of each row that this check adds to the report."""
        return [",".join(self.columns)]

    @property
    def reads(self) -> Sequence[str]:
        """The names of the check's input tables."""
        return [self.table]

    @abstractmethod
    def offenders(self, tables: Tables) -> DataFrame:
        """Return violating rows with check metadata; ``violating_rows`` counts the source rows each represents."""

    def violations(self, tables: Tables) -> DataFrame:
        """Return rows with check metadata whose ``violating_rows`` sum to the reported violation count."""
        return self.offenders(tables)

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return rows.filter(
            " AND ".join(f"`{column}` IS NOT NULL" for column in self.columns)
        )

    def _labelled(
        self,
        rows: DataFrame,
        weight: Column | None = None,
        subject: Column | None = None,
    ) -> DataFrame:
        return rows.select(
            "*",
            lit(self.table).alias("table_name"),
            lit(self.name).alias("check_name"),
            (lit(self.subjects[0]) if subject is None else subject).alias(
                "column_names"
            ),
            (lit(1) if weight is None else weight).alias("violating_rows"),
        )


@dataclass(frozen=True)
class NotNull(Check):
    """Check that columns contain no nulls, in a single table scan. Each column is reported separately."""

    name = "not_null"

    @property
    def subjects(self) -> Sequence[str]:
        return self.columns

    def offenders(self, tables: Tables) -> DataFrame:
        rows_with_nulls = tables[self.table].filter(
            " OR ".join(f"`{column}` IS NULL" for column in self.columns)
        )
        null_columns = array_compact(
            array(*(when(isnull(column), column) for column in self.columns))
        )
        return self._labelled(rows_with_nulls, subject=explode(null_columns))


@dataclass(frozen=True)
class Unique(Check):
    """Check that keys are unique. Each duplicated key is one violation. Nulls count only in composite keys."""

    name = "unique"

    def offenders(self, tables: Tables) -> DataFrame:
        keys = tables[self.table].select(*self.columns)
        key_counts = (
            (self._keyed(keys) if len(self.columns) == 1 else keys)
            .groupBy(*self.columns)
            .count()
        )
        return self._labelled(key_counts.filter("count > 1"), weight=col("count"))

    def violations(self, tables: Tables) -> DataFrame:
        return self.offenders(tables).withColumn("violating_rows", lit(1))


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that a column contains only ``values`` or null. Each distinct invalid value is one violation."""

    name = "accepted_values"
    values: Sequence[str]

    def offenders(self, tables: Tables) -> DataFrame:
        return self._labelled(
            tables[self.table].filter(~col(*self.columns).isin(*self.values))
        )

    def violations(self, tables: Tables) -> DataFrame:
        return (
            self.offenders(tables)
            .select(*_CHECK_ID_COLUMNS, "violating_rows", *self.columns)
            .distinct()
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity: every non-null key must exist in the same columns of the ``parent`` table."""

    name = "relationships"
    parent: str

    @property
    def reads(self) -> Sequence[str]:
        return [self.table, self.parent]

    def offenders(self, tables: Tables) -> DataFrame:
        return self._labelled(self._orphans(tables[self.table], tables))

    def violations(self, tables: Tables) -> DataFrame:
        key_counts = tables[self.table].groupBy(*self.columns).count()
        return self._labelled(self._orphans(key_counts, tables), weight=col("count"))

    def _orphans(self, rows: DataFrame, tables: Tables) -> DataFrame:
        return adaptive_skew_join(
            self._keyed(rows),
            tables[self.parent].select(*self.columns),
            self.columns,
            "left_anti",
        )


def run_checks(checks: Sequence[Check], tables: Tables) -> list[CheckResult]:
    """Count the violations of all ``checks`` in one job. A failed check does not stop the others."""
    if not checks:
        return []
    violations = union_with_schema_drift(
        *(
            check.violations(tables).select(*_CHECK_ID_COLUMNS, "violating_rows")
            for check in checks
        )
    )
    counts = {
        tuple(check_id): count
        for *check_id, count in violations.groupBy(*_CHECK_ID_COLUMNS)
        .sum("violating_rows")
        .collect()
    }
    check_ids = [
        (check.table, check.name, column_names)
        for check in checks
        for column_names in check.subjects
    ]
    return [
        CheckResult(*check_id, counts.get(check_id, 0), check_id not in counts)
        for check_id in check_ids
    ]


def list_violations(
    checks: Sequence[Check], tables: Tables, keys: Sequence[str]
) -> DataFrame:
    """Count violating rows, grouped by check and ``keys``. Key columns missing from a table are null."""
    violating_dfs = [check.offenders(tables) for check in checks]
    output_columns = (*_CHECK_ID_COLUMNS, "violating_rows", *keys)
    projected_dfs = [
        df.select(*(name for name in df.columns if name in output_columns))
        for df in violating_dfs
    ]
    return (
        union_with_schema_drift(*projected_dfs)
        .groupBy(*_CHECK_ID_COLUMNS, *keys)
        .agg(F.sum("violating_rows").alias("violating_rows"))
    )
