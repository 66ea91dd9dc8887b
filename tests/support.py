"""Helpers for building small test datasets and comparing results."""

import gzip
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from boardtrail.queries.statements import StatementRegistry

STATEMENTS = StatementRegistry()

_TEXT = pa.string()
_INTEGER = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")
_NAME_STRUCT = pa.struct({"name": _TEXT})
_JOB_STRUCT = pa.struct(
    {"id": _INTEGER}
    | dict.fromkeys(
        ("title", "company_name", "absolute_url", "employment", "language"), _TEXT
    )
    | {
        "location": _NAME_STRUCT,
        "updated_at": _TEXT,
        "first_published": _TEXT,
        "content": _TEXT,
    }
    | dict.fromkeys(("departments", "offices"), pa.list_(_NAME_STRUCT))
)
_RAW_TABLE_SCHEMAS = {
    "board_snapshots": dict.fromkeys(("run_id", "company", "extracted_at"), _TEXT)
    | {
        "data": pa.struct({"jobs": pa.list_(_JOB_STRUCT)}),
        "dt": pa.date32(),
        "landed_at": _INSTANT,
    },
    "run_log": dict.fromkeys(
        ("run_id", "extracted_at", "logged_at", "slug", "status"), _TEXT
    )
    | {"job_count": _INTEGER, "error": _TEXT},
    "run_manifests": dict.fromkeys(
        ("run_id", "extracted_at", "status", "completed_at"), _TEXT
    )
    | dict.fromkeys(
        ("expected_companies", "logged_companies", "failed_companies"), _INTEGER
    ),
    "company_lists": {"list_id": _INTEGER, "list_json": _TEXT},
    "board_responses": {"list_id": _INTEGER, "slug": _TEXT, "body": _TEXT}
    | dict.fromkeys(("attempt", "status_code", "elapsed_ms"), pa.int32()),
    "spool_files": {"path": _TEXT, "modified_at": _INSTANT, "content": pa.binary()},
    "bucket_objects": {
        "path": _TEXT,
        "md5": _TEXT,
        "size_bytes": _INTEGER,
        "uploaded_at": _INSTANT,
    },
    "role_labels": {"absolute_url": _TEXT, "role_family": _TEXT},
    "skill_catalog": {
        "skill_id": _INTEGER,
        "skill_name": _TEXT,
        "parent_id": _INTEGER,
        "terms": pa.list_(_TEXT),
    },
    "pages": {"page_id": _INTEGER, "html": _TEXT},
}
_RAW_TABLE_SCHEMAS["partner_snapshots"] = _RAW_TABLE_SCHEMAS["board_snapshots"]


def day(day_number: int) -> date:
    """Return the date for a test day number. Day 1 is a Monday."""
    return date(2025, 3, 2) + timedelta(days=day_number)


def make_timestamp(day_number: int, hour: float = 6) -> datetime:
    return datetime.combine(day(day_number), time(), UTC) + timedelta(hours=hour)


def job(
    job_id,
    title="Data Engineer",
    location="Oslo",
    departments=("Data",),
    offices=("Oslo",),
    **fields,
) -> dict:
    """Build a ``data.jobs`` element whose defaults pass all data quality checks."""

    def to_name_structs(names):
        return None if names is None else [{"name": name} for name in names]

    return {
        "id": job_id,
        "title": title,
        "absolute_url": f"https://boards.example/{job_id}",
        "location": {"name": location},
        "content": "&amp;lt;p&amp;gt;Hello world&amp;lt;/p&amp;gt;",
        "departments": to_name_structs(departments),
        "offices": to_name_structs(offices),
    } | fields


def make_snapshot(
    day_number: int,
    company: str,
    jobs,
    run: str | None = None,
    hour: float = 6,
    **fields,
) -> dict:
    return {
        "run_id": run or f"run-{day_number}",
        "company": company,
        "extracted_at": make_timestamp(day_number, hour).isoformat(),
        "data": {"jobs": jobs},
        "dt": day(day_number),
        "landed_at": make_timestamp(day_number, hour),
    } | fields


def make_log_record(
    day_number: int,
    slug: str | None,
    status: str | None = "ok",
    run: str | None = None,
    **fields,
) -> dict:
    started_at = make_timestamp(day_number).isoformat()
    timestamps = {"extracted_at": started_at, "logged_at": started_at}
    return {
        "run_id": run or f"run-{day_number}",
        **timestamps,
        "slug": slug,
        "status": status,
    } | fields


def serialize_snapshot(record: dict) -> bytes:
    envelope = {
        key: record[key] for key in ("run_id", "company", "extracted_at", "data")
    }
    return gzip.compress(json.dumps(envelope).encode())


def make_raw_df(spark, table_name: str, records) -> DataFrame:
    """Create a DataFrame from records using the named raw table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, records))


def write_tables(output_dir: Path, **tables) -> str:
    """Write every raw table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in _RAW_TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_files(output_dir: Path, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by ``repr`` for a deterministic order."""
    return sorted(
        (
            tuple(record.values())
            for record in collect_records(df.select(*columns or df.columns))
        ),
        key=repr,
    )


@cache
def sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in _RAW_TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def run_sql_statement(data_dir: str, name: str) -> list[dict]:
    """Run a registered SQL statement in DuckDB and return its rows as dicts."""
    return sql(data_dir, STATEMENTS[name]).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(map(_to_comparison_key, rows)) for rows in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not unexpected and not missing
    ), f"surplus: {sorted(unexpected)[:2]}; missing: {sorted(missing)[:2]}"


def assert_matches_arrow(actual_df: DataFrame, expected: pa.Table) -> None:
    assert actual_df.columns == expected.column_names
    assert_same_rows(collect_records(actual_df), expected.to_pylist())


def _to_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(_RAW_TABLE_SCHEMAS[table_name]))


def _to_comparison_key(record: dict) -> str:
    def normalize(value):
        if isinstance(value, float):
            return f"{value * (1 + 1e-13):.10g}"
        return (
            value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
        )

    return repr([(name, normalize(value)) for name, value in sorted(record.items())])
