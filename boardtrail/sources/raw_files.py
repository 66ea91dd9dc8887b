"""Path patterns and parsers for raw collector files, with handling for corrupt files and records."""

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType

from boardtrail import schemas
from boardtrail.functions.documents import (
    JSON_WHITE_SPACE,
    exact_field,
    field,
    parse_json_object,
)
from boardtrail.functions.instants import parse_instant
from boardtrail.functions.runs import is_whole
from boardtrail.sources.files import path_matches

# Paths relative to the archive root. Other files, such as leftover ``.tmp`` files, are not part of the archive.
SNAPSHOT_FILE_PATTERN = r"extracted/dt=(\d{4}-\d\d-\d\d)/[^/]*\.json\.gz"
LOG_FILE_PATTERN = r"runs/[^/]*\.jsonl"
MANIFEST_FILE_PATTERN = r"runs/[^/]*\.meta\.json"
ARCHIVE_FILE_PATTERN = (
    rf"extracted/.*\.json\.gz|{LOG_FILE_PATTERN}|{MANIFEST_FILE_PATTERN}"
)

_CHARACTERS_PER_BATCH = 1 << 20


def parse_snapshot_documents(contents: DataFrame) -> DataFrame:
    """Derive ``dt``, decompressed ``json`` and parsed ``document`` from each snapshot's ``path`` and ``content``.

    ``document`` is null for a corrupt file, i.e. anything but a complete gzip of exactly one JSON object.
    """
    dt = regexp_extract("path", SNAPSHOT_FILE_PATTERN, 1).try_cast("date")
    snapshots = contents.filter(path_matches(SNAPSHOT_FILE_PATTERN) & dt.isNotNull())
    decompressed = snapshots.withColumns({"dt": dt, "json": _gunzip("content")}).drop(
        "content"
    )
    return decompressed.withColumn("document", parse_json_object("json"))


def apply_snapshot_schema(documents: DataFrame) -> DataFrame:
    """Replace ``json`` and ``document`` from ``parse_snapshot_documents`` with typed columns and ``is_damaged``."""
    envelope = {
        name: field("document", f"$.{name}", "string")
        for name in ("run_id", "company", "extracted_at")
    }
    typed = documents.withColumns(
        {
            "is_damaged": isnull("document"),
            **envelope,
            "data": cast_board_response("document"),
        }
    )
    return typed.drop("json", "document")


def cast_board_response(document: Column | str) -> Column:
    """Cast a snapshot's ``data`` to the declared schema. A mistyped field becomes null without affecting others."""
    jobs = field(
        document, "$.data.jobs", f"array<struct<id variant, {schemas.JOB_ATTRIBUTES}>>"
    )
    typed_jobs = transform(
        jobs, lambda job: job.withField("id", exact_field(job["id"], "$", "bigint"))
    )
    return struct(typed_jobs.alias("jobs"))


def build_snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    """Explode ``apply_snapshot_schema`` output into one row per job, plus one row per empty or corrupt file."""
    exploded = snapshots.select(
        "*", posexplode_outer("data.jobs").alias("place", "job")
    )
    state = (
        when(col("is_damaged"), "damaged")
        .when(col("place").isNull(), "empty")
        .otherwise("job")
    )
    return exploded.select(
        "path",
        coalesce(col("place") + 1, lit(0)).alias("job_index"),
        "dt",
        state.alias("state"),
        "run_id",
        "company",
        col("job.id").alias("job_id"),
        "job.title",
        "job.employment",
        col("job.location.name").alias("location_name"),
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` with the log schema, keeping the raw text only for malformed lines."""
    parsed = _parse_records(
        lines.filter(col("line").rlike(f"[^{JSON_WHITE_SPACE}]")),
        "line",
        schemas.LOG_LINE,
    )
    return parsed.withColumn("line", when(col("is_damaged"), col("line")))


def parse_manifests(contents: DataFrame) -> DataFrame:
    """Parse each file's ``content`` with the manifest schema, plus ``list_id`` and ``attempt`` where present."""
    decoded = contents.select("path", col("content").cast("string").alias("json"))
    return _parse_records(
        decoded, "json", f"{schemas.MANIFEST}, list_id bigint, attempt int"
    ).drop("json")


def build_log_inventory(lines: DataFrame) -> DataFrame:
    """Select the inventory columns from ``parse_log_lines`` output and parse the timestamps."""
    times = [
        parse_instant("extracted_at").alias("run_started_at"),
        parse_instant("logged_at").alias("logged_at"),
    ]
    return lines.select(
        "path", "is_damaged", "run_id", "slug", "status", "job_count", "error", *times
    )


def build_manifest_inventory(manifests: DataFrame) -> DataFrame:
    """Parse the timestamps in ``parse_manifests`` output and flag the runs reported as complete."""
    times = [
        parse_instant("extracted_at").alias("run_started_at"),
        parse_instant("completed_at").alias("completed_at"),
    ]
    counts = ["expected_companies", "logged_companies", "failed_companies"]
    return manifests.select(
        "path",
        "is_damaged",
        "run_id",
        "status",
        *times,
        *counts,
        is_whole().alias("is_whole"),
    )


def _parse_records(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse a JSON column with ``schema``. Bigint fields require JSON integers: ``true`` and ``1.9`` become null."""
    struct_type = StructType.fromDDL(schema)
    record = field(
        parse_json_object(column),
        "$",
        f"struct<{', '.join(f'{name} variant' for name in struct_type.names)}>",
    )
    parsed_columns = {
        struct_field.name: (
            exact_field if struct_field.dataType == LongType() else field
        )(f"record.{struct_field.name}", "$", struct_field.dataType.simpleString())
        for struct_field in struct_type
    }
    return (
        df.withColumn("record", record)
        .withColumns({"is_damaged": isnull("record"), **parsed_columns})
        .drop("record")
    )


@arrow_udf(StringType())
def _gunzip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decompress gzipped UTF-8 values, returning null if invalid or truncated. Spark itself only gunzips files.

    Spark sizes input batches by their compressed bytes, so the output is yielded in small chunks to limit memory use.
    """

    def try_decompress(content: bytes | None) -> str | None:
        try:
            return gzip.decompress(content).decode("utf-8") if content else None
        except (OSError, EOFError, zlib.error, UnicodeDecodeError):
            return None

    for batch in batches:
        texts, size = [], 0
        for position, content in enumerate(batch, 1):
            texts.append(try_decompress(content.as_py()))
            size += len(texts[-1] or "")
            if size >= _CHARACTERS_PER_BATCH or position == len(batch):
                yield pa.array(texts, pa.string())
                texts, size = [], 0
