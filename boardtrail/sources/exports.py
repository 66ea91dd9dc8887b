"""Readers for raw inputs delivered as a folder of Parquet tables, each named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from boardtrail import schemas

EXPORT_SCHEMAS = {
    "board_snapshots": schemas.LANDED_SNAPSHOT,
    "partner_snapshots": schemas.LANDED_SNAPSHOT,
    "run_log": schemas.LOG_LINE,
    "run_manifests": schemas.MANIFEST,
    "company_lists": "list_id bigint, list_json string",
    "board_responses": "list_id bigint, slug string, attempt int, status_code int, elapsed_ms int, body string",
    "spool_files": "path string, modified_at timestamp, content binary",
    "bucket_objects": "path string, md5 string, size_bytes bigint, uploaded_at timestamp",
    "role_labels": "absolute_url string, role_family string",
    "skill_catalog": "skill_id bigint, skill_name string, parent_id bigint, terms array<string>",
    "pages": "page_id bigint, html string",
}


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export with its schema from ``EXPORT_SCHEMAS``."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_export(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an export as a file stream, with its schema from ``EXPORT_SCHEMAS``."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[name])
    configured_reader = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
    return configured_reader.parquet(f"{folder}/{name}.parquet")
