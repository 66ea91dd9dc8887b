"""Compact the archive's JSON files into Parquet tables, either losslessly or with typed schemas for querying."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, octet_length

from boardtrail.functions.documents import field
from boardtrail.session import run_concurrently, materialize
from boardtrail.sources.archive import Archive
from boardtrail.sources.exports import EXPORT_SCHEMAS
from boardtrail.sources.files import FileSet
from boardtrail.sources.raw_files import SNAPSHOT_FILE_PATTERN, parse_snapshot_documents
from boardtrail.sources.tables import Table, collect_distinct_dates


def compact(files: FileSet, target: str) -> DataFrame:
    """Store the raw JSON of valid snapshot files in ``target/snapshots`` and list corrupt ones in ``target/damaged``.

    Only new paths are appended, so reruns are idempotent and lose no data if the source files have since expired.
    Source files are never modified. Returns per-date statistics for the resulting tables.
    """
    documents = parse_snapshot_documents(files.contents(SNAPSHOT_FILE_PATTERN))
    spark = documents.sparkSession
    snapshots = Table(
        spark,
        f"{target}/snapshots",
        "path string, dt date, json string, sightings int",
        by_date="dt",
    )
    corrupt_files = Table(spark, f"{target}/damaged", "path string, dt date")

    sighting_count = coalesce(
        array_size(field("document", "$.data.jobs", "array<variant>")), lit(0)
    )
    is_valid = col("document").isNotNull()
    parsed = materialize(
        documents.withColumns({"sightings": sighting_count, "is_sound": is_valid}).drop(
            "document"
        )
    )
    run_concurrently(
        spark,
        lambda: snapshots.append_new_keys(
            parsed.filter("is_sound"), ["path"], collect_distinct_dates(parsed, "dt")
        ),
        lambda: corrupt_files.replace(parsed.filter("NOT is_sound")),
    )

    snapshot_stats = (
        snapshots.read()
        .groupBy("dt")
        .agg(
            count("*").alias("snapshots"),
            F.sum(octet_length("json")).alias("json_bytes"),
            F.sum("sightings").alias("sightings"),
        )
    )
    corrupt_counts = (
        corrupt_files.read().groupBy("dt").agg(count("*").alias("damaged_files"))
    )
    return snapshot_stats.join(corrupt_counts, "dt", "full").fillna(0)


def export_archive(archive: Archive, output_dir: str) -> None:
    """Export the archive's valid snapshots, log rows and manifests as the raw tables used by named queries."""

    def write_table(
        name: str, df: DataFrame, partition_column: str | None = None
    ) -> None:
        Table(
            archive.spark,
            f"{output_dir}/{name}.parquet",
            EXPORT_SCHEMAS[name],
            partition_column,
        ).replace(df)

    batch = archive.batch()
    write_table("board_snapshots", batch.snapshots, partition_column="dt")
    write_table("run_log", batch.raw_log)
    write_table("run_manifests", archive.manifests())
