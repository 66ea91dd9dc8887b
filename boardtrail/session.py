"""Spark session defaults, the cluster's shared scratch folder and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardtrail.sources.folders import (
    qualify_path,
    create_scratch_folder,
    staging_folder,
)

CHECKPOINT_DIR = "spark.checkpoint.dir"

DEFAULT_SPARK_CONF = {
    # Posting bodies decode to about thirty times their stored size, so use smaller partitions
    # than Spark's defaults for both file scans and shuffles.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One snapshot row can hold hundreds of posting bodies.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Jobs materialize intermediate results as tables, so shuffle file cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A task keeps writers open for up to this many date partitions before falling back to sorting and spilling.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Duplicate keys are valid JSON and occur in hand-edited lists. The last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Parquet options for rows that repeat long texts. A large dictionary page lets a file store each text only once.
_REPETITIVE_DATA_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(64 << 20),
}


def build_session(
    app_name: str = "boardtrail", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partition count are left to ``spark-submit``."""
    startup_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return apply_default_conf(
        SparkSession.builder.appName(app_name)
        .config(map=startup_conf | (conf or {}))
        .getOrCreate()
    )


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply each setting in ``DEFAULT_SPARK_CONF`` that the cluster or the caller has not already set."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without the setting gets a temporary folder. On a cluster such a folder
    would differ from machine to machine, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="boardtrail-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, repetitive: bool = False) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to allow column pruning and accurate size estimates for join planning.

    The files are removed when the application exits. ``repetitive`` trades memory for smaller files, which suits
    rows such as sightings, whose texts repeat from day to day.
    """
    folder = create_scratch_folder(
        frame.sparkSession, get_shared_folder(frame.sparkSession)
    )
    return _materialize_to_parquet(frame, f"{folder}/rows", repetitive)


@contextmanager
def materialized(frame: DataFrame, repetitive: bool = False) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block, so that long-running streams do not leak files."""
    with staging_folder(
        frame.sparkSession, get_shared_folder(frame.sparkSession)
    ) as folder:
        yield _materialize_to_parquet(frame, f"{folder}/rows", repetitive)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as one per table or per check."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order.

    All steps finish before the first error, if any, is raised.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _materialize_to_parquet(frame: DataFrame, path: str, repetitive: bool) -> DataFrame:
    frame.write.options(**(_REPETITIVE_DATA_OPTIONS if repetitive else {})).parquet(
        path
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
