"""Stage raw snapshots and log rows as typed tables of fetches, sightings, bodies and texts.

A *sighting* is one observation of a posting on one board in one run. Sightings store a content hash instead of the
body, and bodies are deduplicated by that hash. The ``spelling`` column is a raw fingerprint, shared by sightings
whose hashed fields are byte-identical.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from boardtrail.functions.html import html_to_text
from boardtrail.functions.instants import parse_instant
from boardtrail.functions.postings import content_hash, split_locations
from boardtrail.functions.strings import count_words
from boardtrail.operators.membership import apply_bloom_filter

# Maps each flattened column name to its field path within a ``data.jobs`` element.
JOB_FIELDS = {
    "job_id": "id",
    "title": "title",
    "company_name": "company_name",
    "absolute_url": "absolute_url",
    "employment": "employment",
    "language": "language",
    "location": "location.name",
    "updated_at": "updated_at",
    "first_published": "first_published",
    "content": "content",
    "departments": "departments.name",
    "offices": "offices.name",
}
HASHED_FIELDS = (
    "title",
    "content",
    "location",
    "departments",
    "offices",
    "absolute_url",
)


def stage_log(raw_log: DataFrame) -> DataFrame:
    """One typed row per log line. Repeats and unknown statuses stay for the checks to find."""
    return raw_log.select(
        "run_id",
        col("slug").alias("company_slug"),
        "status",
        "job_count",
        "error",
        parse_instant("extracted_at").alias("run_started_at"),
    )


def explode_jobs(
    snapshots: DataFrame, fields: Collection[str] = tuple(JOB_FIELDS)
) -> DataFrame:
    """Flatten ``data.jobs`` to one row per job, with snapshot metadata, 1-based index, id and raw ``fields``.

    Spark only prunes nested fields through an explode when a single field is used. Selecting the required fields
    up front avoids reading the others, especially the bodies.
    """
    paths = {
        name: path
        for name, path in JOB_FIELDS.items()
        if name == "job_id" or name in fields
    }
    root_fields = [path.partition(".")[0] for path in paths.values()]
    jobs = arrays_zip(
        *(col(f"data.jobs.{field}").alias(field) for field in root_fields)
    )
    boards = snapshots.withColumn("extracted_at", parse_instant("extracted_at"))
    exploded = boards.select(
        "run_id",
        "company",
        "dt",
        "extracted_at",
        posexplode(jobs).alias("place", "job"),
    )
    return exploded.selectExpr(
        "run_id",
        "company AS company_slug",
        "dt",
        "extracted_at",
        "place + 1 AS job_index",
        *(f"job.{path} AS {name}" for name, path in paths.items()),
    )


def job_count() -> Column:
    """Return the size of a snapshot's ``data.jobs``, or 0 if it is null. Reads only the job ids."""
    return coalesce(array_size("data.jobs.id"), lit(0)).cast("bigint")


def stage_sightings(jobs: DataFrame) -> DataFrame:
    """Convert ``explode_jobs`` rows to narrow, typed sightings without a shuffle, using the fields present.

    Splits the location, parses timestamps, and replaces the body, departments and offices with ``content_hash``.
    """
    converters = {
        "location": split_locations,
        "updated_at": parse_instant,
        "first_published": parse_instant,
    }
    converted_columns = {
        name: convert(name)
        for name, convert in converters.items()
        if name in jobs.columns
    }
    if set(HASHED_FIELDS).issubset(jobs.columns):
        jobs = hash_jobs(jobs).drop("content", "departments", "offices", "spelling")
    return jobs.withColumns(converted_columns)


def hash_jobs(jobs: DataFrame) -> DataFrame:
    """Add ``content_hash`` and ``spelling`` to ``explode_jobs`` rows, unless they are already hashed."""
    if "content_hash" in jobs.columns:
        return jobs
    return _with_raw_fingerprint(jobs).withColumn(
        "content_hash", content_hash(*HASHED_FIELDS)
    )


def strip_job_bodies(jobs: DataFrame) -> DataFrame:
    """Apply ``hash_jobs``, then replace non-null bodies with empty strings to keep the rows narrow."""
    return hash_jobs(jobs).withColumn("content", when(isnotnull("content"), ""))


def stage_bodies(jobs: DataFrame, target_jobs: DataFrame | None = None) -> DataFrame:
    """Apply ``deduplicate_bodies``, hashing and shuffling only the rows from each raw fingerprint's first date.

    Those dates are computed from narrow rows, so ``jobs`` is scanned twice. Passing ``target_jobs``, all hashed rows
    for a subset of content hashes, replaces the first scan. The result may then include rows for a few other hashes,
    which callers must ignore.
    """
    fingerprinted = _with_raw_fingerprint(jobs)
    first_dates = (
        (fingerprinted if target_jobs is None else target_jobs)
        .groupBy("job_id", "spelling")
        .agg(F.min("dt").alias("dt"))
    )
    return deduplicate_bodies(
        apply_bloom_filter(fingerprinted, first_dates, ["spelling", "dt"])
    )


def deduplicate_bodies(jobs: DataFrame) -> DataFrame:
    """Deduplicate ``explode_jobs`` rows by content hash, taking the minimum date, raw body, departments and offices."""
    return _aggregate_bodies(jobs, F.min("content"))


def get_earliest_bodies(jobs: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_bodies``, but keep the raw body from the earliest date."""
    return _aggregate_bodies(jobs, F.min(struct("dt", "content"))["content"])


def with_text(bodies: DataFrame) -> DataFrame:
    """Replace the raw ``content`` with plain text and its character and word counts."""
    texts = bodies.withColumn("content_text", html_to_text("content")).drop("content")
    return texts.withColumns(
        {
            "content_char_count": length("content_text").cast("bigint"),
            "content_word_count": count_words("content_text"),
        }
    )


def with_body_digest(bodies: DataFrame) -> DataFrame:
    """Add ``body_digest``, a row hash that links a stored text to its source row in the bodies table."""
    return bodies.withColumn(
        "body_digest", xxhash64(*bodies.columns, *map(isnull, bodies.columns))
    )


def _with_raw_fingerprint(jobs: DataFrame) -> DataFrame:
    """Add the raw fingerprint column ``spelling`` if it is missing.

    Spark's hash skips nulls and ignores array boundaries, so each field is hashed separately and combined with
    null flags and array sizes.
    """
    null_flags_and_sizes = [
        *map(isnull, HASHED_FIELDS),
        array_size("departments"),
        array_size("offices"),
    ]
    fingerprint = xxhash64(*map(xxhash64, HASHED_FIELDS), *null_flags_and_sizes)
    return (
        jobs if "spelling" in jobs.columns else jobs.withColumn("spelling", fingerprint)
    )


def _aggregate_bodies(jobs: DataFrame, content_agg: Column) -> DataFrame:
    by_hash = hash_jobs(jobs).groupBy("content_hash")
    return by_hash.agg(
        F.min("dt").alias("first_seen_dt"),
        content_agg.alias("content"),
        _smallest_name_list("departments"),
        _smallest_name_list("offices"),
    )


def _smallest_name_list(column: str) -> Column:
    """Return the group's minimum sorted array of names, ordering null names last.

    This breaks ties between different arrays with the same hash, such as ``['a,b']`` and ``['a', 'b']``.
    """
    sort_keys = transform(
        column,
        lambda name: struct(name.isNull().alias("is_missing"), name.alias("name")),
    )
    return F.min(sort_array(sort_keys))["name"].alias(column)
