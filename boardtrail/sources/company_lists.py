"""Read and parse hand-edited JSON lists of candidate boards: ``{"companies": [{"slug": ..., "verified": ...}]}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    isnotnull,
    struct,
    transform,
    xxhash64,
)

from boardtrail.functions.documents import exact_field, field, parse_json_object
from boardtrail.operators.relational import filter_without_pushdown


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``list_id`` and ``list_json`` from a ``.parquet`` table, or from JSON files with the path hash as the id."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    return files.select(
        xxhash64("_metadata.file_path").alias("list_id"),
        col("value").alias("list_json"),
    )


def parse_lists(lists: DataFrame) -> DataFrame:
    """Return ``list_id`` and ``entries`` for each list that is valid JSON with a ``companies`` array.

    Entries without a string slug are dropped. ``verified`` is null unless it is a JSON boolean.
    """
    entries = transform(
        field(parse_json_object("list_json"), "$.companies", "array<variant>"),
        lambda entry: struct(
            exact_field(entry, "$.slug", "string").alias("slug"),
            exact_field(entry, "$.verified", "boolean").alias("verified"),
        ),
    )
    parsed = lists.select(
        "list_id",
        F.filter(entries, lambda entry: entry["slug"].isNotNull()).alias("entries"),
    )
    return filter_without_pushdown(parsed, isnotnull("entries"))


def get_verified_boards(lists: DataFrame) -> DataFrame:
    """Return ``list_id`` and the distinct verified ``slugs`` (possibly empty) for each valid list."""
    verified = F.filter("entries", lambda entry: entry["verified"])
    return parse_lists(lists).select(
        "list_id", array_distinct(verified["slug"]).alias("slugs")
    )
