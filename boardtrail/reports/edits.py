"""Change detection for the fields, text and skills of open postings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    lag,
    lit,
    sort_array,
    split,
    struct,
)

from boardtrail.functions.postings import split_locations
from boardtrail.operators.history import (
    LISTING_KEY,
    listing_window,
    deduplicate_daily_sightings,
    diff_version_items,
)
from boardtrail.operators.skills import tag_skills, with_skill_names

TRACKED_FIELDS = (
    "title",
    "absolute_url",
    "employment",
    "location",
    "departments",
    "offices",
)


def detect_field_changes(jobs: DataFrame) -> DataFrame:
    """Return changes to ``TRACKED_FIELDS`` since each listing's previous day as strings, ignoring array order."""
    array_cols = {
        "location": split_locations("location"),
        "departments": col("departments"),
        "offices": col("offices"),
    }
    string_cols = {
        name: concat_ws(
            ";", sort_array(array_cols[name]) if name in array_cols else name
        )
        for name in TRACKED_FIELDS
    }
    daily_sightings = deduplicate_daily_sightings(jobs).withColumns(string_cols)
    with_previous = daily_sightings.withColumn(
        "earlier", lag(struct(*TRACKED_FIELDS)).over(listing_window("dt"))
    )
    stack_args = ", ".join(
        f"'{name}', earlier.{name}, {name}" for name in TRACKED_FIELDS
    )
    unpivot_expr = f"stack({len(TRACKED_FIELDS)}, {stack_args}) AS (field_name, old_value, new_value)"
    return with_previous.selectExpr(*LISTING_KEY, "dt", unpivot_expr).filter(
        "old_value != new_value"
    )


def detect_line_changes(versions: DataFrame) -> DataFrame:
    """Return the ``content_text`` lines added or removed in each version, ignoring line order and duplicates."""
    lines = array_remove(split(coalesce("content_text", lit("")), "\n"), "")
    changes = diff_version_items(
        versions.select(
            *LISTING_KEY, "version_number", "valid_from", lines.alias("lines")
        ),
        "lines",
    )
    return changes.select(
        *LISTING_KEY,
        "version_number",
        col("item").alias("line"),
        "valid_from",
        "change",
    )


def count_skill_changes(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count how often each skill was added to or removed from ``content_text`` between posting versions."""
    changes = diff_version_items(
        tag_skills(versions, catalog, [*LISTING_KEY, "version_number"]), "skill_ids"
    )
    skill_counts = changes.groupBy(col("item").alias("skill_id")).agg(
        count_if(col("change") == "added").alias("times_added"),
        count_if(col("change") == "removed").alias("times_removed"),
        count_distinct("job_id").alias("postings"),
    )
    return with_skill_names(skill_counts, catalog)
