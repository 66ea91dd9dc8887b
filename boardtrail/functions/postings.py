"""Content hashing, field normalization and role classification for job postings."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    md5,
    regexp_like,
    size,
    sort_array,
    split,
    trim,
    when,
)

from boardtrail.functions.binding import let
from boardtrail.functions.strings import (
    WHITE_SPACE,
    ascii_lower,
    collapse_white_space,
    replace_each,
    trim_spaces,
)

# Title phrases that identify a data role. The first matching entry takes precedence.
DATA_ROLES = {
    "analytics engineer": "analytics_engineering",
    "data engineer": "data_engineering",
}

MISSING_NAME_PLACEHOLDER = "(none)"


def split_locations(packed: Column | str) -> Column:
    """Split a location string on ``|`` or ``;``, preserving order, duplicates and empty values."""
    return split(trim_spaces(packed), f"{WHITE_SPACE}*[|;]{WHITE_SPACE}*")


def normalize_body(content: Column | str) -> Column:
    """Normalize a raw body for hashing: trim spaces, collapse whitespace and replace null with an empty string.

    This runs over every byte of the archive. Most bodies only need single line breaks replaced, so they
    skip the regex.
    """

    def collapse_if_needed(text: Column) -> Column:
        needs_collapse = (
            text.contains("  ")
            | text.contains("\t")
            | text.contains("\r")
            | text.contains("\f")
        )
        return when(needs_collapse, collapse_white_space(text)).otherwise(text)

    return coalesce(
        let(replace_each(trim_spaces(content), {"\n": " "}), collapse_if_needed),
        lit(""),
    )


@cache
def content_hash(
    title: str, content: str, location: str, departments: str, offices: str, url: str
) -> Column:
    """Compute the MD5 content hash of a posting, given the names of six raw columns.

    Reordering a list or reflowing the body does not change the hash; any other edit to these fields does.
    """
    empty = lit("")
    lists = [
        concat_ws(",", sort_array(names))
        for names in (split_locations(location), departments, offices)
    ]
    return md5(
        concat_ws(
            "||",
            coalesce(title, empty),
            normalize_body(content),
            *lists,
            coalesce(url, empty),
        )
    )


def normalize_title(title: Column | str) -> Column:
    """Normalize a title for comparison: lowercase ASCII letters, collapse whitespace and trim."""
    return trim(collapse_white_space(ascii_lower(title)))


def job_role(title: Column | str) -> Column:
    """Return the data role matching a title, ignoring ASCII case and extra whitespace, or null if none matches."""
    return coalesce(
        *(
            when(
                regexp_like(
                    title, lit("(?i)" + phrase.replace(" ", f"{WHITE_SPACE}+"))
                ),
                role,
            )
            for phrase, role in DATA_ROLES.items()
        )
    )


def is_data_role(title: Column | str = "title") -> Column:
    """Return whether a title matches a data role. Never null."""
    return job_role(title).isNotNull()


def distinct_names(names: Column | str) -> Column:
    """Deduplicate an array and drop its nulls. A null array is treated as empty."""
    return coalesce(array_distinct(array_compact(names)), array().cast("array<string>"))


def fill_empty_names(names: Column) -> Column:
    """Fill an empty array with the ``(none)`` placeholder, so exploding it does not drop the posting."""
    return let(
        names,
        lambda values: when(size(values) > 0, values).otherwise(
            array(lit(MISSING_NAME_PLACEHOLDER))
        ),
    )
