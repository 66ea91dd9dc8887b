"""Resolve free-text locations and office names to cities, countries and remote regions.

Place types are inferred from the postings rather than a gazetteer. Names that match no rule stay ``unknown``:

- A *country* follows the comma after several other names, or after one if it is also used as a remote location.
- A *city* appears with a country, as in ``Porto, Portugal``. That mapping also resolves ``porto (Hybrid)``.
- A *region* is any other name used as a remote location.
"""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    asc,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    translate,
    upper,
    when,
)

from boardtrail.functions.postings import distinct_names, job_role
from boardtrail.operators.relational import first_per_key, salted_join
from boardtrail.session import materialize

# Patterns for keywords that indicate a work mode rather than a location.
WORK_MODES = {
    "hybrid": "hybrid",
    "remote": "(?:fully |100% )?remote(?:[- ]first)?|anywhere|worldwide|work from home|home[- ](?:office|based)",
    "on_site": "on-?site|(?:in )?office|hq",
}

_ACCENTED_LETTERS = [
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter)[0].isascii()
]


def extract_place_mentions(postings: DataFrame) -> DataFrame:
    """Return one row per posting and non-blank ``spelling``, with ``advertised`` and ``office`` source flags."""
    locations = distinct_names("location")
    offices = distinct_names("offices")
    mentions = postings.withColumn("spelling", explode(array_union(locations, offices)))
    sources = {"advertised": locations, "office": offices}
    spelling = col("spelling")
    flagged = mentions.withColumns(
        {source: array_contains(names, spelling) for source, names in sources.items()}
    )
    return flagged.filter(spelling.rlike(r"[\p{L}\p{Nd}]")).drop("location", "offices")


def resolve_places(mentions: DataFrame) -> DataFrame:
    """Return one row per spelling and resolved ``place``, with the place's ``kind`` and the spelling's usage counts.

    Names of unknown kind use their most frequent spelling as the ``place``.
    """
    usage_counts = mentions.groupBy("spelling").agg(
        count("*").alias("postings"),
        count_if("advertised").alias("as_location"),
        count_if("office").alias("as_office"),
    )
    parts = materialize(_parse_spellings(usage_counts))
    name_attributes = materialize(_infer_name_attributes(parts))
    with_attributes = salted_join(
        parts.drop("name"), name_attributes, ["key"], spread_by="spelling"
    )
    item_window = Window.partitionBy("spelling", "item")
    is_country = col("is_country").eqNullSafe(True)
    stated_country = F.max(when(is_country, col("name"))).over(item_window)
    is_first_non_country = col("part") == F.min(when(~is_country, col("part"))).over(
        item_window
    )
    annotated = materialize(
        with_attributes.withColumns(
            {"stated_country": stated_country, "leads": is_first_non_country}
        )
    )

    country_lookup = _most_frequent_per_key(
        annotated.filter("leads"), "stated_country"
    ).withColumnRenamed("stated_country", "usual_country")
    with_country = salted_join(annotated, country_lookup, ["key"], spread_by="spelling")
    is_city = isnotnull("usual_country")
    is_remote = col("work_mode") == "remote"
    # For "city, country" or "city, province, country", emit only the city as a place.
    places = with_country.filter(is_city | isnull("stated_country") | isnull("leads"))

    kind = when(is_remote, "remote").when(is_country, "country").when(is_city, "city")
    country = when(is_country, col("name")).otherwise(
        coalesce("stated_country", "usual_country")
    )
    remote_region = when(is_remote, coalesce(country, "name", lit("Anywhere")))
    place_label = when(is_city, concat_ws(", ", "name", country)).otherwise(col("name"))
    return places.select(
        "spelling",
        coalesce(concat(lit("Remote, "), remote_region), place_label).alias("place"),
        kind.when(col("is_remote_area"), "region").otherwise("unknown").alias("kind"),
        when(is_city, col("name")).alias("city"),
        country.alias("country"),
        remote_region.alias("remote_region"),
        "work_mode",
        "as_location",
        "as_office",
    ).distinct()


def compute_regional_demand(postings: DataFrame) -> DataFrame:
    """Count postings per advertised country or remote region. Multi-city postings count once per region."""
    mentions = materialize(extract_place_mentions(postings))
    area = when(col("kind") == "region", col("place"))
    region = coalesce("country", "remote_region", area, lit("(unknown)"))
    places = resolve_places(mentions).select(
        "spelling", region.alias("region"), "work_mode"
    )
    advertised = salted_join(
        mentions.filter("advertised"),
        places,
        ["spelling"],
        spread_by="job_id",
        how="inner",
    )
    posting_cols = [
        "job_id",
        "company_slug",
        "is_closed",
        job_role("title").alias("job_role"),
    ]
    per_posting = advertised.groupBy("region", *posting_cols).agg(
        bool_or(col("work_mode") == "remote").alias("is_remote")
    )
    return per_posting.groupBy("region").agg(
        count("*").alias("postings"),
        count_if(~col("is_closed")).alias("open_postings"),
        count_if(~col("is_closed") & isnotnull("job_role")).alias("open_data_roles"),
        count_distinct("company_slug").alias("companies"),
        (count_if("is_remote") / count("*")).alias("remote_share"),
    )


def _parse_spellings(spellings: DataFrame) -> DataFrame:
    """Explode each spelling into one row per ``name``, or a single row with a null name if it has none.

    Alternatives such as ``A / B`` are separate items. Each ``item`` is split into parts on commas, parentheses and dashes.
    """
    normalized = regexp_replace("spelling", r"[\s\p{Zs}]+", " ")
    mode_matches = [
        when(normalized.rlike(rf"(?i)\b(?:{pattern})\b"), mode)
        for mode, pattern in WORK_MODES.items()
    ]
    location_text = regexp_replace(
        normalized,
        rf"(?i)\b(?:{'|'.join(WORK_MODES.values())})\b(?: (?:with)?in\b)?",
        "",
    )
    alternatives = F.filter(
        split(location_text, "/| or "), lambda text: text.rlike(r"[\p{L}\p{Nd}]")
    )
    work_mode = coalesce(*mode_matches, lit("on_site")).alias("work_mode")
    items = spellings.select(
        "*", work_mode, posexplode_outer(alternatives).alias("item", "text")
    )
    name_pattern = r"[\p{L}\p{Nd}](?:[^,()]*[\p{L}\p{Nd}.])?"
    with_names = items.withColumn(
        "names",
        regexp_extract_all(
            regexp_replace("text", r" \p{Pd} ", ","), lit(name_pattern), 0
        ),
    )
    parts = with_names.select("*", posexplode_outer("names").alias("part", "name"))
    return parts.withColumn("key", _normalize_name("name")).drop("text")


def _infer_name_attributes(parts: DataFrame) -> DataFrame:
    """Infer the canonical spelling, ``is_country`` and ``is_remote_area`` for each normalized name.

    A city can end a list just as a country does, but it appears about as often in earlier positions, so those are penalized.
    """
    is_non_final = col("part") < size("names") - 1
    is_suffix = (col("part") > 0) & ~is_non_final
    name_stats = parts.groupBy("key").agg(
        count_distinct(when(is_suffix, _normalize_name(get("names", 0)))).alias(
            "heads"
        ),
        F.sum(
            when(is_suffix, col("postings")).when(is_non_final, -2 * col("postings"))
        ).alias("balance"),
        bool_or((col("work_mode") == "remote") & (size("names") == 1)).alias(
            "is_remote_area"
        ),
    )
    has_support = col("heads") + col("is_remote_area").cast("int") >= 2
    classified = name_stats.select(
        "key",
        (has_support & (col("balance") > 0)).alias("is_country"),
        "is_remote_area",
    )
    return classified.join(
        _most_frequent_per_key(
            parts, "name", col("name").isin(lower("name"), upper("name"))
        ),
        "key",
    )


def _most_frequent_per_key(
    parts: DataFrame, column: str, *priority_cols: Column
) -> DataFrame:
    counts = (
        parts.dropna(subset=column)
        .groupBy("key", column)
        .agg(F.sum("postings").alias("votes"))
    )
    return first_per_key(
        counts, ["key"], [*priority_cols, desc("votes"), asc(column)]
    ).drop("votes")


def _normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip its accents."""
    ascii_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
    )
    return lower(translate(name, "".join(_ACCENTED_LETTERS), ascii_letters))
