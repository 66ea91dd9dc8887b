"""Job market reports: demand by company and location, salary ranges and experience requirements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from boardtrail.functions.postings import distinct_names, job_role, fill_empty_names
from boardtrail.operators.postings import filter_data_roles
from boardtrail.operators.relational import (
    union_with_schema_drift,
    filter_without_pushdown,
)

CURRENCIES = {"€": "EUR", "£": "GBP", "$": "USD"}

_CURRENCY_PATTERN = f"[{''.join(CURRENCIES)}]"
_AMOUNT_PATTERN = r"\d{1,3}(?:[kK]|(?:[,. ]\d{3})++)"
SALARY_RANGE_PATTERN = rf"({_CURRENCY_PATTERN}) ?({_AMOUNT_PATTERN}) ?(?:-|–|to) ?(?:{_CURRENCY_PATTERN} ?)?({_AMOUNT_PATTERN})"
EXPERIENCE_PATTERN = r"(?i)(?<!\d)(\d\d?)(?:\+|[-–]\d\d?)? years of experience"


def hiring_rollup(postings: DataFrame) -> DataFrame:
    """Count open and closed postings at the company-department, company and overall grains.

    A posting in two departments counts in both but only once in the totals. A plain rollup would double-count it.
    """

    def build_group_key(grain: str, company: Column, department: Column) -> Column:
        return struct(
            lit(grain).alias("grain"),
            company.alias("company_slug"),
            department.alias("department"),
        )

    company = col("company_slug")
    null_string = lit(None).cast("string")
    department_names = fill_empty_names(distinct_names("departments"))
    department_keys = transform(
        department_names, lambda name: build_group_key("department", company, name)
    )
    group_keys = concat(
        department_keys,
        array(
            build_group_key("company", company, null_string),
            build_group_key("all", null_string, null_string),
        ),
    )
    exploded = postings.select(inline(group_keys), "is_closed", "days_observed")
    # This placeholder is not counted as a posting. It keeps the grand total row when the input is empty.
    total_placeholder = postings.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    return (
        union_with_schema_drift(exploded, total_placeholder)
        .groupBy("grain", "company_slug", "department")
        .agg(
            count("is_closed").alias("postings"),
            count_if(~col("is_closed")).alias("open_postings"),
            count_if("is_closed").alias("closed_postings"),
            avg(when(col("is_closed"), col("days_observed"))).alias("mean_days_closed"),
        )
    )


def location_demand(postings: DataFrame) -> DataFrame:
    """Count postings per lowercased location. ``weighted_postings`` splits each posting evenly across its locations."""
    places = fill_empty_names(
        _distinct_non_empty_names(transform("location", lambda place: lower(place)))
    )
    is_open = ~col("is_closed")
    enriched = postings.withColumns(
        {"places": places, "is_data_role": job_role("title").isNotNull()}
    )
    return (
        enriched.withColumn("place", explode_outer("places"))
        .groupBy("place")
        .agg(
            count("*").alias("postings"),
            count_if(is_open).alias("open_postings"),
            count_if(is_open & col("is_data_role")).alias("open_data_roles"),
            count_distinct("company_slug").alias("companies"),
            F.sum(1 / size("places")).alias("weighted_postings"),
        )
    )


def compute_office_mismatch(postings: DataFrame) -> DataFrame:
    """Compute how often a posting's set of advertised locations differs from its set of offices, per company."""
    locations, offices = (
        sort_array(_distinct_non_empty_names(col(name)))
        for name in ("location", "offices")
    )
    company_stats = postings.groupBy("company_slug").agg(
        count("*").alias("postings"),
        count_if(size(locations) > 1).alias("multi_location"),
        F.max(size(locations)).cast("bigint").alias("max_locations"),
        count_if(locations != offices).alias("mismatched"),
    )
    return company_stats.withColumn(
        "mismatch_share", col("mismatched") / col("postings")
    )


def with_salary(postings: DataFrame) -> DataFrame:
    """Add ``currency``, ``salary_min`` and ``salary_max`` from the first range in the text, or nulls if none is found."""
    with_range = postings.withColumn(
        "range", regexp_extract("content_text", SALARY_RANGE_PATTERN, 0)
    )
    matched_symbol, first_amount, second_amount = (
        regexp_extract("range", SALARY_RANGE_PATTERN, group) for group in (1, 2, 3)
    )
    with_amounts = with_range.withColumns(
        {"first": _parse_amount(first_amount), "second": _parse_amount(second_amount)}
    )
    has_salary = isnotnull("first") & isnotnull("second")
    currency = coalesce(
        *(when(matched_symbol == symbol, code) for symbol, code in CURRENCIES.items())
    )
    return with_amounts.select(
        *postings.columns,
        when(has_salary, currency).alias("currency"),
        when(has_salary, least("first", "second")).alias("salary_min"),
        when(has_salary, greatest("first", "second")).alias("salary_max"),
    )


def salary_ranges(postings: DataFrame) -> DataFrame:
    """Return postings that state a salary range, replacing ``content_text`` with the parsed salary columns."""
    return filter_without_pushdown(
        with_salary(postings).drop("content_text"), isnotnull("currency")
    )


def experience_demand(postings: DataFrame) -> DataFrame:
    """Count postings by data role and minimum years of experience (first match in the text, or null if none)."""
    min_years = (
        regexp_extract("content_text", EXPERIENCE_PATTERN, 1)
        .try_cast("int")
        .alias("min_years")
    )
    counts = (
        filter_data_roles(postings)
        .groupBy("job_role", min_years)
        .agg(count("*").alias("postings"))
    )
    return counts.withColumn(
        "share",
        col("postings") / F.sum("postings").over(Window.partitionBy("job_role")),
    )


def _distinct_non_empty_names(names: Column) -> Column:
    return array_remove(distinct_names(names), "")


def _parse_amount(amount: Column) -> Column:
    return translate(regexp_replace(amount, "[kK]", "000"), ",. ", "").try_cast(
        "bigint"
    )
