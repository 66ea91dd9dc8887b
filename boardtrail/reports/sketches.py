"""Approximate aggregations using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
)

from boardtrail.functions.instants import days_between, utc_date, week_start
from boardtrail.functions.postings import normalize_title

# 2^14 registers: at most 16 KB per day, with a standard error of about 0.8 percent.
SKETCH_PRECISION = 14


def daily_sketches(sightings: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of job ids per day."""
    sketch = hll_sketch_agg("job_id", SKETCH_PRECISION).alias("sketch")
    return sightings.filter("job_id IS NOT NULL").groupBy("dt").agg(sketch)


def estimate_distinct_postings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings per day, per week and overall by merging ``daily_sketches``."""
    periods = create_map(
        lit("day"), "dt", lit("week"), week_start("dt"), lit("all"), lit(None)
    )
    merged = (
        sketches.select("dt", "sketch", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.min("dt").alias("first_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("postings_estimate"),
        )
    )
    return merged.select(
        "grain",
        coalesce("period", "first_day").alias("period_start"),
        "postings_estimate",
    )


def estimate_age_percentiles(sightings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of days since publication, with a rank error of at most ``1 / accuracy``."""
    valid_sightings = sightings.filter("job_id IS NOT NULL")
    published = valid_sightings.groupBy("dt", "job_id").agg(
        F.min("first_published").alias("published")
    )
    age = days_between(utc_date("published"), "dt")
    daily_stats = (
        published.filter("published IS NOT NULL")
        .groupBy("dt")
        .agg(
            count("*").alias("postings"),
            percentile_approx(age, [0.5, 0.9, 0.99], accuracy).alias("ages"),
        )
    )
    return daily_stats.selectExpr(
        "dt",
        "postings",
        "ages[0] AS p50_days",
        "ages[1] AS p90_days",
        "ages[2] AS p99_days",
    )


def estimate_frequent_titles(
    sightings: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every title with at least ``min_share`` of all posting-days, and none with less than half that share.

    The error of a frequent-items sketch is at most 3.5 times the total count divided by its capacity. The capacity
    used here keeps that under an eighth of ``min_share``, and the threshold is midway between the two bounds.
    """
    raw_titles = sightings.filter("job_id IS NOT NULL").select("job_id", "dt", "title")
    posting_days = raw_titles.withColumn(
        "title", nullif(normalize_title("title"), lit(""))
    ).distinct()
    top_k = expr(
        f"approx_top_k(title, {int(2 / min_share) + 1}, {int(30 / min_share)}) FILTER (WHERE title IS NOT NULL)"
    )
    counts = posting_days.agg(top_k.alias("top"), count("title").alias("total")).select(
        "total", inline("top")
    )
    frequent = counts.filter(col("count") >= 0.75 * min_share * col("total"))
    return frequent.selectExpr("item AS title", "count AS posting_days_estimate")
