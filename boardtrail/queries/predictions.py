"""Machine learning and approximate aggregation queries."""

from pyspark.sql import DataFrame, SparkSession

from boardtrail.learning.closure import predict_early_closure
from boardtrail.learning.forecast import forecast_last_week
from boardtrail.learning.new_terms import propose_terms
from boardtrail.learning.roles import classify_roles
from boardtrail.learning.salaries import estimate_salaries
from boardtrail.learning.themes import compute_theme_weights
from boardtrail.operators.history import (
    get_version_date_ranges,
    get_weekly_version_ranges,
)
from boardtrail.plans.dataset import DataDir, Dataset, open_dataset
from boardtrail.queries.outputs import materialize_table
from boardtrail.queries.skills import skill_demand_weekly
from boardtrail.reports import sketches


def approx_distinct_postings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate distinct posting counts per day, per week and overall from materialized daily sketches."""
    daily_sketches = sketches.daily_sketches(open_dataset(spark, data_dir).jobs())
    return sketches.estimate_distinct_postings(
        materialize_table(daily_sketches, "daily_sketches")
    )


def approx_posting_age(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate daily percentiles of time since publication for listed postings."""
    return sketches.estimate_age_percentiles(
        open_dataset(spark, data_dir).sightings("first_published")
    )


def approx_frequent_titles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the most frequent titles with approximate posting-day counts."""
    return sketches.estimate_frequent_titles(
        open_dataset(spark, data_dir).jobs("title")
    )


def role_classifier(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict each posting's role family using a classifier trained on manual labels."""
    data = open_dataset(spark, data_dir)
    postings = data.postings("absolute_url", "title", "departments", "content_text")
    return classify_roles(postings, data.table("role_labels"))


def early_closure_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Predict the probability that each posting closes within two weeks, based on its first sighting."""
    data = Dataset(spark, data_dir)
    return predict_early_closure(data.lifecycle, data.snapshots)


def salary_estimate(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each posting's salary in euros using a model trained on postings that state one."""
    data = open_dataset(spark, data_dir)
    return estimate_salaries(
        data.postings("title", "departments", "location", "employment", "content_text")
    )


def skill_demand_forecast(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Forecast each skill's share for the latest week from prior weeks, and return it with the actual share."""
    return forecast_last_week(skill_demand_weekly(spark, data_dir))


def requirement_themes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract topics from the responsibilities and requirements of data-role postings, with weekly weights."""
    return compute_theme_weights(
        get_weekly_version_ranges(open_dataset(spark, data_dir).version_texts)
    )


def emerging_skill_terms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find candidate skill terms missing from the catalog, with their growth rates."""
    data = open_dataset(spark, data_dir)
    return propose_terms(get_version_date_ranges(data.version_texts), data.catalog)


def partner_skill_terms(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find uncataloged skills in a partner's archive of other boards, where a tool may gain adoption earlier."""
    data = Dataset(spark, data_dir, snapshot_table="partner_snapshots")
    return propose_terms(get_version_date_ranges(data.version_texts), data.catalog)
