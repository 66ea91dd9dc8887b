"""Job market queries covering roles, employers, locations and salaries."""

from pyspark.sql import DataFrame, SparkSession

from boardtrail.functions.postings import is_data_role
from boardtrail.operators.postings import filter_data_roles
from boardtrail.plans.dataset import DataDir, open_dataset
from boardtrail.reports import market, places


def data_role_postings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """The data engineering and analytics engineering postings, with their state."""
    posting_columns = ("title", "location", "first_seen", "last_seen", "is_closed")
    roles = filter_data_roles(open_dataset(spark, data_dir).postings(*posting_columns))
    return roles.select("job_id", "job_role", "company_slug", *posting_columns)


def hiring_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count open and closed postings by department, by company and overall."""
    return market.hiring_rollup(
        open_dataset(spark, data_dir).postings(
            "departments", "is_closed", "days_observed"
        )
    )


def location_demand(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count postings and open data roles by advertised location."""
    return market.location_demand(
        open_dataset(spark, data_dir).postings("title", "location", "is_closed")
    )


def location_office_mismatch(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute how often advertised locations differ from the listed offices, per company."""
    return market.compute_office_mismatch(
        open_dataset(spark, data_dir).postings("location", "offices")
    )


def unify_locations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Resolve each raw location or office name to a city, country or remote region."""
    return places.resolve_places(
        places.extract_place_mentions(
            open_dataset(spark, data_dir).postings("location", "offices")
        )
    )


def regional_demand(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate postings, open data roles and the share of remote work by resolved country or remote region."""
    return places.compute_regional_demand(
        open_dataset(spark, data_dir).postings(
            "title", "location", "offices", "is_closed"
        )
    )


def salary_ranges(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extract the salary range from each posting whose text states one."""
    return market.salary_ranges(open_dataset(spark, data_dir).postings("content_text"))


def experience_demand(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize the years of experience required by data-role postings."""
    roles = open_dataset(spark, data_dir).postings(
        "title", "content_text", where=is_data_role()
    )
    return market.experience_demand(roles)
