"""Skill demand queries based on the skill catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from boardtrail.functions.postings import is_data_role
from boardtrail.operators.skills import tag_skills, with_skill_names
from boardtrail.plans.dataset import DataDir, Dataset, open_dataset
from boardtrail.reports import edits, similarity, skills


def posting_skills(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per posting and catalog skill mentioned in its text."""
    data = open_dataset(spark, data_dir)
    return with_skill_names(
        _build_skill_baskets(data).select(
            "job_id", explode("skill_ids").alias("skill_id")
        ),
        data.catalog,
    )


def skill_demand_weekly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the weekly share of postings that mention each skill, per data role."""
    data = open_dataset(spark, data_dir)
    weekly_counts = skills.count_weekly_uses(data.jobs("content_hash"))
    return skills.compute_weekly_demand(data.with_text(weekly_counts), data.catalog)


def rising_skills(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the top ten skills per data role by growth in share from the first week to the last."""
    return skills.rank_rising_skills(skill_demand_weekly(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return skills.compute_skill_pairs(
        _build_skill_baskets(open_dataset(spark, data_dir))
    )


def skill_bundles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Mine all frequent skill itemsets from data-role postings."""
    data = open_dataset(spark, data_dir)
    return skills.mine_frequent_skill_sets(
        _build_skill_baskets(data, data.postings("content_text", where=is_data_role()))
    )


def skill_edits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count how often each skill is added to or removed from an open posting."""
    data = open_dataset(spark, data_dir)
    return edits.count_skill_changes(data.edits, data.catalog)


def skill_tree_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up skill demand through the catalog hierarchy, counting each posting once per group."""
    data = open_dataset(spark, data_dir)
    return skills.build_tree_rollup(_build_skill_baskets(data), data.catalog)


def company_stacks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the five most requested skills per company."""
    data = open_dataset(spark, data_dir)
    return skills.company_stacks(_build_skill_baskets(data), data.catalog)


def similar_open_roles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each open data role to five at other companies by skill similarity."""
    data = open_dataset(spark, data_dir)
    open_roles = data.postings(
        "is_closed", "content_text", where=is_data_role()
    ).filter("NOT is_closed")
    return similarity.find_similar_postings(_build_skill_baskets(data, open_roles))


def _build_skill_baskets(data: Dataset, postings: DataFrame | None = None) -> DataFrame:
    postings = data.postings("content_text") if postings is None else postings
    return tag_skills(postings, data.catalog, ["job_id", "company_slug"])
