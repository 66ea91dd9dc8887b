"""Skill demand reports: weekly trends, company rankings, co-occurrence and catalogue hierarchy rollups.

A *basket* is a posting with the sorted ``skill_ids`` that ``tag_skills`` found in it. Window functions here
run over per-skill counts, so their partition sizes are bounded by the size of the catalogue.
"""

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from boardtrail.functions.instants import week_start
from boardtrail.operators.graphs import find_ancestors
from boardtrail.operators.postings import filter_data_roles
from boardtrail.operators.relational import first_per_key, salted_join, top_per_key
from boardtrail.operators.sets import count_co_occurrences
from boardtrail.operators.skills import tag_skills, with_skill_names
from boardtrail.session import checkpoint, run_concurrently


def count_weekly_uses(jobs: DataFrame) -> DataFrame:
    """Count data-role postings per content hash, week and role as ``uses``, from each posting's latest row that week.

    Aggregating by content hash means that each text is cleaned and searched only once.
    """
    with_week = jobs.filter("job_id IS NOT NULL").withColumn(
        "week_start", week_start("dt")
    )
    latest_first = [
        desc(name)
        for name in ("dt", "extracted_at", "run_id", "company_slug", "job_index")
    ]
    data_roles = filter_data_roles(
        first_per_key(with_week, ["job_id", "week_start"], latest_first)
    )
    counts = data_roles.groupBy("content_hash", "week_start", "job_role").agg(
        count("*").alias("weight")
    )
    weekly_count = struct("week_start", "job_role", "weight")
    return counts.groupBy("content_hash").agg(
        sort_array(collect_list(weekly_count)).alias("uses")
    )


def compute_weekly_demand(weekly_uses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each skill's share of postings per week and role, from ``count_weekly_uses`` rows with their text."""
    baskets = tag_skills(weekly_uses, catalog, ["content_hash", "uses"]).select(
        inline("uses"), "skill_ids"
    )
    shares = _compute_skill_shares(baskets, ["week_start", "job_role"], col("weight"))
    return with_skill_names(
        shares.withColumnRenamed("all_postings", "role_postings"), catalog
    )


def rank_rising_skills(demand: DataFrame, top: int = 10) -> DataFrame:
    """Rank each role's ``top`` skills by share gain from the first to the last week of ``compute_weekly_demand``."""
    role_window = Window.partitionBy("job_role")
    week = struct("week_start", "role_postings")
    with_bounds = demand.withColumns(
        {"first": F.min(week).over(role_window), "last": F.max(week).over(role_window)}
    )

    def sum_week_postings(bound: str) -> Column:
        return F.sum(
            when(
                col("week_start") == col(f"{bound}.week_start"), col("postings")
            ).otherwise(0)
        )

    skill_counts = with_bounds.groupBy(
        "job_role", "skill_id", "skill_name", "first", "last"
    ).agg(
        sum_week_postings("first").alias("first_postings"),
        sum_week_postings("last").alias("last_postings"),
    )
    # Gains within a role share a denominator, so ranking by the integer numerator avoids rounding errors.
    numerator = expr(
        "last_postings * first.role_postings - first_postings * last.role_postings"
    )
    rising_skills = skill_counts.withColumn("numerator", numerator).filter(
        "numerator > 0"
    )
    ranked = top_per_key(
        rising_skills,
        ["job_role"],
        [desc("numerator"), asc("skill_id")],
        top,
        "gain_rank",
    )
    shares = [
        expr(f"{bound}_postings / {bound}.role_postings AS {bound}_share")
        for bound in ("first", "last")
    ]
    report = ranked.select("job_role", "gain_rank", "skill_id", "skill_name", *shares)
    return report.withColumn("gain", col("last_share") - col("first_share"))


def company_stacks(baskets: DataFrame, catalog: DataFrame, top: int = 5) -> DataFrame:
    """Rank each company's ``top`` skills, with the share of all its postings that mention them."""
    shares = _compute_skill_shares(baskets, ["company_slug"], lit(1))
    ranked = top_per_key(
        shares, ["company_slug"], [desc("postings"), asc("skill_id")], top, "skill_rank"
    )
    return with_skill_names(
        ranked.select("company_slug", "skill_rank", "skill_id", "postings", "share"),
        catalog,
    )


def compute_skill_pairs(baskets: DataFrame, min_co_occurrences: int = 2) -> DataFrame:
    """Return co-occurring skill pairs, with lift and Jaccard index over the postings that mention any skill."""
    skill_sets = checkpoint(baskets.select("skill_ids").filter(size("skill_ids") > 0))
    counts = count_co_occurrences(skill_sets, "skill_ids").toDF(
        "skill_a", "skill_b", "together"
    )
    # A skill's marginal count equals its self-pair count, which is the maximum over all its pairs.
    marginals = {
        f"postings_{side}": F.max("together").over(Window.partitionBy(f"skill_{side}"))
        for side in "ab"
    }
    pairs = (
        counts.withColumns(marginals)
        .filter("skill_a < skill_b")
        .filter(col("together") >= min_co_occurrences)
    )
    n_ab, n_a, n_b = (
        col(name).cast("double") for name in ("together", "postings_a", "postings_b")
    )
    return pairs.withColumns(
        {
            "lift": n_ab * skill_sets.count() / (n_a * n_b),
            "jaccard": n_ab / (n_a + n_b - n_ab),
        }
    )


def mine_frequent_skill_sets(
    baskets: DataFrame, min_percent: int = 2, min_postings: int = 2
) -> DataFrame:
    """Find all itemsets of two or more skills whose support meets both ``min_percent`` and ``min_postings``."""
    skill_sets = checkpoint(baskets.select("skill_ids"))
    total = max(skill_sets.count(), 1)
    min_count = max(min_postings, -(-total * min_percent // 100))
    # FP-growth converts fractional support to a count by rounding up. Subtracting 0.5 keeps that count exact.
    itemsets = (
        FPGrowth(itemsCol="skill_ids", minSupport=min((min_count - 0.5) / total, 1.0))
        .fit(skill_sets)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        concat_ws(",", sort_array("items").cast("array<string>")).alias("skill_ids"),
        size("items").alias("bundle_size"),
        col("freq").alias("postings"),
        (col("freq") / total).alias("support"),
    )


def build_tree_rollup(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the postings that mention each catalogue entry, both directly and including its descendants."""
    ancestor_pairs, skill_sets = run_concurrently(
        baskets.sparkSession,
        lambda: find_ancestors(
            catalog.selectExpr("skill_id AS node", "parent_id AS parent")
        ),
        lambda: checkpoint(baskets.select("job_id", "skill_ids")),
    )
    ancestors_by_node = ancestor_pairs.groupBy("node").agg(
        collect_list("ancestor").alias("ancestors")
    )
    skills = skill_sets.select("job_id", explode("skill_ids").alias("node"))
    mentions = salted_join(
        skills, ancestors_by_node, ["node"], spread_by="job_id", how="inner"
    )
    demand = (
        mentions.withColumn("skill_id", explode("ancestors"))
        .groupBy("skill_id")
        .agg(
            count_if(col("node") == col("skill_id")).alias("direct_postings"),
            count_distinct("job_id").alias("total_postings"),
        )
    )
    subtree_sizes = ancestor_pairs.groupBy(col("ancestor").alias("skill_id")).agg(
        count("*").alias("family_size")
    )
    return with_skill_names(
        subtree_sizes.join(demand, "skill_id", "left").fillna(0), catalog
    )


def _compute_skill_shares(
    baskets: DataFrame, group_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``postings`` per group and skill, the group total ``all_postings``, and their ratio ``share``."""
    # Append a null sentinel skill to every basket so that its count gives the group total.
    mentions = baskets.withColumn("skill_id", explode(array_append("skill_ids", None)))
    counts = mentions.groupBy(*group_cols, "skill_id").agg(
        F.sum(weight).alias("postings")
    )
    with_totals = counts.withColumn(
        "all_postings", F.max("postings").over(Window.partitionBy(*group_cols))
    )
    return with_totals.filter("skill_id IS NOT NULL").withColumn(
        "share", col("postings") / col("all_postings")
    )
