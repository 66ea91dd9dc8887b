"""Tests that approximate queries stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from boardtrail.queries import predictions
from boardtrail.queries.skills import similar_open_roles
from boardtrail.reports.similarity import find_similar_postings
from boardtrail.reports.sketches import (
    daily_sketches,
    estimate_distinct_postings,
    estimate_frequent_titles,
)
from tests.support import collect_records, run_sql_statement, collect_sorted_tuples


def load_rows_with_job_id(data_dir):
    return [
        row
        for row in run_sql_statement(data_dir, "stage_job_snapshots")
        if row["job_id"] is not None
    ]


def test_distinct_postings(spark, data_dir):
    snapshot_rows = load_rows_with_job_id(data_dir)
    job_ids_by_period = defaultdict(set)
    first_day = min(row["dt"] for row in snapshot_rows)
    for row in snapshot_rows:
        for period in (
            ("day", row["dt"]),
            ("week", row["dt"] - timedelta(row["dt"].weekday())),
            ("all", first_day),
        ):
            job_ids_by_period[period].add(row["job_id"])
    estimates = collect_sorted_tuples(
        predictions.approx_distinct_postings(spark, data_dir)
    )
    assert sorted(row[:2] for row in estimates) == sorted(job_ids_by_period)
    assert all(
        count == pytest.approx(len(job_ids_by_period[grain, start]), rel=0.05, abs=2)
        for grain, start, count in estimates
    )


def test_age_percentiles(spark, data_dir):
    ages_by_date = defaultdict(dict)
    for row in load_rows_with_job_id(data_dir):
        if row["first_published"]:
            age = (row["dt"] - row["first_published"].date()).days
            ages_by_date[row["dt"]][row["job_id"]] = max(
                age, ages_by_date[row["dt"]].get(row["job_id"], age)
            )
    estimates = collect_sorted_tuples(predictions.approx_posting_age(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(
        (dt, len(age_by_job_id)) for dt, age_by_job_id in ages_by_date.items()
    )
    for dt, count, *percentiles in estimates:
        sorted_ages = sorted(ages_by_date[dt].values())
        rank_tolerance = 0.01 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in sorted_ages
            assert (
                bisect_left(sorted_ages, value) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(sorted_ages, value) + rank_tolerance
            )


def test_frequent_titles(spark, data_dir):
    normalized_titles = {
        row["title"]: row["normal_title"]
        for row in run_sql_statement(data_dir, "titles")
    }
    posting_days = {
        (row["job_id"], row["dt"], normalized_titles[row["title"]])
        for row in load_rows_with_job_id(data_dir)
    }
    exact_counts = Counter(title for _, _, title in posting_days if title)
    estimates = dict(
        collect_sorted_tuples(predictions.approx_frequent_titles(spark, data_dir))
    )
    total = exact_counts.total()
    assert {
        title for title, count in exact_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    for title, estimate in estimates.items():
        assert (
            exact_counts[title] >= 0.005 * total
            and abs(estimate - exact_counts[title]) <= 0.0025 * total
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    # Of 400,000 postings, 1 percent share one title and 0.4 percent another. All other titles are unique.
    title_expr = "CASE WHEN id % 100 = 0 THEN 'Common' WHEN id % 250 = 1 THEN 'Rare' ELSE string(id) END AS title"
    snapshots_df = spark.range(400_000).selectExpr(
        "id AS job_id", "DATE '2025-03-03' + int(id % 2) AS dt", title_expr
    )
    assert collect_sorted_tuples(estimate_frequent_titles(snapshots_df)) == [
        ("common", pytest.approx(4_000, abs=1_000))
    ]
    estimates = dict(
        collect_sorted_tuples(
            estimate_distinct_postings(daily_sketches(snapshots_df)),
            "grain",
            "postings_estimate",
        )
    )
    assert estimates == pytest.approx(
        {"day": 200_000, "week": 400_000, "all": 400_000}, rel=0.05
    )


def check_similarity_recall(matches_df, postings: dict[int, tuple[str, set]]) -> float:
    """Validate the matches and return their total Jaccard similarity as a fraction of the brute-force top-5 total."""
    job_ids = list(postings)
    all_skills = sorted(set().union(*(skills for _, skills in postings.values())))
    skill_matrix = np.array(
        [[skill in skills for skill in all_skills] for _, skills in postings.values()],
        dtype=float,
    )
    companies = np.array([company for company, _ in postings.values()])
    set_sizes = skill_matrix.sum(1)
    intersection_sizes = skill_matrix @ skill_matrix.T
    exact_similarity = (
        intersection_sizes
        / np.maximum(set_sizes[:, None] + set_sizes - intersection_sizes, 1)
        * (companies[:, None] != companies)
    )

    matches_by_job_id = defaultdict(list)
    index_by_job_id = {job_id: index for index, job_id in enumerate(job_ids)}
    for match in sorted(
        collect_records(matches_df), key=lambda match: match["match_rank"]
    ):
        assert (
            match["similarity"]
            == exact_similarity[
                index_by_job_id[match["job_id"]],
                index_by_job_id[match["similar_job_id"]],
            ]
            > 0
        )
        matches_by_job_id[match["job_id"]].append(
            (-match["similarity"], match["similar_job_id"])
        )
        assert match["match_rank"] == len(matches_by_job_id[match["job_id"]])
    for job_id, index in index_by_job_id.items():
        assert matches_by_job_id[job_id] == sorted(set(matches_by_job_id[job_id]))
        assert len(matches_by_job_id[job_id]) == min(
            5, np.count_nonzero(exact_similarity[index])
        )
    return (
        -sum(
            neg_similarity
            for ranked_matches in matches_by_job_id.values()
            for neg_similarity, _ in ranked_matches
        )
        / np.sort(exact_similarity)[:, -5:].sum()
    )


def test_similar_open_roles(spark, data_dir):
    roles = run_sql_statement(data_dir, "data_role_postings")
    postings = {
        row["job_id"]: (row["company_slug"], set())
        for row in roles
        if not row["is_closed"]
    }
    for row in run_sql_statement(data_dir, "posting_skills"):
        if row["job_id"] in postings:
            postings[row["job_id"]][1].add(row["skill_id"])
    assert check_similarity_recall(similar_open_roles(spark, data_dir), postings) >= 0.9


def test_similar_postings_with_small_blocks_company_skew_and_duplicate_skill_sets(
    spark,
):
    rng = Random(3)
    weights = [1 / rank for rank in range(1, 61)]
    postings = {}
    for job_id in range(3_000):
        company = rng.choice(["hot", f"c{job_id % 90}", f"c{job_id % 70}"])
        postings[job_id] = company, set(rng.choices(range(60), weights, k=job_id % 9))
    postings |= {job_id: ("copier", {0, 1, 59}) for job_id in range(3_000, 4_500)} | {
        9_999: ("alone", {77})
    }
    rows = [
        (job_id, company, sorted(skills))
        for job_id, (company, skills) in postings.items()
    ]
    postings_df = spark.createDataFrame(
        rows, "job_id bigint, company_slug string, skill_ids array<bigint>"
    )
    assert (
        check_similarity_recall(
            find_similar_postings(postings_df, block_size=64), postings
        )
        >= 0.95
    )
