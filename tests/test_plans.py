"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from boardtrail.operators.lifecycle import (
    build_lifecycle,
    build_observation_spans,
    exclude_preexisting_postings,
)
from boardtrail.operators.postings import (
    attach_content,
    build_postings,
    prefilter_latest_days,
)
from boardtrail.operators.staging import (
    explode_jobs,
    deduplicate_bodies,
    stage_log,
    stage_sightings,
)
from boardtrail.plans.dataset import Dataset
from boardtrail.plans.warehouse import Warehouse
from boardtrail.queries.catalog import QUERIES
from boardtrail.sources.archive import Archive
from tests.support import (
    configured,
    day,
    make_raw_df,
    job,
    make_log_record,
    make_snapshot,
    collect_sorted_tuples,
)

QUERIES_WITHOUT_BODIES = [
    "archive_log_reconciliation",
    "board_size_drops",
    "data_role_postings",
    "late_snapshot_audit",
    "location_demand",
    "posting_events",
    "posting_field_changes",
    "posting_survival",
    "postings_as_of",
]
QUERIES_WITH_TEXT = [
    "body_line_changes",
    "company_stacks",
    "experience_demand",
    "salary_ranges",
    "stub_postings",
]
# A second scan fetches the few bodies whose text is needed.
BODY_SCAN_COUNTS = {
    "hiring_rollup": 1,
    "quality_check_suite": 1,
    "skill_demand_weekly": 2,
    "stage_job_content": 2,
    "time_to_close": 1,
    "warehouse_quarantine_build": 1,
}


def get_plan_nodes(df) -> list[str]:
    settings = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with configured(df.sparkSession, settings), redirect_stdout(
        StringIO()
    ) as explain_output:
        df.explain("formatted")
    return re.split(r"\n\(\d+\) ", explain_output.getvalue())[1:]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the plan nodes of every DataFrame written as Parquet during a test."""
    nodes = []
    original_write = DataFrameWriter.parquet
    lock = Lock()

    def record_and_write(writer, *args, **options):
        with lock:
            nodes.extend(get_plan_nodes(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return nodes


def find_matching_operators(nodes: list[str], substring: str) -> list[str]:
    return [node.split()[0] for node in nodes if substring in node]


def assert_distributed(nodes: list[str]) -> None:
    for bottleneck in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert not find_matching_operators(nodes, bottleneck)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_BODIES)
def test_prunes_unused_content_column(spark, sample_dir, name):
    nodes = get_plan_nodes(QUERIES[name](spark, sample_dir))
    assert find_matching_operators(nodes, "id:bigint") and not find_matching_operators(
        nodes, "content:string"
    )
    assert_distributed(nodes)


@pytest.mark.parametrize("name", QUERIES_WITH_TEXT)
def test_cleans_text_once_and_avoids_hashing_in_filters(spark, sample_dir, name):
    nodes = get_plan_nodes(QUERIES[name](spark, sample_dir))
    assert "".join(nodes).count("blockquote") == 1
    assert "Filter" not in find_matching_operators(nodes, "md5(")
    assert_distributed(nodes)


@pytest.mark.parametrize(("name", "body_scans"), BODY_SCAN_COUNTS.items())
def test_excludes_content_from_windows_and_shuffle_keys(
    spark, awkward_dir, written_plans, name, body_scans
):
    nodes = get_plan_nodes(QUERIES[name](spark, awkward_dir)) + written_plans
    assert (
        len(
            [
                node
                for node in nodes
                if "board_snapshots" in node and "content:string" in node
            ]
        )
        == body_scans
    )
    assert not {"Window", "WindowGroupLimit"} & set(
        find_matching_operators(nodes, " content#")
    )
    assert not re.search(r"hashpartitioning\([^\n]*\bcontent#", "".join(nodes))


def test_refresh_parses_and_hashes_archive_once(spark, tmp_path, written_plans):
    archive = Archive(spark, str(tmp_path / "archive"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for day_num in (1, 2):
        archive.add_snapshots(
            make_raw_df(
                spark,
                "board_snapshots",
                [make_snapshot(day_num, "acme", [job(1), job(day_num + 1)])],
            )
        )
        written_plans.clear()
        warehouse.refresh(archive)
        assert (
            len(find_matching_operators(written_plans, "Scan json"))
            == len(find_matching_operators(written_plans, "md5("))
            == 1
        )
        assert not re.search(
            r"hashpartitioning\([^\n]*\bcontent#", "".join(written_plans)
        )


def test_html_to_text_does_not_shuffle(spark, sample_dir):
    assert not find_matching_operators(
        get_plan_nodes(QUERIES["html_to_text"](spark, sample_dir)), "Exchange"
    )


def test_latest_sighting_uses_partial_window_group_limit(spark, sample_dir):
    assert "WindowGroupLimit" in find_matching_operators(
        get_plan_nodes(Dataset(spark, sample_dir).postings("title")), "Partial"
    )


def test_prefilters_sightings_to_latest_days_before_ranking(spark):
    history = [
        make_snapshot(day_num, "acme", [job(1, title=f"Day {day_num}"), job(None)])
        for day_num in range(1, 9)
    ]
    jobs_df = explode_jobs(
        make_raw_df(
            spark,
            "board_snapshots",
            [*history, make_snapshot(9, "sister", [job(1), job(2)])],
        )
    )
    sightings_df = stage_sightings(jobs_df)
    assert collect_sorted_tuples(
        prefilter_latest_days(sightings_df), "job_id", "dt"
    ) == [(1, day(8)), (2, day(9))]
    postings_df = build_postings(
        sightings_df, build_observation_spans(sightings_df), deduplicate_bodies(jobs_df)
    )
    assert collect_sorted_tuples(postings_df, "job_id", "title") == [
        (1, "Day 8"),
        (2, "Data Engineer"),
    ]
    assert "Filter" in find_matching_operators(get_plan_nodes(postings_df), "_bits")


def test_salted_boards_are_never_broadcast(spark):
    history = [
        make_snapshot(1, "acme", [job(1)]),
        make_snapshot(2, "acme", [job(2), job(3)]),
        make_snapshot(3, "acme", [job(3)]),
    ]
    snapshots_df = make_raw_df(spark, "board_snapshots", history)
    lifecycle_df = build_lifecycle(
        explode_jobs(snapshots_df),
        stage_log(make_raw_df(spark, "run_log", [make_log_record(3, "acme")])),
    )
    new_postings_df = exclude_preexisting_postings(lifecycle_df, snapshots_df)
    assert {row.job_id: row.is_closed for row in new_postings_df.collect()} == {
        2: True,
        3: False,
    }
    assert not find_matching_operators(
        get_plan_nodes(new_postings_df), "BroadcastExchange"
    )


def test_skewed_content_hash_triggers_aqe_skew_join(spark):
    postings_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 > 0, 0, id)) AS content_hash"
    )
    bodies_df = postings_df.groupBy("content_hash").agg(F.min("id").alias("content"))
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, low_skew_thresholds):
        joined_df = attach_content(postings_df, bodies_df).agg(
            count("content"), F.max("id")
        )
        assert tuple(joined_df.collect()[0]) == (200_000, 199_999)
        assert find_matching_operators(get_plan_nodes(joined_df), "skew=true")
