"""Tests that a posting closes only when missing from a successful fetch, in batch builds and incremental merges."""

from random import Random

import pytest

from boardtrail.operators.lifecycle import build_lifecycle
from boardtrail.operators.staging import explode_jobs, stage_log
from boardtrail.plans.lifecycle_store import LifecycleStore
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    make_raw_df,
    job,
    make_log_record,
    collect_records,
    make_snapshot,
    run_sql_statement,
    collect_sorted_tuples,
)

# Case name -> (fetch statuses on days 1 to 3, days the posting was seen, expected is_closed).
CASES = {
    "still listed": (["ok", "ok", "ok"], [1, 2, 3], False),
    "withdrawn": (["ok", "ok", "ok"], [1, 2], True),
    "outage": (["ok", "failed", "failed"], [1], False),
    "gone after an outage": (["ok", "failed", "ok"], [1], True),
    "board emptied": (["ok", "ok_empty", "failed"], [1], True),
    "relisted": (["ok", "ok", "ok"], [1, 3], False),
    "dropped from the list": (["ok"], [1], False),
    "unknown statuses": (["ok", "OK", None], [1], False),
}


def stage_inputs(spark, snapshots, log_records):
    return explode_jobs(make_raw_df(spark, "board_snapshots", snapshots)), stage_log(
        make_raw_df(spark, "run_log", log_records)
    )


def test_posting_closes_only_when_missing_from_successful_fetch(spark):
    snapshots, log_records = [], []
    for job_id, (board, (statuses, seen_days, _)) in enumerate(CASES.items()):
        snapshots += [
            make_snapshot(day_number, board, [job(job_id)]) for day_number in seen_days
        ]
        log_records += [
            make_log_record(day_number, board, status)
            for day_number, status in enumerate(statuses, 1)
        ]
    is_closed_by_board = dict(
        collect_sorted_tuples(
            build_lifecycle(*stage_inputs(spark, snapshots, log_records)),
            "company_slug",
            "is_closed",
        )
    )
    assert is_closed_by_board == {
        board: expected for board, (_, _, expected) in CASES.items()
    }


@pytest.mark.parametrize(
    ("started", "closed"),
    [("2025-03-03T23:30:00Z", False), ("2025-03-03T23:30:00-05:00", True)],
)
def test_second_run_closes_posting_only_on_later_utc_date(spark, started, closed):
    log_records = [
        make_log_record(1, "acme"),
        make_log_record(1, "acme", "ok_empty", run="second", extracted_at=started),
    ]
    lifecycle_df = build_lifecycle(
        *stage_inputs(spark, [make_snapshot(1, "acme", [job(1)])], log_records)
    )
    assert collect_sorted_tuples(lifecycle_df, "is_closed") == [(closed,)]


def test_merge_reports_changes_and_skips_unaffected_partitions(spark, tmp_path):
    store = LifecycleStore(spark, str(tmp_path))
    store.merge(
        *stage_inputs(
            spark,
            [
                make_snapshot(2, "idle", [job(1)]),
                make_snapshot(9, "acme", [job(2), job(3)]),
            ],
            [],
        )
    )
    original_files = set(tmp_path.glob(f"postings/cohort={day(1)}/*.parquet"))

    batch = stage_inputs(
        spark,
        [make_snapshot(1, "zeta", [job(2)]), make_snapshot(10, "acme", [job(4)])],
        [make_log_record(10, "acme")],
    )
    changes_df = store.merge(*batch)
    assert collect_sorted_tuples(store.annotated(changes_df)) == [
        (1, "idle", day(2), day(2), False, "unchanged"),
        (2, "acme", day(1), day(9), True, "updated"),
        (3, "acme", day(9), day(9), True, "updated"),
        (4, "acme", day(10), day(10), False, "inserted"),
    ]
    assert (
        original_files
        and set(tmp_path.glob(f"postings/cohort={day(1)}/*.parquet")) == original_files
    )
    assert store.merge(*batch).isEmpty()


def test_out_of_order_merges_match_full_build(spark, tmp_path, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    store = LifecycleStore(spark, str(tmp_path))
    snapshots = sorted(tables["board_snapshots"], key=lambda row: row["dt"])
    batches = [
        snapshots[i * len(snapshots) // 3 : (i + 1) * len(snapshots) // 3]
        for i in range(3)
    ]
    Random(0).shuffle(batches)
    for i, batch in enumerate(batches):
        store.merge(*stage_inputs(spark, batch, tables["run_log"][i::3]))
    assert_same_rows(
        collect_records(store.read()), run_sql_statement(awkward_dir, "job_lifecycle")
    )
