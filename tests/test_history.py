"""Tests for history queries on six days of data from one board, with hand-computed expected values.

==========  ===  ===  ======  =====  ===  ===
day         1    2    3       4      5    6
==========  ===  ===  ======  =====  ===  ===
fetch       ok   ok   failed  empty  ok   ok
posting 1   A    B                   A    A
posting 2        X
posting 3                            X
posting 4                                 X
==========  ===  ===  ======  =====  ===  ===
"""

import pytest

from boardtrail.operators.postings import get_latest_sightings
from boardtrail.operators.staging import explode_jobs
from boardtrail.queries import history
from tests.support import (
    day,
    make_raw_df,
    job,
    make_log_record,
    make_snapshot,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def board(tmp_path_factory):
    jobs_by_day = {
        1: [job(1, "A")],
        2: [job(1, "B"), job(2, "X")],
        5: [job(1, "A"), job(3, " x")],
        6: [job(1, "A"), job(4, "X"), job(None)],
    }
    statuses = ["ok", "ok", "failed", "ok_empty", "ok", "ok"]
    return write_tables(
        tmp_path_factory.mktemp("board"),
        board_snapshots=[
            make_snapshot(day_number, "acme", jobs)
            for day_number, jobs in jobs_by_day.items()
        ]
        * 2,
        run_log=[
            make_log_record(day_number, "acme", status)
            for day_number, status in enumerate(statuses, 1)
        ],
    )


def test_posting_events_skip_outage_day(spark, board):
    events = collect_sorted_tuples(
        history.posting_events(spark, board)
        .filter("job_id = 1")
        .drop("company_slug", "job_id")
    )
    assert events == [
        (day(1), "opened", None),
        (day(4), "closed", 3),
        (day(5), "reopened", 1),
    ]


def test_daily_open_count_is_forward_filled_during_outage(spark, board):
    assert collect_sorted_tuples(
        history.open_postings_daily(spark, board).drop("company_slug")
    ) == [
        (day(1), 1, 1, 0, False),
        (day(2), 2, 1, 0, False),
        (day(3), 2, 0, 0, True),
        (day(4), 0, 0, 2, False),
        (day(5), 2, 2, 0, False),
        (day(6), 2, 1, 1, False),
    ]


def test_reverted_edit_creates_new_version(spark, board):
    versions_df = history.posting_versions(spark, board).filter("job_id = 1")
    assert collect_sorted_tuples(
        versions_df, "version_number", "title", "valid_from", "valid_to", "days_seen"
    ) == [
        (1, "A", day(1), day(2), 1),
        (2, "B", day(2), day(5), 1),
        (3, "A", day(5), None, 2),
    ]


def test_closure_date_is_first_successful_fetch_after_last_seen(spark, board):
    evidence = collect_sorted_tuples(
        history.closure_evidence(spark, board).drop("company_slug", "last_seen")
    )
    assert evidence == [(2, day(4), 3, True, False), (3, day(6), 1, True, False)]


def test_point_in_time_query_excludes_later_runs(spark, board):
    state = collect_sorted_tuples(
        history.postings_as_of(spark, board, day(3)), "job_id", "title", "is_closed"
    )
    assert state == [(1, "B", False), (2, "X", False)]


def test_repost_chains_resolve_to_original_posting(spark, board):
    chains = collect_sorted_tuples(history.repost_chains(spark, board))
    assert chains == [
        (1, None, 1, 0, 6),
        (2, None, 2, 0, 1),
        (3, 2, 2, 1, 4),
        (4, 3, 2, 2, 5),
    ]


def test_latest_sighting_comes_from_board_with_min_slug(spark):
    snapshots = [
        make_snapshot(1, "acme", [job(1, "earlier run")], run="z", hour=5),
        make_snapshot(
            1, "acme", [job(1, "first in the list"), job(1, "latest")], run="a"
        ),
        make_snapshot(2, "zeta", [job(1, "another board")]),
        make_snapshot(2, None, [job(1, "no board")]),
    ]
    latest_df = get_latest_sightings(
        explode_jobs(make_raw_df(spark, "board_snapshots", snapshots))
    )
    assert collect_sorted_tuples(latest_df, "title") == [("latest",)]
