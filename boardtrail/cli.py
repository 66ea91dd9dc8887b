"""Run the jobs from a shell or a scheduler. The exit status is 1 if the job did not succeed."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from boardtrail.plans.backfill import backfill
from boardtrail.plans.compaction import compact, export_archive
from boardtrail.plans.daily import run_daily
from boardtrail.plans.dataset import WarehouseBackedSource
from boardtrail.plans.extraction import extract
from boardtrail.plans.parity import check_replica_parity
from boardtrail.plans.quarantine import build_with_quarantine
from boardtrail.plans.retry import RetryPolicy
from boardtrail.plans.sync import Replica, get_failed_uploads_table, sync
from boardtrail.plans.warehouse import Warehouse
from boardtrail.queries.catalog import QUERIES
from boardtrail.session import build_session
from boardtrail.sources.archive import Archive
from boardtrail.sources.boards import BoardSource, HttpBoards, RecordedBoards
from boardtrail.sources.company_lists import read_lists
from boardtrail.streaming.monitoring import FetchHealth, SnapshotDelivery
from boardtrail.streaming.postings import (
    BodyStream,
    DataRoleAlerts,
    LifecycleStream,
    SightingStream,
)

_STREAMING_JOBS = {
    "sightings": (SightingStream, ["snapshots"]),
    "bodies": (BodyStream, ["snapshots"]),
    "alerts": (DataRoleAlerts, ["snapshots"]),
    "fetch-health": (FetchHealth, ["log"]),
    "lifecycle": (LifecycleStream, ["snapshots", "log"]),
    "delivery": (SnapshotDelivery, ["snapshots", "log"]),
}

_LOCATION_HELP = {
    "lists": "a JSON company list, a folder of them, or a .parquet table of list_id and list_json",
    "archive": "the root of the raw archive",
    "replica": "the folder that the archive is copied to",
    "warehouse": "the folder of the warehouse tables",
    "target": "the folder to write to",
    "data": "a folder of raw Parquet tables",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("boardtrail").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__}")
        return 0
    return (
        0 if args.run(spark or build_session(f"boardtrail {args.command}"), args) else 1
    )


def _extract(spark: SparkSession, args: Namespace) -> bool:
    """Fetch every verified board and archive the responses."""
    archive = Archive(spark, args.archive)
    return extract(
        read_lists(spark, args.lists),
        _boards(spark, args),
        archive,
        _build_retry_policy(args),
    ).succeeded


def _sync(spark: SparkSession, args: Namespace) -> bool:
    """Copy new files and changed manifests to the replica."""
    files = Archive(spark, args.archive).existing().files()
    return sync(
        files,
        _load_replica(spark, args),
        _build_retry_policy(args),
        get_failed_uploads_table(spark, args.archive),
    ).succeeded


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Build or update the warehouse and run its data quality checks."""
    archive = Archive(spark, args.archive, _read_inventory(spark, args))
    warehouse = Warehouse(spark, args.warehouse)
    if args.quarantine:
        return build_with_quarantine(archive, warehouse).succeeded
    return warehouse.refresh(archive, args.full, args.gated).succeeded


def _check_parity(spark: SparkSession, args: Namespace) -> bool:
    """Build a warehouse from the archive and one from its replica, and show the postings that differ."""
    comparison = check_replica_parity(
        Archive(spark, args.archive), Archive(spark, args.replica), args.target
    )
    differences = comparison.filter("state != 'same'")
    differences.orderBy("job_id").show(truncate=False)
    return differences.isEmpty()


def _run_daily(spark: SparkSession, args: Namespace) -> bool:
    """Extract, then sync and refresh in parallel."""
    stores = (
        Archive(spark, args.archive),
        _load_replica(spark, args),
        Warehouse(spark, args.warehouse),
    )
    result = run_daily(
        read_lists(spark, args.lists),
        _boards(spark, args),
        *stores,
        _build_retry_policy(args),
    )
    if result.changes is not None:
        result.changes.groupBy("change").count().show()
    return result.succeeded


def _backfill(spark: SparkSession, args: Namespace) -> bool:
    """Reload the dates that have late-arriving files."""
    report = backfill(
        Archive(spark, args.archive).snapshots(), Warehouse(spark, args.warehouse)
    )
    report.filter("reloaded").orderBy("dt").show()
    return True


def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact single-snapshot files into a table partitioned by date."""
    compact(Archive(spark, args.archive).existing().files(), args.target).orderBy(
        "dt"
    ).show()
    return True


def _export(spark: SparkSession, args: Namespace) -> bool:
    """Export the archive as the raw tables that named queries read."""
    export_archive(Archive(spark, args.archive), args.target)
    return True


def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job that updates a table from new archive files."""
    (job_class, inputs), archive = _STREAMING_JOBS[args.job], Archive(
        spark, args.archive
    )
    job = job_class(spark, args.target)
    unstreamed = archive.unstreamed()
    batch_sources = {"snapshots": unstreamed.snapshots, "log": unstreamed.raw_log}
    stream_readers = {"snapshots": archive.stream_snapshots, "log": archive.stream_log}
    job.absorb(*(batch_sources[name] for name in inputs))
    job.start(
        *(stream_readers[name](args.files_per_batch) for name in inputs),
        every=args.every,
    ).awaitTermination()
    return True


def _run_query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query."""
    query = QUERIES[args.name]
    options = {
        name: value for name in ("day", "terms") if (value := getattr(args, name))
    }
    if unsupported := options.keys() - signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{min(unsupported)}")
    result = query(
        spark,
        (
            WarehouseBackedSource(args.data, args.warehouse)
            if args.warehouse
            else args.data
        ),
        **options,
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return True


def _boards(spark: SparkSession, args: Namespace) -> BoardSource:
    if args.recorded:
        return RecordedBoards(spark.read.parquet(args.recorded))
    return HttpBoards(args.url, tasks=args.tasks)


def _build_retry_policy(args: Namespace) -> RetryPolicy:
    return RetryPolicy(args.attempts, args.pause)


def _load_replica(spark: SparkSession, args: Namespace) -> Replica:
    return Replica(Archive(spark, args.replica).files(), _read_inventory(spark, args))


def _read_inventory(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return spark.read.parquet(args.inventory) if args.inventory else None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="boardtrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], bool], *locations: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}",
                required=True,
                metavar="PATH",
                help=_LOCATION_HELP[location],
            )
        return subparser

    daily_cmd = add_command(
        "daily", _run_daily, "lists", "archive", "replica", "warehouse"
    )
    extract_cmd = add_command("extract", _extract, "lists", "archive")
    sync_cmd = add_command("sync", _sync, "archive", "replica")
    for subparser in (daily_cmd, extract_cmd):
        _add_fetch_options(subparser)
    for subparser in (daily_cmd, sync_cmd):
        subparser.add_argument(
            "--inventory",
            metavar="PATH",
            help="the replica's listing: Parquet with path and md5",
        )
    for subparser in (daily_cmd, extract_cmd, sync_cmd):
        subparser.add_argument("--attempts", type=int, default=RetryPolicy.attempts)
        subparser.add_argument(
            "--pause", type=float, default=RetryPolicy.pause_seconds, metavar="SECONDS"
        )

    refresh_cmd = add_command("refresh", _refresh, "archive", "warehouse")
    refresh_cmd.add_argument(
        "--inventory",
        metavar="PATH",
        help="the archive's listing of logs: Parquet with path",
    )
    refresh_cmd.add_argument(
        "--full", action="store_true", help="rebuild from the whole archive"
    )
    refresh_cmd.add_argument(
        "--gated",
        action="store_true",
        help="let a failed check stop the tables built on it",
    )
    refresh_cmd.add_argument(
        "--quarantine",
        action="store_true",
        help="rebuild, gated, without the rows at fault",
    )

    add_command("parity", _check_parity, "archive", "replica", "target")
    add_command("backfill", _backfill, "archive", "warehouse")
    add_command("compact", _compact, "archive", "target")
    add_command("export", _export, "archive", "target")

    stream_cmd = add_command("stream", _stream, "archive", "target")
    stream_cmd.add_argument("job", choices=_STREAMING_JOBS)
    stream_cmd.add_argument(
        "--every", metavar="INTERVAL", help="keep running, say every '5 minutes'"
    )
    stream_cmd.add_argument("--files-per-batch", type=int, metavar="N")

    query_cmd = add_command("query", _run_query, "data")
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument(
        "--warehouse",
        metavar="PATH",
        help="answer from this warehouse if it holds all that is needed",
    )
    query_cmd.add_argument(
        "--day",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="the day of postings_as_of",
    )
    query_cmd.add_argument(
        "--terms", nargs="+", metavar="WORD", help="the keywords of posting_search"
    )
    query_cmd.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _add_fetch_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", metavar="TEMPLATE", help="a board's address, with {slug} for its name"
    )
    source_group.add_argument(
        "--recorded", metavar="PATH", help="a Parquet table of answers to replay"
    )
    parser.add_argument(
        "--tasks",
        type=int,
        default=HttpBoards.tasks,
        help="tasks that fetch at the same time",
    )
