"""Tests that raw file readers and reports match a file-by-file reference implementation in plain Python."""

import gzip
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from boardtrail.plans.compaction import compact
from boardtrail.queries.archive import compact_archive, schema_drift_report
from boardtrail.sources import raw_files
from boardtrail.sources.archive import Archive
from boardtrail.sources.file_io import Store
from boardtrail.sources.files import FileTable
from tests import spool
from tests.support import (
    assert_same_rows,
    day,
    make_raw_df,
    collect_records,
    make_snapshot,
    serialize_snapshot,
    collect_sorted_tuples,
    write_files,
)

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


@pytest.fixture(scope="module")
def archive(spark, data_dir, tmp_path_factory):
    spool_dir = tmp_path_factory.mktemp("spool")
    write_files(spool_dir, spool.files(data_dir, ".*"))
    return Archive(spark, str(spool_dir))


def test_snapshot_inventory_matches_reference(archive, data_dir):
    inventory_df = raw_files.build_snapshot_inventory(archive.snapshot_files())
    assert_same_rows(collect_records(inventory_df), spool.read_snapshot_rows(data_dir))


def test_log_inventory_matches_reference(archive, data_dir):
    assert_same_rows(
        collect_records(raw_files.build_log_inventory(archive.log_lines())),
        spool.log_rows(data_dir),
    )


def test_manifest_inventory_matches_reference(archive, data_dir):
    assert_same_rows(
        collect_records(raw_files.build_manifest_inventory(archive.manifest_files())),
        spool.read_manifest_rows(data_dir),
    )


def test_compaction_is_idempotent_and_preserves_raw_json(
    spark, archive, data_dir, tmp_path
):
    assert collect_sorted_tuples(
        compact(archive.files(), str(tmp_path))
    ) == collect_sorted_tuples(compact(archive.files(), str(tmp_path)))
    files = spool.snapshots(data_dir)
    valid_files = [
        (file["path"], file["text"].decode())
        for file in files
        if file["document"] is not None
    ]
    assert sorted(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/snapshots"), "path", "json"
        )
    ) == sorted(valid_files)


def test_late_file_does_not_overwrite_compacted_snapshots(spark, tmp_path):
    for name in ("early", "late"):
        file = {
            "path": f"extracted/dt={day(1)}/{name}.json.gz",
            "content": serialize_snapshot(make_snapshot(1, name, [])),
        }
        report_df = compact(
            FileTable(make_raw_df(spark, "spool_files", [file])), str(tmp_path)
        )
    assert collect_sorted_tuples(report_df, "dt", "snapshots") == [(day(1), 2)]


def test_compaction_report_matches_reference(spark, data_dir):
    counts_by_date = defaultdict(
        lambda: Counter(snapshots=0, json_bytes=0, sightings=0, damaged_files=0)
    )
    for file in spool.snapshots(data_dir):
        if file["document"] is None:
            counts_by_date[file["dt"]].update(damaged_files=1)
        else:
            counts_by_date[file["dt"]].update(
                snapshots=1, json_bytes=len(file["text"]), sightings=len(file["jobs"])
            )
    assert_same_rows(
        collect_records(compact_archive(spark, data_dir)),
        [{"dt": dt, **counts} for dt, counts in counts_by_date.items()],
    )


def test_schema_drift_report_matches_reference(spark, data_dir):
    job_counts = Counter()
    field_paths = defaultdict(list)
    first_seen = {}
    for file in sorted(spool.snapshots(data_dir), key=lambda file: file["dt"]):
        for job in filter(lambda job: isinstance(job, dict), file["jobs"]):
            job_counts[file["dt"]] += 1
            for name, value in job.items():
                field_paths[
                    file["dt"], name, JSON_TYPES.get(type(value), "null")
                ].append(file["path"])
                first_seen.setdefault(name, file["dt"])
    expected = [
        {
            "dt": dt,
            "field_name": name,
            "json_type": json_type,
            "jobs": len(paths),
            "files": len(set(paths)),
        }
        | {
            "share": len(paths) / job_counts[dt],
            "is_new": first_seen[name] == dt > min(job_counts),
        }
        for (dt, name, json_type), paths in field_paths.items()
    ]
    assert_same_rows(collect_records(schema_drift_report(spark, data_dir)), expected)


def test_reads_hidden_log_files_and_does_not_coerce_counts(spark, tmp_path):
    counts = {"_x": "7.9", ".x": "true", "x": "7", "y": '"7"'}
    files = {
        f"runs/{name}.jsonl": f'{{"job_count": {count}}}'.encode()
        for name, count in counts.items()
    }
    manifest = (
        b'{"status": "completed", "expected_companies": true, "logged_companies": 1.9}'
    )
    write_files(tmp_path, files | {"runs/_x.meta.json": manifest})
    archive = Archive(spark, str(tmp_path))
    lines = collect_sorted_tuples(
        archive.log_lines(), "path", "is_damaged", "job_count"
    )
    assert lines == [
        (path, False, 7 if path == "runs/x.jsonl" else None) for path in sorted(files)
    ]
    assert archive.unstreamed().raw_log.count() == 2
    manifests_df = raw_files.build_manifest_inventory(archive.manifest_files())
    assert collect_sorted_tuples(
        manifests_df, "expected_companies", "logged_companies", "is_whole"
    ) == [(None, None, False)]


def test_reads_large_log_from_inventory_in_blocks(spark, tmp_path):
    log = "\n".join(
        f'{{"slug": "{"é" * 40}", "job_count": {i}}}' for i in range(30_000)
    )
    write_files(
        tmp_path, {"runs/long.jsonl": log.encode(), "runs/unlisted.jsonl": b"{}"}
    )
    inventory_df = make_raw_df(
        spark,
        "bucket_objects",
        [{"path": "runs/long.jsonl"}, {"path": "runs/gone.jsonl"}],
    )
    lines = collect_sorted_tuples(
        Archive(spark, str(tmp_path), inventory_df).log_lines(), "slug", "job_count"
    )
    assert sorted(lines) == [("é" * 40, i) for i in range(30_000)]


def test_decompresses_file_batch_in_small_chunks():
    texts = [f"{i:03}" * 100_000 for i in range(41)]
    # The corrupt payloads are synthetic test data.
    payloads = [
        *(gzip.compress(text.encode()) for text in texts),
        b"no gzip",
        b"",
        None,
    ]
    chunks = list(raw_files._gunzip.func(iter([pa.array(payloads)])))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == [
        *texts,
        None,
        None,
        None,
    ]
    assert max(chunk.nbytes for chunk in chunks) < 2_000_000


def test_walks_large_directory_with_bounded_memory(tmp_path):
    paths = [f"day/board/{i}.json.gz" for i in range(5000)]
    write_files(tmp_path, dict.fromkeys(paths, b""))
    store = Store(f"file:{tmp_path}")
    assert sorted(store.walk("day")) == sorted(["day", "day/board", *paths])
    tracemalloc.start()
    try:
        assert sum(1 for _ in store.walk("day")) == 5002
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 200_000
