"""Reference readers that parse spool files one at a time with the standard library."""

import gzip
import json
import re
import zlib
from contextlib import suppress
from datetime import date, datetime

from tests.support import sql


def files(data_dir: str, pattern: str) -> dict[str, bytes]:
    rows = sql(data_dir, "FROM spool_files").to_pylist()
    return {
        row["path"]: row["content"] or b""
        for row in rows
        if re.fullmatch(pattern, row["path"], re.DOTALL)
    }


def snapshots(data_dir: str) -> list[dict]:
    """Return the ``path``, ``dt``, ``text``, ``document`` and ``jobs`` of each snapshot file.

    ``document`` is None if the file is corrupt.
    """
    records = []
    for path, content in files(data_dir, r"extracted/dt=.{10}/[^/]*\.json\.gz").items():
        payload = b""
        with suppress(OSError, EOFError, zlib.error):
            payload = gzip.decompress(content)
        document = _parse_json_object(payload)
        with suppress(ValueError):
            jobs = get_nested_field(document, "data", "jobs") or []
            dt = date.fromisoformat(path.split("/")[1].removeprefix("dt="))
            records.append(
                {
                    "path": path,
                    "dt": dt,
                    "text": payload,
                    "document": document,
                    "jobs": jobs,
                }
            )
    return records


def read_snapshot_rows(data_dir: str) -> list[dict]:
    return [
        {
            "path": snapshot["path"],
            "job_index": index,
            "dt": snapshot["dt"],
            "state": (
                "damaged"
                if snapshot["document"] is None
                else "job" if index else "empty"
            ),
            "job_id": (
                get_nested_field(job, "id")
                if type(get_nested_field(job, "id")) is int and job["id"] < 2**63
                else None
            ),
            "location_name": get_nested_field(job, "location", "name"),
        }
        | {
            name: get_nested_field(snapshot["document"], name)
            for name in ("run_id", "company")
        }
        | {name: get_nested_field(job, name) for name in ("title", "employment")}
        for snapshot in snapshots(data_dir)
        for index, job in list(enumerate(snapshot["jobs"], 1)) or [(0, None)]
    ]


def log_rows(data_dir: str) -> list[dict]:
    return [
        _parse_record(
            path, line, ("run_id", "slug", "status", "job_count", "error"), "logged_at"
        )
        for path, content in files(data_dir, r"runs/[^/]*\.jsonl").items()
        for line in content.split(b"\n")
        if line.strip()
    ]


def read_manifest_rows(data_dir: str) -> list[dict]:
    fields = (
        "run_id",
        "status",
        "expected_companies",
        "logged_companies",
        "failed_companies",
    )
    rows = [
        _parse_record(*file, fields, "completed_at")
        for file in files(data_dir, r"runs/[^/]*\.meta\.json").items()
    ]
    for row in rows:
        logged_count = row["logged_companies"]
        row["is_whole"] = (
            row["status"] == "completed"
            and logged_count is not None
            and logged_count == row["expected_companies"]
        )
    return rows


def get_nested_field(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _parse_record(
    path: str, payload: bytes, fields: tuple[str, ...], end_time_field: str
) -> dict:
    document = _parse_json_object(payload)
    timestamps = {
        "run_started_at": _parse_timestamp(get_nested_field(document, "extracted_at")),
        end_time_field: _parse_timestamp(get_nested_field(document, end_time_field)),
    }
    return (
        {"path": path, "is_damaged": document is None}
        | {name: get_nested_field(document, name) for name in fields}
        | timestamps
    )


def _parse_json_object(payload: bytes) -> dict | None:
    with suppress(ValueError):
        if isinstance(value := json.loads(payload.decode()), dict):
            return value
    return None


def _parse_timestamp(text: str | None) -> datetime | None:
    with suppress(ValueError, TypeError):
        return datetime.fromisoformat(text)
    return None
