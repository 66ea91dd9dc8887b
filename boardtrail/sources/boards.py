"""Sources of job board responses: live HTTP requests or replayed recordings."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_add, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardtrail.session import new_work_folder
from boardtrail.sources import folders
from boardtrail.sources.file_io import Store

TIMEOUT_MS = 10_000

_RESPONSE_SCHEMA = (
    "status_code int, elapsed_ms int, body string, fetched_at timestamp, problem string"
)
_REQUEST_KEY = ["run_id", "slug"]
_RESPONSES_PER_FILE = 512


class BoardSource(Protocol):
    """Interface for fetching job board responses."""

    timeout_ms: int

    def fetch(self, requests: DataFrame) -> Iterator[DataFrame]:
        """Yield one or more batches of completed requests. Each request appears in exactly one batch.

        Adds the columns ``status_code``, ``elapsed_ms``, ``body``, ``fetched_at`` and ``problem``. A request that
        gets no response keeps its row, with a null status and the error message in ``problem``.
        """


@dataclass(frozen=True)
class RecordedBoards:
    """Replays ``responses``, which holds at most one response per ``list_id``, ``slug`` and ``attempt``."""

    responses: DataFrame
    timeout_ms: int = TIMEOUT_MS

    def fetch(self, requests: DataFrame) -> Iterator[DataFrame]:
        elapsed_ms = coalesce("elapsed_ms", lit(0))
        yield requests.join(
            self.responses, ["list_id", "slug", "attempt"], "left"
        ).withColumns(
            {
                "fetched_at": timestamp_add("MILLISECOND", elapsed_ms, "started_at"),
                "problem": when(col("status_code").isNull(), "No connection"),
            }
        )


def http_get(url: str, timeout_seconds: float) -> tuple[int, str | None]:
    """Send a GET request and return its status code and body. The body is None on an HTTP error."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8")
            )
    except urllib.error.HTTPError as error:
        return error.code, None


@dataclass(frozen=True)
class HttpBoards:
    """Fetches each board from ``url_template``, replacing ``{slug}`` with the board's slug.

    At most ``tasks`` times ``threads`` requests are in flight, regardless of cluster size. Tasks flush completed
    responses to the shared folder every ``wave_seconds``, without waiting for requests that are still in flight.
    """

    url_template: str
    timeout_ms: int = TIMEOUT_MS
    tasks: int = 8
    threads: int = 8
    get: Callable[[str, float], tuple[int, str | None]] = http_get
    wave_seconds: float = 15

    def fetch(self, requests: DataFrame) -> Iterator[DataFrame]:
        spark = requests.sparkSession
        schema = StructType([*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)])
        staging_dir = new_work_folder(spark, "answers")
        arrow_schema = to_arrow_schema(schema)
        seen_files = set()

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for responses in self._as_finished(
                request for batch in batches for request in batch.to_pylist()
            ):
                pq.write_table(
                    pa.Table.from_pylist(responses, arrow_schema),
                    sink := pa.BufferOutputStream(),
                )
                Store(staging_dir).write(f"{uuid.uuid4().hex}.parquet", sink.getvalue())
            yield from ()

        def read_responses(file_names: set[str]) -> DataFrame:
            return spark.read.schema(schema).parquet(
                *(f"{staging_dir}/{name}" for name in file_names)
            )

        job = requests.repartition(self.tasks, *_REQUEST_KEY).mapInArrow(
            fetch_partition, schema
        )
        with ThreadPoolExecutor(1) as pool:
            fetch_future, is_done = (
                pool.submit(inheritable_thread_target(spark)(job.collect)),
                False,
            )
            while not is_done:
                is_done = bool(wait([fetch_future], self.wave_seconds).done)
                new_files = {
                    name
                    for name in folders.list_children(spark, staging_dir)
                    if name.endswith(".parquet")
                } - seen_files
                if new_files or is_done:
                    # Deduplicate, because a retried task can write some responses a second time.
                    yield read_responses(new_files).dropDuplicates(_REQUEST_KEY).join(
                        read_responses(seen_files), _REQUEST_KEY, "left_anti"
                    )
                seen_files |= new_files
            fetch_future.result()

    def _as_finished(self, requests: Iterator[dict]) -> Iterator[list[dict]]:
        in_flight = set()
        responses = []
        flush_at = time.monotonic() + self.wave_seconds
        with ThreadPoolExecutor(self.threads) as pool:
            futures = (pool.submit(self._answer, request) for request in requests)
            while in_flight := in_flight.union(
                islice(futures, self.threads - len(in_flight))
            ):
                done, in_flight = wait(in_flight, self.wave_seconds, FIRST_COMPLETED)
                responses += [future.result() for future in done]
                if responses and (
                    time.monotonic() >= flush_at
                    or len(responses) >= _RESPONSES_PER_FILE
                ):
                    yield responses
                    responses, flush_at = [], time.monotonic() + self.wave_seconds
        if responses:
            yield responses

    def _answer(self, request: dict) -> dict:
        url = self.url_template.replace(
            "{slug}", urllib.parse.quote(request["slug"], safe="")
        )
        start_time = time.monotonic()
        try:
            status_code, body = self.get(url, self.timeout_ms / 1000)
            response = {"status_code": status_code, "body": body}
        except (OSError, http.client.HTTPException, ValueError, LookupError) as error:
            response = {"problem": f"{type(error).__name__} for {url} ({error})"}
        elapsed_ms = int((time.monotonic() - start_time) * 1000)
        return (
            request
            | response
            | {"elapsed_ms": elapsed_ms, "fetched_at": datetime.now(UTC)}
        )
