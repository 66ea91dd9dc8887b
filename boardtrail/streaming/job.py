"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boardtrail.session import materialized, apply_default_conf
from boardtrail.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_default_conf(spark)
        self.root = root

    @abstractmethod
    def events(self, *streams: DataFrame) -> DataFrame:
        """Apply the stateless transformations. Prune the input here, as there is no pushdown from ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Merge one batch of events into the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. Without an interval such as ``"5 minutes"``, stop when caught up."""
        writer = self.events(*streams).writeStream.foreachBatch(
            lambda batch, _: self.apply(batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.root}/progress").start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, blocking until done."""
        self.start(*streams).awaitTermination()

    def absorb(self, *rows: DataFrame) -> None:
        """Backfill from static DataFrames, one per input stream. Only call this while the job is stopped."""
        with materialized(self.events(*rows)) as events:
            if not events.isEmpty():
                self.apply(events)

    def table(self, name: str, schema: str, by_date: str | None = None) -> Table:
        """Return a table under the job's root folder."""
        return Table(self.spark, f"{self.root}/{name}", schema, by_date)
