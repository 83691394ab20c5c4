"""Base classes for checkpointed streaming jobs with append or update sinks."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State is never evicted, so store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Session configuration is shared between threads, so jobs must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and results in `output_dir`."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._folder = output_dir

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(self._transform(source)).trigger(**trigger)
        with _QUERY_START_LOCK, _with_default_settings(
            source.sparkSession, _STATE_DEFAULTS
        ):
            return writer.start(checkpointLocation=f"{self._folder}/checkpoint")

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(source).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    @abstractmethod
    def _transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""


class AppendJob(StreamJob):
    """Appends rows matching `schema` to Parquet, exactly once, using Spark's file sink."""

    schema: str

    def result(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._spark.read.schema(self.schema).parquet(f"{self._folder}/rows")

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self._folder}/rows")


class UpdateJob(StreamJob):
    """Applies each micro-batch to stored tables idempotently, so replays are safe."""

    @abstractmethod
    def _apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.outputMode("update")
        return writer.foreachBatch(lambda batch, _: self._apply(batch))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream of events, regardless of how late duplicates arrive.

    Lateness is unbounded, so there is no watermark and the state retains two IDs per event.
    """

    def deduplicate_within_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_rows = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_rows.to_batches()

    # Stateful deduplication has no map-side step, so all copies of a hot key would reach one task.
    partially_deduplicated = events.mapInArrow(
        deduplicate_within_batches, events.schema
    )
    return partially_deduplicated.dropDuplicates(["site_id", "event_id"])


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
