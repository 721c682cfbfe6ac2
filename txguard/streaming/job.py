"""Base classes for streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txguard.sources import files
from txguard.sources.scratch import temporary_tables
from txguard.sources.sink_tables import FileSinkTable
from txguard.streaming.checkpoints import list_committed_batches
from txguard.streaming.progress import Progress, ProgressListener, ProgressLog

_COALESCE_CACHED_RESULTS_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)

_QueryContext = AbstractContextManager[StreamingQuery]


def get_checkpoint_path(folder: str) -> str:
    return f"{folder}/checkpoint"


def get_progress_path(folder: str) -> str:
    return f"{folder}/progress"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, progress log and tables under ``folder``.

    Restarting a job with the same folder resumes it from the checkpoint.
    """

    output_mode = "append"
    # Spark settings the job needs at scale. A replay applies those not already set on its session.
    preferred_settings: Mapping[str, object] = {}
    # Whether a large batch is cheaper to process as the first batch of a run than as a later one.
    catches_up_at_start = False
    # Target on-disk input bytes per task. Only set this if the state is no larger than a batch.
    partition_bytes: int | None = None

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.progress = ProgressLog(spark, get_progress_path(folder))

    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the output of ``plan``."""

    def report(self, progress: Progress) -> None:
        """Record query progress. Called after each batch is committed."""
        self.progress.record(progress)

    def running(self, *streams: DataFrame, **trigger: Any) -> _QueryContext:
        """Run the query in a ``with`` block, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        df = self.plan(*streams)
        self._recover(df)
        return self._started(df, self.sink(df), trigger)

    def run(self, *streams: DataFrame, **trigger: Any) -> None:
        """Run the query until it terminates. Only an ``availableNow`` trigger stops on its own."""
        with self.running(*streams, **trigger) as query:
            query.awaitTermination()

    def pinned(self, setting: str, value_factory: Callable[[], object]) -> str:
        """Return a setting that is computed once per folder and persisted across restarts."""
        return files.pinned(self.spark, f"{self.folder}/{setting}.txt", value_factory)

    @cached_property
    def name(self) -> str:
        """Unique job ID, used to distinguish jobs in a sink that outlives their checkpoints."""
        return self.pinned("name", lambda: uuid.uuid4().hex[:12])

    def _recover(self, df: DataFrame) -> None:
        """Repair inconsistencies from an interrupted run that resuming the query would not fix."""

    @contextmanager
    def _started(
        self, df: DataFrame, writer: DataStreamWriter, trigger: Mapping[str, Any]
    ) -> Iterator[StreamingQuery]:
        query_name = f"{type(self).__name__}-{self.name}"
        writer = writer.outputMode(self.output_mode).queryName(query_name)
        writer = writer.trigger(**trigger) if trigger else writer
        listener = ProgressListener(df.sparkSession, query_name, self.report)
        try:
            query = writer.start(checkpointLocation=get_checkpoint_path(self.folder))
            try:
                yield query
            finally:
                query.stop()
                listener.wait()
        finally:
            listener.close()


class FileSinkJob(StreamJob):
    """A job that does all its processing in ``plan`` and appends the result to ``output``."""

    output: FileSinkTable

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return self.output.writer(df)

    def _recover(self, df: DataFrame) -> None:
        """Rerun a batch with a no-op sink if it was committed to the sink but not the checkpoint.

        The file sink would skip the batch without reading it, so it would neither be counted in
        the metrics nor advance the watermark.
        """
        committed_batches = list_committed_batches(
            self.spark, get_checkpoint_path(self.folder)
        )
        if self.output.has_batch(max(committed_batches, default=-1) + 1):
            with self._started(
                df, df.writeStream.format("noop"), {"once": True}
            ) as query:
                query.awaitTermination()


class ForeachBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame using ``foreachBatch``.

    Spark may retry the last batch after a restart, so ``process`` must be idempotent for a given
    batch ID. The same applies to ``after_batch``, which runs before the commit.
    """

    after_batch: Callable[[int], None] | None = None

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from ``plan`` and write the results."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        def run_batch(batch: DataFrame, batch_id: int) -> None:
            # Let AQE coalesce cached partitions. This only affects the query's cloned session.
            batch.sparkSession.conf.set(_COALESCE_CACHED_RESULTS_KEY, "true")
            with temporary_tables(self.spark):
                self.process(batch, batch_id)
            if self.after_batch:
                self.after_batch(batch_id)

        return df.writeStream.foreachBatch(run_batch)

    def batch_label(self, batch_id: int) -> str:
        """Return a job-scoped batch label for use outside ``folder``.

        This prevents a new job's batch 0 from being mistaken for a retry of another job's.
        """
        return f"{self.name}-{batch_id}"
