"""Persist streaming query progress as a table of per-batch input, output and state metrics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener, listener
from pyspark.sql.types import ArrayType, LongType, StringType, StructType, TimestampType

from txguard.schemas import build_schema
from txguard.sources import files
from txguard.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

Progress = listener.StreamingQueryProgress

_STATE_METRICS = {
    "numRowsTotal": "state_rows",
    "numRowsUpdated": "updated_rows",
    "numRowsRemoved": "evicted_rows",
    "numRowsDroppedByWatermark": "dropped_rows",
}
_STATE_OPERATOR_SCHEMA = build_schema(
    operatorName=StringType(), **dict.fromkeys(_STATE_METRICS, LongType())
)
_FINAL_PROGRESS_TIMEOUT_SECONDS = 60


@dataclass(frozen=True)
class ProgressLog:
    """Stores progress as one JSON file per batch, written without launching a Spark job."""

    spark: SparkSession
    path: str

    def record(self, progress: Progress) -> None:
        temp_path = f"{self.path}/_{progress.runId}.json"
        files.write_text(self.spark, temp_path, progress.json)
        files.replace_file(
            self.spark, temp_path, f"{self.path}/{progress.batchId}.json"
        )
        if dropped_count := sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ):
            logger.warning(
                "batch %d: %d rows fell behind the watermark",
                progress.batchId,
                dropped_count,
            )

    def observed(self, name: str, metrics_schema: StructType) -> DataFrame:
        """Return the per-batch metrics collected by ``observe(name, ...)``."""
        schema = build_schema(observedMetrics=build_schema(**{name: metrics_schema}))
        return self._read(schema).select(f"observedMetrics.{name}.*")

    def state(self) -> DataFrame:
        """Return total, updated, evicted and dropped row counts per batch and stateful operator."""
        schema = build_schema(
            batchId=LongType(),
            eventTime=build_schema(watermark=TimestampType()),
            stateOperators=ArrayType(_STATE_OPERATOR_SCHEMA),
        )
        operators_df = self._read(schema).select(
            F.col("batchId").alias("batch_id"),
            "eventTime.watermark",
            F.inline("stateOperators"),
        )
        return operators_df.withColumnsRenamed(
            {"operatorName": "operator", **_STATE_METRICS}
        )

    def _read(self, schema: StructType) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).json(self.path, mode="FAILFAST")


class ProgressListener(StreamingQueryListener):
    """Forwards progress for the next run of query ``name``, and unregisters when that run ends."""

    def __init__(
        self, spark: SparkSession, name: str, on_progress: Callable[[Progress], None]
    ) -> None:
        self._streams = spark.streams
        self._name = name
        self._report = on_progress
        self._run_id, self._ended = None, Event()
        self._streams.addListener(self)

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if self._run_id is None and event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        # Idle queries also report progress, using the ID of a batch that has not run yet.
        if progress.runId == self._run_id and "addBatch" in progress.durationMs:
            self._report(progress)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            self.close()

    def close(self) -> None:
        self._streams.removeListener(self)
        self._ended.set()

    def wait(self) -> None:
        """Wait for the final events, which are asynchronous and may arrive after the query ends."""
        if not self._ended.wait(_FINAL_PROGRESS_TIMEOUT_SECONDS):
            logger.warning("the last progress reports of %s did not arrive", self._name)
