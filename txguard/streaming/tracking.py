"""Jobs that run the detector's keyed state in isolation over a stream of valid transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, TimestampType

from txguard.functions.rules import LATE, fraud_reason, verdict
from txguard.schemas import build_schema
from txguard.settings import Rules, StreamTiming
from txguard.sources.sink_tables import FileSinkTable
from txguard.streaming.job import FileSinkJob
from txguard.streaming.user_memory import (
    ROWS_PER_SLICE,
    UserStateJob,
    track_user_state,
    with_previous_event_from_state,
)

LIVE_VERDICT_SCHEMA = build_schema(
    txn_id=LongType(),
    user_id=StringType(),
    event_ts=TimestampType(),
    location=StringType(),
    prev_ts=TimestampType(),
    prev_location=StringType(),
    live_verdict=StringType(),
)


class UserTracker(UserStateJob):
    """Tracks each user's last event in ``memory`` until the idle timeout; writes no output."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timing: StreamTiming = StreamTiming(),
        user_groups: int = 0,
    ) -> None:
        super().__init__(spark, folder, user_groups)
        self.timing = timing

    def plan(self, *streams: DataFrame) -> DataFrame:
        return track_user_state(
            super().plan(*streams), self.timing, self.memory, self.user_groups
        )

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("noop")


class ShadowDetector(UserStateJob, FileSinkJob):
    """Records the live detector's verdict and its inputs for each transaction without booking it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = Rules(),
        timing: StreamTiming = StreamTiming(),
        slice_rows: int = ROWS_PER_SLICE,
        user_groups: int = 0,
    ) -> None:
        super().__init__(spark, folder, user_groups)
        self.rules = rules
        self.timing = timing
        self.slice_rows = slice_rows
        self.output = FileSinkTable(spark, f"{folder}/verdicts", LIVE_VERDICT_SCHEMA)

    def plan(self, *streams: DataFrame) -> DataFrame:
        enriched_df = with_previous_event_from_state(
            super().plan(*streams),
            self.timing,
            slice_rows=self.slice_rows,
            memory=self.memory,
            user_groups=self.user_groups,
        )
        live_verdict = F.when(enriched_df.is_late, LATE).otherwise(
            verdict(fraud_reason(self.rules))
        )
        return enriched_df.withColumn("live_verdict", live_verdict)
