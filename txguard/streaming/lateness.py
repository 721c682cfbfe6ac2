"""Streaming jobs that apply the detector's watermark to valid transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampType

from txguard.functions.instants import micros_between, shift_timestamp, utc_date
from txguard.operators.classify import classify
from txguard.schemas import (
    RECEIVED_TRANSACTION_SCHEMA,
    TRANSACTION_SCHEMA,
    TRANSACTION_FIELDS,
    VERDICT_SCHEMA,
    build_schema,
)
from txguard.session import persisted, run_together
from txguard.settings import Rules, StreamTiming
from txguard.sources.batch_tables import AppendTable, VersionedTable
from txguard.streaming.job import ForeachBatchJob
from txguard.streaming.watermark import Watermark

LATE_ROW_SCHEMA = StructType(
    [
        *RECEIVED_TRANSACTION_SCHEMA,
        *build_schema(
            batch_date=DateType(), watermark_ts=TimestampType(), behind_us=LongType()
        ),
    ]
)


class _WatermarkJob(ForeachBatchJob):
    """A job that persists the watermark and any buffered transactions between batches."""

    def __init__(self, spark: SparkSession, folder: str, timing: StreamTiming) -> None:
        super().__init__(spark, folder)
        self.timing = timing
        self.state = VersionedTable(spark, f"{folder}/state", TRANSACTION_SCHEMA)

    def _before(self, batch_id: int) -> tuple[DataFrame, Watermark]:
        state_df, metadata = self.state.load(batch_id - 1)
        return state_df, Watermark(metadata.get("watermark_us"))

    def _carry(
        self, batch_id: int, state_df: DataFrame | None, watermark: Watermark
    ) -> None:
        self.state.write(batch_id, state_df, watermark_us=watermark.epoch_us)


class LateRowCapture(_WatermarkJob):
    """Records the rows a detector would drop as late, along with their lag behind the watermark."""

    def __init__(
        self, spark: SparkSession, folder: str, timing: StreamTiming = StreamTiming()
    ) -> None:
        super().__init__(spark, folder, timing)
        self.late = AppendTable(spark, f"{folder}/late", LATE_ROW_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        _, watermark = self._before(batch_id)
        late_df = batch.filter(watermark.has_passed()).withColumns(
            {
                "batch_date": utc_date("received_at"),
                "watermark_ts": watermark.timestamp(),
                "behind_us": micros_between("event_ts", watermark.timestamp()),
            }
        )
        _, next_watermark = run_together(
            self.spark,
            partial(self.late.append, late_df, batch_id),
            partial(watermark.advanced_by, batch, self.timing.watermark_delay),
        )
        self._carry(batch_id, None, next_watermark)


class RepeatFilter(_WatermarkJob):
    """Deduplicates transactions, keeping each one in state until the watermark passes it.

    A group-by partially aggregates duplicates before the shuffle, which avoids skew from heavily
    duplicated transactions and always keeps the row with the smallest ID.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timing: StreamTiming = StreamTiming()
    ) -> None:
        super().__init__(spark, folder, timing)
        self.first_copies = AppendTable(
            spark, f"{folder}/first_copies", TRANSACTION_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        seen_df, watermark = self._before(batch_id)
        on_time_df = batch.filter(~watermark.has_passed()).select(
            *TRANSACTION_SCHEMA.names
        )
        combined_df = on_time_df.withColumn("is_new", F.lit(True)).union(
            seen_df.withColumn("is_new", F.lit(False))
        )
        deduped_df = combined_df.groupBy(*TRANSACTION_FIELDS).agg(
            F.min("txn_id").alias("txn_id"), F.bool_and("is_new").alias("is_new")
        )
        with persisted(deduped_df):
            next_watermark = watermark.advanced_by(
                deduped_df, self.timing.watermark_delay
            )
            run_together(
                self.spark,
                partial(
                    self.first_copies.append, deduped_df.filter("is_new"), batch_id
                ),
                partial(
                    self._carry,
                    batch_id,
                    deduped_df.filter(~next_watermark.has_passed()),
                    next_watermark,
                ),
            )


class EventTimeDetector(_WatermarkJob):
    """Buffers rows until the watermark passes them, so they are classified in event-time order.

    The state holds pending rows, plus classified rows that are recent enough to be the previous
    event in a travel alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = Rules(),
        timing: StreamTiming = StreamTiming(),
    ) -> None:
        super().__init__(spark, folder, timing)
        self.rules = rules
        self.verdicts = AppendTable(spark, f"{folder}/verdicts", VERDICT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_df, watermark = self._before(batch_id)
        combined_df = (
            batch.filter(~watermark.has_passed())
            .select(*TRANSACTION_SCHEMA.names)
            .union(state_df)
        )
        next_watermark = watermark.advanced_by(batch, self.timing.watermark_delay)
        retained_df = combined_df.filter(
            ~next_watermark.has_passed(
                shift_timestamp("event_ts", self.rules.travel_window)
            )
        )

        def write_verdicts() -> None:
            classified_df = classify(
                combined_df.filter(next_watermark.has_passed()), self.rules
            )
            self.verdicts.append(
                classified_df.filter(~watermark.has_passed()), batch_id
            )

        run_together(
            self.spark,
            write_verdicts,
            partial(self._carry, batch_id, retained_df, next_watermark),
        )

    def finish(self) -> None:
        """Classify and flush pending rows. Call after the input has ended and the query stopped."""
        next_batch_id = self.state.latest_version() + 1
        state_df, watermark = self._before(next_batch_id)
        pending_df = classify(state_df, self.rules).filter(~watermark.has_passed())
        self.verdicts.append(pending_df, next_batch_id)
