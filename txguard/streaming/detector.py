"""Streaming fraud detector that routes raw messages to the two ledgers and audits every message."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType

from txguard.functions.instants import MILLISECOND, utc_date
from txguard.functions.money import round_to_cents
from txguard.functions.rules import (
    CLEARED,
    HIGH_VALUE,
    IMPOSSIBLE_TRAVEL,
    LATE,
    REJECTED,
    fraud_reason,
    ledger_name,
    verdict,
)
from txguard.operators import messages
from txguard.schemas import (
    ALERTS,
    LATE_ROWS,
    MONEY_TOTAL_TYPE,
    QUARANTINE,
    QUARANTINED_MESSAGE_SCHEMA,
    RECEIVED_TRANSACTION_SCHEMA,
    TRANSACTION_FIELDS,
    USER_STATE_SCHEMA,
    VALIDATED,
    build_schema,
)
from txguard.settings import Rules, StreamTiming
from txguard.sources.ledgers import Ledgers
from txguard.sources.tables import build_in_filter
from txguard.streaming.job import FileSinkJob
from txguard.streaming.progress import Progress
from txguard.streaming.user_memory import UserStateJob, with_previous_event_from_state

logger = logging.getLogger(__name__)

_OUTCOMES = (CLEARED, HIGH_VALUE, IMPOSSIBLE_TRAVEL, LATE, REJECTED)
_AUDIT_OBSERVATION = "audit"
_BATCH_METRICS_SCHEMA = build_schema(
    batch=LongType(),
    batch_date=DateType(),
    outcomes=ArrayType(
        build_schema(outcome=StringType(), messages=LongType(), amount=MONEY_TOTAL_TYPE)
    ),
)


class Detector(UserStateJob, FileSinkJob):
    """Classifies each message on arrival and never revises a verdict.

    Each message is routed to exactly one output: one of the two ledgers, the quarantine if it fails
    validation, or the late rows if it is at or before the watermark. A single write per batch
    populates all four and collects their metrics. Each user's last payment is stored in the
    checkpoint and can be read through ``memory``.

    If the ledgers are empty, a row's ID is its message ID. Otherwise IDs are offset by an amount
    fixed on the first run, so that ``first_message_id`` maps above every existing ID.
    ``initial_state`` seeds a new job with each user's last event time and location, and is ignored
    on restart. ``writers`` caps the number of files per batch and ledger, which is useful when the
    state has far more partitions than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ledgers: Ledgers,
        rules: Rules = Rules(),
        timing: StreamTiming = StreamTiming(),
        *,
        first_message_id: int = 0,
        initial_state: DataFrame | None = None,
        writers: int | None = None,
        user_groups: int = 0,
    ) -> None:
        super().__init__(spark, folder, user_groups)
        if timing.idle_timeout < rules.travel_window + MILLISECOND:
            raise ValueError(
                "idle_timeout must exceed travel_window, or travel would be missed"
            )
        self.ledgers = ledgers
        self.rules = rules
        self.timing = timing
        self.writers = writers
        self.output = ledgers.outlet(self.name, folder)
        self._id_offset = int(
            self.pinned("id_offset", lambda: self._clearance(first_message_id))
        )
        self._is_seeded = (
            self.pinned("is_seeded", lambda: self._copy(initial_state)) == "True"
        )

    def plan(self, *streams: DataFrame) -> DataFrame:
        decoded = messages.decode_for_routing(
            super().plan(*streams), self.timing.max_clock_lead
        )
        # Range partitioning reads its input twice, and a shuffle is cheaper than decoding again.
        decoded = decoded.repartition("message_id")
        is_valid = F.isnull("reject_reason")
        masked_fields = {
            name: F.when(is_valid, F.col(name)) for name in TRANSACTION_FIELDS
        }
        transactions = decoded.withColumns(masked_fields).withColumnRenamed(
            "message_id", "txn_id"
        )
        state_reader = decoded.sparkSession.readStream.schema(USER_STATE_SCHEMA)
        initial_state = (
            state_reader.parquet(self._initial_state_path) if self._is_seeded else None
        )
        with_previous = with_previous_event_from_state(
            transactions,
            self.timing,
            initial_state,
            partitions=self.writers,
            memory=self.memory,
            user_groups=self.user_groups,
        )
        batch_col = F.max("batch").alias("batch")
        return self._judged(with_previous).observe(
            _AUDIT_OBSERVATION, batch_col, *_batch_metric_columns()
        )

    def report(self, progress: Progress) -> None:
        super().report(progress)
        metrics = progress.observedMetrics.get(_AUDIT_OBSERVATION)
        if metrics and metrics.batch is not None:
            counts = {outcome: count for outcome, count, _ in metrics.outcomes}
            logger.info(
                "batch %d: %d to %s, %d to %s, %d late, %d rejected",
                progress.batchId,
                counts[HIGH_VALUE] + counts[IMPOSSIBLE_TRAVEL],
                ALERTS,
                counts[CLEARED],
                VALIDATED,
                counts[LATE],
                counts[REJECTED],
            )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages with their reject reasons and raw payloads."""
        rejected = self.output.read().filter(F.col("ledger") == QUARANTINE)
        return rejected.select(*QUARANTINED_MESSAGE_SCHEMA.names)

    def late(self) -> DataFrame:
        """Return the transactions that arrived too late to classify, with their original values."""
        column_mapping = {
            "message_id": "txn_id",
            "timestamp": "event_ts",
            "sent_amount": "amount",
        }
        late_rows = (
            self.output.read().filter(F.col("ledger") == LATE_ROWS).drop("amount")
        )
        return late_rows.withColumnsRenamed(column_mapping).select(
            *RECEIVED_TRANSACTION_SCHEMA.names
        )

    def audit(self) -> DataFrame:
        """Return message counts and total amounts per batch and outcome, dated by latest arrival.

        The job can stop after writing a batch but before reporting its metrics. Only those batches
        are recomputed from the output.
        """
        observed = self.progress.observed(
            _AUDIT_OBSERVATION, _BATCH_METRICS_SCHEMA
        ).dropna(subset="batch")
        is_observed = build_in_filter(
            "batch", [batch for (batch,) in observed.select("batch").collect()]
        )
        recomputed = (
            self.output.read()
            .filter(~is_observed)
            .groupBy("batch")
            .agg(*_batch_metric_columns())
        )
        metrics = (
            observed.filter(is_observed)
            .union(recomputed)
            .select("batch_date", F.inline("outcomes"))
        )
        return metrics.filter(F.col("messages") > 0)

    @property
    def _initial_state_path(self) -> str:
        return f"{self.folder}/initial_state"

    def _copy(self, initial_state: DataFrame | None) -> bool:
        if initial_state is not None:
            user_state = initial_state.select(*USER_STATE_SCHEMA.names)
            user_state.write.parquet(self._initial_state_path, mode="overwrite")
        return initial_state is not None

    def _clearance(self, first_message_id: int) -> int:
        max_id = self.ledgers.id_range()[1] if self.ledgers.exists() else None
        return 0 if max_id is None else max(0, max_id + 1 - first_message_id)

    def _judged(self, df: DataFrame) -> DataFrame:
        """Classify each row and add the output columns.

        In a stream, ``current_timestamp`` is the batch timestamp, which is stable across retries.
        """
        destination = F.when(F.isnotnull("reject_reason"), QUARANTINE).when(
            df.is_late, LATE_ROWS
        )
        classified = df.withColumn(
            "fraud_reason", F.when(~df.is_late, fraud_reason(self.rules))
        )
        return classified.withColumns(
            {
                "id": F.col("txn_id") + self._id_offset,
                "message_id": F.col("txn_id"),
                "timestamp": F.col("event_ts"),
                "sent_amount": F.col("amount"),
                "amount": round_to_cents(),
                "created_at": F.current_timestamp(),
                "ledger": destination.otherwise(ledger_name()),
                "batch": F.unix_millis(F.current_timestamp()),
            }
        )


def _batch_metric_columns() -> list[Column]:
    ledger = F.col("ledger")
    outcome = F.when(ledger == QUARANTINE, REJECTED).when(ledger == LATE_ROWS, LATE)
    outcome = outcome.otherwise(verdict())
    outcome_metrics = (
        F.struct(
            F.lit(name).alias("outcome"),
            F.count_if(outcome == name).alias("messages"),
            F.sum(F.when(outcome == name, F.col("amount"))).alias("amount"),
        )
        for name in _OUTCOMES
    )
    batch_date = utc_date(F.max("received_at")).alias("batch_date")
    return [batch_date, F.array(*outcome_metrics).alias("outcomes")]
