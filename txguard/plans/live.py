"""Streaming jobs, run by replaying stored tables in arrival order.

Jobs whose results depend on batch boundaries use one micro-batch per UTC day. The others use
longer batches, since batching does not affect their results.
"""

from datetime import UTC, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.analytics.audits import compare_live_verdicts
from txguard.functions.instants import DAY, MINUTE, WEEK, timestamp_literal
from txguard.plans.detection import BOOKED_VERDICT
from txguard.settings import StreamTiming
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.scratch import new_scratch_path
from txguard.sources.wallet import WalletData
from txguard.streaming.confirmations import ConfirmedCases
from txguard.streaming.corrections import VerdictCorrector
from txguard.streaming.detector import Detector
from txguard.streaming.job import StreamJob
from txguard.streaming.lateness import EventTimeDetector, LateRowCapture, RepeatFilter
from txguard.streaming.replay import Recording, replay
from txguard.streaming.sessions import UserSessions
from txguard.streaming.tracking import ShadowDetector, UserTracker
from txguard.streaming.user_memory import REPLAY_USER_GROUPS
from txguard.streaming.windows import HourlyCategoryJob, UserBursts

Job = TypeVar("Job", bound=StreamJob)


def detect_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector on the raw messages and return both ledgers."""
    return (
        _run_detector(WalletData(spark, data_dir).messages())
        .ledgers.history()
        .select(*BOOKED_VERDICT)
    )


def detect_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming detector from another detector's saved state and return both ledgers."""
    data = WalletData(spark, data_dir)
    return (
        _run_detector(data.messages(), data.saved_state())
        .ledgers.history()
        .select(*BOOKED_VERDICT)
    )


def detect_across_hand_over(
    spark: SparkSession,
    data_dir: str,
    hand_over: datetime = datetime(2025, 3, 7, tzinfo=UTC),
) -> DataFrame:
    """Return the ledger rows written by a second detector restored from the first's checkpoint."""
    messages = WalletData(spark, data_dir).messages()
    is_before_handover = F.col("received_at") < timestamp_literal(hand_over)
    saved_state = _run_detector(messages.filter(is_before_handover)).memory.export(
        new_scratch_path(spark, "handed-state")
    )
    return (
        _run_detector(messages.filter(~is_before_handover), saved_state)
        .ledgers.history()
        .select(*BOOKED_VERDICT)
    )


def detect_with_clock_guard(
    spark: SparkSession, data_dir: str, max_clock_lead: timedelta = 2 * MINUTE
) -> DataFrame:
    """Return each message's destination when the detector quarantines future-dated messages."""
    timing = StreamTiming(max_clock_lead=max_clock_lead)
    outcomes = _run_detector(
        WalletData(spark, data_dir).messages(), timing=timing
    ).output.read()
    return outcomes.select(
        "message_id",
        F.col("ledger").alias("destination"),
        "fraud_reason",
        "reject_reason",
    )


def stream_batch_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming detector's message count and total amount per batch and outcome."""
    return _run_detector(WalletData(spark, data_dir).messages()).audit()


def detector_checkpoint_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detector's state and return the users inserted, updated or expired per batch."""
    # With one state row per user, a batch only writes state for the users it contains or expires.
    detector = _run_detector(WalletData(spark, data_dir).messages(), user_groups=0)
    detector.memory.export(new_scratch_path(spark, "exported-state"))
    return detector.memory.changes().drop("batch_id")


def stream_previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streaming verdict with the previous payment it used, from the batch or state."""
    return _run_job_on_feed(
        ShadowDetector, spark, data_dir, user_groups=REPLAY_USER_GROUPS
    ).output.read()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late transactions and how far each is behind the detector's watermark."""
    late_rows = _run_job_on_feed(LateRowCapture, spark, data_dir).late.read()
    return late_rows.select(
        "txn_id", "user_id", "event_ts", "batch_date", "watermark_ts", "behind_us"
    )


def stream_state_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose detector state has not expired by the end of the feed."""
    return _run_job_on_feed(
        UserTracker, spark, data_dir, user_groups=REPLAY_USER_GROUPS
    ).memory.read()


def stream_event_time_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all but late rows in event-time order by buffering out-of-order events."""
    detector = _run_job_on_feed(EventTimeDetector, spark, data_dir)
    detector.finish()
    return detector.verdicts.read()


def stream_verdict_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming/batch verdict mismatches, caused by not waiting for out-of-order events."""
    live_verdicts = stream_previous_event(spark, data_dir).select(
        "txn_id", "live_verdict"
    )
    return compare_live_verdicts(
        WalletData(spark, data_dir).transactions(), live_verdicts
    )


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop late rows and deduplicate the feed so that each transaction is written only once."""
    return _run_job_on_feed(RepeatFilter, spark, data_dir).first_copies.read()


def late_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts changed by late-arriving transactions."""
    return _run_job_on_feed(VerdictCorrector, spark, data_dir).changes.read()


def stream_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute sliding windows in which a user made at least five payments."""
    return _run_job_on_feed(UserBursts, spark, data_dir, WEEK).table.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's transactions with a 20-minute inactivity gap."""
    return _run_job_on_feed(UserSessions, spark, data_dir, WEEK).read()


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly fraud-by-category report, updated incrementally as alerts are written."""
    job = HourlyCategoryJob(spark, new_scratch_path(spark, "category-hours"))
    replay(
        job, Recording(WalletData(spark, data_dir).alerts(), "created_at"), every=WEEK
    )
    return job.table.read()


def stream_label_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions confirmed as fraud within 48 hours of arrival."""
    return _run_label_matching(WalletData(spark, data_dir), 2 * WEEK).output.read()


def label_join_health(
    spark: SparkSession, data_dir: str, every: timedelta = WEEK
) -> DataFrame:
    """Return per-batch state store metrics for the label join: rows held, evicted and dropped."""
    return _run_label_matching(WalletData(spark, data_dir), every).progress.state()


def _run_label_matching(data: WalletData, every: timedelta) -> ConfirmedCases:
    job = ConfirmedCases(data.spark, new_scratch_path(data.spark, "confirmed-cases"))
    sources = Recording(data.transactions()), Recording(data.labels(), "labelled_at")
    replay(job, *sources, every=every)
    return job


def _run_detector(
    messages: DataFrame,
    saved: DataFrame | None = None,
    timing: StreamTiming = StreamTiming(),
    user_groups: int = REPLAY_USER_GROUPS,
) -> Detector:
    spark = messages.sparkSession
    work_dir = new_scratch_path(spark, "detector")
    ledgers = ParquetLedgers(spark, f"{work_dir}/ledgers")
    detector = Detector(
        spark,
        work_dir,
        ledgers,
        timing=timing,
        initial_state=saved,
        user_groups=user_groups,
    )
    replay(detector, Recording(messages))
    return detector


def _run_job_on_feed(
    kind: type[Job],
    spark: SparkSession,
    data_dir: str,
    every: timedelta = DAY,
    **options: int,
) -> Job:
    job = kind(spark, new_scratch_path(spark, kind.__name__), **options)
    replay(job, Recording(WalletData(spark, data_dir).transactions()), every=every)
    return job
