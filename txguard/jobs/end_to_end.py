"""End-to-end pipeline: detect fraud in stored messages, then generate reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import DAY
from txguard.jobs.reporting import Reports
from txguard.settings import Rules, StreamTiming
from txguard.sources.ledgers import Ledgers
from txguard.streaming.detector import Detector
from txguard.streaming.replay import Recording, replay
from txguard.streaming.user_memory import REPLAY_USER_GROUPS


def run_detection(
    raw_messages: DataFrame,
    ledgers: Ledgers,
    work_folder: str,
    rules: Rules = Rules(),
    timing: StreamTiming = StreamTiming(),
    every: timedelta = DAY,
) -> None:
    """Replay messages through the streaming detector into ``ledgers``, which may be in use.

    Rerunning with the same ``work_folder`` resumes from the checkpoint without writing duplicates.
    """
    (first_id,) = raw_messages.agg(F.min("message_id")).first()
    detector = Detector(
        ledgers.spark,
        work_folder,
        ledgers,
        rules,
        timing,
        first_message_id=first_id or 0,
        user_groups=REPLAY_USER_GROUPS,
    )
    replay(detector, Recording(raw_messages), every=every)


def detect_and_report(
    raw_messages: DataFrame,
    ledgers: Ledgers,
    work_folder: str,
    report_folder: str,
    run_time: datetime,
    rules: Rules = Rules(),
    timing: StreamTiming = StreamTiming(),
    every: timedelta = DAY,
) -> Reports:
    """Populate the ledgers with ``run_detection``, then overwrite both reports."""
    run_detection(raw_messages, ledgers, work_folder, rules, timing, every)
    reports = Reports(ledgers, report_folder)
    reports.run(run_time)
    return reports
