"""Tests for the streaming detector, using hand-built micro-batches."""

import logging
import random
import uuid
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    as_message,
    at,
    index_by_key,
    list_data_files,
    create_df,
    make_ledger_row,
    simulate_executor_loss,
    message,
    create_database_url,
    make_payment,
    payments,
    records,
    undo_last_commit,
)
from txguard import Rules, StreamTiming, schemas
from txguard.jobs import loading, quarantine_repair
from txguard.operators.booking import split_by_ledger
from txguard.operators.classify import classify
from txguard.operators.user_state import derive_state_from_ledgers
from txguard.session import clone_session
from txguard.sources.jdbc import Database
from txguard.sources.ledgers import DatabaseLedgers, ParquetLedgers
from txguard.sources.topics import FileTopic
from txguard.streaming.detector import Detector
from txguard.streaming.progress import ProgressLog

IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"


@pytest.fixture
def ledgers(spark, folder):
    return ParquetLedgers(spark, f"{folder}/ledgers")


@pytest.fixture
def detector(spark, folder, ledgers):
    return Detector(spark, f"{folder}/job", ledgers)


def batch(spark, *rows):
    return create_df(
        spark,
        [row if "payload" in row else as_message(row) for row in rows],
        schemas.MESSAGE_SCHEMA,
    )


def feed(detector, *batches, session=None):
    """Start the detector, publish and process each batch in order, then stop it."""
    topic = FileTopic(f"{detector.folder}/topic")
    topic.create(detector.spark)
    with detector.running(topic.stream(session or detector.spark)) as query:
        query.processAllAvailable()
        for rows in batches:
            topic.publish(batch(detector.spark, *rows).coalesce(1), uuid.uuid4().hex)
            query.processAllAvailable()


def reasons(ledgers):
    return index_by_key(ledgers.history(), "id", "fraud_reason")


def test_rows_are_sorted_within_a_batch(detector):
    feed(
        detector,
        [make_payment(1, "A", "10:05", "India"), make_payment(2, "A", "10:00")],
    )
    assert reasons(detector.ledgers) == {1: IMPOSSIBLE_TRAVEL, 2: None}


def test_out_of_order_row_in_later_batch_becomes_previous_row(detector):
    feed(
        detector,
        [make_payment(1, "A", "10:05")],
        [make_payment(2, "A", "10:00", "India")],
        [make_payment(3, "A", "10:06")],
    )
    assert reasons(detector.ledgers) == {1: None, 2: None, 3: IMPOSSIBLE_TRAVEL}


def test_rows_at_or_before_watermark_are_routed_to_late_output(detector):
    out_of_order_rows = [
        make_payment(2, "B", "10:00"),
        make_payment(3, "C", "10:45"),
        make_payment(4, "D", "10:45:00.000001"),
    ]
    feed(detector, [make_payment(1, "A", "11:00:00.000999")], out_of_order_rows)
    assert reasons(detector.ledgers).keys() == {1, 4}
    assert index_by_key(detector.late(), "txn_id", "user_id") == {2: "B", 3: "C"}


def test_rejected_messages_keep_raw_payload_and_do_not_advance_watermark(detector):
    invalid_message = as_message(make_payment(1, "A", "23:00", amount=1e15))
    feed(
        detector,
        [invalid_message, message(2, b"\xff made up")],
        [make_payment(3, "A", "10:00")],
    )
    assert reasons(detector.ledgers) == {3: None}
    assert index_by_key(detector.quarantine(), "message_id", "payload") == {
        1: invalid_message["payload"],
        2: b"\xff made up",
    }


def test_clock_skew_does_not_make_other_rows_late_or_evict_their_state(
    spark, folder, ledgers
):
    timing = StreamTiming(max_clock_lead=timedelta(minutes=2))
    detector = Detector(spark, f"{folder}/job", ledgers, timing=timing)
    first_batch = [
        make_payment(1, "A", "10:00"),
        make_payment(2, "B", "10:00", event_ts=at("10:00", day=400)),
        make_payment(3, "C", "10:00", event_ts=at("10:02")),
        make_payment(4, "D", "10:00", event_ts=at("10:02:00.000001")),
        make_payment(5, "E", "10:00", event_ts=at("23:00"), amount=1e15),
    ]
    feed(detector, first_batch, [make_payment(6, "A", "10:05", "India")])
    assert reasons(ledgers) == {1: None, 3: None, 6: IMPOSSIBLE_TRAVEL}
    expected_rejects = {2: "future_timestamp", 4: "future_timestamp", 5: "bad_amount"}
    assert (
        index_by_key(detector.quarantine(), "message_id", "reject_reason")
        == expected_rejects
    )
    repaired_df = quarantine_repair.repair(detector.quarantine())
    assert index_by_key(repaired_df, "message_id", "reject_reason") == expected_rejects


def test_payload_with_forged_end_marker_is_quarantined(detector):
    """The payload is synthetic and deliberately corrupted."""
    valid_payload = as_message(make_payment(1, "A", "10:00"))["payload"]
    feed(detector, [message(1, valid_payload + b', {"end_of_payload":""}]} junk')])
    assert reasons(detector.ledgers) == {}
    assert index_by_key(detector.quarantine(), "message_id", "reject_reason") == {
        1: "bad_payload"
    }


def test_idle_users_are_evicted_from_state(detector):
    feed(
        detector,
        [make_payment(1, "A", "10:00"), make_payment(2, "B", "10:25")],
        [make_payment(3, "C", "11:00")],
    )
    assert index_by_key(detector.memory.read(), "user_id", "expires_at") == {
        "B": at("10:45"),
        "C": at("11:20"),
    }


def test_empty_batch_or_ledger_writes_no_files(detector, folder, caplog):
    with caplog.at_level(logging.INFO, "txguard"):
        feed(detector, [], [make_payment(1, "A", "10:00")])
    (only_file,) = list_data_files(f"{folder}/ledgers")
    assert only_file.parent.parent.name == "ledger=validated_transactions"
    assert "batch 1: 0 to fraud_alerts, 1 to validated_transactions" in caplog.text


@pytest.mark.parametrize("store", ["parquet", "database"])
def test_batch_retry_is_idempotent(spark, folder, ledgers, store):
    if store == "database":
        ledgers = DatabaseLedgers(spark, Database(create_database_url()))
    detector = Detector(spark, f"{folder}/job", ledgers)
    second_batch = [
        make_payment(2, "A", "10:05", "India"),
        make_payment(3, "B", "10:05"),
        message(4, "{"),
    ]
    session = clone_session(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    )
    feed(detector, [make_payment(1, "A", "10:00")], second_batch, session=session)
    undo_last_commit(detector)
    feed(detector)
    assert reasons(ledgers) == {1: None, 2: IMPOSSIBLE_TRAVEL, 3: None}
    assert sum(row["messages"] for row in records(detector.audit())) == 4
    assert index_by_key(detector.quarantine(), "message_id", "payload") == {4: b"{"}


def test_executor_loss_between_classification_and_write_preserves_results(
    detector, monkeypatch
):
    def write_after_executor_loss(classified_df, batch_id):
        classified_df.persist().count()
        simulate_executor_loss(detector.spark)
        detector.ledgers.book_all(split_by_ledger(classified_df), str(batch_id))
        classified_df.unpersist()

    monkeypatch.setattr(
        detector,
        "sink",
        lambda df: df.writeStream.foreachBatch(write_after_executor_loss),
    )
    rows = [make_payment(n, "A", f"10:{n:02}", "XY"[n // 2 % 2]) for n in range(40)]
    feed(detector, rows[:20], rows[20:])
    assert reasons(detector.ledgers) == {
        n: IMPOSSIBLE_TRAVEL if n and n % 2 == 0 else None for n in range(40)
    }


def test_partially_written_batch_is_not_visible_in_either_ledger(detector, monkeypatch):
    feed(detector, [make_payment(1, "A", "10:00")])
    snapshot_df = detector.ledgers.history()
    (committed_file,) = list_data_files(detector.output.path)
    # Simulate the orphan file a lost executor leaves: fully written but never committed.
    committed_file.with_name("part-uncommitted.parquet").write_bytes(
        committed_file.read_bytes()
    )
    failing_id_col = F.when(F.col("id") == 3, F.raise_error("simulated")).otherwise(
        F.col("id")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        original_sink = detector.sink
        patch.setattr(
            detector,
            "sink",
            lambda df: original_sink(df.withColumn("id", failing_id_col)),
        )
        feed(
            detector,
            [make_payment(2, "A", "10:05", "India"), make_payment(3, "B", "10:05")],
        )
    assert reasons(detector.ledgers) == {1: None}
    feed(detector)
    assert reasons(detector.ledgers) == {1: None, 2: IMPOSSIBLE_TRAVEL, 3: None}
    assert index_by_key(snapshot_df, "id", "fraud_reason") == {1: None}


def test_audit_uses_write_metrics_unless_progress_report_is_missing(
    spark, detector, monkeypatch
):
    topic = FileTopic(f"{detector.folder}/topic")
    rows = [
        make_payment(1, "A", "10:00", amount=0.005),
        make_payment(2, "A", "10:01", amount=5000.004),
    ]
    topic.publish(
        batch(spark, *rows, make_payment(3, "A", "10:02"), message(4, "{")), "only"
    )
    session = clone_session(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    )
    with detector.running(topic.stream(session), availableNow=True) as query:
        query.awaitTermination()
    # One Spark job samples the range partition bounds and the other writes the output.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.runId)) == 2
    expected = {
        "VALIDATED": (2, Decimal("10.01")),
        "HIGH_VALUE": (1, 5000),
        "REJECTED": (1, None),
    }
    with monkeypatch.context() as patch:
        patch.setattr(
            detector, "progress", ProgressLog(spark, f"{detector.folder}/lost reports")
        )
        assert {row[1]: row[2:] for row in detector.audit().collect()} == expected
    for file in list_data_files(detector.output.path):
        file.write_bytes(b"deliberately corrupted for this test")
    assert {row[1]: row[2:] for row in detector.audit().collect()} == expected


def test_restart_prefers_checkpoint_over_initial_state(spark, folder, ledgers):
    state_row = {"user_id": "A", "last_event_ts": at("10:00"), "last_location": "India"}
    initial_state_df = create_df(spark, [state_row], schemas.USER_STATE_SCHEMA)
    for row in (make_payment(1, "A", "10:01"), make_payment(2, "A", "10:02")):
        feed(
            Detector(spark, f"{folder}/job", ledgers, initial_state=initial_state_df),
            [row],
        )
    assert reasons(ledgers) == {1: IMPOSSIBLE_TRAVEL, 2: None}


def test_restart_restores_offsets_and_state(spark, folder, ledgers):
    topic = FileTopic(f"{folder}/topic")
    for row in (make_payment(1, "A", "10:00"), make_payment(2, "A", "10:05", "India")):
        topic.publish(batch(spark, row), str(row["txn_id"]))
        detector = Detector(spark, f"{folder}/job", ledgers)
        detector.run(topic.stream(spark), availableNow=True)
    assert reasons(ledgers) == {1: None, 2: IMPOSSIBLE_TRAVEL}


def test_new_job_preserves_existing_rows_and_bootstraps_state_from_them(
    spark, folder, ledgers
):
    existing_df = create_df(
        spark, [make_ledger_row(7, "A", "10:00")], schemas.VALIDATED_SCHEMA
    )
    ledgers.book(schemas.VALIDATED, existing_df, "old")
    feed(Detector(spark, f"{folder}/lost", ledgers), [make_payment(7, "B", "10:00")])
    new_detector = Detector(
        spark,
        f"{folder}/new",
        ledgers,
        initial_state=derive_state_from_ledgers(ledgers.history()),
    )
    feed(
        new_detector,
        [make_payment(0, "A", "10:05", "India"), make_payment(1, "B", "10:05")],
    )
    assert reasons(ledgers) == {7: None, 15: None, 16: IMPOSSIBLE_TRAVEL, 17: None}


def test_in_order_stream_matches_batch_verdicts_for_any_batch_boundaries(
    spark, detector
):
    rng = random.Random(1)
    rows = [
        make_payment(
            n, rng.choice("AAABC"), f"{10 + n // 30}:{n % 30 * 2:02}", rng.choice("XXY")
        )
        for n in range(120)
    ]
    boundaries = [0, *sorted(rng.sample(range(120), 4)), 120]
    feed(detector, *(rows[start:end] for start, end in pairwise(boundaries)))
    expected_df = classify(payments(spark, rows))
    assert reasons(detector.ledgers) == index_by_key(
        expected_df, "txn_id", "fraud_reason"
    )


def test_detector_continues_after_late_rows_are_merged(detector):
    feed(detector, [make_payment(1, "A", "11:00")], [make_payment(2, "B", "10:00")])
    loading.merge(detector.late(), detector.ledgers, at("12:00"))
    feed(detector, [make_payment(3, "C", "11:01")])
    assert index_by_key(detector.ledgers.history(), "id", "user_id") == {
        1: "A",
        -1: "B",
        3: "C",
    }


def test_writer_count_limits_output_files(spark, folder, ledgers):
    detector = Detector(spark, f"{folder}/job", ledgers, writers=1)
    feed(detector, [make_payment(n, f"U{n}", "10:00") for n in range(100)])
    assert len(list_data_files(ledgers.folder)) == 1 and len(reasons(ledgers)) == 100


def test_rejects_idle_timeout_too_short_for_travel_window(spark, folder, ledgers):
    with pytest.raises(ValueError, match="idle_timeout"):
        Detector(
            spark,
            folder,
            ledgers,
            Rules(travel_window=timedelta(hours=1)),
            StreamTiming(),
        )
