"""Tests for compaction, reconciliation, quarantine repair and fraud simulation on synthetic data."""

import json
import math
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    as_message,
    assert_same_rows,
    at,
    index_by_key,
    create_df,
    make_ledger_row,
    message,
    make_payment,
    records,
)
from txguard import schemas
from txguard.jobs import loading, quarantine_repair
from txguard.jobs.compaction import compact, list_superseded_folders
from txguard.jobs.drill import run_fraud_simulation
from txguard.jobs.reconciliation import reconcile
from txguard.operators import messages
from txguard.operators.classify import classify
from txguard.schemas import ALERTS, VALIDATED
from txguard.sources import files
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.topics import FileTopic
from txguard.streaming.checkpoints import list_committed_batches

HOURLY_ROWS = [make_ledger_row(hour, "A", f"{hour:02}:00") for hour in range(5)]


@pytest.fixture
def ledgers(spark, folder):
    return ParquetLedgers(spark, f"{folder}/ledgers")


def book(ledgers, *rows):
    for row in rows:
        ledgers.book(
            ALERTS,
            create_df(ledgers.spark, [row], schemas.ALERT_SCHEMA),
            f"hour-{row['id']}",
        )


def test_readers_see_each_row_once_before_and_after_compaction(ledgers):
    book(ledgers, *HOURLY_ROWS[:4])
    pre_compaction_df = ledgers.read(ALERTS)
    assert compact(ledgers, ALERTS, at("02:00")) == ["batch=hour-0", "batch=hour-1"]
    assert_same_rows(records(pre_compaction_df), HOURLY_ROWS[:4])
    book(ledgers, HOURLY_ROWS[4], HOURLY_ROWS[0])
    assert (
        compact(ledgers, ALERTS, at("02:00"))
        == compact(ledgers, VALIDATED, at("02:00"))
        == []
    )
    assert compact(ledgers, ALERTS, at("04:00")) == ["batch=hour-2", "batch=hour-3"]
    assert_same_rows(records(ledgers.read(ALERTS)), HOURLY_ROWS)
    assert sum(".folded" in path for path in ledgers.read(ALERTS).inputFiles()) == 2
    assert len(list_superseded_folders(ledgers, ALERTS)) == 4


def test_interrupted_or_concurrent_compaction_preserves_rows(ledgers, monkeypatch):
    book(ledgers, *HOURLY_ROWS[:3])
    Path(ledgers.path(ALERTS), "batch=hour-2", "_temporary").mkdir()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move", lambda *args: 1 / 0)
        compact(ledgers, ALERTS, at("09:00"))
    assert_same_rows(records(ledgers.read(ALERTS)), HOURLY_ROWS[:3])
    assert compact(ledgers, ALERTS, at("09:00")) == ["batch=hour-0", "batch=hour-1"]
    ledgers.fold(
        ALERTS, ["batch=hour-1", "batch=hour-2"], ledgers.read(ALERTS).filter("id > 0")
    )
    assert_same_rows(records(ledgers.read(ALERTS)), HOURLY_ROWS[:3])


def test_backfill_rejects_ledgers_written_by_another_job(spark, ledgers):
    book(ledgers, HOURLY_ROWS[0])
    with pytest.raises(ValueError, match="new folder"):
        loading.backfill(
            create_df(spark, [], schemas.MESSAGE_SCHEMA), ledgers, at("10:00")
        )


def test_reconciliation_finds_missing_and_extra_ledger_rows(spark, ledgers, folder):
    sent_payments = [make_payment(n, "A", "10:00", amount=9.995) for n in range(3)]
    sent_payments.append(make_payment(3, "B", "10:00", event_ts=at("10:00", day=1)))
    raw_df = create_df(
        spark,
        [*map(as_message, sent_payments), message(4, "{")],
        schemas.MESSAGE_SCHEMA,
    )
    next_day_row = make_ledger_row(9, "B", "10:00", timestamp=at("10:00", day=1))
    book(
        ledgers,
        make_ledger_row(7, "A", "10:00"),
        make_ledger_row(8, "a", "10:00", "2.50"),
        next_day_row,
    )
    reconcile(raw_df, ledgers, folder)
    daily_totals = sorted(map(tuple, reconcile(raw_df, ledgers, folder).collect()))
    assert daily_totals == [
        (date(2026, 5, 10), 3, 30, 2, Decimal("12.5"), 2, 20, 1, Decimal("2.5"), False),
        (date(2026, 5, 11), 1, 10, 1, 10, 0, 0, 0, 0, True),
    ]
    differences_df = spark.read.parquet(f"{folder}/differences")
    assert index_by_key(differences_df, "user_id", "ingress") == {"A": 3, "a": 0}


def test_quarantine_reprocessing_releases_each_repaired_message_once(spark, folder):
    valid_payload = json.loads(as_message(make_payment(0, "A", "10:00"))["payload"])
    payload_without_user = {
        name: value for name, value in valid_payload.items() if name != "user_id"
    }
    cases = [
        (json.dumps([valid_payload]), None),
        (json.dumps(json.dumps(valid_payload)), None),
        (
            json.dumps({"USER_ID": "first", **payload_without_user, "User_Id": "A"}),
            None,
        ),
        (json.dumps({**valid_payload, "amount": "010.00"}), None),
        (
            json.dumps([{**valid_payload, "timestamp": int(at("10:00").timestamp())}]),
            None,
        ),
        (json.dumps([valid_payload, valid_payload]), "bad_payload"),
        (json.dumps([[valid_payload]]), "bad_payload"),
        (json.dumps(json.dumps([valid_payload])), "bad_payload"),
        (None, "bad_payload"),
        (
            json.dumps({**valid_payload, "user_id": None, "USER_ID": "A"}),
            "missing_field",
        ),
        (json.dumps({**payload_without_user, "uſer_id": "A"}), "missing_field"),
        (json.dumps({**valid_payload, "amount": "1e1"}), "bad_amount"),
        (json.dumps({**valid_payload, "amount": " 10"}), "bad_amount"),
        (json.dumps({**valid_payload, "timestamp": "1778407200"}), "bad_timestamp"),
    ]
    raw_df = create_df(
        spark,
        [message(n, payload) for n, (payload, _) in enumerate(cases)],
        schemas.MESSAGE_SCHEMA,
    )
    quarantined_df = loading.quarantine(messages.decode(raw_df), folder)
    quarantine_repair.reprocess_quarantined(quarantined_df, f"{folder}/out")
    result_df = quarantine_repair.reprocess_quarantined(quarantined_df, f"{folder}/out")
    expected_reasons = {n: reason for n, (_, reason) in enumerate(cases)}
    assert index_by_key(result_df, "message_id", "reject_reason") == expected_reasons

    released_df = messages.accepted(
        messages.decode(FileTopic(f"{folder}/out/released").read(spark))
    )
    expected = [
        make_payment(n, "A", "10:00", received_at=at("12:00")) for n in range(5)
    ]
    assert_same_rows(records(released_df), expected)
    rejected_payloads = index_by_key(
        spark.read.parquet(f"{folder}/out/quarantine"), "message_id", "payload"
    )
    assert rejected_payloads == {
        n: payload and payload.encode()
        for n, (payload, reason) in enumerate(cases)
        if reason
    }


def test_simulation_detects_all_injected_fraud(spark, folder):
    result_df = run_fraud_simulation(spark, folder, 3000, at("23:55"))
    rows = records(result_df)
    assert sorted(row["txn_id"] for row in rows) == list(range(3000))
    sampled_reason_counts = Counter(row["drawn_reason"] for row in rows)
    for reason in ("HIGH_VALUE", "IMPOSSIBLE_TRAVEL"):
        assert abs(sampled_reason_counts[reason] - 120) < 5 * math.sqrt(
            3000 * 0.04 * 0.96
        )
    for row in rows:
        assert (row["drawn_reason"] is None) == (row["injected_reason"] is None)
        assert row["fraud_reason"] or not row["drawn_reason"]
        if row["injected_reason"] == "IMPOSSIBLE_TRAVEL":
            assert row["drawn_reason"] == row["fraud_reason"] == "IMPOSSIBLE_TRAVEL"
    batch_result_df = classify(result_df.select(*schemas.TRANSACTION_SCHEMA.names))
    assert index_by_key(batch_result_df, "txn_id", "fraud_reason") == index_by_key(
        result_df, "txn_id", "fraud_reason"
    )
    published_df = spark.read.parquet(f"{folder}/messages")
    assert published_df.filter("string(payload) LIKE '%reason%'").isEmpty()


def test_simulation_spanning_two_days_of_same_week_runs_in_one_batch(spark, folder):
    assert run_fraud_simulation(spark, folder, 100, at("23:59:50")).count() == 100
    assert list_committed_batches(spark, f"{folder}/detector/checkpoint") == [0]
