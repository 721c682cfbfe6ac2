"""Boundary-case tests that check plans on small inputs against hand-computed results."""

import math
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import (
    as_message,
    at,
    make_ledger_row,
    make_payment,
    records,
    write_wallet_tables,
)
from txguard.plans.catalog import discover_plans

IMPOSSIBLE_TRAVEL = "IMPOSSIBLE_TRAVEL"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a plan on given tables and collects columns as sorted tuples."""

    def run_plan(plan_name: str, columns: str, **tables) -> list[tuple]:
        df = discover_plans()[plan_name](
            spark, write_wallet_tables(tmp_path, **tables)
        ).select(*columns.split())
        return sorted(tuple(row.values()) for row in records(df))

    return run_plan


def test_split_payments(run):
    rows = [
        make_payment(1, "edge", "10:00", amount=2500.0),
        make_payment(2, "edge", "10:10", amount=2500.005),
        make_payment(3, "apart", "10:00", amount=3000.0),
        make_payment(4, "apart", "10:10:00.000001", amount=3000.0),
        make_payment(5, "exact", "10:00", amount=2500.0),
        make_payment(6, "exact", "10:01", amount=2500.004),
        make_payment(7, "tied", "10:00", amount=5000.004),
        make_payment(8, "tied", "10:00", amount=0.01),
        make_payment(9, "tied", "10:00", amount=-20.0),
        make_payment(10, "tied", "10:00", amount=5000.01),
    ]
    total = Decimal("5000.01")
    assert run(
        "split_payments", "txn_id window_rows window_amount", wallet_txns=rows
    ) == [(2, 2, total), (7, 2, total), (8, 2, total)]


def test_alert_account_history(run):
    validated = [
        make_ledger_row(
            1, "A", "10:00", "1.00", timestamp=at("09:59:59.999999", day=-1)
        ),
        make_ledger_row(2, "A", "10:00", "2.00", timestamp=at("10:00", day=-1)),
        make_ledger_row(3, "A", "09:00", "4.00", location="India"),
        make_ledger_row(4, "A", "10:00", "8.00"),
    ]
    assert run(
        "alert_account_history",
        "alert_id prior_rows prior_amount same_location_rows last_validated_ts",
        fraud_alerts=[
            make_ledger_row(1, "A", "10:00"),
            make_ledger_row(2, "a", "10:00"),
        ],
        validated_transactions=validated,
    ) == [(1, 2, 6, 1, at("09:00")), (2, 0, 0, 0, None)]


def test_alert_spikes(run):
    hourly_counts = [
        ("early", 0, 1),
        ("early", 167, 9),
        ("quiet", 168, 3),
        ("few", 168, 2),
    ]
    hourly_counts += [
        ("equal", 1, 168),
        ("equal", 169, 5),
        ("above", 1, 167),
        ("above", 169, 5),
    ]
    alerts = [
        make_ledger_row(
            1000 * group + n,
            f"U{n % 2}",
            "00:30",
            merchant_category=category,
            timestamp=at("00:30") + timedelta(hours=hour),
        )
        for group, (category, hour, count) in enumerate(hourly_counts)
        for n in range(count)
    ]
    columns = "merchant_category hour_start fraud_attempts users baseline_per_hour"
    assert run("alert_spikes", columns, fraud_alerts=alerts) == [
        ("above", at("01:00", day=7), 5, 2, pytest.approx(167 / 168)),
        ("quiet", at("00:00", day=7), 3, 2, 0),
    ]


def test_travel_any_in_window_and_from_trusted_location(run):
    rows = [
        make_payment(1, "A", "10:00", "Japan"),
        make_payment(2, "A", "10:04", "India"),
        make_payment(3, "A", "10:10", "India"),
        make_payment(4, "A", "10:10", "Japan"),
        make_payment(5, "A", "10:20:00.000001", "India"),
    ]
    columns = "txn_id conflicts latest_conflict_id caught_by_previous_row"
    assert run("travel_any_in_window", columns, wallet_txns=rows) == [
        (2, 1, 1, True),
        (3, 1, 1, False),
        (4, 2, 3, True),
    ]
    assert run(
        "travel_from_trusted_location", "txn_id trusted_txn_id gap_us", wallet_txns=rows
    ) == [(2, 1, 240_000_000), (3, 1, 600_000_000)]


def test_ring_risk_spread(run):
    """The pair's mean risk stays at 0.5, so each scores 0.85 * 0.5, plus 0.15 for the seed."""
    user_amounts = [
        ("seed", "7.00"),
        ("seed", "7.00"),
        ("mate", "7.00"),
        ("x", "8.00"),
        ("y", "8.00"),
    ]
    alerts = [
        make_ledger_row(n, user, "10:00", amount)
        for n, (user, amount) in enumerate(user_amounts)
    ]
    labels = [
        (1, False, "11:00"),
        (1, True, "11:00"),
        (2, True, "11:00"),
        (2, False, "12:00"),
    ]
    assert run(
        "ring_risk_spread",
        "user_id marks is_seed risk",
        fraud_alerts=[*alerts, make_ledger_row(9, "alone", "10:00", "9.00")],
        wallet_txns=[make_payment(1, "seed", "10:00"), make_payment(2, "x", "10:00")],
        fraud_labels=[
            {"txn_id": n, "confirmed_fraud": is_fraud, "labelled_at": at(time)}
            for n, is_fraud, time in labels
        ],
    ) == [
        ("mate", 1, False, pytest.approx(0.425)),
        ("seed", 1, True, pytest.approx(0.575)),
        ("x", 1, False, 0),
        ("y", 1, False, 0),
    ]


def test_card_testing_runs(run):
    times = ("10:00", "10:15", "10:30", "10:31")
    rows = [
        make_payment(n, "A", time, amount=3.0 if n < 3 else 900.0)
        for n, time in enumerate(times)
    ]
    rows += [
        make_payment(10 + n, "busy", "10:00", amount=1.0 if n < 3 else 50.0)
        for n in range(7)
    ]
    assert run("card_testing_runs", "txn_id window_rows probes", wallet_txns=rows) == [
        (2, 3, 3)
    ]


def test_dormant_account_activity_ignores_redelivered_payments(run):
    week_later = at("10:00", day=7)
    feed = [
        make_payment(1, "A", "10:00"),
        make_payment(2, "A", "10:00", event_ts=week_later, amount=25.0),
        make_payment(3, "B", "10:00", event_ts=week_later - timedelta(microseconds=1)),
    ]
    assert run(
        "dormant_account_activity",
        "user_id first_ts txn_count amount",
        wallet_txns=feed,
        validated_transactions=[
            make_ledger_row(1, "A", "10:00"),
            make_ledger_row(2, "B", "10:00"),
        ],
    ) == [("A", week_later, 1, 25)]


def test_stream_detects_impossible_travel_from_saved_state(run):
    def make_state_row(user, time, location="India"):
        return {"user_id": user, "last_event_ts": time, "last_location": location}

    next_day = at("10:00", day=1)
    rows = [
        make_payment(1, "edge", "10:00"),
        make_payment(2, "ahead", "10:00"),
        make_payment(3, "ahead", "10:06"),
        make_payment(4, "nowhere", "10:00"),
        make_payment(5, "later", "10:00", event_ts=next_day, received_at=next_day),
    ]
    state = [
        make_state_row("edge", at("09:50")),
        make_state_row("ahead", at("10:05")),
        make_state_row("nowhere", at("10:00"), None),
    ]
    assert run(
        "detect_from_saved_state",
        "id fraud_reason",
        wallet_messages=[as_message(row) for row in rows],
        detector_state=[*state, make_state_row("later", next_day)],
    ) == [
        (1, IMPOSSIBLE_TRAVEL),
        (2, None),
        (3, None),
        (4, None),
        (5, IMPOSSIBLE_TRAVEL),
    ]


def mark_received_next_day(*rows):
    return [{**row, "received_at": at("00:00", day=1)} for row in rows]


def test_stream_late_rows(run):
    first_batch = [
        make_payment(1, "A", "11:00:00.000999"),
        make_payment(2, "A", "23:00", amount=None),
    ]
    second_batch = mark_received_next_day(
        make_payment(3, "B", "10:45"),
        make_payment(4, "B", "10:45:00.000001"),
        make_payment(5, "B", "10:44:59"),
    )
    rows = run(
        "stream_late_rows",
        "txn_id watermark_ts behind_us",
        wallet_txns=first_batch + second_batch,
    )
    assert rows == [(3, at("10:45"), 0), (5, at("10:45"), 1_000_000)]


def test_stream_state_expiry(run):
    first_batch = [
        make_payment(1, "gone", "09:59:59.999999"),
        make_payment(2, "kept", "10:00"),
    ]
    first_batch.append(make_payment(3, "back", "10:10"))
    second_batch = mark_received_next_day(
        make_payment(4, "back", "10:01", "India"),
        make_payment(5, "new", "10:35:00.000999"),
    )
    assert run(
        "stream_state_expiry",
        "user_id expires_at",
        wallet_txns=first_batch + second_batch,
    ) == [("back", at("10:21")), ("kept", at("10:20")), ("new", at("10:55"))]


def test_stream_drops_duplicates(run):
    first_batch = [
        make_payment(9, "A", "10:00"),
        make_payment(8, "A", "10:00"),
        make_payment(7, "a", "10:00"),
    ]
    second_batch = mark_received_next_day(
        make_payment(1, "A", "10:00"),
        make_payment(2, "A", "10:00", amount=10.001),
        make_payment(3, "B", "09:45"),
    )
    assert run(
        "stream_drop_repeats", "txn_id", wallet_txns=first_batch + second_batch
    ) == [(2,), (7,), (8,)]


def test_stream_event_time_classify(run):
    first_batch = [make_payment(1, "A", "10:00"), make_payment(2, "A", "10:08")]
    second_batch = mark_received_next_day(
        make_payment(3, "A", "10:04", "India"), make_payment(4, "A", "09:53", "India")
    )
    rows = run(
        "stream_event_time_classify",
        "txn_id fraud_reason",
        wallet_txns=first_batch + second_batch,
    )
    assert rows == [(1, None), (2, IMPOSSIBLE_TRAVEL), (3, IMPOSSIBLE_TRAVEL)]


def test_late_arrival_corrections(run):
    first_batch = [
        make_payment(1, "A", "10:00"),
        make_payment(2, "A", "10:08", "India", amount=6000.0),
    ]
    first_batch += [
        make_payment(3, "B", "10:10"),
        make_payment(4, "C", "10:10:00.000001"),
    ]
    second_batch = mark_received_next_day(
        make_payment(5, "A", "10:04", "India"),
        make_payment(6, "B", "10:00", "India"),
        make_payment(7, "C", "10:00", "India"),
    )
    feed = first_batch + second_batch
    rows = run(
        "late_arrival_corrections", "txn_id old_verdict new_verdict", wallet_txns=feed
    )
    assert rows == [
        (2, IMPOSSIBLE_TRAVEL, "HIGH_VALUE"),
        (3, "VALIDATED", IMPOSSIBLE_TRAVEL),
    ]


def test_fraud_rings(run):
    user_amounts = [
        ("b", "1.00"),
        ("Z", "1.00"),
        ("b", "2.00"),
        ("c", "2.00"),
        ("c", "4.00"),
    ]
    user_amounts += [("alone", "8.00"), ("alone", "8.00")]
    alerts = [
        make_ledger_row(n, user, "23:59", amount)
        for n, (user, amount) in enumerate(user_amounts)
    ]
    alerts.append(
        make_ledger_row(9, "next day", "00:00", "1.00", timestamp=at("00:00", day=1))
    )
    assert run(
        "fraud_rings", "user_id ring_id ring_size ring_amount", fraud_alerts=alerts
    ) == [(user, "Z", 3, 10) for user in "Zbc"]


def test_alert_cases(run):
    times_by_id = {7: "10:00", 5: "10:00", 3: "10:20", 2: "10:40", 1: "11:00:00.000001"}
    alerts = [
        make_ledger_row(row_id, "A", time) for row_id, time in times_by_id.items()
    ]
    assert run("alert_cases", "case_id alerts last_ts", fraud_alerts=alerts) == [
        (1, 1, at("11:00:00.000001")),
        (5, 4, at("10:40")),
    ]


def test_amount_drift(run):
    amounts = {"same bin": 10.0, "next bin": 10.001, "no history": 10.0}
    feed = [
        make_payment(n, "A", "10:00", merchant_category=name, amount=amount)
        for n, (name, amount) in enumerate(amounts.items())
    ]
    validated = [
        make_ledger_row(n, "A", "09:00", merchant_category=name)
        for n, name in enumerate(amounts)
    ]
    tables = {"wallet_txns": feed, "validated_transactions": validated[:2]}
    assert run("amount_drift", "merchant_category drift_index", **tables) == [
        ("next bin", pytest.approx(2 / 8 * math.log(2))),
        ("same bin", 0),
    ]


def test_learn_category_thresholds(run):
    labelled_amounts = [
        (10.0, False),
        (20.0, True),
        (30.0, False),
        (40.0, False),
        (50.0, True),
    ]
    feed = [
        make_payment(n, "A", "10:00", amount=amount)
        for n, (amount, _) in enumerate(labelled_amounts)
    ]
    labels = [
        {"txn_id": n, "confirmed_fraud": is_fraud, "labelled_at": at("12:00")}
        for n, (_, is_fraud) in enumerate(labelled_amounts)
    ]
    tables = {"wallet_txns": feed, "fraud_labels": labels}
    # Thresholds 10 and 40 both have an F1 score of 2/3; ties go to the higher threshold.
    assert run("learn_category_thresholds", "threshold f1 default_f1", **tables) == [
        (40, 2 / 3, 0)
    ]
