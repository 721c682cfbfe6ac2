"""Tests that streaming tables count all late rows and each batch touches only its own keys."""

from decimal import Decimal

from tests.support import (
    at,
    index_by_key,
    make_payment,
    payments,
    records,
    is_cached_before_writes,
)
from txguard.sources.batch_tables import NUM_BUCKETS
from txguard.streaming.replay import Recording, replay
from txguard.streaming.sessions import UserSessions
from txguard.streaming.windows import UserBursts


def test_velocity_counts_row_arriving_two_days_late(spark, folder):
    next_day = at("10:00", day=1)
    rows = [
        make_payment(1, "A", "10:01"),
        make_payment(2, "A", "10:02"),
        make_payment(3, "B", "10:00", event_ts=next_day, received_at=next_day),
        make_payment(4, "A", "10:03", received_at=at("10:00", day=2)),
    ]
    job = UserBursts(spark, folder, min_count=2)
    replay(job, Recording(payments(spark, rows)))
    assert index_by_key(job.table.read(), "window_start", "txn_count") == {
        at("09:55"): 3,
        at("10:00"): 3,
    }
    last_batch = job.counts.versions().filter("batch = 2")
    assert index_by_key(last_batch, "window_start", "user_id") == {
        at("09:55"): "A",
        at("10:00"): "A",
    }


def test_velocity_reads_each_batch_once(spark, folder):
    late_arrival = {"received_at": at("10:00", day=1)}
    rows = [
        make_payment(1, "A", "10:01"),
        *(make_payment(n, "A", "10:02", **late_arrival) for n in (2, 3)),
    ]
    job = UserBursts(spark, folder, min_count=3)
    rows_read = []
    job.report = lambda progress: rows_read.append(progress.numInputRows)
    replay(job, Recording(payments(spark, rows)))
    assert rows_read == [1, 2]
    assert index_by_key(job.table.read(), "window_start", "txn_count") == {
        at("09:55"): 3,
        at("10:00"): 3,
    }


def test_velocity_caches_aggregation_before_writes(spark, folder):
    rows = [make_payment(n, f"U{n % 10}", "10:00") for n in range(50)]
    assert is_cached_before_writes(UserBursts(spark, folder), rows)


def test_velocity_handles_nulls_duplicate_ids_and_empty_batches(spark, folder):
    # Synthetic payments. Their windows start on both sides of midnight, so one date is new.
    duplicate = make_payment(3, "A", "00:01", "Chile", amount=0.005)
    batches = [
        [],
        [
            make_payment(1, "A", "00:00", None, event_ts=at("23:59", day=-1)),
            make_payment(2, "A", "00:00", event_ts=None),
        ],
        [],
        [
            duplicate,
            duplicate,
            *(make_payment(n, None, "00:01", None, amount=None) for n in (4, 5)),
        ],
    ]
    job = UserBursts(spark, folder, min_count=2)
    for batch_id, rows in enumerate(batches):
        job.process(payments(spark, rows), batch_id)
    assert {tuple(row.values()) for row in records(job.table.read())} == {
        ("A", at("23:55", day=-1), 3, 1, Decimal("10.02")),
        ("A", at("00:00"), 2, 1, Decimal("0.02")),
        (None, at("23:55", day=-1), 2, 0, 0),
        (None, at("00:00"), 2, 0, 0),
    }


def test_late_row_reads_session_history_only_from_its_bucket(
    spark, folder, monkeypatch
):
    job = UserSessions(spark, folder)
    history = [
        make_payment(100 * day + n, f"U{n}", "10:00", event_ts=at("10:00", day=day))
        for day in range(3)
        for n in range(40)
    ]
    job.process(payments(spark, history), 0)

    requested_cells = []
    original_versions = type(job.table).versions

    def spy_versions(table, before=None, cells=None):
        requested_cells.append(cells)
        return original_versions(table, before, cells)

    monkeypatch.setattr(type(job.table), "versions", spy_versions)
    new_rows = [
        make_payment(900, "U1", "10:20"),
        make_payment(901, "U2", "10:00", event_ts=at("10:05", day=2)),
    ]
    job.process(payments(spark, new_rows), 1)
    cells = requested_cells[-1]
    assert len(cells) == 4 and len({cell % NUM_BUCKETS for cell in cells}) == 2
    extended_sessions = job.read().filter("txn_count = 2").select("user_id", "last_ts")
    assert index_by_key(extended_sessions, "user_id", "last_ts") == {
        "U1": at("10:20"),
        "U2": at("10:05", day=2),
    }
    assert len(records(job.read())) == len(history)
