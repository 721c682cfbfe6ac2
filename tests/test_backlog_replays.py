"""Tests that backlog replay is efficient and preserves results. All payments are synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import (
    as_message,
    at,
    index_by_key,
    create_df,
    make_payment,
    undo_last_commit,
)
from tests.test_detector import IMPOSSIBLE_TRAVEL, feed, reasons
from tests.test_user_memory import (
    generate_churning_user_payments,
    run,
    get_state_metric,
)
from txguard import schemas
from txguard.jobs.end_to_end import run_detection
from txguard.jobs.reconciliation import reconcile
from txguard.session import clone_session
from txguard.sources.ledgers import ParquetLedgers
from txguard.streaming import replay as replaying
from txguard.streaming.detector import Detector
from txguard.streaming.replay import Recording, replay
from txguard.streaming.tracking import UserTracker
from txguard.streaming.user_memory import REPLAY_USER_GROUPS


def create_daily_messages(spark, *daily_payments):
    """Build a messages DataFrame in which each list of payments arrives on a successive day."""
    received = (
        {**row, "received_at": at("12:00", day)}
        for day, rows in enumerate(daily_payments)
        for row in rows
    )
    return create_df(spark, list(map(as_message, received)), schemas.MESSAGE_SCHEMA)


def create_detector(spark, base_dir, **options):
    return Detector(
        spark,
        f"{base_dir}/job",
        ParquetLedgers(spark, f"{base_dir}/ledgers"),
        **options,
    )


def test_reconciliation_sums_distinct_amounts_with_equal_counts(spark, folder):
    amounts = [1.25, 1.25, 2.5, 2.5, -0.75]
    on_time = [
        make_payment(n, "A", "11:00", amount=amount) for n, amount in enumerate(amounts)
    ]
    late = [
        make_payment(n, "B", "10:00", amount=amount)
        for n, amount in enumerate(amounts, 5)
    ]
    raw_df = create_daily_messages(spark, on_time, late)
    ledgers = ParquetLedgers(spark, f"{folder}/ledgers")
    replay(create_detector(spark, folder, user_groups=1), Recording(raw_df))
    (daily_summary,) = reconcile(raw_df, ledgers, f"{folder}/report").collect()
    subtotal = Decimal("6.75")
    assert tuple(daily_summary) == (
        date(2026, 5, 10),
        10,
        2 * subtotal,
        5,
        subtotal,
        5,
        subtotal,
        0,
        0,
        False,
    )


def test_small_replay_uses_per_user_state_and_few_partitions(spark, folder):
    shuffle_partitions = 25 * spark.sparkContext.defaultParallelism
    session = clone_session(spark, {"spark.sql.shuffle.partitions": shuffle_partitions})
    detector = create_detector(session, folder)
    rows = [make_payment(n, f"U{n}", "10:00") for n in range(50)]
    replay(
        detector,
        Recording(
            create_daily_messages(session, rows, [make_payment(50, "U0", "10:01")])
        ),
    )
    (operator,) = (
        spark.read.format("state-metadata").load(detector.memory.path).collect()
    )
    assert operator.numPartitions < shuffle_partitions / 3
    assert get_state_metric(detector, "updated_rows") == [50, 1]


def test_end_to_end_state_row_count_is_bounded_by_user_groups(spark, folder):
    rows = [make_payment(n, f"U{n}", "10:00") for n in range(2 * REPLAY_USER_GROUPS)]
    ledgers = ParquetLedgers(spark, f"{folder}/ledgers")
    run_detection(create_daily_messages(spark, rows), ledgers, f"{folder}/job")
    detector = create_detector(spark, folder)
    assert detector.memory.read().count() == ledgers.history().count() == len(rows)
    assert max(get_state_metric(detector, "state_rows")) <= REPLAY_USER_GROUPS


def test_grouped_state_matches_per_user_state_without_restarts(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(replaying, "BACKLOG_BYTES", 0)
    per_user, grouped = (
        create_detector(spark, f"{folder}/{n}", user_groups=n) for n in (0, 3)
    )
    for detector in (per_user, grouped):
        replay(
            detector,
            Recording(create_daily_messages(spark, *generate_churning_user_payments())),
        )
    assert reasons(grouped.ledgers) == reasons(per_user.ledgers)
    assert (
        set(grouped.memory.changes().collect())
        == set(per_user.memory.changes().collect())
        != set()
    )
    assert (
        spark.read.json(grouped.progress.path).select("runId").distinct().count() == 1
    )


def test_timeout_evicts_only_idle_users_from_grouped_state(spark, folder):
    first_batch = [
        make_payment(n, f"U{n}", "10:00" if n < 100 else "10:30") for n in range(300)
    ]
    later_batches = [
        [make_payment(300, "U299", "10:40")],
        [make_payment(301, "U298", "10:41")],
    ]
    job = run(UserTracker(spark, folder, user_groups=4), first_batch, *later_batches)
    assert index_by_key(job.memory.stored(2), "user_id", "expires_at") == {
        **{f"U{n}": at("10:50") for n in range(100, 298)},
        "U298": at("11:01"),
        "U299": at("11:00"),
    }
    assert get_state_metric(job, "state_rows") == [4, 4, 4]


def test_retried_batch_with_grouped_state_is_counted_once(spark, folder):
    detector = create_detector(spark, folder, user_groups=1)
    second_batch = [
        make_payment(2, "A", "10:05", "India"),
        make_payment(3, "B", "10:05"),
        make_payment(4, "C", "09:00"),
    ]
    session = clone_session(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    )
    feed(detector, [make_payment(1, "A", "10:00")], second_batch, session=session)
    undo_last_commit(detector)
    resumed_detector = create_detector(spark, folder)
    feed(resumed_detector)
    assert resumed_detector.user_groups == 1
    totals_df = resumed_detector.audit().groupBy("outcome").sum("messages")
    assert dict(totals_df.collect()) == {
        "VALIDATED": 2,
        IMPOSSIBLE_TRAVEL: 1,
        "LATE": 1,
    }


def test_exported_state_initializes_detector_with_different_group_count(spark, folder):
    old_detector = create_detector(spark, f"{folder}/first", user_groups=2)
    earlier_rows = [make_payment(n, f"U{n}", "10:00", "XY"[n % 2]) for n in range(20)]
    replay(old_detector, Recording(create_daily_messages(spark, earlier_rows)))
    exported_state = old_detector.memory.export(f"{folder}/state")
    new_detector = create_detector(
        spark, f"{folder}/second", initial_state=exported_state, user_groups=3
    )
    later_rows = [make_payment(n, f"U{n}", "10:05", "X") for n in range(20)]
    replay(new_detector, Recording(create_daily_messages(spark, later_rows)))
    assert reasons(new_detector.ledgers) == {
        n: IMPOSSIBLE_TRAVEL if n % 2 else None for n in range(20)
    }
