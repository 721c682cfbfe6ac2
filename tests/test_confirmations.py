"""Tests that the payment-label join is unaffected by stream arrival order or a skewed join key."""

from datetime import timedelta
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import at, index_by_key, create_df, make_payment, payments, records
from txguard import schemas
from txguard.functions.instants import (
    DAY,
    HOUR,
    MICROSECOND,
    timestamp_literal,
    to_micros,
    shift_timestamp,
)
from txguard.plans.live import label_join_health
from txguard.streaming import confirmations
from txguard.streaming.confirmations import ConfirmedCases
from txguard.streaming.replay import Recording, replay

NOON = at("12:00")
JOIN_OPERATOR = "symmetricHashJoin"


def label(txn_id, delay, confirmed=True, since=NOON):
    return {
        "txn_id": txn_id,
        "labelled_at": since + delay,
        "confirmed_fraud": confirmed,
    }


def match(spark, job_dir, transactions, labels, lag=timedelta(0)):
    """Replay the label join day by day, delivering each label ``lag`` after its ``labelled_at``."""
    job = ConfirmedCases(spark, job_dir)
    labels_df = create_df(spark, labels, schemas.LABEL_SCHEMA)
    delivered_df = labels_df.withColumn(
        "delivered_at", shift_timestamp("labelled_at", lag)
    )
    replay(
        job,
        Recording(payments(spark, transactions)),
        Recording(delivered_df, "delivered_at"),
    )
    return job


@pytest.mark.parametrize("lag_days", [-5, 0, 5])
def test_each_case_is_emitted_once_regardless_of_stream_lag(spark, folder, lag_days):
    transactions = [make_payment(txn_id, "ann", "12:00") for txn_id in range(1, 7)]
    transactions += [
        make_payment(7, "bob", "23:00"),
        make_payment(8, "bob", "12:00", received_at=NOON + DAY),
    ]
    labels = [
        label(1, timedelta(0)),
        label(2, 48 * HOUR),
        label(3, 48 * HOUR + MICROSECOND),
        *(label(4, hours * HOUR) for hours in (-1, 20, 20, 30, 40)),
        label(5, HOUR, confirmed=False),
        label(5, 2 * HOUR, confirmed=None),
        label(6, -MICROSECOND),
        label(7, 49 * HOUR),
        label(99, 54 * HOUR),
    ]
    job = match(spark, folder, transactions, labels, lag_days * DAY)
    delay_hours = {1: 0, 2: 48, 4: 20, 7: 38}
    expected = {
        txn_id: to_micros(delay * HOUR) for txn_id, delay in delay_hours.items()
    }
    assert index_by_key(job.output.read(), "txn_id", "delay_us") == expected


def test_hot_key_labels_are_deduplicated_to_one_case(spark, folder):
    transactions = [make_payment(txn_id, "ann", "12:00") for txn_id in range(200)]
    hot_key_labels = [
        label(0, timedelta(seconds=second)) for second in range(-2999, 3000, 2)
    ]
    other_labels = [label(txn_id, HOUR) for txn_id in range(1, 200)]
    job = match(
        spark, folder, transactions, hot_key_labels + hot_key_labels + other_labels
    )
    expected = dict.fromkeys(range(200), to_micros(HOUR)) | {0: 1_000_000}
    assert index_by_key(job.output.read(), "txn_id", "delay_us") == expected
    (batch,) = get_state_metrics(job, JOIN_OPERATOR)
    assert batch["state_rows"] < 200 * (job.salts + 1) + 100


def get_state_metrics(job, operator):
    metrics_df = job.progress.state().where(F.col("operator") == operator)
    return records(metrics_df.orderBy("batch_id"))


def test_expired_payments_and_labels_are_evicted_from_state(spark, folder):
    days = [NOON + n * 4 * DAY for n in range(4)]
    transactions = [
        make_payment(n, "ann", "12:00", received_at=day) for n, day in enumerate(days)
    ]
    job = match(
        spark,
        folder,
        transactions,
        [label(n, HOUR, since=day) for n, day in enumerate(days)],
    )
    assert job.output.read().count() == 4
    # The next batch advances the watermark past a day's rows, and the one after it evicts them.
    state_rows_per_day = job.salts + 1
    join_metrics = get_state_metrics(job, JOIN_OPERATOR)
    dedup_metrics = get_state_metrics(job, "applyInPandasWithState")
    assert [batch["state_rows"] for batch in join_metrics] == [state_rows_per_day] + [
        2 * state_rows_per_day
    ] * 3
    assert [batch["state_rows"] for batch in dedup_metrics] == [1, 2, 2, 2]
    assert not any(batch["dropped_rows"] for batch in join_metrics + dedup_metrics)


def test_health_report_state_rows_equal_updates_minus_evictions(
    spark, awkward_dir, empty_dir
):
    join_metrics_df = label_join_health(spark, awkward_dir, DAY).where(
        F.col("operator") == JOIN_OPERATOR
    )
    batches = records(join_metrics_df.orderBy("batch_id"))
    expected_state_rows = accumulate(
        batch["updated_rows"] - batch["evicted_rows"] for batch in batches
    )
    assert [batch["state_rows"] for batch in batches] == list(expected_state_rows)
    assert any(batch["evicted_rows"] for batch in batches)
    assert not any(
        row.state_rows for row in label_join_health(spark, empty_dir).collect()
    )


def test_label_behind_watermark_is_dropped_and_counted(spark, folder, caplog):
    days = [NOON + n * DAY for n in range(4)]
    transactions = [
        make_payment(n, "ann", "12:00", received_at=day) for n, day in enumerate(days)
    ]
    labels_df = create_df(
        spark,
        [label(n, HOUR, since=day) for n, day in enumerate(days)],
        schemas.LABEL_SCHEMA,
    )
    delivered_at = F.when(labels_df.txn_id == 0, timestamp_literal(days[-1])).otherwise(
        labels_df.labelled_at
    )
    job = ConfirmedCases(spark, folder)
    label_source = Recording(
        labels_df.withColumn("delivered_at", delivered_at), "delivered_at"
    )
    replay(job, Recording(payments(spark, transactions)), label_source)
    assert index_by_key(job.output.read(), "txn_id", "delay_us").keys() == {1, 2, 3}
    assert [
        batch["dropped_rows"] for batch in get_state_metrics(job, JOIN_OPERATOR)
    ] == [0, 0, 0, 1]
    assert "batch 3: 1 rows fell behind the watermark" in caplog.text


def test_default_session_stores_each_payment_once_in_rocksdb(spark, folder):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    job = match(
        session,
        folder,
        [make_payment(n, "ann", "12:00") for n in range(50)],
        [label(0, HOUR)],
    )
    assert [batch["state_rows"] for batch in get_state_metrics(job, JOIN_OPERATOR)] == [
        51
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(folder, "checkpoint", "offsets", "0").read_text()
    )


def test_payments_in_grouped_state_are_matched_individually(spark, folder, monkeypatch):
    monkeypatch.setattr(confirmations, "_REPORT_GROUPS", 2)
    arrival_times = {n: at("00:00") + n * DAY / 100 for n in range(200)}
    transactions = [
        make_payment(n, "ann", "12:00", received_at=time)
        for n, time in arrival_times.items()
    ]
    delays = {n: [0 * HOUR, 48 * HOUR, 49 * HOUR, -HOUR][n % 4] for n in arrival_times}
    labels = [label(n, delay, since=arrival_times[n]) for n, delay in delays.items()]
    labels += [label(n, 47 * HOUR, since=arrival_times[n]) for n in range(0, 200, 4)]
    job = ConfirmedCases(spark, folder, groups=4)
    label_source = Recording(
        create_df(spark, labels, schemas.LABEL_SCHEMA), "labelled_at"
    )
    replay(job, Recording(payments(spark, transactions)), label_source)
    actual = sorted((row.txn_id, row.delay_us) for row in job.output.read().collect())
    assert actual == [(n, to_micros(delay)) for n, delay in delays.items() if n % 4 < 2]
    assert sum(
        batch["updated_rows"] for batch in get_state_metrics(job, JOIN_OPERATOR)
    ) == 2 * 4 + len(labels)
    assert (
        max(
            batch["state_rows"]
            for batch in get_state_metrics(job, "applyInPandasWithState")
        )
        == 2
    )
