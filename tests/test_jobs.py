"""Tests for the persisted output of batch jobs and their behaviour on reruns."""

import csv
import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_message,
    assert_same_rows,
    at,
    index_by_key,
    create_df,
    make_ledger_row,
    message,
    make_payment,
    payments,
    records,
    write_wallet_tables,
)
from txguard import Rules, schemas
from txguard.jobs import loading, repairs
from txguard.jobs.end_to_end import detect_and_report
from txguard.jobs.running_totals import RunningTotals
from txguard.sources.batch_tables import VersionedTable
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.wallet import WalletData

CATEGORIES = [
    "",
    "None",
    " padded ",
    "a,b",
    '"',
    'say "hi"',
    "two\nlines",
    "cr\r\n",
    "\r",
    "#",
    "\\",
    "雲",
]


@pytest.fixture
def ledgers(spark, tmp_path):
    """Return a writable copy of small ledgers in which the n-th category has n alerts."""
    alert_categories = [
        category for count, category in enumerate(CATEGORIES, 1) for _ in range(count)
    ]
    alerts = [
        make_ledger_row(n, "A", "05:00", "1.00", merchant_category=category)
        for n, category in enumerate(alert_categories)
    ]
    validated = [
        make_ledger_row(1, "B", "06:00", "12345678.90"),
        make_ledger_row(2, "B", "19:00", "-0.05"),
    ]
    source_dir = write_wallet_tables(
        tmp_path / "source", fraud_alerts=alerts, validated_transactions=validated
    )
    target_ledgers = ParquetLedgers(spark, str(tmp_path / "ledgers"))
    loading.copy_ledgers(ParquetLedgers(spark, source_dir), target_ledgers)
    return target_ledgers


def read_csv_rows(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_incremental_running_totals_match_single_run(spark, ledgers, folder):
    incremental, single_run = (
        RunningTotals(spark, f"{folder}/{name}") for name in ("steps", "once")
    )
    single_run.catch_up(ledgers.history())
    incremental.catch_up(ledgers.history(), now=at("06:30"))
    assert index_by_key(incremental.read(), "run_at", "validated_amount") == {
        at("06:00"): 0
    }
    for _ in range(2):
        incremental.catch_up(ledgers.history())
    assert_same_rows(records(incremental.read()), records(single_run.read()))
    assert index_by_key(incremental.read(), "run_at", "new_validated") == {
        at("06:00"): 0,
        at("12:00"): 1,
        at("18:00"): 0,
        at("00:00", day=1): 1,
    }


def test_backfill_overwrites_previous_run(spark, folder):
    raw_df = create_df(
        spark,
        [as_message(make_payment(1, "A", "10:00", amount=600.005)), message(2, "{")],
        schemas.MESSAGE_SCHEMA,
    )
    ledgers = ParquetLedgers(spark, folder)
    loading.backfill(raw_df, ledgers, at("11:00"))
    loading.backfill(raw_df, ledgers, at("12:00"), Rules(high_value_threshold=500))
    expected_row = make_ledger_row(
        1, "A", "10:00", "600.01", created_at=at("12:00"), ledger=schemas.ALERTS
    )
    assert records(ledgers.history()) == [expected_row]
    assert index_by_key(
        spark.read.parquet(f"{folder}/quarantine"), "message_id", "payload"
    ) == {2: b"{"}


def test_merge_inserts_new_payments_once_with_unique_ids(spark, ledgers):
    rows_before = records(ledgers.history())
    feed_df = payments(
        spark,
        [
            make_payment(1, "B", "19:00", amount=-0.051),
            make_payment(2, "B", "19:05", "India"),
            make_payment(3, "B", "19:05", "India"),
            make_payment(4, "C", "19:05"),
        ],
    )
    inserted_df = loading.merge(feed_df, ledgers, at("20:00"))
    assert index_by_key(inserted_df, "txn_id", "fraud_reason") == {
        2: "IMPOSSIBLE_TRAVEL",
        4: None,
    }
    assert loading.merge(feed_df, ledgers, at("21:00")).isEmpty()
    rows_after = records(ledgers.history())
    assert_same_rows(rows_after, rows_before + records(inserted_df.drop("txn_id")))
    assert len({(row["ledger"], row["id"]) for row in rows_after}) == len(rows_after)


def test_end_to_end_job_is_idempotent(spark, ledgers, folder):
    raw_df = create_df(
        spark,
        [as_message(make_payment(1, "Z", "10:00", amount=6000.0))],
        schemas.MESSAGE_SCHEMA,
    )
    for _ in range(2):
        reports = detect_and_report(
            raw_df, ledgers, f"{folder}/job", f"{folder}/reports", at("12:00")
        )
        metrics = index_by_key(reports.read_figures(), "item", "figure")
        assert metrics["fraud_amount"] == Decimal("6078.00")
    assert len(index_by_key(ledgers.read(schemas.ALERTS), "id", "user_id")) == 79


def test_reclassify_day_looks_back_past_midnight_and_preserves_other_days(
    spark, folder
):
    rows = [
        make_payment(1, "A", "23:55"),
        make_payment(2, "A", "00:00", "India", event_ts=at("00:05", day=1)),
    ]
    for day in (10, 11):
        repairs.reclassify_day(payments(spark, rows), date(2026, 5, day), folder)
    assert index_by_key(spark.read.parquet(folder), "txn_id", "fraud_reason") == {
        1: None,
        2: "IMPOSSIBLE_TRAVEL",
    }
    repairs.reclassify_day(payments(spark, rows[:1]), date(2026, 5, 11), folder)
    assert index_by_key(spark.read.parquet(folder), "txn_id", "fraud_reason") == {
        1: None
    }


def test_upsert_state_ignores_older_events(spark, folder):
    table = VersionedTable(spark, folder, repairs.MERGED_STATE_SCHEMA)
    repairs.upsert_state(
        table,
        payments(spark, [make_payment(1, "A", "10:00"), make_payment(2, "B", "10:00")]),
    )
    updates_df = payments(
        spark,
        [
            make_payment(3, "A", "09:00", "India"),
            make_payment(4, "B", "11:00", "India"),
        ],
    )
    for _ in range(2):
        repairs.upsert_state(table, updates_df)
        assert index_by_key(table.read(), "user_id", "last_location") == {
            "A": "Japan",
            "B": "India",
        }


def test_rebuilt_state_can_be_read_as_saved_state(spark, ledgers, folder):
    repairs.rebuild_state(ledgers.history(), folder)
    state_df = WalletData(spark, folder).saved_state()
    assert index_by_key(state_df, "user_id", "last_event_ts") == {
        "A": at("05:00"),
        "B": at("19:00"),
    }


def test_deduplicated_ledgers_are_readable_and_have_no_duplicates(
    spark, ledgers, folder
):
    first_pass_df = repairs.write_deduplicated_ledgers(ledgers, f"{folder}/once")
    second_pass_df = repairs.write_deduplicated_ledgers(
        ParquetLedgers(spark, f"{folder}/once"), f"{folder}/twice"
    )
    assert first_pass_df.agg(F.sum("copies")).first()[0] == ledgers.history().count()
    assert_same_rows(
        records(second_pass_df), records(first_pass_df.withColumn("copies", F.lit(1)))
    )
