"""Tests for the ledger row lifecycle: compaction, retention, transfers, and the warehouse copy."""

import shutil
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_message,
    at,
    index_by_key,
    create_df,
    make_ledger_row,
    make_payment,
    payments,
)
from txguard import schemas
from txguard.functions.instants import MINUTE
from txguard.jobs.compaction import (
    compact,
    repartition_for_compaction,
    list_superseded_folders,
)
from txguard.jobs.retention import retire, archive_all_ledgers
from txguard.jobs.reviews import ReviewJournal
from txguard.operators.classify import classify
from txguard.schemas import ALERT_SCHEMA, ALERTS, LEDGER_SCHEMAS, VALIDATED
from txguard.sources import files
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.topics import FileTopic
from txguard.streaming.detector import Detector

HOURLY_ROWS = [
    make_ledger_row(hour, "A", f"{hour:02}:00", f"{hour - 2}.25") for hour in range(6)
]


@pytest.fixture
def ledgers(spark, folder):
    return ParquetLedgers(spark, f"{folder}/ledgers")


def book(ledgers, rows, batch_name):
    ledgers.book_all(
        dict.fromkeys(LEDGER_SCHEMAS, create_df(ledgers.spark, rows, ALERT_SCHEMA)),
        batch_name,
    )


def remove_superseded_folders(ledgers):
    for ledger in LEDGER_SCHEMAS:
        for path in list_superseded_folders(ledgers, ledger):
            shutil.rmtree(path)


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def test_retention_retry_after_failure_does_not_double_count_rows(
    ledgers, folder, monkeypatch
):
    book(ledgers, HOURLY_ROWS, "all")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "move", lambda *args: 1 / 0)
        retire(ledgers, ALERTS, f"{folder}/archive", at("02:00"))
    assert (ids(ledgers.read(ALERTS)), ids(ledgers.archived(ALERTS))) == (
        list(range(6)),
        [],
    )
    retire(ledgers, ALERTS, f"{folder}/archive", at("02:00"))
    live_df, carried_forward_df = ledgers.read_with_carried(ALERTS)
    assert (ids(live_df), ids(ledgers.archived(ALERTS))) == ([2, 3, 4, 5], [0, 1])
    assert [(row.rows, row.amount) for row in carried_forward_df.collect()] == [
        (2, Decimal("-3.50"))
    ]


def test_batches_are_compacted_and_archived_while_detector_runs(spark, ledgers, folder):
    topic = FileTopic(f"{folder}/topic")
    topic.create(spark)
    with Detector(spark, f"{folder}/job", ledgers).running(
        topic.stream(spark)
    ) as query:

        def process_payment(txn_id):
            row = as_message(make_payment(txn_id, "A", "10:00"))
            topic.publish(create_df(spark, [row], schemas.MESSAGE_SCHEMA), str(txn_id))
            query.processAllAvailable()
            return datetime.now(UTC)

        after_first_batch = process_payment(1)
        after_second_batch = process_payment(2)
        _ = process_payment(3)
        assert len(compact(ledgers, VALIDATED, after_second_batch)) == 2
        remove_superseded_folders(ledgers)
        process_payment(4)
        assert ids(ledgers.history()) == [1, 2, 3, 4]
        assert retire(ledgers, VALIDATED, f"{folder}/archive", after_first_batch) == 1
        assert retire(ledgers, VALIDATED, f"{folder}/archive", datetime.now(UTC)) == 3
        remove_superseded_folders(ledgers)
        process_payment(5)
    assert (ids(ledgers.history()), ids(ledgers.archived(VALIDATED))) == (
        [5],
        [1, 2, 3, 4],
    )


def outcomes(spark, *labels):
    rows = [
        {
            "txn_id": txn_id,
            "labelled_at": at("12:00") + minute * MINUTE,
            "confirmed_fraud": is_fraud,
        }
        for txn_id, minute, is_fraud in labels
    ]
    return create_df(spark, rows, schemas.LABEL_SCHEMA)


def test_reviews_transfer_payments_between_ledgers_idempotently(spark, folder):
    rows = [
        make_payment(1, "A", "10:00", amount=-1.005),
        make_payment(2, "B", "10:00", amount=6000.0),
    ]
    classified_df = classify(payments(spark, rows))
    journal = ReviewJournal(spark, folder)
    labels = [
        (1, 0, False),
        (1, 1, True),
        (1, 1, False),
        (1, 2, None),
        (1, 3, False),
        (9, 0, True),
    ]
    labels += [(2, -999, False), (2, -999, False)]
    for new_labels in ([], [], [(1, 4, True), (2, 5, False)]):
        journal.post(classified_df, outcomes(spark, *labels, *new_labels))
    transfers_df = journal.transfers().select(
        "txn_id", "entry_no", "from_ledger", "to_ledger", "amount"
    )
    refund = Decimal("-1.01")
    assert sorted(map(tuple, transfers_df.collect())) == [
        (1, 1, VALIDATED, ALERTS, refund),
        (1, 2, ALERTS, VALIDATED, refund),
        (1, 3, VALIDATED, ALERTS, refund),
        (2, 1, ALERTS, VALIDATED, 6000),
    ]
    totals = sorted(map(tuple, journal.totals().collect()))
    assert totals == [(ALERTS, 6000, refund), (VALIDATED, refund, 6000)]


def test_review_journal_handles_thousands_of_labels_per_payment(spark, folder):
    journal = ReviewJournal(spark, folder)
    labels = [(1, minute, minute // 3 % 2 == 0) for minute in range(3000)]
    journal.post(
        classify(payments(spark, [make_payment(1, "A", "10:00")])),
        outcomes(spark, *labels),
    )
    expected = {i + 1: at("12:00") + 3 * i * MINUTE for i in range(1000)}
    assert index_by_key(journal.transfers(), "entry_no", "decided_at") == expected


def test_large_compaction_is_partitioned_across_available_cores(spark):
    df = spark.range(600_000).withColumn(
        "created_at", F.timestamp_seconds(F.col("id") % 999)
    )
    partition_sizes_df = (
        repartition_for_compaction(df, 600_000).groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes_df.count() == min(spark.sparkContext.defaultParallelism, 2)
    assert sum(row["count"] for row in partition_sizes_df.collect()) == 600_000
