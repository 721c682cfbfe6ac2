"""Tests that verdict correction scans and classifies each batch once. All payments are synthetic."""

from tests.support import (
    at,
    index_by_key,
    count_source_scans,
    make_payment,
    payments,
    is_cached_before_writes,
)
from txguard.functions.rules import CLEARED, IMPOSSIBLE_TRAVEL
from txguard.streaming.corrections import VerdictCorrector


def test_batch_is_scanned_once_and_unpersisted(spark, folder):
    job = VerdictCorrector(spark, folder)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    assert (
        count_source_scans(
            job, [make_payment(1, "A", "10:05"), make_payment(2, "B", "10:05")], 0
        )
        == 1
    )
    assert count_source_scans(job, [make_payment(3, "A", "10:00", "Chile")], 1) == 1
    assert index_by_key(job.changes.read(), "txn_id", "new_verdict") == {
        1: IMPOSSIBLE_TRAVEL
    }
    assert set(get_cached_rdds()) <= initial_rdd_ids


def test_verdict_table_and_change_log_share_cached_classification(spark, folder):
    rows = [make_payment(n, f"U{n}", "10:00") for n in range(50)]
    assert is_cached_before_writes(VerdictCorrector(spark, folder), rows)


def test_handles_nulls_duplicate_ids_and_empty_batches(spark, folder):
    duplicate = make_payment(6, "A", "10:00", "Chile", received_at=at("10:00", day=1))
    batches = [
        [],
        [
            make_payment(1, "A", "10:05"),
            make_payment(2, None, "10:05"),
            make_payment(3, "B", "10:05", None),
        ],
        [],
        [
            make_payment(4, None, "10:00", "Chile"),
            make_payment(5, "B", "10:00", amount=None),
            duplicate,
            duplicate,
        ],
        [make_payment(7, "A", "10:04", received_at=at("10:00", day=2))],
    ]
    job = VerdictCorrector(spark, folder)
    for batch_id, rows in enumerate(batches):
        job.process(payments(spark, rows), batch_id)
    assert sorted(map(tuple, job.changes.read().collect())) == [
        (1, at("10:00", day=1).date(), "A", CLEARED, IMPOSSIBLE_TRAVEL),
        (1, at("10:00", day=2).date(), "A", IMPOSSIBLE_TRAVEL, CLEARED),
    ]
    verdicts = index_by_key(job.verdicts.read(), "txn_id", "verdict")
    assert verdicts == dict.fromkeys(range(1, 7), CLEARED) | {7: IMPOSSIBLE_TRAVEL}
    assert job.verdicts.versions().filter("txn_id = 6").count() == 2
