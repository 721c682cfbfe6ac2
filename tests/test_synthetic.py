import math
import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest

from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    make_payment,
    payments,
    records,
)
from txguard.operators import synthetic
from txguard.operators.classify import classify
from txguard.plans import ingestion
from txguard.sources.wallet import WalletData

MINUTE = timedelta(minutes=1)


def assert_share(count, total, expected):
    assert abs(count / total - expected) < 5 * math.sqrt(
        expected * (1 - expected) / total
    )


def assert_high_amount(amount):
    assert 5050 <= amount <= 15000 and amount == round(amount, 2)


def test_synthetic_transactions_match_expected_distributions(spark, sample_dir):
    feed_rows = records(WalletData(spark, sample_dir).feed())
    synthetic_df = ingestion.synthesize_transactions(spark, sample_dir)
    rows = records(synthetic_df)
    assert sorted(row["txn_id"] for row in rows) == list(range(len(feed_rows)))
    assert all(
        row["event_ts"] == ingestion.LOAD_TIME + row["txn_id"] * timedelta(seconds=0.2)
        for row in rows
    )
    assert {row["user_id"] for row in rows} == {
        f"U{number}" for number in range(1001, 1201)
    }

    amounts = [row["amount"] for row in rows]
    assert min(amounts) == 1 and all(amount == round(amount, 2) for amount in amounts)
    assert abs(statistics.mean(amounts) - 183.58) < 5 * 120 / math.sqrt(len(rows))

    feed_category_counts = Counter(row["merchant_category"] for row in feed_rows)
    del feed_category_counts[None]
    sampled_category_counts = Counter(row["merchant_category"] for row in rows)
    assert (
        sampled_category_counts.keys()
        == dict(feed_category_counts.most_common(9)).keys()
    )
    for count in sampled_category_counts.values():
        assert_share(count, len(rows), 1 / 9)
    assert len({(row["user_id"], row["location"]) for row in rows}) == 200
    assert classify(synthetic_df).filter("is_fraud").isEmpty()


def test_most_frequent_skips_nulls_and_breaks_ties_by_code_point(spark):
    locations = [None, None, None, "b", "b", "😀", "\uffff", "", "Z"]
    df = payments(
        spark,
        [
            make_payment(n, "A", "10:00", location)
            for n, location in enumerate(locations)
        ],
    )
    assert synthetic.most_frequent(df, "location", 4) == ["b", "", "Z", "\uffff"]


def test_empty_categories_and_locations_generate_nulls(spark):
    rows = records(
        synthetic.generate_transactions(
            spark, 3, at("00:00"), categories=[], locations=[]
        )
    )
    assert [(row["merchant_category"], row["location"]) for row in rows] == [
        (None, None)
    ] * 3


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_high_value_injection_changes_only_amount(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    transactions_df = WalletData(spark, data_dir).transactions().drop("received_at")
    original_by_id = {row["txn_id"]: row for row in records(transactions_df)}
    rows = records(ingestion.inject_high_value(spark, data_dir))
    injected_amounts = [row["amount"] for row in rows if row["injected_reason"]]
    assert len(rows) == len(original_by_id)
    assert_share(len(injected_amounts), len(rows), 0.04)
    assert abs(statistics.mean(injected_amounts) - 10025) < 5 * 9950 / math.sqrt(
        12 * len(injected_amounts)
    )
    for row in rows:
        if row.pop("injected_reason"):
            assert_high_amount(row["amount"])
            row["amount"] = original_by_id[row["txn_id"]]["amount"]
        assert row == original_by_id[row["txn_id"]]


@pytest.mark.parametrize(
    ("tables", "share"), [("sample_dir", 0.04), ("awkward_dir", 0.3)]
)
def test_travel_injection_preserves_order_or_falls_back_to_high_value(
    spark, request, tables, share
):
    wallet_data = WalletData(spark, request.getfixturevalue(tables))
    transactions_df = wallet_data.transactions().drop("received_at")
    result_df = synthetic.inject_impossible_travel(
        transactions_df, ["Japan", "India"], share
    )
    result_by_id = {row["txn_id"]: row for row in records(result_df)}
    labels = {
        txn_id: row.pop("injected_reason") for txn_id, row in result_by_id.items()
    }
    assert_share(sum(map(bool, labels.values())), len(result_by_id), share)

    def sort_key(row):
        return row["user_id"], row["event_ts"], row["txn_id"]

    original_rows = sorted(records(transactions_df), key=sort_key)
    result_rows = sorted(result_by_id.values(), key=sort_key)
    assert [row["txn_id"] for row in result_rows] == [
        row["txn_id"] for row in original_rows
    ]
    for _, user_rows in groupby(original_rows, key=lambda row: row["user_id"]):
        user_rows = list(user_rows)
        for prev_row, row, next_row in zip(
            [None, *user_rows], user_rows, [*user_rows[1:], None]
        ):
            new_row = result_by_id[row["txn_id"]]
            label = labels[row["txn_id"]]
            can_inject_travel = prev_row and not labels[prev_row["txn_id"]]
            if can_inject_travel and next_row:
                earliest_candidate = {**row, "event_ts": prev_row["event_ts"] + MINUTE}
                can_inject_travel = sort_key(earliest_candidate) < sort_key(next_row)
            if label is None:
                assert new_row == row
            elif can_inject_travel:
                assert (
                    label == "IMPOSSIBLE_TRAVEL"
                    and new_row["location"] != prev_row["location"]
                )
                assert (new_row["event_ts"] - prev_row["event_ts"]) / MINUTE in range(
                    1, 11
                )
                assert {
                    **new_row,
                    "event_ts": row["event_ts"],
                    "location": row["location"],
                } == row
            else:
                assert (
                    label == "HIGH_VALUE"
                    and {**new_row, "amount": row["amount"]} == row
                )
                assert_high_amount(new_row["amount"])


def test_fraud_injection_is_independent_of_partitioning(spark, awkward_dir):
    transactions_df = WalletData(spark, awkward_dir).transactions()
    for inject in (synthetic.inject_high_value, synthetic.inject_impossible_travel):
        assert_same_rows(
            records(inject(transactions_df)),
            records(inject(transactions_df.repartition(5))),
        )


def test_rules_detect_all_injected_fraud(spark):
    classified_df = classify(
        synthetic.generate_traffic_with_fraud(spark, 5000, at("00:00"), per_second=0.1)
    )
    injected_df = classified_df.filter("injected_reason IS NOT NULL")
    reasons = index_by_key(injected_df, "txn_id", "fraud_reason")
    assert_share(len(reasons), 5000, 0.08)
    assert None not in reasons.values()
    assert injected_df.filter(
        "injected_reason = 'IMPOSSIBLE_TRAVEL' AND fraud_reason = 'HIGH_VALUE'"
    ).isEmpty()
