from datetime import timedelta

import pytest

from tests.support import (
    at,
    index_by_key,
    create_df,
    make_payment,
    payments,
    get_physical_plan,
)
from txguard import Rules, schemas
from txguard.operators.classify import (
    filter_valid_transactions,
    classify,
    classify_from_state,
)
from txguard.sources.wallet import WalletData

HIGH, TRAVEL = "HIGH_VALUE", "IMPOSSIBLE_TRAVEL"

# Each case is (user, time, category, amount, country, expected fraud reason).
CASES = {
    "exactly the threshold": ("A", "10:00", "grocery", 5000.00, "Japan", None),
    "one cent over": ("A", "10:01", "grocery", 5000.01, "Japan", HIGH),
    "first row of another user": ("B", "10:00", "fuel", 10.0, "India", None),
    "exactly ten minutes": ("B", "10:10", "travel", 20.0, "Canada", TRAVEL),
    "one microsecond over": ("B", "10:20:00.000001", "fuel", 30.0, "India", None),
    "high value needs no history": ("C", "10:00", "gaming", 6000.0, "Germany", HIGH),
    "travel wins over high value": (
        "C",
        "10:05",
        "electronics",
        9000.0,
        "Singapore",
        TRAVEL,
    ),
    "only the previous row counts": ("C", "10:06", "fashion", 40.0, "Singapore", None),
    "going back is travel too": ("C", "10:07", "travel", 50.0, "Germany", TRAVEL),
    "smaller id goes first": ("D", "10:00", "utilities", 60.0, "Australia", None),
    "a gap of zero counts": ("D", "10:00", "travel", 70.0, "Japan", TRAVEL),
    "negative amount": ("E", "10:00", "healthcare", -5.0, "Japan", None),
    "case matters": ("E", "10:01", "grocery", 80.0, "japan", TRAVEL),
    "compared before rounding": ("F", "10:00", "restaurants", 5000.004, "India", HIGH),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [
        make_payment(
            txn_id,
            user,
            event_time,
            location,
            merchant_category=category,
            amount=amount,
        )
        for txn_id, (user, event_time, category, amount, location, _) in enumerate(
            CASES.values()
        )
    ]
    return classify(payments(spark, reversed(rows)))


def test_high_value_and_travel_rule_boundaries(judged):
    reasons = index_by_key(judged, "txn_id", "fraud_reason")
    assert {name: reasons[txn_id] for txn_id, name in enumerate(CASES)} == {
        name: case[-1] for name, case in CASES.items()
    }


def test_custom_thresholds_are_applied(spark):
    rows = [
        make_payment(1, "A", "10:00", amount=101.0),
        make_payment(2, "A", "10:30", "India"),
    ]
    classified_df = classify(payments(spark, rows), Rules(100, timedelta(minutes=30)))
    assert index_by_key(classified_df, "txn_id", "fraud_reason") == {1: HIGH, 2: TRAVEL}


def test_negative_travel_window_raises():
    with pytest.raises(ValueError, match="travel_window"):
        Rules(travel_window=timedelta(seconds=-1))


def test_invalid_transaction_is_not_used_as_previous_row(spark):
    rows = [
        make_payment(1, "A", "10:00"),
        make_payment(2, "A", "10:01", "India", amount=float("nan")),
        make_payment(3, "A", "10:02"),
    ]
    classified_df = classify(filter_valid_transactions(payments(spark, rows)))
    assert index_by_key(classified_df, "txn_id", "fraud_reason") == {1: None, 3: None}


def test_saved_state_applies_only_to_first_row_per_user(spark):
    state_rows = [
        ("recent", at("09:55"), "India"),
        ("ahead", at("10:05"), "India"),
        ("half", None, "India"),
    ]
    state_df = create_df(
        spark,
        [dict(zip(schemas.USER_STATE_SCHEMA.names, row)) for row in state_rows],
        schemas.USER_STATE_SCHEMA,
    )
    users = ["recent", "recent", "ahead", "half", "new"]
    rows = [make_payment(txn_id, user, "10:00") for txn_id, user in enumerate(users)]
    classified_df = classify_from_state(payments(spark, rows), state_df)
    assert index_by_key(classified_df, "txn_id", "fraud_reason") == {
        0: TRAVEL,
        1: None,
        2: None,
        3: None,
        4: None,
    }
    assert index_by_key(classified_df, "txn_id", "used_saved_state") == {
        0: True,
        1: False,
        2: True,
        3: False,
        4: False,
    }


def test_classification_uses_one_shuffle_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(classify(WalletData(spark, sample_dir).transactions()))
    assert (
        plan.count("Exchange") == plan.count("Window ") == plan.count("FileScan") == 1
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert "PushedFilters: [IsNotNull(" in plan
