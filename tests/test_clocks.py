"""Tests for producer clock skew limits, with hand-computed expected values."""

from decimal import Decimal

import pytest

from tests.support import at, make_payment, payments
from txguard import StreamTiming
from txguard.analytics.clocks import sweep_clock_skew_limits
from txguard.functions.instants import MINUTE


def test_future_timestamp_is_quarantined_or_makes_later_batches_late(spark):
    rows = [
        make_payment(1, "A", "10:00", event_ts=at("10:30:00.000999"), amount=1.0),
        make_payment(2, "B", "10:00:59", amount=2.0),
        make_payment(3, "C", "10:15", amount=4.0),
        make_payment(4, "D", "10:15:00.000001", amount=8.0),
        make_payment(5, None, "10:00", event_ts=at("23:00")),
    ]
    skew_limits = [0 * MINUTE, 30 * MINUTE, 31 * MINUTE, 31 * MINUTE]
    results = sweep_clock_skew_limits(payments(spark, rows), skew_limits).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, Decimal(1), 0, Decimal(0)),
        (1800, 1, Decimal(1), 0, Decimal(0)),
        (1860, 0, Decimal(0), 1, Decimal(4)),
    ]


def test_rejects_negative_max_clock_lead():
    with pytest.raises(ValueError, match="max_clock_lead"):
        StreamTiming(max_clock_lead=-MINUTE)
