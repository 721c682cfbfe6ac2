"""Synthetic wallet tables that cover boundary conditions in a few hundred rows.

The data is skewed: one user has a third of the rows and one payment has dozens of duplicates.
Timestamps fall on five-minute intervals around midnight, with microsecond jitter, so ties and gaps
of exactly 10, 15 and 20 minutes are common. The malformed payloads are also synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support import Record, as_message, message

USERS = ["hot"] * 5 + [
    "",
    "U1",
    "u1",
    "U1 ",
    "\u00e9",
    "e\u0301",
    "😀" * 32,
    "\uffff",
    "O'Hara",
]
CATEGORIES = ["food"] * 4 + [
    "",
    "None",
    " food",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "back\\",
    "*",
]
LOCATIONS = ["Japan"] * 5 + ["India", "India", "japan", "", "雲" * 128, "𝔷" * 128]
AMOUNTS = [
    0.0,
    -5.0,
    0.004,
    1.005,
    10.0,
    10.0,
    19.99,
    50.0,
    2500.0,
    2500.01,
    4999.995,
    5000.0,
    5000.004,
    5000.01,
    7500.0,
    12000.5,
    999_999_999_999.99,
]
INVALID_FIELD_OVERRIDES = [
    {"user_id": None},
    {"event_ts": None},
    {"merchant_category": None},
    {"amount": None},
    {"location": None},
    {"user_id": "x" * 33},
    {"location": "x" * 129, "user_id": None},
    {"amount": float("nan")},
    {"amount": float("-inf")},
    {"amount": 999_999_999_999.995},
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe",
    b"{}",
    b"null",
    b"7",
    b'"text"',
    b"[{}]",
    b'{"user_id": "U1"',
    b'{"user_id": "\xc3"}',
    b"{'user_id': 'U1'}",
    b'{"a": 1} trailing',
    b'{"a": 1}{"a": 2}',
]
EDGE_CASE_JSON_FIELDS = [
    {"user_id": 7},
    {"amount": "12.5"},
    {"amount": "NaN"},
    {"amount": True},
    {"amount": 3},
    {"amount": [1]},
    {"Location": "x", "note": {"amount": 1}, "tags": [], "": None},
    {"timestamp": "2025-03-04"},
    {"timestamp": "2025-03-04 00:05:00"},
    {"timestamp": 1741046400},
    {"timestamp": "2025-03-04T05:50:00.5+05:45"},
    {"timestamp": "2025-02-30T00:00:00Z"},
    {"timestamp": "2025-03-04T00:05"},
    {"timestamp": "2025-03-04T00:05:00.1234567Z"},
]

FEED_MIDNIGHTS = [datetime(2025, 3, day, tzinfo=UTC) for day in (6, 7, 8)]
LEDGER_MIDNIGHTS = [datetime(2025, 2, day, tzinfo=UTC) for day in (2, 10, 11, 17)]
ARRIVAL_DELAYS = [
    timedelta(minutes=minutes) for minutes in (-5, 0, 0, 0, 5, 15, 20, 60, 24 * 60)
]


def tables(seed: int) -> dict[str, list[Record]]:
    rng = random.Random(seed)
    feed = _generate_feed(rng, 450)
    alerts, validated = _generate_ledgers(rng, feed)
    return {
        "wallet_txns": feed,
        "wallet_messages": _generate_messages(rng),
        "fraud_alerts": alerts,
        "validated_transactions": validated,
        "detector_state": _generate_user_state(rng),
        "fraud_labels": _generate_labels(rng, feed),
    }


def _random_timestamp(rng: random.Random, midnights: list[datetime]) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 999]))
    return rng.choice(midnights) + timedelta(minutes=5 * rng.randint(-9, 9)) + jitter


def _generate_payments(
    rng: random.Random, count: int, midnights: list[datetime]
) -> list[Record]:
    rows = [
        {
            "user_id": rng.choice(USERS),
            "event_ts": _random_timestamp(rng, midnights),
            "merchant_category": rng.choice(CATEGORIES),
            "amount": rng.choice(AMOUNTS),
            "location": rng.choice(LOCATIONS),
        }
        for _ in range(count)
    ]
    rows += [rows[0]] * (count // 8) + rng.sample(rows, count // 8)
    return [
        {**row, "received_at": row["event_ts"] + rng.choice(ARRIVAL_DELAYS)}
        for row in rows
    ]


def _assign_ids(rng: random.Random, rows: list[Record], column: str) -> list[Record]:
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [{**row, column: row_id} for row, row_id in zip(rows, ids)]


def _generate_feed(rng: random.Random, count: int) -> list[Record]:
    rows = _generate_payments(rng, count, FEED_MIDNIGHTS)
    rows += [
        {**row, **overrides}
        for overrides in INVALID_FIELD_OVERRIDES
        for row in [rng.choice(rows)] * 2
    ]
    return _assign_ids(rng, rows, "txn_id")


def _generate_messages(rng: random.Random) -> list[Record]:
    rows = [as_message(row) for row in _generate_feed(rng, 300)]
    template = rows[0]
    edge_case_payloads = [
        json.dumps({**json.loads(template["payload"]), **fields})
        for fields in EDGE_CASE_JSON_FIELDS
    ]
    rows += [
        message(0, payload, template["received_at"])
        for payload in edge_case_payloads + MALFORMED_PAYLOADS
    ]
    rows = _assign_ids(rng, _assign_ids(rng, rows, "message_id"), "topic_offset")
    return [{**row, "topic_partition": rng.choice([0, 0, 0, 1, 5])} for row in rows]


def _generate_ledgers(
    rng: random.Random, feed: list[Record]
) -> tuple[list[Record], list[Record]]:
    ledger_rows = [
        {
            **row,
            "timestamp": row["event_ts"],
            "amount": Decimal(repr(row["amount"])).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            ),
            "fraud_reason": rng.choice(["HIGH_VALUE", "IMPOSSIBLE_TRAVEL", "MANUAL"]),
            "created_at": row["received_at"],
        }
        for row in _generate_payments(rng, 500, LEDGER_MIDNIGHTS + FEED_MIDNIGHTS[:1])
        + feed[:30]
    ]
    rng.shuffle(ledger_rows)
    return _assign_ids(rng, ledger_rows[:260], "id"), _assign_ids(
        rng, ledger_rows[250:], "id"
    )


def _generate_user_state(rng: random.Random) -> list[Record]:
    start = FEED_MIDNIGHTS[0] - timedelta(minutes=45)
    timestamps = [None, start, start - timedelta(minutes=5), start + timedelta(days=9)]
    locations = [None, *LOCATIONS]
    return [
        {
            "user_id": user,
            "last_event_ts": rng.choice(timestamps),
            "last_location": rng.choice(locations),
        }
        for user in [*sorted(set(USERS))[2:], "closed"]
    ]


def _generate_labels(rng: random.Random, feed: list[Record]) -> list[Record]:
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    label_delays = [
        -microsecond,
        0 * day,
        day,
        day,
        2 * day,
        2 * day + microsecond,
        20 * day,
    ]
    labelled_txns = (
        rng.choices(feed, k=300) + feed[:1] * 100 + [{**feed[0], "txn_id": 10**9}]
    )
    return [
        {
            "txn_id": row["txn_id"],
            "confirmed_fraud": rng.choice([True, False, False, None]),
            "labelled_at": row["received_at"] + rng.choice(label_delays),
        }
        for row in labelled_txns
    ]
