"""Tests for the message wire format. All payloads, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, message, make_payment, payments, records
from txguard import schemas
from txguard.analytics.monitoring import profile_payload_fields
from txguard.operators import messages
from txguard.plans import ingestion
from txguard.sources.topics import KafkaTopic, FileTopic, kafka_records_to_messages
from txguard.sources.wallet import WalletData

SAMPLE_PAYLOAD = {
    "user_id": "U1001",
    "timestamp": "2026-05-10T10:00:00+00:00",
    "merchant_category": "electronics",
    "amount": 123.45,
    "location": "Sri Lanka",
}


def make_payload(**overrides):
    return json.dumps({**SAMPLE_PAYLOAD, **overrides})


def make_payload_without(field):
    return json.dumps(
        {name: value for name, value in SAMPLE_PAYLOAD.items() if name != field}
    )


def make_payload_ending_with(raw_field):
    return f"{make_payload()[:-1]}, {raw_field}}}"


ACCEPTED_CASES = [
    (
        make_payload(timestamp="2026-05-10T15:30:00.123456+05:30"),
        "event_ts",
        at("10:00:00.123456"),
    ),
    (make_payload(timestamp="2026-05-10T10:00:00Z"), "event_ts", at("10:00")),
    (make_payload(timestamp="2026-05-10 10:00:00.5"), "event_ts", at("10:00:00.5")),
    (make_payload(timestamp="2026-05-10"), "event_ts", at("00:00")),
    (make_payload(device={"location": "pocket", "amount": 1}), "location", "Sri Lanka"),
    (make_payload(user_id=7), "user_id", "7"),
    (make_payload(user_id="😀" * 32), "user_id", "😀" * 32),
    (make_payload(location=""), "location", ""),
    (make_payload(amount=3), "amount", 3.0),
    (make_payload(amount=999_999_999_999.99), "amount", 999_999_999_999.99),
    (make_payload_ending_with('"amount": 2e1'), "amount", 20.0),
    (f" {make_payload()}\n", "amount", 123.45),
    (make_payload_ending_with('"user_id": 1e2'), "user_id", "1e2"),
    (make_payload_ending_with('"user_id": 1.50'), "user_id", "1.50"),
    (
        make_payload_ending_with('"user_id": 12345678901234567890.5'),
        "user_id",
        "12345678901234567890.5",
    ),
    (make_payload_ending_with('"user_id": true'), "user_id", "true"),
    (
        make_payload_ending_with('"location": {"_1_": [1.50, "_2", "", "\\""]}'),
        "location",
        '{"_1_":[1.50,"_2","","\\""]}',
    ),
    (make_payload(location="_7"), "location", "_7"),
    (make_payload(location="+INF 1: \\"), "location", "+INF 1: \\"),
    (make_payload(damage="none", values=[], end_of_payload=1), "amount", 123.45),
]
FORGED_SENTINEL_PAYLOAD = make_payload() + ', {"end_of_payload":""}]} junk'
INVALID_TIMESTAMPS = [
    "",
    "x",
    "2026",
    "10:00:00",
    "2026-02-30",
    "2026-05-10T24:00:00",
    "2026-05-10\n",
]
REJECTED = {
    "bad_payload": [
        None,
        "",
        "{bad",
        make_payload()[:-1],
        "null",
        "7",
        f"[{make_payload()}]",
        make_payload() + " x",
        make_payload() + make_payload(),
        f"{make_payload()},{make_payload()}",
        make_payload().replace('"', "'"),
        make_payload().encode().replace(b"Sri", b"\xff"),
        make_payload()[:-2] + "\t}",
        make_payload_ending_with('"user_id": [tru]'),
        make_payload_ending_with('"x": ' + "[" * 5000 + "]" * 5000),
        FORGED_SENTINEL_PAYLOAD,
        make_payload() + '], "values": [' + make_payload(),
        make_payload_ending_with("1: 2"),
        make_payload_ending_with('"x": "open\\1'),
        make_payload() + ', "open',
        *(
            make_payload_ending_with(f'"x": {token}')
            for token in ("+INF", "-INF", "+Infinity", "01", "1.", "-")
        ),
    ],
    "bad_timestamp": [
        "{}",
        make_payload_without("timestamp"),
        make_payload(timestamp=1778407200),
        *(make_payload(timestamp=text) for text in INVALID_TIMESTAMPS),
    ],
    "missing_field": [
        make_payload_without("user_id"),
        make_payload(location=None),
        make_payload().replace("location", "Location"),
    ],
    "too_long": [
        make_payload(user_id="x" * 33),
        make_payload(merchant_category="x" * 129, amount=None),
    ],
    "bad_amount": [
        make_payload_without("amount"),
        make_payload_ending_with('"amount": "late duplicate"'),
        make_payload_ending_with('"amount": {"a": 1, "a": 2}'),
        make_payload(amount="_5"),
        *(
            make_payload(amount=value)
            for value in ("12.5", True, float("nan"), 1e12, 999_999_999_999.995)
        ),
    ],
}


def decoded(spark, payloads):
    messages_df = create_df(
        spark, [message(*pair) for pair in enumerate(payloads)], schemas.MESSAGE_SCHEMA
    )
    return sorted(
        records(messages.decode(messages_df)), key=lambda row: row["message_id"]
    )


def test_valid_edge_case_payloads_are_accepted(spark):
    rows = decoded(spark, [payload for payload, _, _ in ACCEPTED_CASES])
    for row, (payload, column, expected) in zip(rows, ACCEPTED_CASES, strict=True):
        assert (row["reject_reason"], row[column]) == (None, expected), payload


@pytest.mark.parametrize("reason", REJECTED)
def test_invalid_payloads_get_expected_reject_reason(spark, reason):
    for row, payload in zip(
        decoded(spark, REJECTED[reason]), REJECTED[reason], strict=True
    ):
        assert row["reject_reason"] == reason, payload


def test_fast_path_matches_json_parser(spark):
    texts = [
        "",
        "_",
        "_7",
        "7",
        " a, b: {c} ",
        "😀",
        "\x7f\x85\u2028",
        "a\tb",
        'a", "b',
        "a\\",
    ]
    amounts = [
        "0",
        "-0.0",
        "1e2",
        "1E+400",
        "NaN",
        "-Infinity",
        "01",
        "1.",
        "+1",
        "-NaN",
        "1 2",
    ]
    payloads = [
        *(make_payload(user_id="?", location="?").replace("?", text) for text in texts),
        *(make_payload().replace("123.45", amount) for amount in amounts),
        json.dumps(SAMPLE_PAYLOAD, separators=(",", ":")),
    ]
    # A leading space is insignificant in JSON, but bypasses the fast path and forces a full parse.
    rows = decoded(spark, payloads + [f" {payload}" for payload in payloads])
    results = [
        repr([row[name] for name in [*SAMPLE_PAYLOAD, "reject_reason"]]) for row in rows
    ]
    assert results[: len(payloads)] == results[len(payloads) :]


def test_non_finite_amounts_are_parsed_only_when_unquoted(spark):
    quoted, unquoted = decoded(
        spark, [make_payload(amount="NaN"), make_payload(amount=float("-inf"))]
    )
    assert (quoted["amount"], unquoted["amount"]) == (None, float("-inf"))


def test_field_profile_uses_last_duplicate_key_and_ignores_nested_fields(spark):
    payload = '{"a": 1, "s\\"": "7", "a": null, "o": {"x": 1, "x": 2}, "n": NaN, "amount": -1}'
    profile_df = profile_payload_fields(
        create_df(spark, [message(1, payload)], schemas.MESSAGE_SCHEMA)
    )
    actual = profile_df.select("member_name", "json_type", "in_schema").collect()
    assert set(map(tuple, actual)) == {
        ("a", "null", False),
        ('s"', "string", False),
        ("o", "object", False),
        ("n", "number", False),
        ("amount", "number", True),
    }


def test_non_numeric_amount_preserves_other_fields_and_invalid_json_is_not_profiled(
    spark,
):
    payloads = [
        make_payload_ending_with('"amount": {"a": 1, "a": 2}'),
        make_payload_ending_with('"x": +INF'),
        FORGED_SENTINEL_PAYLOAD,
    ]
    assert [row["event_ts"] for row in decoded(spark, payloads)] == [
        at("10:00"),
        None,
        None,
    ]
    profile_df = profile_payload_fields(
        create_df(spark, map(message, range(3), payloads), schemas.MESSAGE_SCHEMA)
    )
    actual = set(
        map(tuple, profile_df.select("member_name", "json_type", "messages").collect())
    )
    assert actual == {
        (name, "object" if name == "amount" else "string", 1) for name in SAMPLE_PAYLOAD
    }


def test_transactions_round_trip_through_topic(spark, folder):
    rows = [
        make_payment(
            1, 'quote " and \\', "10:00:00.250000", "two\nlines", amount=1.005
        ),
        make_payment(2, "", "10:00", "雲𝔷", amount=-1e-7),
    ]
    topic = FileTopic(folder)
    topic.publish(messages.encode_transactions(payments(spark, rows)), "first")
    decoded_df = messages.accepted(messages.decode(topic.read(spark))).drop(
        "received_at"
    )
    assert records(decoded_df.orderBy("txn_id")) == records(
        payments(spark, rows).drop("received_at")
    )


def test_all_complete_feed_rows_are_published(spark, awkward_dir):
    feed = records(WalletData(spark, awkward_dir).feed())
    complete_rows = {
        row["txn_id"]: row
        for row in feed
        if None not in row.values() and abs(row["amount"]) < float("inf")
    }
    published_rows = records(ingestion.publish_transactions(spark, awkward_dir))
    assert sorted(row["txn_id"] for row in published_rows) == sorted(complete_rows)
    for row in published_rows:
        source_row = complete_rows[row["txn_id"]]
        assert row["timestamp_text"] == to_iso_string(source_row["event_ts"])
        assert json.loads(row["payload"]) == {
            name: source_row.get(name, row["timestamp_text"]) for name in SAMPLE_PAYLOAD
        }


def test_all_alerts_are_published_unchanged(spark, awkward_dir):
    alerts = {
        row["id"]: row
        for row in records(WalletData(spark, awkward_dir).alerts().drop("created_at"))
    }
    published_rows = records(ingestion.publish_alerts_stream(spark, awkward_dir))
    assert sorted(row["id"] for row in published_rows) == sorted(alerts)
    for row in published_rows:
        alert = alerts[row["id"]]
        assert json.loads(row["payload"], parse_float=Decimal) == {
            **alert,
            "timestamp": to_iso_string(alert["timestamp"]),
        }
        assert (row["amount"], row["timestamp_text"]) == (
            alert["amount"],
            to_iso_string(alert["timestamp"]),
        )


def test_kafka_options():
    topic = KafkaTopic("broker:9092", options={"maxOffsetsPerTrigger": "1000"})
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transactions",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert topic.write_options()["kafka.acks"] == "all"


def test_kafka_message_ids_are_unique_across_partitions(spark):
    kafka_df = spark.range(6).select(
        (F.col("id") % 3).cast("int").alias("partition"),
        (F.floor(F.col("id") / 3) + 2**40).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(b"{}").alias("value"),
    )
    messages_df = kafka_records_to_messages(kafka_df)
    assert messages_df.dtypes == create_df(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    assert messages_df.select("message_id").distinct().count() == 6


def to_iso_string(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat(timespec="microseconds")
