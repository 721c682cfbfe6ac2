"""Wallet table schemas, declared once here and never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_TYPE = DecimalType(14, 2)
MONEY_TOTAL_TYPE = DecimalType(24, 2)

# Maximum length of each ledger text column, in code points.
MAX_TEXT_LENGTHS = {"user_id": 32, "merchant_category": 128, "location": 128}

ALERTS = "fraud_alerts"
VALIDATED = "validated_transactions"
# Destinations for messages that the streaming detector does not write to either ledger.
LATE_ROWS = "late"
QUARANTINE = "quarantine"


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_SCHEMA = build_schema(
    message_id=LongType(),
    topic_partition=LongType(),
    topic_offset=LongType(),
    received_at=TimestampType(),
    payload=BinaryType(),
)

QUARANTINED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, StructField("reject_reason", StringType())]
)

TRANSACTION_SCHEMA = build_schema(
    txn_id=LongType(),
    user_id=StringType(),
    event_ts=TimestampType(),
    merchant_category=StringType(),
    amount=DoubleType(),
    location=StringType(),
)

# Fields supplied by the sender, excluding those assigned at ingestion.
TRANSACTION_FIELDS = [name for name in TRANSACTION_SCHEMA.names if name != "txn_id"]

RECEIVED_TRANSACTION_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, StructField("received_at", TimestampType())]
)

VERDICT_SCHEMA = build_schema(
    txn_id=LongType(),
    user_id=StringType(),
    event_ts=TimestampType(),
    fraud_reason=StringType(),
)

ALERT_SCHEMA = build_schema(
    id=LongType(),
    user_id=StringType(),
    timestamp=TimestampType(),
    amount=MONEY_TYPE,
    merchant_category=StringType(),
    location=StringType(),
    fraud_reason=StringType(),
    created_at=TimestampType(),
)

VALIDATED_SCHEMA = StructType(
    [field for field in ALERT_SCHEMA if field.name != "fraud_reason"]
)

LEDGER_SCHEMAS = {ALERTS: ALERT_SCHEMA, VALIDATED: VALIDATED_SCHEMA}

# Streaming detector output, one row per message. ``ledger`` is the destination and ``batch`` is
# the micro-batch timestamp in milliseconds. The payload is retained only for rejected messages.
OUTCOME_SCHEMA = StructType(
    [
        *ALERT_SCHEMA,
        *QUARANTINED_MESSAGE_SCHEMA,
        *build_schema(sent_amount=DoubleType(), ledger=StringType(), batch=LongType()),
    ]
)

# Aggregates that a ledger retains for its archived rows.
RUNNING_TOTAL_SCHEMA = build_schema(
    merchant_category=StringType(),
    rows=LongType(),
    amount=MONEY_TOTAL_TYPE,
    min_id=LongType(),
    max_id=LongType(),
)

# Payments have no natural id, so ledger rows that match on this composite key are duplicates.
PAYMENT_COLUMNS = ["user_id", "timestamp", "amount", "merchant_category", "location"]

SNAPSHOT_SCHEMA = StructType([VALIDATED_SCHEMA[name] for name in PAYMENT_COLUMNS])

USER_STATE_SCHEMA = build_schema(
    user_id=StringType(), last_event_ts=TimestampType(), last_location=StringType()
)

LABEL_SCHEMA = build_schema(
    txn_id=LongType(), confirmed_fraud=BooleanType(), labelled_at=TimestampType()
)
