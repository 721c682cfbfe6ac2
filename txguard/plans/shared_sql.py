"""Shared expressions and common table expressions (CTEs) for the plans' SQL queries.

The queries favour readability over performance, using full per-user windows, self-joins and
recursion.
"""


def cents(amount: str) -> str:
    """Round to cents via VARCHAR, to round a double's shortest decimal form, not its binary one."""
    return f"TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(14, 2))"


def money_total(total: str) -> str:
    return f"CAST(coalesce({total}, 0) AS DECIMAL(24, 2))"


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def timestamp_from_micros(epoch_us: str) -> str:
    return f"make_timestamptz(CAST({epoch_us} AS BIGINT))"


def floor_micros(timestamp: str, step_us: int) -> str:
    return f"(epoch_us({timestamp}) - (epoch_us({timestamp}) % {step_us} + {step_us}) % {step_us})"


def judged(
    source: str, order: str = "event_ts, txn_id", partition: str = "user_id"
) -> str:
    """Build a query that adds previous-event columns to ``source`` and applies both fraud rules."""
    return f"""
    SELECT *,
           CASE WHEN location <> prev_location AND gap_us BETWEEN 0 AND 600000000
                THEN 'IMPOSSIBLE_TRAVEL'
                WHEN amount > 5000 THEN 'HIGH_VALUE' END AS fraud_reason
    FROM (
        SELECT *,
               lag(event_ts) OVER w AS prev_ts,
               lag(location) OVER w AS prev_location,
               epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS gap_us
        FROM {source}
        WINDOW w AS (PARTITION BY {partition} ORDER BY {order})
    )"""


def with_batch_watermarks(source: str) -> str:
    """Build a query that adds the daily batch, its watermark and a late flag to ``source``."""
    return f"""
    SELECT r.*, w.batch_date, w.watermark_us,
           coalesce(epoch_us(event_ts) <= watermark_us, false) AS is_late
    FROM {source} r
    JOIN (
        SELECT {utc_date("received_at")} AS batch_date,
               max(max({floor_micros("event_ts", 1000)})) OVER (
                   ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) - 900000000 AS watermark_us
        FROM {source}
        GROUP BY batch_date
    ) w ON w.batch_date = {utc_date("r.received_at")}"""


LEDGER_CASE_EXPR = "CASE WHEN fraud_reason IS NULL THEN 'validated_transactions' ELSE 'fraud_alerts' END"

REJECT_REASON_CASES = f"""
    WHEN event_ts IS NULL THEN 'bad_timestamp'
    WHEN user_id IS NULL OR merchant_category IS NULL OR location IS NULL THEN 'missing_field'
    WHEN length(user_id) > 32 OR length(merchant_category) > 128 OR length(location) > 128
        THEN 'too_long'
    WHEN {cents("amount")} IS NULL THEN 'bad_amount'"""

VALID_CTE = f"""
checked AS (
    SELECT *, {cents("amount")} AS cents, CASE {REJECT_REASON_CASES} END AS reject_reason
    FROM wallet_txns
),
valid AS (SELECT * EXCLUDE (reject_reason) FROM checked WHERE reject_reason IS NULL)"""

CLASSIFIED_CTE = f"{VALID_CTE}, judged AS ({judged('valid')})"

BATCHED_CTE = f"{VALID_CTE}, batched AS ({with_batch_watermarks('valid')})"

HISTORY_CTE = """
history AS (
    SELECT 'fraud_alerts' AS ledger, * FROM fraud_alerts
    UNION ALL BY NAME
    SELECT 'validated_transactions' AS ledger, * FROM validated_transactions
)"""

FINAL_LABELS_CTE = """
final_labels AS (
    SELECT txn_id, confirmed_fraud
    FROM fraud_labels
    WHERE confirmed_fraud IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY txn_id ORDER BY labelled_at DESC, confirmed_fraud DESC
    ) = 1
)"""

JSON_OBJECTS_CTE = """
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN
                  CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM wallet_messages)
)"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"

DECODED_CTE = f"""{JSON_OBJECTS_CTE},
members AS (
    SELECT * EXCLUDE (text),
           body ->> 'user_id' AS user_id,
           body ->> 'timestamp' AS timestamp,
           body ->> 'merchant_category' AS merchant_category,
           CASE WHEN json_type(body, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(body ->> 'amount' AS DOUBLE) END AS amount,
           body ->> 'location' AS location
    FROM objects
),
timed AS (
    SELECT *, regexp_full_match(timestamp, '{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}') AS has_zone,
           regexp_full_match(timestamp, '{_DATE_PATTERN}({_TIME_PATTERN})?') AS lacks_zone
    FROM members
),
decoded AS (
    SELECT *, CASE WHEN body IS NULL THEN 'bad_payload' {REJECT_REASON_CASES} END AS reject_reason
    FROM (
        SELECT *, CASE WHEN has_zone THEN TRY_CAST(timestamp AS TIMESTAMPTZ)
                       WHEN lacks_zone
                           THEN {timestamp_from_micros("epoch_us(TRY_CAST(timestamp AS TIMESTAMP))")}
                  END AS event_ts
        FROM timed
    )
),
accepted AS (SELECT *, message_id AS txn_id FROM decoded WHERE reject_reason IS NULL)"""

DETECTED_CTE = f"""{DECODED_CTE},
batched AS ({with_batch_watermarks("accepted")}),
detected AS ({judged("(FROM batched WHERE NOT is_late)", "batch_date, event_ts, txn_id")})"""


def booked(source: str) -> str:
    """Build a query that maps classified messages to rows of the two ledgers."""
    return f"""
    SELECT message_id AS id, {LEDGER_CASE_EXPR} AS ledger, user_id, event_ts AS timestamp,
           {cents("amount")} AS amount, merchant_category, location, fraud_reason
    FROM {source}"""
