"""DuckDB reference queries for the ingestion plans."""

from txguard.plans.shared_sql import DECODED_CTE, VALID_CTE

DECODE_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT message_id, user_id, timestamp, event_ts, merchant_category, amount, location
FROM decoded
WHERE event_ts IS NOT NULL
"""

QUARANTINE_MESSAGES = f"""
WITH {DECODED_CTE}
SELECT message_id, topic_partition, topic_offset, reject_reason,
       octet_length(payload) AS payload_bytes
FROM decoded
WHERE reject_reason IS NOT NULL
"""

CONFORM_TO_LEDGER = f"""
WITH {VALID_CTE}
SELECT c.txn_id AS id, c.reject_reason, v.user_id, v.event_ts AS timestamp, v.cents AS amount,
       v.merchant_category, v.location,
       CASE WHEN c.reject_reason IS NULL THEN TIMESTAMPTZ '2025-03-10 00:00:00+00' END AS created_at
FROM checked c
LEFT JOIN valid v USING (txn_id)
"""
