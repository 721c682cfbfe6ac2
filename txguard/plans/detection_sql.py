"""DuckDB reference queries for the detection plans."""

from txguard.plans.shared_sql import (
    DECODED_CTE,
    HISTORY_CTE,
    CLASSIFIED_CTE,
    LEDGER_CASE_EXPR,
    VALID_CTE,
    booked,
    judged,
    utc_date,
)

CLASSIFY_TRANSACTIONS = f"""
WITH {CLASSIFIED_CTE}
SELECT txn_id, user_id, event_ts, merchant_category, amount, location, prev_ts, prev_location,
       fraud_reason, fraud_reason IS NOT NULL AS is_fraud
FROM judged
"""

BACKFILL_LEDGERS = f"""
WITH {DECODED_CTE}, judged AS ({judged("accepted")})
{booked("judged")}
"""

MERGE_INTO_LEDGERS = f"""
WITH {VALID_CTE}, {HISTORY_CTE},
unbooked AS (
    SELECT * FROM valid v
    WHERE NOT EXISTS (
        FROM history h
        WHERE (h.user_id, h.timestamp, h.merchant_category, h.location, h.amount)
            = (v.user_id, v.event_ts, v.merchant_category, v.location, v.cents)
    )
    QUALIFY txn_id = min(txn_id) OVER (
        PARTITION BY user_id, event_ts, merchant_category, location, cents
    )
),
together AS (
    SELECT * FROM unbooked
    UNION ALL BY NAME
    SELECT user_id, timestamp AS event_ts, location FROM history
)
SELECT txn_id, {LEDGER_CASE_EXPR} AS ledger, user_id, event_ts AS timestamp, cents AS amount,
       fraud_reason
FROM ({judged("together", "event_ts, txn_id NULLS FIRST, location")})
WHERE txn_id IS NOT NULL
"""

RECLASSIFY_ONE_DAY = f"""
WITH {CLASSIFIED_CTE}
SELECT txn_id, user_id, event_ts, fraud_reason
FROM judged
WHERE {utc_date("event_ts")} = DATE '2025-03-06'
"""

RESUME_FROM_SAVED_STATE = f"""
WITH {CLASSIFIED_CTE}
SELECT txn_id, j.user_id,
       CASE WHEN location <> last_location
                 AND epoch_us(event_ts) - epoch_us(last_event_ts) BETWEEN 0 AND 600000000
            THEN 'IMPOSSIBLE_TRAVEL' ELSE fraud_reason END AS fraud_reason,
       s.user_id IS NOT NULL AS used_saved_state
FROM judged j
LEFT JOIN detector_state s
    ON s.user_id = j.user_id AND prev_ts IS NULL
    AND last_event_ts IS NOT NULL AND last_location IS NOT NULL
"""

LAST_SEEN_PER_USER = f"""
WITH {HISTORY_CTE}
SELECT user_id, timestamp AS last_event_ts, location AS last_location
FROM history
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY timestamp DESC, created_at DESC, location DESC
) = 1
"""

MERGE_SAVED_STATE = f"""
WITH {VALID_CTE},
candidates AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, txn_id DESC) = 1
),
merged AS (
    SELECT *, CASE WHEN s.user_id IS NULL THEN 'inserted'
                   WHEN c.user_id IS NULL OR last_event_ts > event_ts THEN 'kept'
                   ELSE 'updated' END AS merge_action
    FROM detector_state s
    FULL JOIN candidates c USING (user_id)
)
SELECT user_id,
       if(merge_action = 'kept', last_event_ts, event_ts) AS last_event_ts,
       if(merge_action = 'kept', last_location, location) AS last_location,
       merge_action
FROM merged
"""
