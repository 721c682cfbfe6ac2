"""DuckDB reference queries for the ledger plans."""

from txguard.plans.shared_sql import (
    HISTORY_CTE,
    CLASSIFIED_CTE,
    LEDGER_CASE_EXPR,
    judged,
    money_total,
    utc_date,
)

_PAYMENT_COLUMNS = "user_id, timestamp, amount, merchant_category, location"

LEDGER_DATABASE_ROUND_TRIP = """
SELECT id, user_id, timestamp, amount, merchant_category, location, fraud_reason, created_at
FROM fraud_alerts
"""

LEDGER_WAREHOUSE_LOAD = f"""
WITH {HISTORY_CTE}
SELECT ledger, {utc_date("timestamp")} AS event_date, count(*) AS row_count,
       count(DISTINCT user_id) AS users, {money_total("sum(amount)")} AS amount,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, min(id) AS min_id, max(id) AS max_id
FROM history
GROUP BY ALL
"""

WATCHLIST_HISTORY = f"""
WITH {HISTORY_CTE}
SELECT ledger, id, {_PAYMENT_COLUMNS}, fraud_reason, created_at
FROM history
WHERE user_id IN (
    SELECT user_id FROM fraud_alerts GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 3
)
"""

LEDGER_RETENTION = f"""
WITH {HISTORY_CTE},
aged AS (SELECT *, created_at < TIMESTAMPTZ '2025-02-24 00:00:00+00' AS is_old FROM history)
SELECT ledger, merchant_category,
       count(*) FILTER (NOT is_old) AS live_rows,
       {money_total("sum(amount) FILTER (NOT is_old)")} AS live_amount,
       count(*) FILTER (is_old) AS archived_rows,
       {money_total("sum(amount) FILTER (is_old)")} AS archived_amount,
       archived_rows AS carried_rows, archived_amount AS carried_amount
FROM aged
GROUP BY ledger, merchant_category
"""

POST_REVIEW_OUTCOMES = f"""
WITH {CLASSIFIED_CTE},
decisions AS (
    SELECT txn_id, labelled_at AS decided_at,
           if(bool_or(confirmed_fraud), 'fraud_alerts', 'validated_transactions') AS to_ledger
    FROM fraud_labels
    WHERE confirmed_fraud IS NOT NULL
    GROUP BY txn_id, labelled_at
),
applied AS (
    SELECT *, coalesce(lag(to_ledger) OVER in_turn, {LEDGER_CASE_EXPR}) AS from_ledger
    FROM decisions JOIN judged USING (txn_id)
    WINDOW in_turn AS (PARTITION BY txn_id ORDER BY decided_at)
)
SELECT txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY decided_at) AS entry_no,
       decided_at, user_id, from_ledger, to_ledger, cents AS amount
FROM applied
WHERE from_ledger <> to_ledger
"""

LEDGER_REMOVE_REPLAYS = f"""
WITH {HISTORY_CTE}
SELECT ledger, id, user_id, timestamp, amount, fraud_reason, count(*) OVER payment AS copies
FROM history
WINDOW payment AS (PARTITION BY ledger, {_PAYMENT_COLUMNS})
QUALIFY id = min(id) OVER payment
"""

LEDGER_DOUBLE_BOOKINGS = f"""
WITH {HISTORY_CTE}
SELECT min(id) FILTER (ledger = 'fraud_alerts') AS alert_id,
       min(id) FILTER (ledger <> 'fraud_alerts') AS validated_id,
       user_id, timestamp, amount,
       count(*) FILTER (ledger = 'fraud_alerts') AS alert_rows,
       count(*) FILTER (ledger <> 'fraud_alerts') AS validated_rows,
       {money_total("sum(amount) - amount")} AS overstated_amount
FROM history
GROUP BY {_PAYMENT_COLUMNS}
HAVING count(DISTINCT ledger) = 2
"""

LEDGER_VERDICT_AUDIT = f"""
WITH {HISTORY_CTE},
stored AS (
    SELECT * EXCLUDE (fraud_reason), timestamp AS event_ts,
           coalesce(fraud_reason, 'VALIDATED') AS stored_verdict
    FROM history
)
SELECT ledger, id, user_id, timestamp, stored_verdict,
       coalesce(fraud_reason, 'VALIDATED') AS expected_verdict
FROM ({judged("stored", "timestamp, created_at, ledger, id")})
WHERE stored_verdict <> expected_verdict
"""
