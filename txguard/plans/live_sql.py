"""DuckDB SQL queries for the final results of the streaming plans."""

from txguard.plans.shared_sql import (
    BATCHED_CTE,
    DECODED_CTE,
    DETECTED_CTE,
    LEDGER_CASE_EXPR,
    VALID_CTE,
    timestamp_from_micros,
    booked,
    cents,
    floor_micros,
    judged,
    money_total,
    utc_date,
    with_batch_watermarks,
)

DETECT_FRAUD_STREAM = f"WITH {DETECTED_CTE} {booked('detected')}"

DETECT_FROM_SAVED_STATE = f"""
WITH {DETECTED_CTE},
seeded AS (
    FROM batched WHERE NOT is_late
    UNION ALL BY NAME
    SELECT user_id, last_event_ts AS event_ts, last_location AS location
    FROM detector_state
    WHERE last_event_ts IS NOT NULL AND last_location IS NOT NULL
),
resumed AS ({judged("seeded", "batch_date NULLS FIRST, event_ts, txn_id")})
{booked("resumed")}
WHERE message_id IS NOT NULL
"""

DETECT_ACROSS_HAND_OVER = f"""
WITH {DETECTED_CTE},
handed AS (
    SELECT user_id, event_ts, location
    FROM detected
    WHERE batch_date < DATE '2025-03-07'
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY batch_date DESC, event_ts DESC, txn_id DESC
    ) = 1 AND {floor_micros("event_ts", 1000)} + 2100000000 >= max({floor_micros("event_ts", 1000)}) OVER ()
),
later AS (FROM accepted WHERE {utc_date("received_at")} >= DATE '2025-03-07'),
seeded AS (FROM ({with_batch_watermarks("later")}) WHERE NOT is_late UNION ALL BY NAME FROM handed),
resumed AS ({judged("seeded", "batch_date NULLS FIRST, event_ts, txn_id")})
{booked("resumed")}
WHERE message_id IS NOT NULL
"""

DETECT_WITH_CLOCK_GUARD = f"""
WITH {DECODED_CTE},
plausible AS (FROM accepted WHERE epoch_us(event_ts) - epoch_us(received_at) <= 120000000),
batched AS ({with_batch_watermarks("plausible")})
SELECT message_id, {LEDGER_CASE_EXPR} AS destination, fraud_reason, reject_reason
FROM ({judged("(FROM batched WHERE NOT is_late)", "batch_date, event_ts, txn_id")})
UNION ALL
SELECT message_id, 'late', NULL, NULL FROM batched WHERE is_late
UNION ALL
SELECT message_id, 'quarantine', NULL, coalesce(reject_reason, 'future_timestamp')
FROM decoded ANTI JOIN plausible USING (message_id)
"""

STREAM_BATCH_ACCOUNTING = f"""
WITH {DETECTED_CTE},
outcomes AS (
    SELECT received_at, coalesce(fraud_reason, 'VALIDATED') AS outcome, amount FROM detected
    UNION ALL
    SELECT received_at, 'LATE', amount FROM batched WHERE is_late
    UNION ALL
    SELECT received_at, 'REJECTED', NULL FROM decoded WHERE reject_reason IS NOT NULL
)
SELECT {utc_date("received_at")} AS batch_date, outcome, count(*) AS messages,
       CAST(sum({cents("amount")}) AS DECIMAL(24, 2)) AS amount
FROM outcomes
GROUP BY ALL
"""

DETECTOR_CHECKPOINT_EXPORT = f"""
WITH {DETECTED_CTE},
batches AS (
    SELECT batch_date,
           max(max({floor_micros("event_ts", 1000)})) OVER (ORDER BY batch_date) - 900000000 AS next_us
    FROM batched
    GROUP BY batch_date
),
remembered AS (
    SELECT b.batch_date, user_id,
           if({floor_micros("event_ts", 1000)} + 1200000000 >= next_us,
              struct_pack(event_ts, location), NULL) AS pair
    FROM batches b JOIN detected d ON d.batch_date <= b.batch_date
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_date, user_id ORDER BY d.batch_date DESC, event_ts DESC, txn_id DESC
    ) = 1
),
compared AS (
    SELECT *, lag(pair) OVER (PARTITION BY user_id ORDER BY batch_date) AS earlier FROM remembered
)
SELECT batch_date, user_id,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN pair IS NULL THEN 'expired'
            ELSE 'updated' END AS state_change,
       pair.event_ts AS last_event_ts, pair.location AS last_location
FROM compared
WHERE pair IS DISTINCT FROM earlier
"""

STREAM_PREVIOUS_EVENT = f"""
WITH {BATCHED_CTE},
live AS (
    SELECT *, {floor_micros("prev_ts", 1000)} + 1200000000 < watermark_us AS is_forgotten
    FROM ({judged("(FROM batched WHERE NOT is_late)", "batch_date, event_ts, txn_id")})
)
SELECT txn_id, user_id, event_ts, location, if(is_forgotten, NULL, prev_ts) AS prev_ts,
       if(is_forgotten, NULL, prev_location) AS prev_location,
       coalesce(fraud_reason, 'VALIDATED') AS live_verdict
FROM live
UNION ALL
SELECT txn_id, user_id, event_ts, location, NULL, NULL, 'LATE' FROM batched WHERE is_late
"""

STREAM_LATE_ROWS = f"""
WITH {BATCHED_CTE}
SELECT txn_id, user_id, event_ts, batch_date, {timestamp_from_micros("watermark_us")} AS watermark_ts,
       watermark_us - epoch_us(event_ts) AS behind_us
FROM batched
WHERE is_late
"""

STREAM_STATE_EXPIRY = f"""
WITH {BATCHED_CTE},
latest AS (
    SELECT *, {floor_micros("event_ts", 1000)} + 1200000000 AS expires_us
    FROM batched
    WHERE NOT is_late
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY batch_date DESC, event_ts DESC, txn_id DESC
    ) = 1
)
SELECT user_id, event_ts AS last_event_ts, location AS last_location,
       {timestamp_from_micros("expires_us")} AS expires_at
FROM latest
WHERE expires_us >= (SELECT max({floor_micros("event_ts", 1000)}) - 900000000 FROM valid)
"""

STREAM_EVENT_TIME_CLASSIFY = f"""
WITH {BATCHED_CTE}
SELECT txn_id, user_id, event_ts, fraud_reason
FROM ({judged("(FROM batched WHERE NOT is_late)")})
"""

STREAM_VERDICT_DIFFERENCES = f"""
WITH {VALID_CTE},
batched AS ({with_batch_watermarks("valid")}),
live AS ({judged("(FROM batched WHERE NOT is_late)", "batch_date, event_ts, txn_id")}),
whole AS ({judged("valid")})
SELECT w.txn_id, w.user_id,
       if(l.txn_id IS NULL, 'LATE', coalesce(l.fraud_reason, 'VALIDATED')) AS live_verdict,
       coalesce(w.fraud_reason, 'VALIDATED') AS batch_verdict
FROM whole w
LEFT JOIN live l ON l.txn_id = w.txn_id
WHERE live_verdict <> batch_verdict
"""

STREAM_DROP_REPEATS = f"""
WITH {BATCHED_CTE}
SELECT txn_id, user_id, event_ts, merchant_category, amount, location
FROM batched
WHERE NOT is_late
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_ts, merchant_category, amount, location
    ORDER BY batch_date, txn_id
) = 1
"""

LATE_ARRIVAL_CORRECTIONS = f"""
WITH {VALID_CTE},
batches AS (SELECT DISTINCT {utc_date("received_at")} AS batch_date FROM valid),
received_so_far AS (
    SELECT * FROM valid JOIN batches ON {utc_date("received_at")} <= batch_date
),
verdicts AS (
    SELECT txn_id, batch_date, user_id, coalesce(fraud_reason, 'VALIDATED') AS new_verdict
    FROM ({judged("received_so_far", partition="batch_date, user_id")})
)
SELECT txn_id, batch_date, user_id,
       lag(new_verdict) OVER (PARTITION BY txn_id ORDER BY batch_date) AS old_verdict, new_verdict
FROM verdicts
QUALIFY old_verdict <> new_verdict
"""

STREAM_USER_VELOCITY = f"""
WITH {VALID_CTE},
windowed AS (
    SELECT *, {floor_micros("event_ts", 300000000)} - unnest([0, 300000000]) AS start_us FROM valid
)
SELECT user_id, {timestamp_from_micros("start_us")} AS window_start, count(*) AS txn_count,
       count(DISTINCT location) AS locations, {money_total("sum(cents)")} AS amount
FROM windowed
GROUP BY user_id, start_us
HAVING count(*) >= 5
"""

STREAM_USER_SESSIONS = f"""
WITH {VALID_CTE},
gaps AS (
    SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS gap_us
    FROM valid
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, txn_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap_us > 1200000000) OVER w AS session_no
    FROM gaps
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, txn_id)
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS txn_count,
       count(DISTINCT location) AS locations, {money_total("sum(cents)")} AS amount
FROM numbered
GROUP BY user_id, session_no
"""

STREAM_CATEGORY_WINDOWS = f"""
SELECT {timestamp_from_micros(floor_micros("timestamp", 3600000000))} AS window_start, merchant_category,
       count(*) AS fraud_attempts,
       count(*) FILTER (fraud_reason = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       count(*) FILTER (fraud_reason = 'HIGH_VALUE') AS high_value_alerts,
       {money_total("sum(amount)")} AS fraud_amount
FROM fraud_alerts
GROUP BY ALL
"""

STREAM_LABEL_MATCHING = f"""
WITH {VALID_CTE}
SELECT txn_id, user_id, amount, min(labelled_at) AS confirmed_at,
       min(epoch_us(labelled_at) - epoch_us(received_at)) AS delay_us
FROM valid
JOIN fraud_labels USING (txn_id)
WHERE confirmed_fraud AND epoch_us(labelled_at) - epoch_us(received_at) BETWEEN 0 AND 172800000000
GROUP BY ALL
"""
