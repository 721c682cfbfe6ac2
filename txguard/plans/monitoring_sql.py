"""DuckDB SQL queries for the results of the monitoring and backtesting plans."""

from txguard.plans.shared_sql import (
    FINAL_LABELS_CTE,
    HISTORY_CTE,
    CLASSIFIED_CTE,
    JSON_OBJECTS_CTE,
    VALID_CTE,
    cents,
    floor_micros,
    money_total,
    utc_date,
)

FEED_QUALITY_PROFILE = f"""
WITH numbered AS (
    SELECT *, epoch_us(received_at) - epoch_us(event_ts) AS delay_us,
           row_number() OVER (
               PARTITION BY user_id, event_ts, merchant_category, amount, location
               ORDER BY received_at, txn_id
           ) AS copy_no
    FROM wallet_txns
)
SELECT {utc_date("received_at")} AS received_date, count(*) AS row_count,
       count(*) - count(user_id) AS null_user,
       count(*) - count(event_ts) AS null_time,
       count(*) - count(merchant_category) AS null_category,
       count(*) - count(amount) AS null_amount,
       count(*) - count(location) AS null_location,
       count(amount) - count({cents("amount")}) AS bad_amounts,
       count(*) FILTER (
           length(user_id) > 32 OR length(merchant_category) > 128 OR length(location) > 128
       ) AS too_long,
       count(*) FILTER (delay_us < 0) AS future_dated,
       count(*) FILTER (delay_us > 900000000) AS delayed,
       count(*) FILTER (copy_no > 1) AS repeats
FROM numbered
GROUP BY received_date
"""

PAYLOAD_MEMBER_CENSUS = f"""
WITH {JSON_OBJECTS_CTE},
members AS (
    SELECT received_at, member.key AS member_name,
           CASE WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type
    FROM objects, json_each(body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY message_id, member.key)
)
SELECT member_name, json_type, count(*) AS messages, min(received_at) AS first_received,
       max(received_at) AS last_received,
       (member_name = 'amount' AND json_type = 'number')
       OR (member_name IN ('user_id', 'timestamp', 'merchant_category', 'location')
           AND json_type = 'string') AS in_schema
FROM members
GROUP BY member_name, json_type
"""

TOPIC_OFFSET_AUDIT = """
SELECT topic_partition, lag(topic_offset) OVER w + 1 AS first_missing,
       topic_offset - 1 AS last_missing,
       topic_offset - lag(topic_offset) OVER w - 1 AS missing_messages,
       lag(received_at) OVER w AS received_before, received_at AS received_after
FROM wallet_messages
WINDOW w AS (PARTITION BY topic_partition ORDER BY topic_offset, message_id)
QUALIFY missing_messages > 0
"""

LEDGER_WRITE_LATENCY = f"""
WITH {HISTORY_CTE},
days AS (
    SELECT ledger, {utc_date("created_at")} AS booked_date, count(*) AS row_count,
           list_sort(list(epoch_us(created_at) - epoch_us(timestamp))) AS latencies
    FROM history
    GROUP BY ALL
)
SELECT ledger, booked_date, row_count,
       latencies[(row_count * 50 + 99) // 100] AS p50_us,
       latencies[(row_count * 95 + 99) // 100] AS p95_us,
       latencies[(row_count * 99 + 99) // 100] AS p99_us,
       latencies[row_count] AS max_us,
       len([us FOR us IN latencies IF us < 0]) AS future_dated,
       len([us FOR us IN latencies IF us > 900000000]) AS over_15_minutes
FROM days
"""

AMOUNT_DRIFT = f"""
WITH {VALID_CTE}, {HISTORY_CTE},
amounts AS (
    SELECT merchant_category, amount, true AS is_new FROM valid
    UNION ALL
    SELECT merchant_category, CAST(amount AS DOUBLE), false FROM history
),
binned AS (
    SELECT *, len([edge FOR edge IN [10, 50, 100, 500, 1000, 5000] IF amount > edge]) AS own_bin
    FROM amounts
),
shares AS (
    SELECT merchant_category, bin,
           count(*) FILTER (NOT is_new) AS history_rows,
           count(*) FILTER (is_new) AS new_rows,
           (count(*) FILTER (NOT is_new AND own_bin = bin) + 1) / (history_rows + 7) AS old_share,
           (count(*) FILTER (is_new AND own_bin = bin) + 1) / (new_rows + 7) AS new_share
    FROM (SELECT *, unnest(range(7)) AS bin FROM binned)
    GROUP BY merchant_category, bin
)
SELECT merchant_category, history_rows, new_rows,
       sum((new_share - old_share) * ln(new_share / old_share)) AS drift_index
FROM shares
WHERE history_rows > 0 AND new_rows > 0
GROUP BY ALL
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {VALID_CTE},
lags AS (
    SELECT *, max(epoch_us(event_ts)) OVER (
                  ORDER BY received_at, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
              ) - epoch_us(event_ts) AS lag_us
    FROM valid
)
SELECT delay_minutes, count(txn_id) AS late_rows,
       count(*) FILTER (amount > 5000) AS late_high_value, {money_total("sum(cents)")} AS late_amount
FROM (SELECT unnest([1, 5, 15, 60, 360, 1440]) AS delay_minutes)
LEFT JOIN lags ON lag_us >= CAST(delay_minutes AS BIGINT) * 60000000
GROUP BY delay_minutes
"""

CLOCK_LEAD_SWEEP = f"""
WITH {VALID_CTE},
tried AS (
    SELECT *, {floor_micros("received_at", 60_000_000)} AS batch,
           epoch_us(event_ts) - epoch_us(received_at) > lead_seconds * 1000000 AS ahead
    FROM valid, unnest([0, 60, 120, 300, 600, 3600]::DOUBLE[]) AS leads(lead_seconds)
),
marked AS (
    SELECT *, NOT ahead AND epoch_us(event_ts) + 900000000 <= max(
        if(ahead, NULL, {floor_micros("event_ts", 1000)})
    ) OVER (
        PARTITION BY lead_seconds ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS late
    FROM tried
)
SELECT lead_seconds, count(*) FILTER (ahead) AS quarantined_rows,
       {money_total("sum(cents) FILTER (ahead)")} AS quarantined_amount,
       count(*) FILTER (late) AS late_rows, {money_total("sum(cents) FILTER (late)")} AS late_amount
FROM marked
GROUP BY lead_seconds
"""

RULE_SETTING_SWEEP = f"""
WITH {CLASSIFIED_CTE},
settings AS (
    SELECT threshold, unnest([1, 5, 10, 30]) AS window_minutes
    FROM (SELECT unnest([2500, 5000, 7500, 10000]) AS threshold)
),
moves AS (
    SELECT *, if(location <> prev_location, gap_us / 60000000, 'infinity') AS move_minutes
    FROM judged
)
SELECT threshold, window_minutes,
       count(*) FILTER (move_minutes <= window_minutes) AS travel_alerts,
       count(*) FILTER (move_minutes > window_minutes) AS high_value_alerts,
       count(DISTINCT user_id) AS alerted_users, {money_total("sum(cents)")} AS fraud_amount
FROM settings
LEFT JOIN moves ON move_minutes <= window_minutes OR amount > threshold
GROUP BY threshold, window_minutes
"""

RULE_PRECISION_RECALL = f"""
WITH {CLASSIFIED_CTE}, {FINAL_LABELS_CTE},
outcomes AS (
    SELECT rule_name, confirmed_fraud AS fraud,
           CASE rule_name
               WHEN 'HIGH_VALUE' THEN amount > 5000
               WHEN 'IMPOSSIBLE_TRAVEL' THEN coalesce(fraud_reason = 'IMPOSSIBLE_TRAVEL', false)
               ELSE fraud_reason IS NOT NULL END AS fired
    FROM (SELECT unnest(['HIGH_VALUE', 'IMPOSSIBLE_TRAVEL', 'EITHER']) AS rule_name)
    LEFT JOIN (FROM judged JOIN final_labels USING (txn_id)) ON true
)
SELECT rule_name,
       count(*) FILTER (fired AND fraud) AS true_positives,
       count(*) FILTER (fired AND NOT fraud) AS false_positives,
       count(*) FILTER (NOT fired AND fraud) AS false_negatives,
       count(*) FILTER (NOT fired AND NOT fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM outcomes
GROUP BY rule_name
"""

LEARN_CATEGORY_THRESHOLDS = f"""
WITH {VALID_CTE}, {FINAL_LABELS_CTE},
labelled AS (FROM valid JOIN final_labels USING (txn_id)),
candidates AS (
    SELECT DISTINCT merchant_category, unnest([amount, 5000]) AS threshold FROM labelled
),
scored AS (
    SELECT merchant_category, threshold, count(*) AS labelled_rows,
           count(*) FILTER (confirmed_fraud) AS fraud_rows,
           2 * count(*) FILTER (confirmed_fraud AND amount > threshold)
               / (count(*) FILTER (amount > threshold) + fraud_rows) AS f1
    FROM candidates
    JOIN labelled USING (merchant_category)
    GROUP BY merchant_category, threshold
    HAVING fraud_rows > 0
)
SELECT merchant_category, labelled_rows, fraud_rows, threshold, f1,
       max(f1) FILTER (threshold = 5000) OVER (PARTITION BY merchant_category) AS default_f1
FROM scored
QUALIFY row_number() OVER (PARTITION BY merchant_category ORDER BY f1 DESC, threshold DESC) = 1
"""
