"""DuckDB reference queries for the investigation plans."""

from txguard.plans.shared_sql import (
    FINAL_LABELS_CTE,
    HISTORY_CTE,
    CLASSIFIED_CTE,
    VALID_CTE,
    money_total,
    utc_date,
)

ACCOUNT_STATEMENTS = f"""
WITH {HISTORY_CTE}
SELECT ledger, id, user_id, row_number() OVER w AS line_no, timestamp, amount, fraud_reason,
       {money_total("sum(amount) FILTER (ledger <> 'fraud_alerts') OVER w")} AS cleared_total
FROM history
WHERE {utc_date("timestamp")} BETWEEN DATE '2025-02-10' AND DATE '2025-02-16'
WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, ledger, id)
"""

ALERT_ACCOUNT_HISTORY = f"""
SELECT a.id AS alert_id, a.user_id, count(v.id) AS prior_rows,
       {money_total("sum(v.amount)")} AS prior_amount,
       count(*) FILTER (v.location = a.location) AS same_location_rows,
       max(v.timestamp) AS last_validated_ts
FROM fraud_alerts a
LEFT JOIN validated_transactions v
    ON v.user_id = a.user_id
    AND epoch_us(v.timestamp) >= epoch_us(a.timestamp) - 86400000000
    AND v.timestamp < a.timestamp
GROUP BY a.id, a.user_id
"""

ALERT_CASES = f"""
WITH gaps AS (
    SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) AS gap_us
    FROM fraud_alerts
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap_us > 1200000000) OVER w AS case_no
    FROM gaps
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, id)
)
SELECT first(id ORDER BY timestamp, id) AS case_id, user_id, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts, count(*) AS alerts, {money_total("sum(amount)")} AS fraud_amount,
       list_sort(list(DISTINCT fraud_reason)) AS reasons,
       list_sort(list(DISTINCT location)) AS locations
FROM numbered
GROUP BY user_id, case_no
"""

USER_RISK_PROFILE = f"""
WITH {HISTORY_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id, location) AS rows_here FROM history)
SELECT user_id, count(*) AS txn_count,
       count(*) FILTER (ledger = 'fraud_alerts') AS fraud_attempts,
       count(*) FILTER (fraud_reason = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       {money_total("sum(amount)")} AS total_amount,
       {money_total("sum(amount) FILTER (ledger = 'fraud_alerts')")} AS fraud_amount,
       list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount,
       count(DISTINCT location) AS locations,
       first(location ORDER BY rows_here DESC, location) AS home_location,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       max(timestamp) FILTER (ledger = 'fraud_alerts') AS last_alert_ts
FROM counted
GROUP BY user_id
"""

LOCATION_STAYS = f"""
WITH {CLASSIFIED_CTE},
numbered AS (
    SELECT *, count(*) FILTER (location IS DISTINCT FROM prev_location) OVER w AS stay_no
    FROM judged
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, txn_id)
)
SELECT user_id, stay_no, location, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY user_id ORDER BY stay_no) AS valid_to,
       max(event_ts) AS last_ts, count(*) AS txn_count
FROM numbered
GROUP BY user_id, stay_no, location
"""

_NUMBERED_CTE = f"""{VALID_CTE},
numbered AS (
    SELECT *, epoch_us(event_ts) AS at_us,
           row_number() OVER (PARTITION BY user_id ORDER BY event_ts, txn_id) AS position
    FROM valid
)"""

TRAVEL_ANY_IN_WINDOW = f"""
WITH {_NUMBERED_CTE}
SELECT r.txn_id, r.user_id, count(*) AS conflicts,
       arg_max(c.txn_id, c.position) AS latest_conflict_id,
       max(c.position) = r.position - 1 AS caught_by_previous_row
FROM numbered r
JOIN numbered c
    ON c.user_id = r.user_id AND c.position < r.position
    AND c.at_us >= r.at_us - 600000000 AND c.location <> r.location
GROUP BY r.txn_id, r.user_id, r.position
"""

TRAVEL_FROM_TRUSTED_LOCATION = f"""
WITH RECURSIVE {_NUMBERED_CTE},
walk AS (
    SELECT user_id, position, txn_id, location, at_us,
           {{'txn_id': txn_id, 'location': location, 'at_us': at_us}} AS trusted
    FROM numbered
    WHERE position = 1
    UNION ALL
    SELECT r.user_id, r.position, r.txn_id, r.location, r.at_us,
           if(r.location <> w.trusted.location AND r.at_us - w.trusted.at_us <= 600000000,
              w.trusted,
              {{'txn_id': r.txn_id, 'location': r.location, 'at_us': r.at_us}})
    FROM walk w
    JOIN numbered r ON r.user_id = w.user_id AND r.position = w.position + 1
)
SELECT txn_id, user_id, location, trusted.txn_id AS trusted_txn_id,
       trusted.location AS trusted_location, at_us - trusted.at_us AS gap_us
FROM walk
WHERE trusted.txn_id <> txn_id
"""

TRAVEL_CORRIDORS = f"""
WITH {CLASSIFIED_CTE}
SELECT prev_location AS from_location, location AS to_location, count(*) AS moves,
       count(*) FILTER (gap_us <= 600000000) AS travel_alerts,
       count(DISTINCT user_id) FILTER (gap_us <= 600000000) AS alerted_users,
       list_sort(list(gap_us))[(travel_alerts + 1) // 2] AS median_gap_us
FROM judged
WHERE location <> prev_location
GROUP BY prev_location, location
HAVING travel_alerts > 0
"""

SPLIT_PAYMENTS = f"""
WITH {VALID_CTE}
SELECT txn_id, user_id, event_ts, count(*) OVER w AS window_rows,
       {money_total("sum(cents) OVER w")} AS window_amount, min(event_ts) OVER w AS window_first_ts
FROM valid
WHERE cents > 0 AND cents <= 5000
WINDOW w AS (
    PARTITION BY user_id ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW
)
QUALIFY window_amount > 5000
"""

CARD_TESTING_RUNS = f"""
WITH {VALID_CTE}
SELECT txn_id, user_id, event_ts, count(*) OVER w AS window_rows,
       count(*) FILTER (amount > 0 AND amount <= 3) OVER w AS probes
FROM valid
WINDOW w AS (
    PARTITION BY user_id ORDER BY epoch_us(event_ts)
    RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW
)
QUALIFY probes >= 3 AND 2 * probes >= window_rows
"""

DORMANT_ACCOUNT_ACTIVITY = f"""
WITH {VALID_CTE}, {HISTORY_CTE}
SELECT user_id,
       (SELECT max(timestamp) FROM history h WHERE h.user_id = v.user_id) AS last_booked_ts,
       min(event_ts) AS first_ts, count(*) AS txn_count, {money_total("sum(cents)")} AS amount
FROM valid v
WHERE NOT EXISTS (
    FROM history h
    WHERE (h.user_id, h.timestamp, h.amount, h.merchant_category, h.location)
        = (v.user_id, v.event_ts, v.cents, v.merchant_category, v.location)
)
GROUP BY user_id
HAVING epoch_us(min(event_ts)) - epoch_us(last_booked_ts) >= 604800000000
"""

AMOUNT_OUTLIERS = f"""
WITH {VALID_CTE},
baselines AS (
    SELECT user_id, count(*) AS history_rows, avg(amount) AS mean_amount,
           stddev_samp(amount) AS deviation
    FROM validated_transactions
    GROUP BY user_id
    HAVING count(*) >= 10 AND count(DISTINCT amount) > 1
)
SELECT txn_id, user_id, amount, history_rows, mean_amount,
       (amount - mean_amount) / deviation AS z_score
FROM valid
JOIN baselines USING (user_id)
WHERE z_score > 4
"""

FIRST_SEEN_LOCATIONS = f"""
WITH {VALID_CTE},
known AS (
    SELECT user_id, list(DISTINCT location) AS places FROM validated_transactions GROUP BY ALL
)
SELECT user_id, location, first(txn_id ORDER BY event_ts, txn_id) AS first_txn_id,
       min(event_ts) AS first_ts, count(*) AS txn_count, len(places) AS known_locations
FROM valid
JOIN known USING (user_id)
WHERE NOT list_contains(places, location)
GROUP BY user_id, location, places
"""

_HOLDINGS_CTE = f"""
holdings AS (
    SELECT * FROM (
        SELECT DISTINCT user_id,
               dense_rank() OVER (
                   ORDER BY amount, merchant_category, location, {utc_date("timestamp")}
               ) AS mark
        FROM fraud_alerts
    )
    QUALIFY count(*) OVER (PARTITION BY mark) > 1
)"""

FRAUD_RINGS = f"""
WITH RECURSIVE {_HOLDINGS_CTE},
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM holdings a JOIN holdings b USING (mark)
),
reached AS (
    SELECT user_id, user_id AS origin FROM holdings
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id) WHERE origin < other
),
rings AS (SELECT user_id, min(origin) AS ring_id FROM reached GROUP BY user_id),
totals AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_size, {money_total("sum(amount)")} AS ring_amount
    FROM rings
    JOIN fraud_alerts USING (user_id)
    GROUP BY ring_id
)
SELECT user_id, ring_id, ring_size, ring_amount FROM rings JOIN totals USING (ring_id)
"""

RING_RISK_SPREAD = f"""
WITH RECURSIVE {_HOLDINGS_CTE}, {FINAL_LABELS_CTE},
seeds AS (
    SELECT DISTINCT user_id FROM wallet_txns JOIN final_labels USING (txn_id) WHERE confirmed_fraud
),
users AS (
    SELECT h.user_id, count(*) AS marks, s.user_id IS NOT NULL AS is_seed
    FROM holdings h
    LEFT JOIN seeds s ON s.user_id = h.user_id
    GROUP BY ALL
),
risks AS (
    SELECT 0 AS step, user_id, marks, is_seed, CAST(is_seed AS DOUBLE) AS risk FROM users
    UNION ALL
    SELECT step + 1, user_id, marks, is_seed,
           0.85 * avg(mark_risk) + 0.15 * CAST(is_seed AS DOUBLE)
    FROM (
        SELECT *, avg(risk) OVER (PARTITION BY mark) AS mark_risk
        FROM risks JOIN holdings USING (user_id)
        WHERE step < 10
    )
    GROUP BY step, user_id, marks, is_seed
)
SELECT user_id, marks, is_seed, risk FROM risks WHERE step = 10
"""
