"""DuckDB SQL queries for the results of the reporting plans."""

from txguard.plans.shared_sql import (
    DETECTED_CTE,
    HISTORY_CTE,
    CLASSIFIED_CTE,
    timestamp_from_micros,
    booked,
    floor_micros,
    money_total,
)

_VALIDATED_SUM = money_total("sum(amount) FILTER (ledger = 'validated_transactions')")
_FRAUD_SUM = money_total("sum(amount) FILTER (ledger = 'fraud_alerts')")

RECONCILIATION_REPORT = f"""
WITH {HISTORY_CTE}
SELECT '2025-03-03T06:00:00' AS generated_at_utc,
       CAST(CAST({money_total("sum(amount)")} AS VARCHAR) AS DOUBLE) AS total_ingress_amount,
       CAST(CAST({_VALIDATED_SUM} AS VARCHAR) AS DOUBLE) AS validated_amount,
       CAST(CAST({_FRAUD_SUM} AS VARCHAR) AS DOUBLE) AS fraud_amount
FROM history
"""

FRAUD_BY_CATEGORY_REPORT = """
SELECT merchant_category, count(*) AS fraud_attempts
FROM fraud_alerts
GROUP BY merchant_category
"""

MESSAGES_TO_REPORTS = f"""
WITH {DETECTED_CTE}, {HISTORY_CTE},
enlarged AS (SELECT * FROM history UNION ALL BY NAME ({booked("detected")}))
SELECT 'reconciliation' AS report, 'validated_amount' AS item, {_VALIDATED_SUM} AS figure
FROM enlarged
UNION ALL
SELECT 'reconciliation', 'fraud_amount', {_FRAUD_SUM} FROM enlarged
UNION ALL
SELECT 'reconciliation', 'total_ingress_amount', {money_total("sum(amount)")} FROM enlarged
UNION ALL
SELECT 'fraud_by_category', merchant_category, {money_total("count(*)")}
FROM enlarged
WHERE ledger = 'fraud_alerts'
GROUP BY merchant_category
"""

INCREMENTAL_REPORT_TOTALS = f"""
WITH {HISTORY_CTE},
seen AS (SELECT *, {floor_micros("created_at", 21600000000)} + 21600000000 AS first_run_us FROM history),
runs AS (
    SELECT unnest(generate_series(min(first_run_us), max(first_run_us), 21600000000)) AS run_us
    FROM seen
)
SELECT {timestamp_from_micros("run_us")} AS run_at,
       count(*) FILTER (first_run_us = run_us AND ledger <> 'fraud_alerts') AS new_validated,
       count(*) FILTER (first_run_us = run_us AND ledger = 'fraud_alerts') AS new_alerts,
       {_VALIDATED_SUM} AS validated_amount,
       {_FRAUD_SUM} AS fraud_amount,
       {money_total("sum(amount)")} AS total_ingress_amount
FROM runs
JOIN seen ON epoch_us(created_at) < run_us
GROUP BY run_us
"""

CATEGORY_FRAUD_RANKING = f"""
WITH {CLASSIFIED_CTE}
SELECT merchant_category,
       rank() OVER (ORDER BY count(fraud_reason) DESC) AS category_rank,
       count(*) AS txn_count,
       count(fraud_reason) AS fraud_attempts,
       count(*) FILTER (fraud_reason = 'IMPOSSIBLE_TRAVEL') AS travel_alerts,
       count(*) FILTER (fraud_reason = 'HIGH_VALUE') AS high_value_alerts,
       count(*) FILTER (fraud_reason = 'IMPOSSIBLE_TRAVEL' AND amount > 5000) AS both_rules
FROM judged
GROUP BY merchant_category
HAVING count(fraud_reason) > 0
"""

ALERT_RATE_ROLLUP = f"""
WITH {HISTORY_CTE}
SELECT ['category_location', 'category', 'location', 'all'][
           grouping(h.merchant_category, h.location) + 1
       ] AS grain,
       coalesce(h.merchant_category, '*') AS merchant_category,
       coalesce(h.location, '*') AS location,
       count(*) AS txn_count,
       count(*) FILTER (ledger = 'fraud_alerts') AS fraud_attempts,
       {_VALIDATED_SUM} AS validated_amount,
       {_FRAUD_SUM} AS fraud_amount,
       fraud_attempts / nullif(txn_count, 0) AS alert_rate
FROM history h
GROUP BY CUBE (h.merchant_category, h.location)
"""

TOP_ALERTED_USERS = f"""
SELECT merchant_category,
       CAST(row_number() OVER (
           PARTITION BY merchant_category ORDER BY count(*) DESC, sum(amount) DESC, user_id
       ) AS INTEGER) AS user_rank,
       user_id,
       count(*) AS fraud_attempts,
       {money_total("sum(amount)")} AS fraud_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY merchant_category) AS category_share
FROM fraud_alerts
GROUP BY merchant_category, user_id
QUALIFY user_rank <= 10
"""

ALERT_SPIKES = f"""
WITH hours AS (
    SELECT merchant_category, {floor_micros("timestamp", 3600000000)} // 3600000000 AS hour,
           count(*) AS fraud_attempts, count(DISTINCT user_id) AS users
    FROM fraud_alerts
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(b.fraud_attempts), 0) FROM hours b
        WHERE b.merchant_category = h.merchant_category
          AND b.hour BETWEEN h.hour - 168 AND h.hour - 1
    ) AS week_before
    FROM hours h
)
SELECT merchant_category, {timestamp_from_micros("hour * 3600000000")} AS hour_start, fraud_attempts, users,
       week_before / 168 AS baseline_per_hour
FROM compared
WHERE fraud_attempts >= 3 AND fraud_attempts * 168 > 5 * week_before
  AND hour >= (SELECT min(hour) + 168 FROM hours)
"""
