"""Backtests for tuning fraud rule and streaming parameters."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import MINUTE, to_micros, micros_between
from txguard.functions.money import round_to_cents, total
from txguard.functions.rules import (
    HIGH_VALUE,
    IMPOSSIBLE_TRAVEL,
    fraud_reason,
    gap_us,
    has_location_changed,
    is_high_value,
    is_impossible_travel,
)
from txguard.operators.classify import with_previous_event
from txguard.operators.labels import join_final_labels
from txguard.operators.ordering import running_max, running_sum, with_running_aggregates
from txguard.settings import Rules
from txguard.sources.scratch import materialize


def sweep_rules(
    transactions_df: DataFrame,
    thresholds: Sequence[int] = (2500, 5000, 7500, 10000),
    window_minutes: Sequence[int] = (1, 5, 10, 30),
) -> DataFrame:
    """Compute alert counts, alerted users and flagged amount per threshold and travel window.

    Each row's previous event is computed once. Only rows flagged by the most sensitive
    combination are evaluated against the full parameter grid.
    """
    param_columns = ["threshold", "window_minutes"]
    combinations = (
        F.struct(
            F.lit(threshold).alias("threshold"), F.lit(minutes).alias("window_minutes")
        )
        for threshold, minutes in product(thresholds, window_minutes)
    )
    param_grid = F.inline(F.array(*combinations))
    most_sensitive_rules = Rules(min(thresholds), max(window_minutes) * MINUTE)
    candidates_df = with_previous_event(transactions_df).filter(
        fraud_reason(most_sensitive_rules).isNotNull()
    )

    in_window = gap_us() <= F.col("window_minutes").cast("bigint") * to_micros(MINUTE)
    is_travel_alert = F.coalesce(has_location_changed() & in_window, F.lit(False))
    results_df = (
        candidates_df.withColumn("cents", round_to_cents())
        .select("*", param_grid)
        .filter(is_travel_alert | (F.col("amount") > F.col("threshold")))
        .groupBy(*param_columns)
        .agg(
            F.count_if(is_travel_alert).alias("travel_alerts"),
            F.count_if(~is_travel_alert).alias("high_value_alerts"),
            F.count_distinct("user_id").alias("alerted_users"),
            total("cents").alias("fraud_amount"),
        )
    )
    param_grid_df = transactions_df.sparkSession.range(1).select(param_grid)
    return param_grid_df.join(results_df, param_columns, "left").fillna(0)


def sweep_watermark(
    transactions_df: DataFrame,
    delay_minutes: Sequence[int] = (1, 5, 15, 60, 360, 1440),
    rules: Rules = Rules(),
) -> DataFrame:
    """Measure the late data each positive watermark delay would drop, at one row per micro-batch."""
    lag_df = with_running_aggregates(
        transactions_df,
        [],
        ["received_at", "txn_id"],
        newest_ts=running_max("event_ts"),
    ).withColumn("lag_us", micros_between("event_ts", "newest_ts"))

    def is_late(minutes: int) -> Column:
        return F.col("lag_us") >= to_micros(minutes * MINUTE)

    def late_data_metrics(minutes: int) -> Column:
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count_if(is_late(minutes)).alias("late_rows"),
            F.count_if(is_late(minutes) & is_high_value(rules)).alias(
                "late_high_value"
            ),
            total(F.when(is_late(minutes), F.col("cents"))).alias("late_amount"),
        )

    late_df = lag_df.filter(is_late(min(delay_minutes))).withColumn(
        "cents", round_to_cents()
    )
    return late_df.agg(
        F.array(*map(late_data_metrics, delay_minutes)).alias("rows")
    ).select(F.inline("rows"))


def evaluate_rules(
    transactions_df: DataFrame, labels_df: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule and for their union."""
    high_value = is_high_value(rules)
    travel = is_impossible_travel(rules)
    predictions = {
        HIGH_VALUE: high_value,
        IMPOSSIBLE_TRAVEL: travel,
        "EITHER": high_value | travel,
    }
    is_fraud = F.col("confirmed_fraud")

    def confusion_matrix(rule_name: str) -> Column:
        is_flagged = F.col(rule_name)
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            F.count_if(is_flagged & is_fraud).alias("true_positives"),
            F.count_if(is_flagged & ~is_fraud).alias("false_positives"),
            F.count_if(~is_flagged & is_fraud).alias("false_negatives"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_negatives"),
        )

    labeled_df = join_final_labels(
        with_previous_event(transactions_df).withColumns(predictions), labels_df
    )
    true_positives = F.col("true_positives")
    return (
        labeled_df.agg(F.array(*map(confusion_matrix, predictions)).alias("rows"))
        .select(F.inline("rows"))
        .withColumns(
            {
                "precision_rate": F.try_divide(
                    true_positives, true_positives + F.col("false_positives")
                ),
                "recall_rate": F.try_divide(
                    true_positives, true_positives + F.col("false_negatives")
                ),
            }
        )
    )


def find_best_thresholds(
    transactions_df: DataFrame, labels_df: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Find the high-value threshold that maximizes F1 for each category with confirmed fraud.

    The candidates are every labeled amount and the current threshold. A single pass of cumulative
    sums ordered by amount gives the counts above each candidate. Ties go to the highest threshold.
    """
    current_threshold = F.lit(float(rules.high_value_threshold))
    # Each row emits two candidates: the current threshold (weight 0) and its own amount (weight 1).
    exploded_df = join_final_labels(transactions_df, labels_df).select(
        "merchant_category",
        "confirmed_fraud",
        F.posexplode(F.array(current_threshold, "amount")).alias("is_own", "threshold"),
    )
    candidates_df = materialize(
        exploded_df.groupBy("merchant_category", "threshold").agg(
            F.sum("is_own").alias("rows"),
            F.sum(F.col("is_own") * F.col("confirmed_fraud").cast("int")).alias(
                "frauds"
            ),
        ),
        "thresholds",
    )
    cumulative_df = with_running_aggregates(
        candidates_df,
        ["merchant_category"],
        ["threshold"],
        frauds_up_to=running_sum("frauds"),
        frauds_from=running_sum("frauds", backwards=True),
        rows_from=running_sum("rows", backwards=True),
    )
    true_positives = F.col("frauds_from") - F.col("frauds")
    flagged_count = F.col("rows_from") - F.col("rows")
    f1 = F.try_divide(
        2 * true_positives, flagged_count + F.col("frauds_up_to") + true_positives
    )
    return (
        cumulative_df.withColumn("f1", f1)
        .groupBy("merchant_category")
        .agg(
            F.sum("rows").alias("labelled_rows"),
            F.sum("frauds").alias("fraud_rows"),
            F.max_by("threshold", F.struct("f1", "threshold")).alias("threshold"),
            F.max("f1").alias("f1"),
            F.max(F.when(F.col("threshold") == current_threshold, F.col("f1"))).alias(
                "default_f1"
            ),
        )
        .filter(F.col("fraud_rows") > 0)
    )
