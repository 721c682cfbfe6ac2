"""User-level and alert-level reports for fraud investigations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txguard.functions.draws import DeterministicRandom
from txguard.functions.instants import DAY, timestamp_literal, shift_timestamp
from txguard.functions.money import total
from txguard.functions.rules import IMPOSSIBLE_TRAVEL, has_location_changed
from txguard.operators.booking import is_alert
from txguard.operators.classify import EVENT_ORDER
from txguard.operators.ordering import (
    KeyedWindow,
    running_count,
    running_sum,
    with_running_aggregates,
)
from txguard.operators.percentiles import exact_percentiles
from txguard.operators.ranges import compute_range_totals
from txguard.operators.sessions import spans, array_union_agg, with_session_start
from txguard.schemas import MONEY_TOTAL_TYPE


def build_statements(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each user's rows in [``start``, ``end``), numbered, with a running cleared total."""
    timestamp = F.col("timestamp")
    period_rows = history.filter(
        (timestamp >= timestamp_literal(start)) & (timestamp < timestamp_literal(end))
    )
    statement_lines = with_running_aggregates(
        period_rows.withColumn("is_cleared", ~is_alert()),
        ["user_id"],
        ["timestamp", "is_cleared", "id"],
        line_no=running_count(),
        cleared_total=running_sum(
            F.when(F.col("is_cleared"), F.col("amount")).otherwise(0)
        ),
    )
    return statement_lines.select(
        "ledger",
        "id",
        "user_id",
        "line_no",
        "timestamp",
        "amount",
        "fraud_reason",
        F.col("cleared_total").cast(MONEY_TOTAL_TYPE),
    )


def get_alert_context(
    alerts: DataFrame, validated: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Summarize the user's validated payments in the ``lookback`` period before each alert."""
    payments = validated.withColumnsRenamed({"id": "txn_id", "timestamp": "event_ts"})
    ranges = alerts.select(
        F.col("id").alias("range_id"),
        "user_id",
        "location",
        shift_timestamp("timestamp", -lookback).alias("start_ts"),
        F.col("timestamp").alias("end_ts"),
        F.lit(None).alias("end_id"),
    )
    return compute_range_totals(
        payments, ranges, {"prior_amount": "amount"}, also_local=True
    ).select(
        F.col("range_id").alias("alert_id"),
        "user_id",
        F.col("events").alias("prior_rows"),
        F.col("prior_amount").cast(MONEY_TOTAL_TYPE),
        F.col("local_events").alias("same_location_rows"),
        F.col("last_ts").alias("last_validated_ts"),
    )


def alert_cases(alerts: DataFrame, gap: timedelta = timedelta(minutes=20)) -> DataFrame:
    """Sessionize each user's alerts into cases, using the first alert's id as the case id."""
    partial_sessions = spans(
        alerts,
        "timestamp",
        gap,
        F.min_by("id", F.struct("timestamp", "id")).alias("first_id"),
        F.count("*").alias("alerts"),
        F.sum("amount").alias("fraud_amount"),
        F.collect_set("fraud_reason").alias("reasons"),
        F.collect_set("location").alias("locations"),
    )
    cases = (
        with_session_start(partial_sessions, gap)
        .groupBy("user_id", "session_start")
        .agg(
            F.min_by("first_id", "first_ts").alias("case_id"),
            F.max("last_ts").alias("last_ts"),
            F.sum("alerts").alias("alerts"),
            total("fraud_amount").alias("fraud_amount"),
            array_union_agg("reasons").alias("reasons"),
            array_union_agg("locations").alias("locations"),
        )
    )
    return cases.select(
        "case_id",
        "user_id",
        F.col("session_start").alias("first_ts"),
        "last_ts",
        "alerts",
        "fraud_amount",
        "reasons",
        "locations",
    )


def build_risk_profiles(history: DataFrame) -> DataFrame:
    """Summarize each user's activity, alerts, exact median amount and most frequent location."""
    location_stats = history.groupBy("user_id", "location").agg(
        F.count("*").alias("txn_count"),
        F.count_if(is_alert()).alias("fraud_attempts"),
        F.count_if(F.col("fraud_reason") == IMPOSSIBLE_TRAVEL).alias("travel_alerts"),
        F.sum("amount").alias("total_amount"),
        F.sum(F.when(is_alert(), F.col("amount"))).alias("fraud_amount"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max(F.when(is_alert(), F.col("timestamp"))).alias("last_alert_ts"),
    )
    count_cols = ["txn_count", "fraud_attempts", "travel_alerts"]
    amount_cols = ["total_amount", "fraud_amount"]
    user_stats = location_stats.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        *(total(name).alias(name) for name in amount_cols),
        F.count("*").alias("locations"),
        F.min_by("location", F.struct(-F.col("txn_count"), "location")).alias(
            "home_location"
        ),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("last_alert_ts").alias("last_alert_ts"),
    )
    rows = history.withColumn("is_alert", is_alert())
    medians = exact_percentiles(
        rows, ["user_id"], "amount", ["id", "is_alert"], median_amount=50
    )
    return user_stats.join(medians, "user_id").select(
        "user_id",
        *count_cols,
        *amount_cols,
        "median_amount",
        "locations",
        "home_location",
        "first_ts",
        "last_ts",
        "last_alert_ts",
    )


def compute_location_stays(transactions: DataFrame) -> DataFrame:
    """Group a user's consecutive rows in one location into a stay, valid until the next starts."""
    rows = transactions.select("user_id", *EVENT_ORDER, "location")
    user_window = KeyedWindow(rows, ["user_id"], EVENT_ORDER)
    location_changed = F.coalesce(has_location_changed(), F.lit(False))
    lagged = user_window.previous(rows, {"prev_location": "location"})
    numbered = user_window.running(
        lagged, {"moves": running_sum(location_changed.cast("int"))}
    )

    # The first row of a stay is also exploded into the previous stay to provide its valid_to.
    own_stay_no = F.col("moves") + 1
    stay_numbers = F.when(
        location_changed, F.array(own_stay_no, own_stay_no - 1)
    ).otherwise(F.array(own_stay_no))
    is_member = F.col("stay_no") == own_stay_no
    member_ts = F.when(is_member, F.col("event_ts"))
    stay_location = F.when(is_member, F.col("location")).otherwise(
        F.col("prev_location")
    )
    return (
        numbered.withColumn("stay_no", F.explode(stay_numbers))
        .groupBy("user_id", "stay_no", stay_location.alias("location"))
        .agg(
            F.min(member_ts).alias("valid_from"),
            F.max(F.when(~is_member, F.col("event_ts"))).alias("valid_to"),
            F.max(member_ts).alias("last_ts"),
            F.count_if(is_member).alias("txn_count"),
        )
    )


def stratified_sample(history: DataFrame, size: int = 25, seed: int = 42) -> DataFrame:
    """Sample up to ``size`` rows per ledger and category, weighted by inverse sampling fraction.

    Before the shuffle, each task keeps only its ``size`` lowest random values per stratum.
    """
    stratum_cols = ["ledger", "merchant_category"]
    sample_window = Window.partitionBy(*stratum_cols).orderBy("draw", "id")
    sampled = (
        history.withColumn(
            "draw", DeterministicRandom(seed, ("ledger", "id")).uniform("sample")
        )
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= size)
    )
    stratum_sizes = history.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        sampled.join(stratum_sizes, stratum_cols)
        .select(
            "ledger", "id", "merchant_category", "user_id", "amount", "stratum_rows"
        )
        .withColumn("weight", weight)
    )
