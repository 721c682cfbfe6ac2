"""Fraud patterns that the high-value and impossible-travel rules miss or only partly detect."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txguard.functions.instants import WEEK, to_micros, micros_between, shift_timestamp
from txguard.functions.money import round_to_cents
from txguard.functions.rules import gap_us, has_location_changed, is_impossible_travel
from txguard.operators.classify import EVENT_ORDER, with_previous_event
from txguard.operators.ordering import KeyedWindow, running_max
from txguard.operators.percentiles import exact_percentiles
from txguard.operators.ranges import compute_range_totals, compute_trailing_totals
from txguard.operators.skew import skew_safe_join
from txguard.schemas import MONEY_TOTAL_TYPE, PAYMENT_COLUMNS
from txguard.settings import Rules
from txguard.sources.scratch import materialize


def find_travel_in_window(transactions: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return rows preceded within the travel window by any of the user's rows in another country.

    The latest conflicting row is always the one just before the user's last location change. That
    identifies the candidates, so conflicts are counted only for them, as all rows in the window
    minus those in the same location.
    """
    rows = transactions.select("user_id", *EVENT_ORDER, "location")
    user_window = KeyedWindow(rows, ["user_id"], EVENT_ORDER)
    lagged = user_window.previous(
        rows, {"prev": F.struct(*EVENT_ORDER), "prev_location": "location"}
    )
    with_last_departure = user_window.running(
        lagged, {"left_at": running_max(F.when(has_location_changed(), F.col("prev")))}
    )
    is_recent = micros_between("left_at.event_ts", "event_ts") <= to_micros(
        rules.travel_window
    )
    candidates = materialize(
        with_last_departure.filter(is_recent).select(
            *rows.columns,
            F.col("left_at.txn_id").alias("latest_conflict_id"),
            has_location_changed().alias("caught_by_previous_row"),
        ),
        "travel-suspects",
    )
    ranges = candidates.withColumns(
        {
            "range_id": F.col("txn_id"),
            "start_ts": shift_timestamp("event_ts", -rules.travel_window),
            "end_ts": F.col("event_ts"),
            "end_id": F.col("txn_id"),
        }
    )
    conflicts = compute_range_totals(rows, ranges, {}, also_local=True).select(
        F.col("range_id").alias("txn_id"),
        (F.col("events") - F.col("local_events")).alias("conflicts"),
    )
    return candidates.join(conflicts, "txn_id").select(
        "txn_id", "user_id", "conflicts", "latest_conflict_id", "caught_by_previous_row"
    )


def summarize_travel_routes(
    transactions: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Summarize alerts and total location changes for each directed route with impossible travel."""
    route_cols = ["from_location", "to_location"]
    location_changes = materialize(
        with_previous_event(transactions)
        .filter(has_location_changed())
        .select(
            "txn_id",
            "user_id",
            F.col("prev_location").alias("from_location"),
            F.col("location").alias("to_location"),
            gap_us().alias("gap_us"),
            is_impossible_travel(rules).alias("is_alert"),
        ),
        "moves",
    )
    counts = location_changes.groupBy(*route_cols).agg(
        F.count("*").alias("moves"),
        F.count_if("is_alert").alias("travel_alerts"),
        F.count_distinct(F.when(F.col("is_alert"), F.col("user_id"))).alias(
            "alerted_users"
        ),
    )
    alerts = location_changes.filter("is_alert")
    medians = exact_percentiles(
        alerts, route_cols, "gap_us", ["txn_id"], median_gap_us=50
    )
    return counts.join(medians, route_cols)


def split_payments(transactions: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Find payments at or below the threshold whose per-user trailing window total exceeds it."""
    rounded_amount = F.col("cents")
    within_threshold = transactions.select(
        "user_id", *EVENT_ORDER, round_to_cents().alias("cents")
    ).filter((rounded_amount > 0) & (rounded_amount <= rules.high_value_threshold))
    trailing_totals = compute_trailing_totals(
        within_threshold, rules.travel_window, "cents"
    )
    return trailing_totals.filter(F.col("total") > rules.high_value_threshold).select(
        "txn_id",
        "user_id",
        "event_ts",
        F.col("events").alias("window_rows"),
        F.col("total").cast(MONEY_TOTAL_TYPE).alias("window_amount"),
        F.col("first_ts").alias("window_first_ts"),
    )


def detect_card_testing(
    transactions: DataFrame,
    max_probe_amount: float = 3.0,
    min_probes: int = 3,
    window: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return payments made during a burst of small probes, typical of testing a stolen wallet.

    Probes must be at least half of the payments in the window, or every busy wallet would qualify.
    """
    is_probe = (F.col("amount") > 0) & (F.col("amount") <= max_probe_amount)
    rows = transactions.select(
        "user_id", *EVENT_ORDER, is_probe.cast("int").alias("is_probe")
    )
    probe_count = F.col("total")
    return (
        compute_trailing_totals(rows, window, "is_probe")
        .filter((probe_count >= min_probes) & (2 * probe_count >= F.col("events")))
        .select(
            "txn_id",
            "user_id",
            "event_ts",
            F.col("events").alias("window_rows"),
            probe_count.alias("probes"),
        )
    )


def find_reactivated_users(
    transactions: DataFrame, history: DataFrame, min_inactivity: timedelta = WEEK
) -> DataFrame:
    """Find users whose first new payment is at least ``min_inactivity`` after their last booked one.

    Payments already in the ledgers are redeliveries and do not count as new.
    """
    normalized = transactions.withColumns(
        {"timestamp": F.col("event_ts"), "amount": round_to_cents()}
    )
    new_payments = normalized.join(
        history.select(*PAYMENT_COLUMNS), PAYMENT_COLUMNS, "left_anti"
    )
    last_booked = history.groupBy("user_id").agg(
        F.max("timestamp").alias("last_booked_ts")
    )
    new_activity = new_payments.groupBy("user_id").agg(
        F.min("event_ts").alias("first_ts"),
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("amount"),
    )
    was_dormant = micros_between("last_booked_ts", "first_ts") >= to_micros(
        min_inactivity
    )
    return last_booked.join(new_activity, "user_id").filter(was_dormant)


def find_amount_outliers(
    transactions: DataFrame,
    validated: DataFrame,
    min_history: int = 10,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Return payments whose z-score against the user's validated amounts exceeds ``min_z_score``."""
    baselines = (
        validated.groupBy("user_id")
        .agg(
            F.count("*").alias("history_rows"),
            (F.sum("amount").cast("double") / F.count("*")).alias("mean_amount"),
            F.when(F.min("amount") < F.max("amount"), F.stddev_samp("amount")).alias(
                "deviation"
            ),
        )
        .filter((F.col("history_rows") >= min_history) & F.isnotnull("deviation"))
    )
    z_score = F.try_divide(F.col("amount") - F.col("mean_amount"), "deviation")
    return (
        skew_safe_join(transactions, baselines, ["user_id"], ["txn_id"])
        .withColumn("z_score", z_score)
        .filter(F.col("z_score") > min_z_score)
        .select("txn_id", "user_id", "amount", "history_rows", "mean_amount", "z_score")
    )


def find_first_seen_locations(
    transactions: DataFrame, validated: DataFrame
) -> DataFrame:
    """Return the locations where users with validated history are paying for the first time."""
    key_cols = ["user_id", "location"]
    visits = transactions.select(*key_cols, *EVENT_ORDER).unionByName(
        validated.select(*key_cols).distinct(), allowMissingColumns=True
    )
    is_new = F.isnotnull("txn_id")
    known_locations = F.count_if("is_known").over(Window.partitionBy("user_id"))
    return (
        visits.groupBy(*key_cols)
        .agg(
            F.bool_or(~is_new).alias("is_known"),
            F.min(F.struct(*EVENT_ORDER)).alias("first"),
            F.count("*").alias("txn_count"),
        )
        .withColumn("known_locations", known_locations)
        .filter(~F.col("is_known") & (F.col("known_locations") > 0))
        .select(
            *key_cols,
            F.col("first.txn_id").alias("first_txn_id"),
            F.col("first.event_ts").alias("first_ts"),
            "txn_count",
            "known_locations",
        )
    )
