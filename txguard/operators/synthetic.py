"""Deterministic synthetic data: generate normal transactions and inject labelled fraud."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txguard.functions.draws import DeterministicRandom
from txguard.functions.instants import (
    MINUTE,
    timestamp_literal,
    to_micros,
    micros_between,
)
from txguard.functions.rules import HIGH_VALUE, IMPOSSIBLE_TRAVEL
from txguard.operators.classify import EVENT_ORDER
from txguard.operators.ordering import with_lag
from txguard.schemas import TRANSACTION_SCHEMA
from txguard.settings import Rules

# Default merchant categories and countries for demo data.
CATEGORIES = (
    "electronics",
    "grocery",
    "travel",
    "fashion",
    "fuel",
    "healthcare",
    "gaming",
    "utilities",
    "restaurants",
)
COUNTRIES = (
    "Sri Lanka",
    "Germany",
    "United Kingdom",
    "Singapore",
    "India",
    "United Arab Emirates",
    "Australia",
    "Canada",
    "Japan",
)

# Legitimate amounts are normally distributed with a lower bound. Injected amounts range from just
# above the high-value threshold to a cap.
MEAN_AMOUNT = 180.0
AMOUNT_DEVIATION = 120.0
LEAST_AMOUNT = 1.0
HIGH_VALUE_MARGIN, GREATEST_AMOUNT = 50.0, 15000.0

# User IDs start at U1001. Most transactions sample from frequent users, the rest from all users.
FIRST_USER_NUMBER = 1001
REGULARS_SHARE, CHANCE_OF_REGULAR = 0.2, 0.65

SEED = 42
EVENTS_PER_SECOND = 5.0
FRAUD_RATE = 0.08
RATE_PER_FRAUD_KIND = FRAUD_RATE / 2


def most_frequent(rows: DataFrame, column: str, count: int) -> list[str]:
    """Return the ``count`` most frequent non-null values, breaking ties in code point order."""
    counts = rows.filter(F.isnotnull(column)).groupBy(column).count()
    return [row[column] for row in counts.orderBy(F.desc("count"), column).take(count)]


def generate_transactions(
    spark: SparkSession,
    count: int,
    start: datetime,
    *,
    per_second: float = EVENTS_PER_SECOND,
    users: int = 200,
    categories: Sequence[str] = CATEGORIES,
    locations: Sequence[str] = COUNTRIES,
    seed: int = SEED,
) -> DataFrame:
    """Generate fixed-rate transactions that trigger neither rule, with one country per user."""
    rng = DeterministicRandom(seed)
    num_frequent_users = max(1, round(users * REGULARS_SHARE))
    pool_size = F.when(
        rng.uniform("regular") < CHANCE_OF_REGULAR, num_frequent_users
    ).otherwise(users)
    user_number = FIRST_USER_NUMBER + rng.below("user", pool_size)
    elapsed_us = F.round(F.col("txn_id") * (1_000_000 / per_second)).cast("bigint")
    amount = F.greatest(
        F.lit(LEAST_AMOUNT), rng.normal("amount", MEAN_AMOUNT, AMOUNT_DEVIATION)
    )
    return (
        spark.range(count)
        .toDF("txn_id")
        .withColumns(
            {
                "user_id": F.concat(F.lit("U"), user_number.cast("string")),
                "event_ts": F.timestamp_micros(
                    F.unix_micros(timestamp_literal(start)) + elapsed_us
                ),
                "merchant_category": rng.choice("category", _string_array(categories)),
                "amount": F.rint(amount * 100) / 100,
            }
        )
        .withColumn(
            "location",
            DeterministicRandom(seed, ("user_id",)).choice(
                "home", _string_array(locations)
            ),
        )
    )


def inject_high_value(
    transactions: DataFrame,
    share: float = RATE_PER_FRAUD_KIND,
    rules: Rules = Rules(),
    seed: int = SEED,
) -> DataFrame:
    """Set a high amount on a random ``share`` of rows and label them in ``injected_reason``."""
    rng = DeterministicRandom(seed)
    is_selected = rng.uniform("plant high value") < share
    return transactions.withColumns(
        {
            "amount": F.when(is_selected, _random_high_amount(rng, rules)).otherwise(
                F.col("amount")
            ),
            "injected_reason": F.when(is_selected, HIGH_VALUE),
        }
    ).select(*TRANSACTION_SCHEMA.names, "injected_reason")


def inject_impossible_travel(
    transactions: DataFrame,
    locations: Sequence[str] = COUNTRIES,
    share: float = RATE_PER_FRAUD_KIND,
    rules: Rules = Rules(),
    seed: int = SEED,
) -> DataFrame:
    """Move a random ``share`` of rows to another country, minutes after the user's previous row.

    A moved row is guaranteed to trigger the travel rule: it follows an unmodified row and still
    sorts before the next one. If that is not possible, the row gets a high amount instead.
    """
    rng = DeterministicRandom(seed)
    is_selected = rng.uniform("plant travel") < share
    return _inject_into_selected(
        transactions, is_selected, F.lit(True), locations, rules, rng
    )


def inject_fraud(
    transactions: DataFrame,
    locations: Sequence[str] = COUNTRIES,
    share: float = FRAUD_RATE,
    rules: Rules = Rules(),
    seed: int = SEED,
) -> DataFrame:
    """Inject fraud into a random ``share`` of rows, sampling each type with equal probability.

    ``drawn_reason`` is the sampled fraud type, and ``injected_reason`` is the one actually applied.
    """
    rng = DeterministicRandom(seed)
    is_selected = rng.uniform("plant fraud") < share
    is_travel = rng.uniform("kind") < 0.5
    drawn_reason = F.when(is_selected & is_travel, IMPOSSIBLE_TRAVEL).when(
        is_selected, HIGH_VALUE
    )
    injected_df = _inject_into_selected(
        transactions, is_selected, is_travel, locations, rules, rng
    )
    return injected_df.withColumn("drawn_reason", drawn_reason)


def _inject_into_selected(
    transactions: DataFrame,
    is_selected: Column,
    prefer_travel: Column,
    locations: Sequence[str],
    rules: Rules,
    rng: DeterministicRandom,
) -> DataFrame:
    df = transactions.select(*TRANSACTION_SCHEMA.names)

    # Sharing the next row's timestamp preserves the order only if this row has the smaller ID.
    tiebreak_us = (F.col("txn_id") > F.col("next.txn_id")).cast("int")
    available_us = micros_between("prev.event_ts", "next.event_ts") - tiebreak_us
    max_delay_minutes = F.least(
        F.floor(available_us / to_micros(MINUTE)), F.lit(rules.travel_window // MINUTE)
    )
    other_locations = F.array_remove(_string_array(locations), F.col("prev.location"))
    can_travel = (
        ~F.col("prev.chosen") & (max_delay_minutes > 0) & (F.size(other_locations) > 0)
    )
    is_travel = F.coalesce(prefer_travel & can_travel, F.lit(False))
    delay_us = (1 + rng.below("minutes", max_delay_minutes)) * to_micros(MINUTE)
    arrival_ts = F.timestamp_micros(F.unix_micros("prev.event_ts") + delay_us)

    injected_df = _select_with_neighbours(df, is_selected).withColumns(
        {
            "event_ts": F.when(is_travel, arrival_ts).otherwise(F.col("event_ts")),
            "location": F.when(is_travel, rng.choice("to", other_locations)).otherwise(
                F.col("location")
            ),
            "amount": F.when(is_travel, F.col("amount")).otherwise(
                _random_high_amount(rng, rules)
            ),
            "injected_reason": F.when(is_travel, IMPOSSIBLE_TRAVEL).otherwise(
                HIGH_VALUE
            ),
        }
    )
    return df.filter(~is_selected).unionByName(
        injected_df.drop("prev", "next"), allowMissingColumns=True
    )


def generate_traffic_with_fraud(
    spark: SparkSession,
    count: int,
    start: datetime,
    *,
    per_second: float = EVENTS_PER_SECOND,
    fraud_share: float = FRAUD_RATE,
    rules: Rules = Rules(),
    seed: int = SEED,
) -> DataFrame:
    """Generate transactions and inject fraud into approximately ``fraud_share`` of them."""
    clean_df = generate_transactions(
        spark, count, start, per_second=per_second, seed=seed
    )
    return inject_fraud(clean_df, COUNTRIES, fraud_share, rules, seed).drop(
        "drawn_reason"
    )


def _select_with_neighbours(rows: DataFrame, is_selected: Column) -> DataFrame:
    """Return the selected rows with ``prev`` and ``next`` structs for their adjacent rows.

    A single lag covers both directions: the row following a selected row is grouped under that
    row's ID to populate ``next``.
    """
    neighbour = F.struct(*EVENT_ORDER, "location", is_selected.alias("chosen"))
    lagged_df = with_lag(rows, ["user_id"], EVENT_ORDER, prev=neighbour)
    is_prev_selected = F.col("prev.chosen")
    selected_ids = F.array(
        F.when(is_selected, F.col("txn_id")),
        F.when(is_prev_selected, F.col("prev.txn_id")),
    )
    is_self = F.col("subject") == F.col("txn_id")
    return (
        lagged_df.filter(is_selected | is_prev_selected)
        .withColumn("subject", F.explode(selected_ids))
        .filter(F.isnotnull("subject"))
        .groupBy("subject")
        .agg(
            F.max(F.when(is_self, F.struct(*lagged_df.columns))).alias("row"),
            F.max(F.when(~is_self, F.struct(*EVENT_ORDER))).alias("next"),
        )
        .select("row.*", "next")
    )


def _random_high_amount(rng: DeterministicRandom, rules: Rules) -> Column:
    min_cents = round((rules.high_value_threshold + HIGH_VALUE_MARGIN) * 100)
    max_cents = max(min_cents, round(GREATEST_AMOUNT * 100))
    return (min_cents + rng.below("high amount", max_cents - min_cents + 1)) / 100


def _string_array(values: Sequence[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")
