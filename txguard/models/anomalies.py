"""Unsupervised anomaly scoring of transactions against validated history.

The score is a sum of negative log-likelihoods: the location given the user, plus the category, the
amount given the category and the hour across all users. Unseen values fall back to a weak prior,
so every score is finite.
"""

import math
from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import utc_hour
from txguard.models.behaviour import log_amount
from txguard.operators.skew import HotKeys
from txguard.session import run_together
from txguard.sources.scratch import materialize

_HOURS_PER_DAY = 24
# Prior probability of a location for a user with no history, and its weight as a pseudo-count.
_LOCATION_PRIOR, _PRIOR_ROWS = 0.05, 1.0
_MIN_LOG_STDDEV = 0.25


def compute_anomaly_scores(transactions: DataFrame, validated: DataFrame) -> DataFrame:
    """Return ``txn_id``, ``user_id`` and a ``score`` that is higher for more anomalous rows.

    Profiles are materialized first so that Spark knows their sizes and broadcasts the small ones.
    """
    location_counts = validated.groupBy("user_id", "location").agg(
        F.count("*").alias("rows_here")
    )
    sample_hot_keys = partial(HotKeys.sample, transactions, identity=["txn_id"])
    (
        location_counts,
        category_profiles,
        hour_counts,
        hot_categories,
        hot_users,
        hot_locations,
    ) = run_together(
        transactions.sparkSession,
        partial(materialize, location_counts, "places"),
        partial(materialize, _build_category_profiles(validated), "categories"),
        validated.groupBy(utc_hour("timestamp")).count().collect,
        partial(sample_hot_keys, ["merchant_category"]),
        partial(sample_hot_keys, ["user_id"]),
        partial(sample_hot_keys, ["user_id", "location"]),
    )
    user_counts = location_counts.groupBy("user_id").agg(
        F.sum("rows_here").alias("user_rows")
    )
    joined = hot_categories.join(transactions, category_profiles, "left")
    joined = hot_locations.join(
        hot_users.join(joined, user_counts, "left"), location_counts, "left"
    )

    rows_per_hour = Counter(dict(hour_counts))
    score = (
        _location_surprisal()
        - F.log((F.col("category_rows") + 1) / (rows_per_hour.total() + 1))
        + _amount_surprisal()
        + _hour_surprisal(rows_per_hour)
    )
    filled = joined.fillna(0, ["rows_here", "user_rows", "category_rows"])
    return filled.select("txn_id", "user_id", score.alias("score"))


def _build_category_profiles(validated: DataFrame) -> DataFrame:
    return validated.groupBy("merchant_category").agg(
        F.count("*").alias("category_rows"),
        F.avg(log_amount()).alias("log_mean"),
        F.stddev_pop(log_amount()).alias("log_deviation"),
    )


def _location_surprisal() -> Column:
    smoothed_count = F.col("rows_here") + _LOCATION_PRIOR * _PRIOR_ROWS
    return -F.log(smoothed_count / (F.col("user_rows") + _PRIOR_ROWS))


def _hour_surprisal(rows_per_hour: Counter[int]) -> Column:
    smoothed_total = rows_per_hour.total() + _HOURS_PER_DAY
    surprisals = [
        -math.log((rows_per_hour[hour] + 1) / smoothed_total)
        for hour in range(_HOURS_PER_DAY)
    ]
    return F.lit(surprisals)[utc_hour("event_ts")]


def _amount_surprisal() -> Column:
    """Score the log amount under a Student's t-distribution with four degrees of freedom.

    The heavy tails keep an outlier amount from dominating the other score terms.
    """
    stddev = F.greatest("log_deviation", F.lit(_MIN_LOG_STDDEV))
    z_score = F.coalesce((log_amount() - F.col("log_mean")) / stddev, F.lit(0.0))
    return 2.5 * F.log1p(z_score * z_score / 4)
