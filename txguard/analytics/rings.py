"""Fraud ring detection for users who made the same flagged payment on the same day.

A payment's amount, category, location and day form its *signature* (the ``mark`` column). The
graph is bipartite, linking users to signatures and never to each other, so a signature shared by
a million users needs a million edges rather than a trillion.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txguard.functions.instants import utc_date
from txguard.functions.money import total
from txguard.operators.components import connected_components
from txguard.operators.labels import final_labels
from txguard.operators.skew import HotKeys, skew_safe_join
from txguard.session import run_together
from txguard.sources.scratch import materialize

SIGNATURE_COLUMNS = ["amount", "merchant_category", "location", "day"]

# Planning time grows superlinearly with plan size, so truncate the lineage at this interval.
_ITERATIONS_PER_CHECKPOINT = 2


def find_shared_signatures(alerts: DataFrame) -> DataFrame:
    """Return one row per user and shared signature, with its smallest user id as ``hub``."""
    user_signatures = alerts.withColumn("day", utc_date("timestamp")).select(
        *SIGNATURE_COLUMNS, "user_id"
    )
    shared_signatures = (
        user_signatures.groupBy(*SIGNATURE_COLUMNS)
        .agg(F.min("user_id").alias("hub"), F.max("user_id").alias("last_holder"))
        .filter(F.col("hub") != F.col("last_holder"))
        .drop("last_holder")
    )
    return skew_safe_join(
        user_signatures.distinct(), shared_signatures, SIGNATURE_COLUMNS, ["user_id"]
    )


def find_rings(alerts: DataFrame) -> DataFrame:
    """Return each ring member with the ring's id (smallest user id), size and total alert amount."""
    edges = find_shared_signatures(alerts).select("user_id", "hub")
    rings = connected_components(edges).toDF("user_id", "ring_id")
    user_amounts = alerts.groupBy("user_id").agg(F.sum("amount").alias("amount"))
    ring_totals = (
        rings.join(user_amounts, "user_id")
        .groupBy("ring_id")
        .agg(F.count("*").alias("ring_size"), total("amount").alias("ring_amount"))
    )
    return skew_safe_join(rings, ring_totals, ["ring_id"], ["user_id"]).select(
        "user_id", *ring_totals.columns
    )


def get_confirmed_fraud_users(feed: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the users with at least one transaction whose final label is fraud."""
    fraud_labels = final_labels(labels).filter("confirmed_fraud")
    return feed.join(fraud_labels, "txn_id", "left_semi").select("user_id").distinct()


def propagate_risk(
    alerts: DataFrame, seeds: DataFrame, iterations: int = 10, seed_weight: float = 0.15
) -> DataFrame:
    """Propagate risk from the ``seeds`` users along shared signatures, as in personalised PageRank.

    In each iteration, a signature takes the mean risk of its users. Each user then takes the mean
    risk of their signatures, blended with their seed score (1 or 0) weighted by ``seed_weight``.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    edges = find_shared_signatures(alerts).select(
        "user_id", F.struct(*SIGNATURE_COLUMNS).alias("mark")
    )
    edges = materialize(edges, "holdings")
    user_hot_keys, signature_hot_keys = run_together(
        alerts.sparkSession,
        partial(HotKeys.sample, edges, ["user_id"], ["mark"]),
        partial(HotKeys.sample, edges, ["mark"], ["user_id"]),
    )
    seeded_edges = user_hot_keys.join(
        edges, seeds.withColumn("is_seed", F.lit(True)), "left"
    )
    edges = materialize(seeded_edges.fillna({"is_seed": False}), "holdings")

    seed_score = F.col("is_seed").cast("double")
    risk = (1 - seed_weight) * F.avg("mark_risk") + seed_weight * seed_score
    scored_edges = edges.withColumn("risk", seed_score)
    for iteration in range(1, iterations + 1):
        signature_scores = scored_edges.groupBy("mark").agg(
            F.avg("risk").alias("mark_risk")
        )
        user_scores = (
            signature_hot_keys.join(edges, signature_scores)
            .groupBy("user_id", "is_seed")
            .agg(F.count("*").alias("marks"), risk.alias("risk"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            user_scores = materialize(user_scores, "risk")
        scored_edges = user_hot_keys.join(edges, user_scores.select("user_id", "risk"))
    return user_scores.select("user_id", "marks", "is_seed", "risk")
