"""Resolve conflicting fraud labels to one label per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def final_labels(labels_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``confirmed_fraud`` per ``txn_id``. Ties resolve to fraud."""
    latest_label = F.max(F.struct("labelled_at", "confirmed_fraud"))["confirmed_fraud"]
    return (
        labels_df.filter(F.isnotnull("confirmed_fraud"))
        .groupBy("txn_id")
        .agg(latest_label.alias("confirmed_fraud"))
    )


def join_final_labels(transactions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Inner join transactions to their final labels.

    The join key is unique on both sides, so there is no skew.
    """
    return transactions_df.join(final_labels(labels_df), "txn_id")
