"""Connected components using alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txguard.session import get_parallelism
from txguard.sources.scratch import materialize


def with_group_min(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum ``value_col`` for each ``key_col``.

    The minimum is joined back on key and salt, so a hot key is never joined in a single task.
    All keys are salted because the hot keys change between iterations.
    """
    num_salts = get_parallelism(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.hash(value_col), F.lit(num_salts)))
    group_min_df = (
        salted_df.groupBy(key_col, "salt")
        .agg(F.min(value_col).alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy(key_col)))
    )
    return salted_df.join(group_min_df, [key_col, "salt"]).drop("salt")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component`` ID.

    The ID is the smallest node in the component. Nodes with only self-loops are excluded.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges_df = materialize(
        edges_df.filter(F.col("high") != F.col("low")).distinct(), "edges"
    )
    while not _is_forest_of_stars(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df), "edges")), "edges"
        )
    roots_df = edges_df.select("low", "low").toDF("node", "component").distinct()
    return edges_df.toDF("node", "component").union(roots_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.toDF("node", "other").union(
        edges_df.select("low", "high")
    )
    return (
        with_group_min(bidirectional_df, "node", "other")
        .filter(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        with_group_min(edges_df, "high", "low")
        .select(relinked_node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour must have degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
