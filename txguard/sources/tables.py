"""Helpers for reading and writing Parquet tables with explicit schemas."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txguard.sources import files


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet table, including partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if ``path`` is missing. Other errors propagate."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return read_table(spark, path, schema)


def build_in_filter(expression: str, values: Collection[int]) -> Column:
    """Build an IN filter that supports partition pruning.

    Uses a SQL expression because ``isin`` would make one JVM call per value.
    """
    in_list = ", ".join(map(str, sorted(values)))
    return F.expr(f"{expression} IN ({in_list})") if values else F.lit(False)


def replace_table(
    rows: DataFrame, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Overwrite the table ``name`` and read it back. The rest of ``folder`` is untouched."""
    path = f"{folder}/{name}"
    rows.select(*schema.names).write.parquet(path, mode="overwrite")
    return read_table(rows.sparkSession, path, schema)
