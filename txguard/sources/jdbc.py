"""Ledger tables in a relational database, read and written over parallel JDBC connections."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from txguard.schemas import MONEY_TOTAL_TYPE, build_schema
from txguard.session import is_local, persisted
from txguard.sources.tables import create_empty_df

JDBC_URL_KEY = "spark.txguard.jdbc.url"

_EMBEDDED_URL = "jdbc:derby:memory:txguard;create=true"
# SQLSTATE codes for "no such table": the SQL standard's, then PostgreSQL's and Derby's.
_MISSING_TABLE_SQL_STATES = {"42S02", "42P01", "42X05"}
# IDs that differ only in this many low bits are queried as one range. IDs from different topic
# partitions never share a range, so a batch has roughly one range per topic partition.
_RANGE_BITS = 40
_BLOCK_COUNT_SCHEMA = build_schema(
    **dict.fromkeys(["block", "rows", "min_id", "max_id"], LongType())
)
_CATEGORY_TOTAL_SCHEMA = build_schema(
    merchant_category=StringType(), rows=LongType(), amount=MONEY_TOTAL_TYPE
)


@dataclass(frozen=True)
class Database:
    """A JDBC database client. Pass any credentials in ``properties``; there are no defaults."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 10_000

    def has_table(self, spark: SparkSession, table: str) -> bool:
        try:
            self._reader(spark, table).load()
        except (Py4JJavaError, PySparkException) as error:
            if _get_sql_state(error) in _MISSING_TABLE_SQL_STATES:
                return False
            raise
        return True

    def create_table(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        max_lengths: Mapping[str, int],
    ) -> None:
        """Create an empty table, using VARCHAR for ``max_lengths`` columns to allow indexing."""
        # Lengths are doubled because some databases count UTF-16 code units, not characters.
        column_types = ", ".join(
            f"{name} VARCHAR({2 * length})" for name, length in max_lengths.items()
        )
        writer = create_empty_df(spark, schema).write.option(
            "createTableColumnTypes", column_types
        )
        writer.jdbc(self.url, table, "error", dict(self.properties))

    def ensure_indexes(
        self, spark: SparkSession, table: str, columns: Sequence[str], unique: str
    ) -> None:
        """Create any missing indexes on ``columns``; the ``unique`` column gets a unique index."""
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            table_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            indexed_columns = set()
            with closing(
                metadata.getIndexInfo(None, None, table_name, False, True)
            ) as result_set:
                while result_set.next():
                    column = result_set.getString("COLUMN_NAME")
                    if column != unique or not result_set.getBoolean("NON_UNIQUE"):
                        indexed_columns.add(column)
            with closing(connection.createStatement()) as statement:
                for column in (
                    column for column in columns if column not in indexed_columns
                ):
                    index_type = "UNIQUE INDEX" if column == unique else "INDEX"
                    statement.execute(
                        f'CREATE {index_type} {table}_by_{column} ON {table} ("{column}")'
                    )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows, creating the table if needed. Does nothing if ``df`` is empty."""
        if not df.isEmpty():
            self._insert(table, df)

    def append_missing(self, table: str, df: DataFrame) -> None:
        """Insert only the rows whose ``id`` is not in the table yet, so the call is idempotent."""
        with persisted(df):
            if df.isEmpty():
                return
            if self.has_table(df.sparkSession, table):
                df = df.join(self.stored_ids_near(table, df), "id", "left_anti")
            self._insert(table, df)

    def stored_ids_near(self, table: str, df: DataFrame) -> DataFrame:
        """Return the existing IDs within each dense ID range of ``df``, which must not be empty.

        A single range from the minimum to the maximum ID would scan the full history of every
        topic partition in between.
        """
        id_ranges_df = df.groupBy(F.shiftright("id", _RANGE_BITS)).agg(
            F.min("id"), F.max("id")
        )
        predicates = [
            f'"id" BETWEEN {low} AND {high}' for _, low, high in id_ranges_df.collect()
        ]
        return self._scan(df.sparkSession, table, predicates).select("id")

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read the whole table, partitioned evenly across connections even if IDs are sparse."""
        if not self.has_table(spark, table):
            return create_empty_df(spark, schema)
        bounds = self._id_quantiles(spark, table)
        inner_predicates = [
            f'"id" >= {low} AND "id" < {high}' for low, high in pairwise(bounds)
        ]
        outer_predicates = (
            [f'"id" < {bounds[0]} OR "id" IS NULL', f'"id" >= {bounds[-1]}']
            if bounds
            else ["1 = 1"]
        )
        return _cast_to_schema(
            schema, self._scan(spark, table, inner_predicates + outer_predicates)
        )

    def read_ranges(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        ranges: Sequence[tuple[int, int]],
    ) -> DataFrame:
        """Read the rows whose IDs fall within the given disjoint, inclusive ranges."""
        if not ranges:
            return create_empty_df(spark, schema)
        predicates = [f'"id" BETWEEN {low} AND {high}' for low, high in ranges]
        return _cast_to_schema(schema, self._scan(spark, table, predicates))

    def rows_per_block(
        self, spark: SparkSession, table: str, ids_per_block: int
    ) -> DataFrame:
        """Return the row count and ID range of each ``block``. An index-only scan is sufficient."""
        query = f"""
            SELECT "block", COUNT(*) AS "rows", MIN("id") AS "min_id", MAX("id") AS "max_id"
            FROM (SELECT "id", "id" / {ids_per_block} AS "block" FROM {table}) ids
            GROUP BY "block"
        """
        return self._computed(spark, table, query, _BLOCK_COUNT_SCHEMA)

    def category_totals(self, spark: SparkSession, table: str) -> DataFrame:
        """Return ``rows`` and ``amount`` per merchant category, aggregated in the database.

        SQL string comparison ignores trailing spaces, so a sentinel is appended to the group key.
        """
        query = f"""
            SELECT MIN("name") AS "merchant_category", COUNT(*) AS "rows",
                   SUM(CAST("amount" AS DECIMAL(24, 2))) AS "amount"
            FROM (SELECT CAST("merchant_category" AS VARCHAR(1000)) "name", "amount" FROM {table}) t
            GROUP BY "name" || '.'
        """
        return self._computed(spark, table, query, _CATEGORY_TOTAL_SCHEMA)

    def _computed(
        self, spark: SparkSession, table: str, query: str, schema: StructType
    ) -> DataFrame:
        if not self.has_table(spark, table):
            return create_empty_df(spark, schema)
        return _cast_to_schema(schema, self._reader(spark, f"({query}) figures").load())

    def _id_quantiles(self, spark: SparkSession, table: str) -> list[int]:
        """Find partition bounds by paging through the ID index, each from the previous bound."""
        bounds: list[int] = []
        with self._connection(spark) as connection:
            row_count = _query_scalar(connection, f'SELECT COUNT("id") FROM {table}')
            stride = max(row_count // self.connections, 1)
            while len(bounds) < self.connections - 1:
                predicate = f'"id" > {bounds[-1]}' if bounds else '"id" IS NOT NULL'
                bound = _query_scalar(
                    connection,
                    f'SELECT "id" FROM {table} WHERE {predicate} ORDER BY "id" '
                    f"OFFSET {stride - bool(bounds)} ROWS FETCH FIRST 1 ROW ONLY",
                )
                if bound is None:
                    break
                bounds.append(bound)
        return bounds

    def _insert(self, table: str, df: DataFrame) -> None:
        writer = df.repartition(self.connections, "id").write
        writer.option("batchsize", self.rows_per_trip).jdbc(
            self.url, table, "append", dict(self.properties)
        )

    def _reader(self, spark: SparkSession, table: str) -> DataFrameReader:
        options = {"url": self.url, "dbtable": table, "fetchsize": self.rows_per_trip}
        return spark.read.format("jdbc").options(**{**options, **self.properties})

    def _scan(
        self, spark: SparkSession, table: str, predicates: list[str]
    ) -> DataFrame:
        options = {"fetchsize": str(self.rows_per_trip), **self.properties}
        df = spark.read.jdbc(self.url, table, predicates=predicates, properties=options)
        return df.coalesce(self.connections)

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a raw connection for SQL that Spark has no API for. Spark must connect first."""
        jdbc_properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            jdbc_properties.setProperty(key, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(
            driver_manager.getConnection(self.url, jdbc_properties)
        ) as connection:
            yield connection


def _cast_to_schema(schema: StructType, df: DataFrame) -> DataFrame:
    return df.select(*(F.col(column.name).cast(column.dataType) for column in schema))


def _query_scalar(connection: JavaObject, query: str) -> int | None:
    with closing(connection.createStatement()) as statement:
        result_set = statement.executeQuery(query)
        return result_set.getLong(1) if result_set.next() else None


def allocate_scratch_table(spark: SparkSession, prefix: str) -> tuple[Database, str]:
    """Return a database and a unique table name for trial runs.

    The database is configured by ``spark.txguard.jdbc.url``. It defaults to the in-memory Derby
    bundled with Spark, which is visible to a single process and so only works in local mode.
    """
    url = spark.conf.get(JDBC_URL_KEY, None)
    if not url and not is_local(spark):
        raise RuntimeError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    return Database(url or _EMBEDDED_URL), f"{prefix}_{uuid.uuid4().hex[:12]}"


def _get_sql_state(error: Py4JJavaError | PySparkException) -> str | None:
    """Return the SQLSTATE of the database error that caused a Spark error, if any."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if "getSQLState" in dir(cause):
            return cause.getSQLState()
        cause = cause.getCause()
    return None
