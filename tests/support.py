"""Test helpers for building small inputs and comparing results regardless of row order."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txguard import schemas
from txguard.plans.catalog import discover_plans
from txguard.session import run_together
from txguard.streaming.job import ForeachBatchJob, StreamJob, get_checkpoint_path

WALLET_TABLE_SCHEMAS = {
    "wallet_messages": schemas.MESSAGE_SCHEMA,
    "wallet_txns": schemas.RECEIVED_TRANSACTION_SCHEMA,
    "fraud_alerts": schemas.ALERT_SCHEMA,
    "validated_transactions": schemas.VALIDATED_SCHEMA,
    "detector_state": schemas.USER_STATE_SCHEMA,
    "fraud_labels": schemas.LABEL_SCHEMA,
}

Record = dict[str, Any]


def at(clock: str, day: int = 0) -> datetime:
    """Return the UTC timestamp for a time of day, ``day`` days after 10 May 2026."""
    return datetime.fromisoformat(f"2026-05-10T{clock}").replace(
        tzinfo=UTC
    ) + timedelta(days=day)


def make_payment(
    txn_id: int, user: str, clock: str, location: str = "Japan", **overrides: Any
) -> Record:
    return {
        "txn_id": txn_id,
        "user_id": user,
        "event_ts": at(clock),
        "merchant_category": "grocery",
        "amount": 10.0,
        "location": location,
        "received_at": at(clock),
        **overrides,
    }


def message(
    message_id: int, payload: bytes | str | None, received_at: datetime = at("12:00")
) -> Record:
    return {
        "message_id": message_id,
        "topic_partition": 0,
        "topic_offset": message_id,
        "received_at": received_at,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def as_message(row: Record) -> Record:
    fields = {
        name: row[name]
        for name in ("user_id", "merchant_category", "amount", "location")
    }
    timestamp = row["event_ts"] and row["event_ts"].isoformat()
    payload = json.dumps({**fields, "timestamp": timestamp})
    return message(row["txn_id"], payload, row["received_at"])


def make_ledger_row(
    row_id: int, user: str, clock: str, amount: str = "10.00", **overrides: Any
) -> Record:
    return {
        "id": row_id,
        "user_id": user,
        "timestamp": at(clock),
        "amount": Decimal(amount),
        "merchant_category": "grocery",
        "location": "Japan",
        "fraud_reason": "HIGH_VALUE",
        "created_at": at(clock),
        **overrides,
    }


def to_arrow(rows: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Record], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def payments(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return create_df(spark, rows, schemas.RECEIVED_TRANSACTION_SCHEMA)


def write_wallet_tables(output_dir: Path, **tables: Sequence[Record]) -> str:
    """Write all wallet tables as Parquet files. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in WALLET_TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def records(rows: DataFrame) -> list[Record]:
    """Collect rows as dicts via Arrow, so timestamps do not depend on the local time zone."""
    return rows.toArrow().to_pylist()


def index_by_key(rows: DataFrame, key_col: str, value_col: str) -> dict[Any, Any]:
    collected = records(rows.select(key_col, value_col))
    result = {row[key_col]: row[value_col] for row in collected}
    assert len(result) == len(collected), f"{key_col} is not unique"
    return result


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in WALLET_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert rows match in any order. Doubles may differ by summation error; NaN equals NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def get_sql_by_plan() -> dict[str, str]:
    """Map each plan name to the SQL constant named after it in the sibling ``*_sql`` module."""
    sql_by_plan = {}
    for name, plan in discover_plans().items():
        if find_spec(module := f"{plan.__module__}_sql"):
            sql_by_plan[name] = getattr(import_module(module), name.upper(), None)
    return {name: sql for name, sql in sql_by_plan.items() if sql}


def assert_plan_matches_sql(spark: SparkSession, plan: str, data_dir: str) -> None:
    result = discover_plans()[plan](spark, data_dir)
    expected = run_sql(get_sql_by_plan()[plan], data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(records(result), expected.to_pylist())


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each selected parametrized test in the module; yield futures by test ID.

    The checks are tiny and mostly wait on query planning, so running them concurrently saves minutes.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def create_database_url() -> str:
    """Return the JDBC URL of a new in-memory Derby database, which needs no server."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs, as happens when an executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def undo_last_commit(job: StreamJob) -> None:
    """Simulate a crash after the job wrote its last batch but before it committed it."""
    commits_dir = Path(get_checkpoint_path(job.folder), "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for directory, name in (
        (commits_dir, str(last_batch_id)),
        (Path(job.progress.path), f"{last_batch_id}.json"),
    ):
        for path in (directory / name, directory / f".{name}.crc"):
            path.unlink(missing_ok=True)


def count_source_scans(
    job: ForeachBatchJob, rows: Sequence[Record], batch_id: int
) -> float:
    """Process the payments as one batch and return how many times the source was scanned."""
    rows_read = job.spark.sparkContext.accumulator(0)
    batch_df = payments(job.spark, rows)

    def count_rows(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    job.process(batch_df.mapInArrow(count_rows, batch_df.schema), batch_id)
    return rows_read.value / len(rows)


def is_cached_before_writes(job: ForeachBatchJob, rows: Sequence[Record]) -> bool:
    """Process batch 0 and return whether the shared cache was materialized before the writes."""
    cache_loaded = []

    def spy_run_together(spark: SparkSession, *writes: partial) -> list:
        for write in writes:
            cache = (
                write.args[0]
                ._jdf.queryExecution()
                .optimizedPlan()
                .collectLeaves()
                .head()
            )
            cache_loaded.append(cache.cacheBuilder().isCachedColumnBuffersLoaded())
        return run_together(spark, *writes)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(f"{type(job).__module__}.run_together", spy_run_together)
        job.process(payments(job.spark, rows), 0)
    return bool(cache_loaded) and all(cache_loaded)


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory: str | Path) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def compute_roc_auc(scores: Mapping[int, float], labels: Mapping[int, bool]) -> float:
    """Return ROC AUC: the share of (fraud, genuine) pairs where fraud scores higher; ties count half."""
    fraud_scores = [
        score for txn_id, score in scores.items() if labels.get(txn_id) is True
    ]
    genuine_scores = [
        score for txn_id, score in scores.items() if labels.get(txn_id) is False
    ]
    u_statistic = sum(
        (fraud > genuine) + (fraud == genuine) / 2
        for fraud in fraud_scores
        for genuine in genuine_scores
    )
    return u_statistic / (len(fraud_scores) * len(genuine_scores))


def _sort_key(row: Mapping) -> tuple[str, str]:
    exact_values, float_values = [], []
    for name in sorted(row):
        value = row[name]
        if isinstance(value, float):
            float_values.append(f"{value + 0.0:.6e}")
        else:
            exact_values.append(
                str(value.astimezone(UTC) if isinstance(value, datetime) else value)
            )
    return str(exact_values), str(float_values)


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
