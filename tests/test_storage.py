from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    list_data_files,
    create_df,
    make_ledger_row,
    create_database_url,
    records,
)
from txguard.schemas import (
    ALERT_SCHEMA,
    ALERTS,
    MAX_TEXT_LENGTHS,
    VALIDATED,
    build_schema,
)
from txguard.sources import scratch
from txguard.sources.batch_tables import UpsertTable, VersionedTable
from txguard.sources.jdbc import Database, allocate_scratch_table
from txguard.sources.ledgers import DatabaseLedgers
from txguard.sources.tables import read_or_empty

ID_SCHEMA = build_schema(id=LongType())


@pytest.fixture
def database():
    return Database(create_database_url(), connections=4)


@pytest.fixture
def alerts(spark):
    rows = [
        make_ledger_row(
            n,
            f"U{n % 5}",
            "00:00",
            timestamp=at("00:00", day=n % 3),
            merchant_category=f"c{n % 2}",
        )
        for n in range(30)
    ]
    return create_df(spark, rows, ALERT_SCHEMA)


def test_database_round_trips_extreme_ids_and_special_characters(spark, database):
    ids = [-(2**63), -1, 0, 1, 2, 2**48, 2**63 - 1]
    rows = [
        make_ledger_row(n, " é\n", "10:00:00.000001", "-999999999999.99", location="")
        for n in ids
    ]
    database.append("alerts", create_df(spark, rows, ALERT_SCHEMA))
    stored_df = database.read(spark, "alerts", ALERT_SCHEMA)
    assert stored_df.rdd.getNumPartitions() > 1
    assert_same_rows(records(stored_df), rows)


def test_append_missing_skips_existing_rows(spark, database, alerts):
    database.append_missing("alerts", alerts.filter("id % 2 = 0"))
    database.append_missing("alerts", alerts)
    assert_same_rows(
        records(database.read(spark, "alerts", ALERT_SCHEMA)), records(alerts)
    )


def test_database_ledgers_enforce_unique_ids(spark, database, alerts):
    max_length_df = alerts.withColumn("location", F.lit("𝔷" * 128))
    DatabaseLedgers(spark, database).book(ALERTS, max_length_df, "first")
    with pytest.raises(Exception, match="duplicate key"):
        database.append(ALERTS, max_length_df.filter("id = 0"))
    assert_same_rows(
        records(database.read(spark, ALERTS, ALERT_SCHEMA)), records(max_length_df)
    )


def test_id_lookup_scans_only_batch_offset_range_per_topic_partition(spark, database):
    def create_alerts_df(offsets):
        ids = [
            (partition << 48) + offset for partition in range(3) for offset in offsets
        ]
        return create_df(
            spark, [make_ledger_row(n, "A", "10:00") for n in ids], ALERT_SCHEMA
        )

    database.append("alerts", create_alerts_df(range(100)))
    retried_df = create_alerts_df(range(98, 104))
    assert database.stored_ids_near("alerts", retried_df).count() == 3 * 2
    database.append_missing("alerts", retried_df)
    partition_counts_df = (
        database.read(spark, "alerts", ALERT_SCHEMA)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert [count for _, count in partition_counts_df.collect()] == [3 * 104 // 4] * 4


def test_indexes_missing_after_crash_are_created_on_restart(spark, database, alerts):
    database.create_table(spark, ALERTS, ALERT_SCHEMA, MAX_TEXT_LENGTHS)
    for _ in range(2):
        DatabaseLedgers(spark, database).book(ALERTS, alerts, "first")
    with pytest.raises(Exception, match="duplicate key"):
        database.append(ALERTS, alerts.filter("id = 0"))


def test_reading_unreachable_database_raises(spark):
    with pytest.raises(Exception, match="not found"):
        Database("jdbc:derby:memory:never_created").read(spark, "alerts", ALERT_SCHEMA)


def test_upsert_table_returns_latest_record_per_key(spark, folder):
    table = UpsertTable(
        spark,
        folder,
        build_schema(id=LongType(), value=LongType(), day=DateType()),
        ["id"],
        "day",
    )
    for batch_id in (2, 9, 10):
        columns = {
            "value": F.lit(batch_id).cast("bigint"),
            "day": F.lit(date(2026, 5, 10)),
        }
        table.upsert(
            spark.range(12 - batch_id).withColumns(columns).filter("id < 4"), batch_id
        )
    assert index_by_key(table.read(), "id", "value") == {0: 10, 1: 10, 2: 9, 3: 2}
    previous_snapshot_df = table.newest(table.versions(before=10))
    assert index_by_key(previous_snapshot_df, "id", "value") == {0: 9, 1: 9, 2: 9, 3: 2}


def test_upsert_table_prunes_date_partitions_and_writes_sorted_files(spark, folder):
    schema = build_schema(id=LongType(), day=DateType())
    table = UpsertTable(spark, folder, schema, ["id"], "day", owner="id")
    days = ["0001-01-01", "2026-05-10", "10000-01-01"]
    for batch_id, day in enumerate(days):
        batch_df = spark.range(0, 500, 1, 1).withColumn("day", F.lit(day).cast("date"))
        table.upsert(batch_df, batch_id)
        pruned_df = table.versions(cells=table.cells_of(batch_df))
        assert pruned_df.count() == 500 and len(pruned_df.inputFiles()) == 1
    assert len(table.cells_from(table.cells_of(table.read().filter("id = 7")))) == 1
    for path in list_data_files(folder):
        cells = pq.ParquetFile(path).read()["cell"].to_pylist()
        assert cells == sorted(cells)


def test_failed_write_preserves_previous_version(spark, folder):
    table = VersionedTable(spark, folder, ID_SCHEMA)
    for version in range(3):
        table.write(version, spark.range(version), note=version)
    with pytest.raises(Exception, match="simulated"):
        table.write(
            3,
            spark.range(1).select(
                F.raise_error("simulated").cast("bigint").alias("id")
            ),
        )
    assert (table.latest_version(), table.read().count(), table.load(2)[1]) == (
        2,
        2,
        {"note": 2},
    )
    with pytest.raises(FileNotFoundError):
        table.load(0)


def test_read_or_empty_distinguishes_corrupt_from_missing_table(spark, folder):
    assert read_or_empty(spark, f"{folder}/missing", ID_SCHEMA).isEmpty()
    Path(folder, "damaged").write_bytes(b"deliberately corrupted for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_or_empty(spark, f"{folder}/damaged", ID_SCHEMA).collect()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_storage(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "anything")
    with pytest.raises(RuntimeError, match="jdbc.url"):
        allocate_scratch_table(cluster_session, "anything")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs://shared/"
    assert scratch.new_scratch_path(cluster_session, "job").startswith(
        "hdfs://shared/txguard/job-"
    )
