"""Tests for replay batch boundaries, session isolation and scratch storage cleanup."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import at, list_data_files, make_payment, payments
from txguard.session import get_shuffle_partition_conf, clone_session
from txguard.sources import files
from txguard.sources.scratch import materialize, temporary_tables
from txguard.streaming import replay as replaying
from txguard.streaming.job import ForeachBatchJob
from txguard.streaming.replay import Recording, replay


class BatchRecorder(ForeachBatchJob):
    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.batches = {}
        self.partitions = set()
        self.scratch = []

    def process(self, batch_df, batch_id):
        materialized_df = materialize(batch_df, "witness")
        self.batches[batch_id] = sorted(
            row.txn_id for row in materialized_df.select("txn_id").collect()
        )
        self.partitions.add(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.scratch += materialized_df.inputFiles()


@pytest.fixture
def three_days(spark):
    rows = [
        make_payment(n, "A", "10:00", received_at=at("10:00", day=n // 4))
        for n in range(12)
    ]
    return Recording(payments(spark, rows).repartition(4, "txn_id"))


def test_partial_file_delivery_does_not_split_daily_batch(
    spark, folder, three_days, monkeypatch
):
    original_replace_file = files.replace_file
    second_day_files = []

    def fail_once(session, source, target):
        if job.batches.keys() == {0}:
            second_day_files.append(source)
        if len(second_day_files) == 2 and source == second_day_files[-1]:
            raise OSError("simulated outage")
        original_replace_file(session, source, target)

    monkeypatch.setattr(files, "replace_file", fail_once)
    job = BatchRecorder(spark, folder)
    with pytest.raises(StreamingQueryException, match="simulated outage"):
        replay(job, three_days)
    replay(job, three_days)
    assert job.batches == {day: list(range(4 * day, 4 * day + 4)) for day in range(3)}


def test_small_replay_keeps_configured_partitions_and_deletes_scratch_files(
    spark, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 37)
    job = BatchRecorder(session, folder)
    replay(job, Recording(payments(session, [make_payment(1, "A", "10:00")])))
    assert (
        job.partitions == {"37"} == {session.conf.get("spark.sql.shuffle.partitions")}
    )
    assert job.scratch and not any(files.exists(spark, path) for path in job.scratch)


def test_local_replay_defaults_to_one_shuffle_partition_per_core(spark, folder):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    job = BatchRecorder(session, folder)
    replay(job, Recording(payments(session, [make_payment(1, "A", "10:00")])))
    assert job.partitions == {str(spark.sparkContext.defaultParallelism)}


def test_clone_session_works_after_repeated_get_or_create(spark):
    extra_conf = {"spark.driver.memory": "5g", "spark.wallet.own.setting": "kept"}
    SparkSession.builder.config(map=extra_conf).getOrCreate()
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    for key in ("spark.wallet.own.setting", "spark.sql.session.timeZone"):
        assert clone.conf.get(key) == spark.conf.get(key)
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (spark, clone)
    ] == ["8", "3"]


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with temporary_tables(spark):
        temp_df = materialize(existing_df, "passing")
        retained_df = materialize(temp_df, "kept", keep=True)
        temp_paths = temp_df.inputFiles()
    assert existing_df.count() == retained_df.count() == 1
    assert not any(Path(path.removeprefix("file:")).exists() for path in temp_paths)


def test_single_partition_batch_is_staged_as_multiple_files(spark, folder, monkeypatch):
    monkeypatch.setattr(replaying, "STAGED_FILE_ROWS", 4)
    job = BatchRecorder(spark, folder)
    rows = [make_payment(n, "A", "10:00") for n in range(12)]
    replay(job, Recording(payments(spark, rows).coalesce(1)))
    assert job.batches == {0: list(range(12))}
    assert len(list_data_files(f"{folder}/replay")) == 3


def test_staged_file_is_splittable_by_row_group(spark, folder):
    df = spark.range(50_000, numPartitions=1).select(
        F.col("id").alias("txn_id"),
        F.sha2(F.col("id").cast("string"), 512).alias("note"),
        F.lit(at("10:00")).alias("received_at"),
    )
    job = BatchRecorder(spark, folder)
    replay(job, Recording(df))
    assert job.batches == {0: list(range(50_000))}
    (staged_file,) = list_data_files(f"{folder}/replay")
    assert pq.read_metadata(staged_file).num_row_groups >= 4


def test_shuffle_partitions_scale_with_demand_within_session_limits(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    session.conf.set(conf_key, 20 * cores)
    assert get_shuffle_partition_conf(session, 9 * cores + 1) == {conf_key: 10 * cores}
    assert get_shuffle_partition_conf(session, 30 * cores) == {conf_key: 20 * cores}
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert int(get_shuffle_partition_conf(session, 1)[conf_key]) == 20 * cores
    session.conf.unset(conf_key)
    assert get_shuffle_partition_conf(session, 30 * cores) == {conf_key: 30 * cores}
