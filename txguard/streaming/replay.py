"""Replay stored tables as streams, for backtesting and for catching up after an outage."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from txguard.functions.instants import DAY, period_number
from txguard.session import (
    get_shuffle_partition_conf,
    run_together,
    get_state_partition_conf,
    filter_unset_settings,
    clone_session,
)
from txguard.sources import files
from txguard.streaming.checkpoints import list_committed_batches
from txguard.streaming.job import ForeachBatchJob, StreamJob, get_checkpoint_path

_DELIVERY = "delivery"
_EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_KEPT_BATCHES = "spark.sql.streaming.minBatchesToRetain"
# With artifact isolation, every query run starts its own Python workers and repeats codegen.
_SHARED_WORKERS = {"spark.sql.artifact.isolation.enabled": False}
# On a local filesystem, the default manager spawns several processes for every file rename.
_PLAIN_RENAMES = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# Without a cap, input sorted by arrival time would produce one file per period, read by one task.
STAGED_FILE_ROWS = 250_000
# Files can only be split by row group. Dictionary encoding does not pay off in groups this small.
_STAGED_LAYOUT = {"parquet.block.size": 1 << 20, "parquet.enable.dictionary": False}
# Jobs with ``catches_up_at_start`` are restarted for any period with more staged bytes than this.
BACKLOG_BYTES = 2 << 20

# The (source, target) directory pairs to move for each period.
_MovesByPeriod = list[list[tuple[str, str]]]


@dataclass(frozen=True)
class Recording:
    """A DataFrame to replay and the name of its arrival-time column."""

    rows: DataFrame
    arrival: str = "received_at"


def replay(job: StreamJob, *recordings: Recording, every: timedelta = DAY) -> None:
    """Run ``job`` over the replay sources, with one micro-batch per period of arrival time.

    No-data batches are disabled, so timers fire with the next period. The checkpoint retains
    every batch. Calling this again after an interruption resumes the replay.
    """
    spark = job.spark
    staging_dirs = [f"{job.folder}/replay/{index}" for index in range(len(recordings))]
    run_together(
        spark,
        *(
            partial(_stage_replay_source, *pair, every)
            for pair in zip(recordings, staging_dirs)
        ),
    )
    subdirs = (
        f"{root}/{name}" for root in staging_dirs for name in ("pending", "inbox")
    )
    partition_names = (
        files.list_names(spark, subdir, f"{_DELIVERY}=") for subdir in subdirs
    )
    periods = sorted(
        set().union(*partition_names), key=lambda name: int(name.partition("=")[2])
    )
    moves = [
        [(f"{root}/pending/{p}", f"{root}/inbox/{p}") for root in staging_dirs]
        for p in periods
    ]

    batches_to_retain = max(len(periods), int(spark.conf.get(_KEPT_BATCHES)))
    settings = {_EMPTY_BATCHES: False, _KEPT_BATCHES: batches_to_retain}
    session = clone_session(
        spark, settings | _get_partition_conf(job, moves) | _get_preferred_conf(job)
    )
    streams = [
        session.readStream.schema(recording.rows.schema)
        .option("recursiveFileLookup", True)
        .parquet(f"{root}/inbox")
        for recording, root in zip(recordings, staging_dirs)
    ]
    if isinstance(job, ForeachBatchJob):
        _deliver_within_batches(job, streams, moves)
    elif len(streams) == 1:
        _deliver_between_batches(job, streams, moves)
    else:
        _deliver_between_runs(job, streams, moves)


def _get_partition_conf(job: StreamJob, moves: _MovesByPeriod) -> dict[str, object]:
    """Return the partition settings for the replay.

    Each partition adds several tasks and a commit to every batch, however few rows it receives.
    """
    if job.partition_bytes is None:
        return get_state_partition_conf(job.spark)
    period_sizes = (
        sum(files.size(job.spark, path) for path in chain(*period)) for period in moves
    )
    return get_shuffle_partition_conf(
        job.spark, -(-max(period_sizes, default=0) // job.partition_bytes)
    )


def _get_preferred_conf(job: StreamJob) -> dict[str, object]:
    is_local_fs = files.qualify_path(job.spark, job.folder).startswith("file:")
    checkpoint_conf = _PLAIN_RENAMES if is_local_fs else {}
    return filter_unset_settings(
        job.spark, {**_SHARED_WORKERS, **checkpoint_conf, **job.preferred_settings}
    )


def _deliver_within_batches(
    job: ForeachBatchJob, streams: list[DataFrame], moves: _MovesByPeriod
) -> None:
    """Move each period's files at the end of the previous batch, while Spark is not listing files.

    No batch sees a partial period, even if moves are not atomic, and a retried batch completes an
    interrupted move.
    """

    def move_batch_files(batch_id: int) -> None:
        for source, target in chain(*moves[batch_id : batch_id + 1]):
            _move_files(job.spark, source, target)

    move_batch_files(0)
    job.after_batch = lambda batch_id: move_batch_files(batch_id + 1)
    with job.running(*streams) as query:
        query.processAllAvailable()


def _deliver_between_batches(
    job: StreamJob, streams: list[DataFrame], moves: _MovesByPeriod
) -> None:
    """Rename each period's directory while the query is idle, as file sinks have no batch hook.

    The rename must be atomic, as it is on HDFS, local disks and hierarchical object stores.
    """
    for first_period, *remaining_periods in _split_into_runs(job, moves):
        _move_period_dirs(job.spark, first_period)
        with job.running(*streams) as query:
            query.processAllAvailable()
            for period in remaining_periods:
                _move_period_dirs(job.spark, period)
                query.processAllAvailable()


def _split_into_runs(job: StreamJob, moves: _MovesByPeriod) -> list[_MovesByPeriod]:
    """Group periods into query runs. Only a period that is still pending can trigger a restart."""
    runs = [moves[:1] or [[]]]
    for period in moves[1:]:
        pending_sizes = (files.size(job.spark, source) for source, _ in period)
        if job.catches_up_at_start and sum(pending_sizes) > BACKLOG_BYTES:
            runs.append([])
        runs[-1].append(period)
    return runs


def _deliver_between_runs(
    job: StreamJob, streams: list[DataFrame], moves: _MovesByPeriod
) -> None:
    """Restart the query for each period, so it cannot see one stream's files before another's."""
    next_batch_id = (
        max(
            list_committed_batches(job.spark, get_checkpoint_path(job.folder)),
            default=-1,
        )
        + 1
    )
    for period in moves[next_batch_id:]:
        _move_period_dirs(job.spark, period)
        with job.running(*streams) as query:
            query.processAllAvailable()


def _move_period_dirs(spark: SparkSession, period: list[tuple[str, str]]) -> None:
    for source, target in period:
        if files.exists(spark, source):
            files.move(spark, source, target)


def _stage_replay_source(recording: Recording, home: str, every: timedelta) -> None:
    """Stage the source, partitioned by period. The inbox is created last as a completion marker."""
    spark = recording.rows.sparkSession
    if files.exists(spark, f"{home}/inbox"):
        return
    df = recording.rows.withColumn(_DELIVERY, period_number(recording.arrival, every))
    writer = df.write.options(maxRecordsPerFile=STAGED_FILE_ROWS, **_STAGED_LAYOUT)
    writer.parquet(f"{home}/pending", mode="overwrite", partitionBy=_DELIVERY)
    files.make_dir(spark, f"{home}/inbox")


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the part files, leaving ``source`` in place to keep period numbers stable on resume."""
    if files.exists(spark, source):
        files.make_dir(spark, target)
        for name in files.list_names(spark, source, "part-"):
            files.replace_file(spark, f"{source}/{name}", f"{target}/{name}")
