"""Tests that streams recover correctly from a crash between writing a batch and committing it."""

from contextlib import contextmanager
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.support import (
    assert_plan_matches_sql,
    side_by_side,
    get_sql_by_plan,
    undo_last_commit,
    write_wallet_tables,
)
from txguard.functions.instants import utc_date
from txguard.jobs import end_to_end
from txguard.plans import live
from txguard.streaming.job import ForeachBatchJob, get_checkpoint_path
from txguard.streaming.replay import replay

STREAMING_PLANS = [name for name in get_sql_by_plan() if hasattr(live, name)] + [
    "messages_to_reports"
]


def replay_with_crashes(job, *recordings, every=None):
    """Replay in daily batches, ignoring `every`, and simulate a crash after two of the batches."""
    inject_crashes = (
        crash_in_process if isinstance(job, ForeachBatchJob) else crash_after_the_sink
    )
    inject_crashes(job, recordings)
    replay(job, *recordings)


def crash_after_the_sink(job, recordings):
    original_running = job.running
    first_source = recordings[0]
    num_days = (
        first_source.rows.select(utc_date(first_source.arrival)).distinct().count()
    )
    for crash_batch_id in range(min(num_days, 3))[-2:]:

        @contextmanager
        def run_then_crash(*streams, crash_batch_id=crash_batch_id):
            def process_all_available():
                query.processAllAvailable()
                if Path(
                    get_checkpoint_path(job.folder), "commits", str(crash_batch_id)
                ).exists():
                    raise RuntimeError("simulated crash")

            with original_running(*streams) as query:
                yield SimpleNamespace(processAllAvailable=process_all_available)

        job.running = run_then_crash
        with pytest.raises(RuntimeError, match="simulated crash"):
            replay(job, *recordings)
        undo_last_commit(job)
    job.running = original_running


def crash_in_process(job, recordings):
    original_process = job.process
    for crash_batch_id in (1, 2):

        def process_then_crash(batch_df, batch_id, crash_batch_id=crash_batch_id):
            original_process(batch_df, batch_id)
            if batch_id == crash_batch_id:
                raise RuntimeError("simulated crash")

        job.process = process_then_crash
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            replay(job, *recordings)
    job.process = original_process


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    data_dir = write_wallet_tables(
        tmp_path_factory.mktemp("recovery"), **awkward.tables(seed=2)
    )
    compare = partial(assert_plan_matches_sql, spark, data_dir=data_dir)
    with pytest.MonkeyPatch.context() as patch:
        for module in (live, end_to_end):
            patch.setattr(module, "replay", replay_with_crashes)
        with side_by_side(request, compare) as futures:
            yield futures


@pytest.mark.parametrize("plan", STREAMING_PLANS)
def test_result_matches_sql_after_crash_recovery(request, comparisons, plan):
    comparisons[request.node.nodeid].result()
