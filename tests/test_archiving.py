"""Tests for archiving a backlog in size-limited micro-batches. All payloads are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    message,
    records,
    undo_last_commit,
)
from txguard.schemas import MESSAGE_SCHEMA
from txguard.sources.topics import KafkaTopic, FileTopic
from txguard.streaming.archiving import MessageArchiver, read_archive_between

PAYLOADS = [None, b"", b"\xff\xfe", b"{}", b"{}"]
BACKLOG = [
    message(n, PAYLOADS[n % 5], at("23:59:59.999999", n // 20)) for n in range(60)
]


@pytest.fixture
def archiver(spark, folder):
    return MessageArchiver(spark, f"{folder}/job", f"{folder}/archive")


def drain_topic(archiver, topic):
    """Archive all available messages and return the message count of each batch so far."""
    archiver.run(topic.stream(archiver.spark), availableNow=True)
    batch_sizes = Counter(row["batch_no"] for row in records(archiver.inventory()))
    return [batch_sizes[batch_no] for batch_no in range(1, len(batch_sizes) + 1)]


def test_backlog_is_archived_exactly_once_within_batch_limit(spark, folder, archiver):
    topic = FileTopic(f"{folder}/topic", max_messages=17)
    topic.publish(create_df(spark, BACKLOG[:50], MESSAGE_SCHEMA).coalesce(1), "backlog")
    assert drain_topic(archiver, topic) == [16, 16, 16, 2]
    undo_last_commit(archiver)
    topic.publish(create_df(spark, BACKLOG[50:], MESSAGE_SCHEMA).coalesce(1), "more")
    assert (
        drain_topic(archiver, topic)
        == drain_topic(archiver, topic)
        == [16, 16, 16, 2, 10]
    )
    assert_same_rows(records(FileTopic(archiver.output.path).read(spark)), BACKLOG)

    for file in list_data_files(archiver.output.path):
        if file.parent.name != "received_date=2026-05-11":
            file.write_bytes(b"deliberately corrupted for this test")
    second_day_df = read_archive_between(
        spark, archiver.output.path, *[date(2026, 5, 11)] * 2
    )
    assert_same_rows(records(second_day_df), BACKLOG[20:40])


def test_files_from_another_publisher_are_batched_by_size(spark, folder):
    path = f"{folder}/topic"
    for start in range(0, 60, 10):
        messages_df = create_df(
            spark, BACKLOG[start : start + 10], MESSAGE_SCHEMA
        ).coalesce(1)
        FileTopic(path).publish(messages_df, str(start))
    two_file_byte_limit = int(2.5 * list_data_files(path)[0].stat().st_size)
    limits = {
        "count": {"max_messages": 39},
        "bytes": {"max_bytes": two_file_byte_limit},
        "tiny": {"max_bytes": 1},
    }
    batch_sizes = {}
    for name, limit in limits.items():
        archiver = MessageArchiver(
            spark, f"{folder}/{name}", f"{folder}/{name}/archive"
        )
        batch_sizes[name] = drain_topic(archiver, FileTopic(path, **limit))
    assert batch_sizes == {"count": [30] * 2, "bytes": [20] * 3, "tiny": [10] * 6}
    with pytest.raises(ValueError, match="file of 10 messages"):
        FileTopic(path, max_messages=9).stream(spark)


def test_archive_rejects_second_checkpoint(spark, folder, archiver):
    topic = FileTopic(f"{folder}/topic", max_messages=1)
    topic.create(spark)
    assert drain_topic(archiver, topic) == []
    with pytest.raises(ValueError, match="another checkpoint"):
        drain_topic(
            MessageArchiver(spark, f"{folder}/other", archiver.output.path), topic
        )


def test_batch_limits_are_passed_to_kafka_and_validated():
    assert (
        KafkaTopic("broker", max_messages=5).read_options()["maxOffsetsPerTrigger"]
        == "5"
    )
    for limits in ({"max_messages": 0}, {"max_messages": 1, "max_bytes": 1}):
        with pytest.raises(ValueError, match="batch limit"):
            FileTopic("anywhere", **limits)
