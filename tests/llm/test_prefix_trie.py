"""Compare the trie with a dictionary-based reference. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import normalize_rows, generate_text
from txguard.llm import prefix_trie
from txguard.llm.prefix_trie import WORD, build_trie, build_conversation_paths
from txguard.llm.sparse_table import SparseTable

TURN_SCHEMA = pa.schema(
    {"conv_id": pa.int64(), "turn": pa.int64(), "role": "string", "text": "string"}
)
CONFLICTING_COLUMNS = (
    "at count path placed block position digests words depth rank a.b".split()
)


def create_turns_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return spark.createDataFrame(table).withColumns(extra_columns).repartition(3)


def generate_conversations(seed, count):
    """Generate conversations from a few distinct turns so that they share prefixes.

    About a third of the conversations are exact duplicates.
    """
    rng = random.Random(seed)
    messages = [
        ("user", "hi there"),
        ("user", "bye"),
        ("bot", "hi there"),
        ("bot", " a\tb\nc "),
    ]
    duplicate_path = rng.choices(messages, k=5)
    return [
        (conv_id, turn, *message)
        for conv_id in rng.sample(range(-50, 5 * count), count)
        for turn, message in enumerate(
            duplicate_path
            if rng.random() < 1 / 3
            else rng.choices(messages, k=rng.randint(1, 7))
        )
    ]


def group_by_conversation(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: tuple(entry[2:] for entry in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def compute_reference_nodes(conversations):
    members = defaultdict(list)
    for conv_id, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    nodes = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        saved_words = [
            (len(members[n]) - 1) * len(re.findall(WORD, n[-1][1]))
            for n in subtree
            if n
        ]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if conversations[conv_id] == node
        )
        nodes.append(
            (
                ids[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(ids),
                child_counts[node],
                sum(not child_counts[other] for other in subtree),
                sum(saved_words),
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return normalize_rows(nodes)


def collect_trie_nodes(trie):
    return normalize_rows(
        trie.with_ending_digests().drop("n_ends", "first_rank").collect()
    )


@given(st.lists(st.integers(-1, 5), min_size=1, max_size=40), st.integers(0, 6))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    indices = np.arange(len(values))
    indices_below = [i for i, value in enumerate(values) if value < threshold]
    assert table.previous_below(indices, threshold).tolist() == [
        max((i for i in indices_below if i <= start), default=-1) for start in indices
    ]
    assert table.next_below(indices, threshold).tolist() == [
        min((i for i in indices_below if i >= start), default=len(values))
        for start in indices
    ]
    first, last = np.triu_indices(len(values))
    assert table.minimum(first, last).tolist() == [
        min(values[a : b + 1]) for a, b in zip(first, last)
    ]


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_nodes_match_brute_force_across_block_sizes(spark, block_rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_IDS_PER_CHUNK", 16)
    rows = generate_conversations(block_rows, 200)
    trie = build_trie(
        build_conversation_paths(create_turns_df(spark, rows)), block_rows
    )
    assert collect_trie_nodes(trie) == compute_reference_nodes(
        group_by_conversation(rows)
    )


def test_rank_intervals_match_node_members_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = generate_conversations(5, 150)
    conversations = group_by_conversation(rows)
    trie = build_trie(
        build_conversation_paths(create_turns_df(session, rows)), block_rows=6
    )
    ranked = trie.members.orderBy("rank").collect()
    assert [member.rank for member in ranked] == list(range(150))
    for node in trie.nodes.collect():
        prefix = conversations[node.conv_id][: node.depth]
        interval = ranked[node.first_rank : node.first_rank + node.n_convs]
        assert {member.conv_id for member in interval} == {
            conv_id
            for conv_id, path in conversations.items()
            if path[: node.depth] == prefix
        }
        ends_at_node = [member.n_turns == node.depth for member in interval]
        assert ends_at_node == [offset < node.n_ends for offset in range(node.n_convs)]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (1, 0, "bot", "z"),
        (2, 0, "", ""),
        (2, 1, "bot", "z"),
        (2, 2, "user", "a"),
        (2, 3, "user", "b"),
        (3, None, "user", "a"),
        (3, None, "user", "a"),
        (4, 9, "user", "a"),
        (5, 0, "us", "era"),
        (None, 0, "user", "a"),
        (6, 0, "user", long_text),
        (7, 0, "user", long_text),
        (8, 0, "user", long_text + "!"),
        (9, 0, "user", "no break 中文"),
        (10, 0, "user", "no break 中文"),
        *(
            (conv_id, turn, "user", "again")
            for conv_id in (11, 12)
            for turn in range(300)
        ),
    ]
    trie = build_trie(
        build_conversation_paths(create_turns_df(spark, rows)), block_rows=2
    )
    assert collect_trie_nodes(trie) == compute_reference_nodes(
        group_by_conversation(rows)
    )


def test_handles_empty_conversations_and_empty_table(spark):
    paths = build_conversation_paths(
        create_turns_df(spark, [(4, 0, "user", "a"), (2, 0, "user", "b")])
    )
    empty_paths = paths.withColumn("path", F.slice("path", 1, 0))
    assert collect_trie_nodes(
        build_trie(empty_paths, block_rows=1)
    ) == compute_reference_nodes({2: (), 4: ()})
    assert (
        collect_trie_nodes(
            build_trie(build_conversation_paths(create_turns_df(spark, [])))
        )
        == []
    )
