"""Build a trie of the leading turns shared by conversations to measure prefix cache savings.

When conversations are sorted by their turns, those sharing a prefix form a contiguous range. The
range extends in both directions while the longest common prefix (LCP) of adjacent rows is at
least the prefix depth. Both bounds are found independently for each candidate prefix, by binary
search in a sparse table of LCP minima. The trie is never traversed, and node statistics are
computed from prefix sums.

The sparse table has two levels. Each block of sorted rows has a local table. When a prefix
reaches a block boundary, the search continues in a global table over the first and last rows of
all blocks, and the partial aggregates from each block are merged. This avoids task skew even if a
third of all conversations share a first turn or are duplicates. Turns are shuffled as 16-byte
digests.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.sparse_table import SparseTable
from txguard.sources.scratch import materialize, temporary_tables

BLOCK_ROWS = 16_384
# Past this many blocks the block size grows instead, bounding the metadata collected to the driver.
MAX_BLOCKS = 262_144
WORD = r"[^\x20\x09-\x0D]+"

_DIGEST_BYTES = 16
_IDS_PER_CHUNK = 4096
_LEAST = ("conv_id", "first_rank")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
_SHARE = ("block", "depth", "parent_conv_id", "span", "parent_span", *_LEAST, *_SUMS)
_NODE = ("conv_id", "depth", "parent_conv_id", *_SUMS, "first_rank")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, stored as node and member DataFrames.

    ``nodes`` has one row per distinct prefix, including the root at depth 0. A node's members are
    the conversations that start with its prefix, and its subtree includes the node itself:

    - ``conv_id`` is the minimum member ID, which together with ``depth`` identifies the node;
    - ``parent_conv_id`` is the parent's ``conv_id``, or null for the root;
    - ``n_convs``, ``n_children`` and ``n_leaves`` count its members, its children and the leaves
      in its subtree;
    - ``saved_tokens`` is the subtree sum of ``n_convs - 1`` times the last turn's word count;
    - member ranks start at ``first_rank``, and the first ``n_ends`` members end at this node.

    ``members`` has one row per ``conv_id`` with its ``rank``, ``n_turns`` and a ``path_digest``
    that is the same for identical conversations.
    """

    nodes: DataFrame
    members: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the IDs that end at each node.

        The IDs are hashed in ascending order, joined by commas. Hashing is sequential, so they are
        sorted and serialized in parallel chunks, which are then streamed through the hash without
        holding all of a node's IDs in memory.
        """
        joined_ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        chunk_id = F.floor(F.col("rank") / _IDS_PER_CHUNK)
        ending_digests = (
            self.members.groupBy(
                "path_digest", F.col("n_turns").alias("depth"), chunk_id
            )
            .agg(F.min("rank").alias("first_rank"), joined_ids.alias("ids"))
            .select("path_digest", "first_rank", "depth", "ids")
            .repartition("path_digest")
            .sortWithinPartitions("first_rank")
            .mapInArrow(
                _hash_endings, "first_rank long, depth long, ends_sha256 string"
            )
        )
        digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
        return self.nodes.join(ending_digests, ["first_rank", "depth"], "left").select(
            *_NODE, digest
        )


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with its ``path``, an ordered array of turn digests and word counts.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Null
    turn numbers sort first, ties are broken by role and text, and duplicate rows count as separate
    turns. Text is shuffled only for tied turns. A path uses 24 bytes per turn.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_key = F.struct("conv_id", "turn").alias("at")
    valid_turns = turns.filter(F.isnotnull("conv_id")).select(turn_key, role, text)
    tied_keys = materialize(
        valid_turns.groupBy("at").count().filter("count > 1"), "tied-turns"
    )
    serialized_turn = F.concat(F.octet_length("role"), F.lit(":"), "role", "text")
    path_step = F.struct(
        F.substring(F.unhex(F.sha2(serialized_turn, 256)), 1, _DIGEST_BYTES).alias(
            "digest"
        ),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    tiebreaker = F.when(F.isnotnull("count"), F.struct("role", "text"))
    sortable_turns = valid_turns.join(tied_keys, "at", "left").select(
        "at.conv_id",
        F.struct("at.turn", tiebreaker, path_step.alias("step")).alias("placed"),
    )
    path = F.sort_array(F.collect_list("placed"))["step"]
    return sortable_turns.groupBy("conv_id").agg(path.alias("path"))


def build_trie(paths: DataFrame, block_rows: int = BLOCK_ROWS) -> PrefixTrie:
    """Build a prefix trie from the output of ``build_conversation_paths``.

    The result does not depend on ``block_rows``. An empty path is a member of the root only.
    Empty input produces no nodes, not even a root.
    """
    sorted_paths = _sort_paths(paths)
    block_rows = max(block_rows, -(-sorted_paths.count() // MAX_BLOCKS))
    row_in_partition = F.col("position") % (1 << 33)
    blocks = sorted_paths.withColumn(
        "block", F.col("position") - row_in_partition % block_rows
    )
    directory = _Directory.of(blocks)
    schema = ", ".join(f"{name} long" for name in _SHARE)
    partial_nodes = blocks.groupBy("block").applyInArrow(
        lambda block: _compute_partial_nodes(block, directory), schema
    )

    block_starts = pa.table(
        {"block": directory.blocks, "first_rank": directory.first_ranks}
    )
    members = blocks.join(
        F.broadcast(paths.sparkSession.createDataFrame(block_starts)), "block"
    ).select(
        "conv_id",
        (F.col("first_rank") + F.col("position") - F.col("block")).alias("rank"),
        F.size("digests").cast("long").alias("n_turns"),
        F.unhex(F.sha2(F.array_join(F.transform("digests", F.hex), ""), 256)).alias(
            "path_digest"
        ),
    )
    return PrefixTrie(
        _merge_partial_nodes(materialize(partial_nodes, "trie-shares")), members
    )


def _sort_paths(paths: DataFrame) -> DataFrame:
    """Sort and materialize paths with an increasing ``position``, consecutive within a partition."""
    flat_paths = paths.select(
        F.col("conv_id").cast("long"),
        F.col("path.digest").alias("digests"),
        "path.words",
    )
    with temporary_tables(paths.sparkSession):
        # Materialize first: a global sort reads its input twice, and paths are costly to recompute.
        sorted_paths = materialize(flat_paths, "paths").orderBy("digests", "conv_id")
        indexed_paths = sorted_paths.withColumn(
            "position", F.monotonically_increasing_id()
        )
        return materialize(indexed_paths, "sorted-paths", keep=True)


class _Directory(NamedTuple):
    """Global block index. Rows ``2b`` and ``2b + 1`` are the first and last rows of block ``b``."""

    blocks: np.ndarray
    first_ranks: np.ndarray
    lcp: np.ndarray

    @classmethod
    def of(cls, blocks: DataFrame) -> "_Directory":
        block_bounds = blocks.groupBy("block").agg(
            F.count("*").alias("rows"),
            F.min("digests").alias("first"),
            F.max("digests").alias("last"),
        )
        previous_last = F.lag("last").over(
            Window.partitionBy(F.lit(0)).orderBy("block")
        )
        block_stats = block_bounds.withColumn("before", previous_last).select(
            "block",
            "rows",
            _common_prefix_length("before", "first"),
            _common_prefix_length("first", "last"),
        )
        stats = np.array(sorted(block_stats.collect()), np.int64).reshape(-1, 4)
        return cls(
            stats[:, 0],
            arrays.lengths_to_offsets(stats[:, 1])[:-1],
            np.append(stats[:, 2:], -1),
        )


def _common_prefix_length(column: str, other: str) -> Column:
    """Return the LCP of two array columns, or -1 if either is null, which bounds even the root."""
    matches = F.zip_with(column, other, lambda a, b: a.eqNullSafe(b))
    return (
        F.coalesce(F.array_position(F.array_append(matches, False), False), F.lit(0))
        - 1
    )


def _adjacent_lcp(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the LCP of each pair of adjacent rows."""
    lengths = np.diff(offsets)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair_offsets = arrays.lengths_to_offsets(lcp)
    pair_ids = arrays.offsets_to_segment_ids(pair_offsets)
    depth = arrays.places(pair_offsets)
    is_mismatch = (
        digests[offsets[pair_ids] + depth] != digests[offsets[pair_ids + 1] + depth]
    ).any(axis=1)
    np.minimum.at(lcp, pair_ids[is_mismatch], depth[is_mismatch])
    return lcp


def _compute_partial_nodes(block: pa.Table, directory: _Directory) -> pa.Table:
    """Compute partial aggregates for every node that has a member in ``block``.

    ``span`` is null if the node lies entirely within the block. Otherwise it is the index of the
    block where the node starts.
    """
    block = block.sort_by("position")
    block_id = block["block"][0].as_py()
    num_rows = len(block)
    block_index = int(np.searchsorted(directory.blocks, block_id))
    lengths = pc.list_value_length(block["digests"]).to_numpy().astype(np.int64)
    offsets = arrays.lengths_to_offsets(lengths)
    digests, _ = arrays.get_utf8_bytes(block["digests"].combine_chunks().flatten())
    inner_lcp = _adjacent_lcp(digests.reshape(-1, _DIGEST_BYTES), offsets)
    lcp = np.r_[
        directory.lcp[2 * block_index], inner_lcp, directory.lcp[2 * block_index + 2]
    ]

    # A row's candidates are the prefixes that first appear in it, preceded by their parent.
    min_depths = np.r_[0, inner_lcp]
    candidate_offsets = arrays.lengths_to_offsets(lengths - min_depths + 1)
    row = arrays.offsets_to_segment_ids(candidate_offsets)
    depth = min_depths[row] + arrays.places(candidate_offsets)
    local_table = SparseTable(lcp)
    left_bound = local_table.previous_below(row, depth)
    right_bound = local_table.next_below(row + 1, depth)
    start = np.maximum(left_bound, 0)
    stop = np.minimum(right_bound, num_rows)

    global_table = SparseTable(directory.lcp)
    global_row = np.full(len(row), 2 * block_index)
    first_block = global_row // 2
    last_block = global_row // 2
    spans_left = left_bound < 0
    spans_right = right_bound > num_rows
    first_block[spans_left] = (
        global_table.previous_below(global_row[spans_left], depth[spans_left]) // 2
    )
    last_block[spans_right] = (
        global_table.next_below(global_row[spans_right] + 2, depth[spans_right]) - 1
    ) // 2
    span = pa.array(first_block, mask=first_block == last_block)

    # Each adjacent pair of members saves the words in its common prefix, minus the ancestors' words.
    cum_words = arrays.lengths_to_offsets(
        block["words"].combine_chunks().flatten().to_numpy()
    )
    common_words = (
        cum_words[offsets[:-1] + np.maximum(lcp[:-1], 0)] - cum_words[offsets[:-1]]
    )
    ancestor_words = (
        cum_words[offsets[row] + np.maximum(depth - 1, 0)] - cum_words[offsets[row]]
    )
    cum_saved = arrays.lengths_to_offsets(common_words)
    cum_leaves = arrays.lengths_to_offsets(lcp[1:] < lengths)

    node_index = candidate_offsets[start] + depth - min_depths[start]
    parent_index = pa.array(np.arange(len(row)) - 1, mask=depth == min_depths[row])
    new_node_parents = node_index[np.flatnonzero((depth > lcp[row]) & (depth > 0)) - 1]
    min_conv_id = pa.array(
        SparseTable(block["conv_id"].to_numpy()).minimum(start, stop - 1)
    )
    partial_nodes = {
        "block": np.full(len(row), block_id),
        "depth": depth,
        "parent_conv_id": min_conv_id.take(parent_index),
        "span": span,
        "parent_span": span.take(parent_index),
        "conv_id": min_conv_id,
        "first_rank": directory.first_ranks[block_index] + start,
        "n_convs": stop - start,
        "n_children": np.bincount(new_node_parents, minlength=len(row)),
        "n_leaves": cum_leaves[stop] - cum_leaves[start],
        "saved_tokens": cum_saved[stop]
        - cum_saved[left_bound + 1]
        - (stop - left_bound - 1) * ancestor_words,
        "n_ends": np.bincount(
            node_index[candidate_offsets[1:] - 1], minlength=len(row)
        ),
    }
    return pa.table(partial_nodes).filter(start == row)


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge nodes that span blocks and update their children's ``parent_conv_id``.

    Children join to their parent's partial row in the same block, so the root is not a hot key.
    """
    spanning_partials = partial_nodes.filter(F.isnotnull("span"))
    merged_nodes = spanning_partials.groupBy("span", "depth", "parent_span").agg(
        *(F.min(name).alias(name) for name in ("block", *_LEAST)),
        *(F.sum(name).alias(name) for name in _SUMS),
    )
    parents = spanning_partials.select(
        "block",
        F.col("span").alias("parent_span"),
        (F.col("depth") + 1).alias("depth"),
        F.min("conv_id")
        .over(Window.partitionBy("span", "depth"))
        .alias("spanning_parent"),
    )
    return (
        partial_nodes.filter(F.isnull("span"))
        .unionByName(merged_nodes, allowMissingColumns=True)
        .join(parents, ["block", "parent_span", "depth"], "left")
        .withColumn("parent_conv_id", F.coalesce("spanning_parent", "parent_conv_id"))
        .select(*_NODE)
    )


def _hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[dict]) -> dict:
        first_chunk = next(chunks)
        digest = hashlib.sha256(first_chunk["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        node_key = {name: first_chunk[name] for name in ("first_rank", "depth")}
        return node_key | {"ends_sha256": digest.hexdigest()}

    rows = (row for batch in batches for row in batch.to_pylist())
    ending_digests = (
        hash_chunks(chunks) for _, chunks in groupby(rows, itemgetter("path_digest"))
    )
    while output_rows := list(islice(ending_digests, _IDS_PER_CHUNK)):
        yield pa.RecordBatch.from_pylist(output_rows)
