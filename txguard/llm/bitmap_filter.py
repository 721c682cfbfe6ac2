"""Prune candidate text pairs before alignment using parity bitmaps (Sandes et al., 2020).

Each shingle flips one bit of its text's bitmap. Shared shingles cancel out, so the Hamming
distance between two bitmaps is a lower bound on the number of unshared shingles. Pairs whose
distance is too large cannot match, so the filter has no false negatives.

Each group is partitioned into tiles of bounded size that can be processed independently. Within
a tile, a comparison costs a few machine words, and only candidate pairs are emitted.
"""

import math
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.order_minhash import OrderMinHash

TILE_ROWS = 1024

_TILE_BYTES = 4 << 20
_BITS_PER_SHINGLE = 4
_PAIRS_PER_BATCH = 10_000


def build_parity_bitmaps(shingles: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return ``node``, ``n`` and ``bitmap``, with one row per text and bitmap width.

    A text gets a bitmap in every width that a match of equal or shorter length could have, so
    any two matching texts share at least one width.
    """

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.get_utf8_bytes(batch["shingles"])
            hash_arrays = (
                data[start:stop].view("<u4")
                for start, stop in pairwise(offsets.tolist())
            )
            rows = [
                {"node": node, "n": len(hashes), "bitmap": _build_bitmap(hashes, width)}
                for node, hashes in zip(batch["node"].to_pylist(), hash_arrays)
                for width in _get_bitmap_widths(len(hashes), minhash.threshold)
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return shingles.mapInArrow(build_bitmaps, "node long, n long, bitmap binary")


def find_candidate_pairs(
    members: DataFrame, minhash: OrderMinHash, first_only: bool
) -> DataFrame:
    """Return candidate (``node``, ``other``) pairs in the same group but different components.

    ``members`` has ``group``, ``node``, ``component``, ``is_stray``, ``n`` and ``bitmap``. Rows
    flagged ``is_stray`` are probes, which are compared with all members of their group. The
    ``strays`` and ``mates`` columns hold the group's probe count and total member count. All
    bitmaps in a group must have the same width. With ``first_only``, each probe is paired only
    with its smallest candidate node.
    """
    tile_size = F.least(F.ceil(_TILE_BYTES / F.length("bitmap")), F.lit(TILE_ROWS))

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / tile_size))

    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile_size) - 1))

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        pairs = (
            pair
            for _, tile_rows in groupby(rows, itemgetter(0, 1, 2))
            for pair in _iter_tile_pairs(
                [row[3:] for row in tile_rows], minhash, first_only
            )
        )
        while pair_batch := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*pair_batch))), ["node", "other"])

    tile_keys = ["group", "row", "column"]
    payload_cols = ["node", "component", "n", "bitmap"]
    probe_cols = [
        "group",
        assign_block("strays"),
        explode_blocks("mates"),
        F.lit(True),
        *payload_cols,
    ]
    member_cols = [
        "group",
        explode_blocks("strays"),
        assign_block("mates"),
        F.lit(False),
        *payload_cols,
    ]
    candidates = (
        members.filter("is_stray")
        .select(probe_cols)
        .union(members.select(member_cols))
        .toDF(*tile_keys, "asks", *payload_cols)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "asks", "node")
        .mapInArrow(compare_tiles, "node long, other long")
    )
    if first_only:
        candidates = candidates.groupBy("node").agg(F.min("other").alias("other"))
    return candidates.select(
        F.least("node", "other"), F.greatest("node", "other")
    ).toDF("node", "other")


def _get_bitmap_widths(n: int, threshold: float) -> list[int]:
    min_exponent, max_exponent = (
        (max(_BITS_PER_SHINGLE * length, 64) - 1).bit_length()
        for length in (math.floor(threshold * n), n)
    )
    return [1 << exponent for exponent in range(min_exponent, max_exponent + 1)]


def _build_bitmap(hashes: np.ndarray, width: int) -> bytes:
    return np.packbits(np.bincount(hashes % width, minlength=width) & 1).tobytes()


def _iter_tile_pairs(
    rows: list[tuple], minhash: OrderMinHash, first_only: bool
) -> Iterator[tuple[int, int]]:
    """Yield a tile's candidate pairs. ``rows`` must list members sorted by node, then probes."""
    is_probe, nodes, components, lengths, bitmaps = zip(*rows)
    num_members = is_probe.count(False)
    components = np.array(components)
    lengths = np.array(lengths)
    bitmap_words = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(rows), -1)
    for probe in range(num_members, len(rows)):
        targets = np.flatnonzero(components[:num_members] != components[probe])
        if len(targets):
            distances = np.bitwise_count(
                bitmap_words[targets] ^ bitmap_words[probe]
            ).sum(axis=1, dtype=np.int64)
            totals = lengths[targets] + lengths[probe]
            candidates = targets[
                (totals - distances) // 2 >= np.floor(minhash.overlap_share() * totals)
            ]
            for candidate in candidates[:1] if first_only else candidates:
                yield nodes[probe], nodes[candidate]
