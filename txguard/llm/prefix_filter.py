"""Prefix-filter inverted index in which any two sufficiently similar texts share a posting list.

If every text sorts its shingles in the same global order, two texts with enough overlap must share
a shingle in their prefixes (Xiao et al., 2008). Any order is correct, but ascending frequency keeps
the posting lists short. Frequencies are estimated from a fixed-size table of hashed counters that
covers every shingle, so only the prefix of each text is ever shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txguard.llm import arrays
from txguard.llm.order_minhash import label_occurrences

COUNTER_BITS = 23

_NUM_SLICES = 64
_SPARSE_COUNTS_SCHEMA = "slice long, counters array<int>, counts array<int>"
_MAX_COUNT = np.iinfo(np.uint16).max


def build_prefix_index(shingles_df: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index over the prefix of each ``node``'s ``shingles``.

    Returns ``list`` (the posting list key), ``node``, ``n`` (the node's shingle count) and
    ``reach`` (the suffix length, counting from the indexed shingle). ``reach`` is an upper bound on
    the overlap with any node for which this is the first shared shingle. Shingles whose counter
    value is 1 are unique and are not indexed.
    """
    frequencies = _count_shingle_frequencies(shingles_df)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, shingle_keys, offsets in _iter_labelled_blocks(batches):
            node_index = arrays.offsets_to_segment_ids(offsets)
            frequency = frequencies[_counter_index(shingle_keys)]
            order = np.lexsort((shingle_keys, frequency, node_index))
            num_shingles = np.diff(offsets)[node_index]
            suffix_length = num_shingles - arrays.places(offsets)
            is_indexed = (suffix_length >= np.floor(threshold * num_shingles)) & (
                frequency[order] > 1
            )
            columns = {
                "list": shingle_keys[order].view(np.int64),
                "node": nodes[node_index],
                "n": num_shingles,
                "reach": suffix_length,
            }
            yield pa.record_batch(
                {name: values[is_indexed] for name, values in columns.items()}
            )

    return shingles_df.mapInArrow(
        extract_prefixes, "list long, node long, n long, reach long"
    )


def _counter_index(shingle_keys: np.ndarray) -> np.ndarray:
    return (shingle_keys >> np.uint64(64 - COUNTER_BITS)).astype(np.int32)


def _iter_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        data, byte_offsets = arrays.get_utf8_bytes(batch["shingles"])
        for start, stop in arrays.iter_block_bounds(
            np.diff(byte_offsets), arrays.BLOCK_BYTES
        ):
            hashes = (
                data[byte_offsets[start] : byte_offsets[stop]]
                .view("<u4")
                .astype(np.uint64)
            )
            offsets = (byte_offsets[start : stop + 1] - byte_offsets[start]) // 4
            yield batch["node"].to_numpy()[start:stop], label_occurrences(
                hashes, offsets
            ), offsets


def _count_shingle_frequencies(shingles_df: DataFrame) -> np.ndarray:
    """Count shingles per partition, then shuffle the counter tables by slice to sum them in parallel."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter_indices = (
            _counter_index(shingle_keys)
            for _, shingle_keys, _ in _iter_labelled_blocks(batches)
        )
        return _encode_sparse_slices(
            _sum_sparse_counts(
                np.unique(indices, return_counts=True) for indices in counter_indices
            )
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_sparse_slices(_sum_sparse_counts(_decode_sparse_slices(batches)))

    partial_counts_df = shingles_df.mapInArrow(count_partition, _SPARSE_COUNTS_SCHEMA)
    merged_counts_df = partial_counts_df.repartition("slice").mapInArrow(
        merge_counts, _SPARSE_COUNTS_SCHEMA
    )
    return _sum_sparse_counts(
        _decode_sparse_slices(merged_counts_df.toArrow().to_batches())
    )


def _sum_sparse_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    table = np.zeros(1 << COUNTER_BITS, np.uint16)
    for indices, counts in partial_counts:
        table[indices] = np.minimum(
            table[indices] + counts.astype(np.int64), _MAX_COUNT
        )
    return table


def _encode_sparse_slices(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    nonzero_indices = np.flatnonzero(table > 0).astype(np.int32)
    if len(nonzero_indices):
        slice_ids, starts = np.unique(
            nonzero_indices // (len(table) // _NUM_SLICES), return_index=True
        )
        offsets = np.append(starts, len(nonzero_indices))
        yield pa.record_batch(
            {
                "slice": slice_ids.astype(np.int64),
                "counters": pa.ListArray.from_arrays(offsets, nonzero_indices),
                "counts": pa.ListArray.from_arrays(
                    offsets, table[nonzero_indices].astype(np.int32)
                ),
            }
        )


def _decode_sparse_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for indices, counts in zip(batch["counters"], batch["counts"]):
            yield indices.values.to_numpy(), counts.values.to_numpy()
