"""Vectorised helpers for a block of texts inside a task.

A block is held as one flat array of values (bytes, code points or words) plus ``offsets``:
text ``i`` owns ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_OVERHEAD_BYTES = 64


class EncodedWords(NamedTuple):
    """The words of a block, as ``codes`` into the block's own ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of about ``limit`` bytes, which bound working memory. No text is ever cut."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    for start, stop in iter_block_bounds(sizes, limit):
        yield texts.slice(start, stop - start)


def iter_block_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose ``sizes`` add up to about ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each value, the index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """For each value, its position in its text."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The total of each text's values; 0 for a text without any."""
    totals = np.zeros(len(offsets) - 1, dtype)
    filled = np.diff(offsets) > 0
    if filled.any():
        totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return totals


def shift_within_segments(
    values: np.ndarray, offsets: np.ndarray, step: int, fill: int = 0
) -> np.ndarray:
    """The value ``step`` places later (earlier if negative) in the same text, else ``fill``."""
    result = np.roll(values, -step)
    for distance in range(abs(step)):
        edge = offsets[1:] - 1 - distance if step > 0 else offsets[:-1] + distance
        result[edge[np.diff(offsets) > distance]] = fill
    return result


def get_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and their offsets. Nothing is copied."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = strings.buffers()
    wide = strings.type in (pa.large_string(), pa.large_binary())
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)
    bounds = bounds[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def get_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = get_utf8_bytes(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """A string or binary array over ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> EncodedWords:
    """Words are the runs of characters other than ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    counts = segment_sum(
        is_word, lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    )
    encoded = flat.filter(pa.array(is_word)).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """64-bit hashes that depend on the bytes alone, so they agree across tasks and runs."""
    data, offsets = get_utf8_bytes(strings)
    lengths = np.diff(offsets)
    chunks = lengths_to_offsets((lengths + 7) // 8)
    place = places(chunks)
    owner = offsets_to_segment_ids(chunks)
    eight_from = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    spare_bits = 8 * np.maximum(8 * (place + 1) - lengths[owner], 0)
    values = eight_from[offsets[owner] + 8 * place] << spare_bits.view(np.uint64)
    totals = segment_sum(
        mix64(values + place.view(np.uint64) * HASH_MULTIPLIER), chunks, np.uint64
    )
    return mix64(totals + lengths.view(np.uint64))


def hash_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on, padded where the text ends."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += shift_within_segments(hashes, offsets, step)
    return mix64(combined)


def cumulative_count(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones come before it."""
    numbers = np.zeros(len(values), np.int64)
    ordered = np.sort(values)
    if (ordered[1:] == ordered[:-1]).any():
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        numbers[np.argsort(values, kind="stable")] = places(
            np.append(starts, len(values))
        )
    return numbers


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
