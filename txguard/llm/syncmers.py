"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer of code points is an anchor if its smallest s-mer is its first or its last. This depends
only on the k-mer, so a passage has the same anchors in any context, and every ``k - s``
consecutive k-mers contain at least one. A fingerprint lists the anchors with their positions.

Each text is padded with ``k - 1`` sentinels on both sides, and an all-sentinel s-mer has the
minimum hash. The same rule therefore anchors the first and last code points of even short texts.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txguard.llm import arrays
from txguard.llm.corpus import make_text_udf, whole_text

# Serialized anchor layout: its hash and its distance from the previous anchor.
ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])

_COMPARISON_SCHEMA = (
    "likeness double, passages array<struct<start long, other_start long, length long>>"
)
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()}
)
_BLOCK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Syncmers:
    """Computes and compares closed syncmer fingerprints.

    Texts with a common substring of ``2k - s - 1`` code points share an anchor. The expected
    anchor density is ``2 / (k - s + 1)``.
    """

    k: int = 24
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= 255:
            raise ValueError("need 0 < s < k <= 255")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the base64-encoded anchors. Identical texts have identical fingerprints.

        Null text is treated as empty, so its anchors come only from the sentinel padding.
        """
        return make_text_udf("string", lambda: self._fingerprints, _BLOCK_BYTES)(text)

    def compare(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Return a struct of ``likeness`` and shared ``passages``, or null if either input is null.

        A passage is a run of matching anchors at a constant offset between the texts. An isolated
        anchor counts only if it has the same position in both. ``likeness`` is a similarity from 0
        to 1: the fraction of both texts' code points covered by passages, or 1 if both are empty.
        """

        @F.arrow_udf(_COMPARISON_SCHEMA)
        def compare_udf(left: pa.Array, right: pa.Array) -> pa.Array:
            result_type = pa.struct(
                {"likeness": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
            )
            pairs = ((a.as_py(), b.as_py()) for a, b in zip(left, right))
            return pa.array(
                [self._compare(a, b) if a and b else None for a, b in pairs],
                result_type,
            )

        return compare_udf(fingerprint, other)

    def compare_texts(self, text: Column | str, *others: Column | str) -> Column:
        """Return a struct of all ``fingerprints`` and ``text``'s ``likeness`` to each other text."""
        num_texts = 1 + len(others)

        def compare_block(rows: pa.Array) -> pa.Array:
            flat = self._fingerprints(rows.flatten()).to_pylist()
            fingerprints = [
                flat[i : i + num_texts] for i in range(0, len(flat), num_texts)
            ]
            similarities = [
                [self._compare(first, other)[0] for other in rest]
                for first, *rest in fingerprints
            ]
            return arrays.make_struct_array(
                fingerprints=fingerprints, likeness=similarities
            )

        @F.arrow_udf("fingerprints array<string>, likeness array<double>")
        def compare_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                sizes = (
                    pc.binary_length(batch.flatten())
                    .to_numpy()
                    .reshape(-1, num_texts)
                    .sum(axis=1)
                )
                for start, stop in arrays.iter_block_bounds(
                    sizes + num_texts, _BLOCK_BYTES
                ):
                    yield compare_block(batch.slice(start, stop - start))

        return compare_udf(F.array(*map(whole_text, (text, *others))))

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = arrays.get_code_points(texts)
        # The sentinel is 0, which every hash here maps to 0. Adjacent texts share their padding.
        pad_width = self.k - 1
        padded = np.insert(
            _mix_hash(code_points + np.uint32(1)), np.repeat(offsets, pad_width), 0
        )
        padded_offsets = offsets + pad_width * np.arange(len(offsets))
        smer_hashes = _mix_hash(_sliding_reduce(padded, self.s, _combine_hashes))
        span = self.k - self.s
        min_hashes = _sliding_reduce(
            smer_hashes, span + 1, lambda a, b, _: np.minimum(a, b)
        )
        starts = np.flatnonzero(
            (smer_hashes[:-span] == min_hashes) | (smer_hashes[span:] == min_hashes)
        )

        bounds = np.searchsorted(starts, padded_offsets)
        positions = starts - padded_offsets[arrays.offsets_to_segment_ids(bounds)]
        anchors = np.empty(len(starts), ANCHOR_DTYPE)
        anchors["hash"] = _mix_hash(
            _sliding_reduce(padded, self.k, _combine_hashes)[starts]
        )
        anchors["gap"] = positions - arrays.shift_within_segments(positions, bounds, -1)
        serialized = (
            anchors[start:stop].tobytes() for start, stop in pairwise(bounds.tolist())
        )
        return pa.array(map(base64.b64encode, serialized), pa.string())

    def _compare(
        self, fingerprint: str, other: str
    ) -> tuple[float, list[tuple[int, int, int]]]:
        (keys, positions), (other_keys, other_positions) = map(
            _read, (fingerprint, other)
        )
        _, indices, other_indices = np.intersect1d(
            keys, other_keys, True, return_indices=True
        )
        if not len(indices):
            return 0.0, []
        order = np.argsort(indices)
        indices, match_positions = indices[order], positions[indices[order]]
        offset = other_positions[other_indices[order]] - match_positions
        breaks = np.flatnonzero((np.diff(indices) != 1) | (np.diff(offset) != 0)) + 1
        run_start, run_stop = np.append(0, breaks), np.append(breaks, len(indices))
        is_passage = (run_stop - run_start > 1) | (offset[run_start] == 0)
        run_start, run_stop = run_start[is_passage], run_stop[is_passage]
        # An anchor's position is that of its last code point; the last anchor ends the padded text.
        size, other_size = (
            int(pos[-1]) - self.k + 2 for pos in (positions, other_positions)
        )
        start = np.maximum(match_positions[run_start] - self.k + 1, 0)
        length = np.minimum(match_positions[run_stop - 1] + 1, size) - start
        starts, other_starts, lengths = (
            c.tolist() for c in (start, start + offset[run_start], length)
        )
        covered = _covered_length(starts, lengths) + _covered_length(
            other_starts, lengths
        )
        similarity = (
            min(covered / (size + other_size), 1.0) if size + other_size else 1.0
        )
        return similarity, list(zip(starts, other_starts, lengths))


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, without a shuffle."""
    return docs.select("doc_id", syncmers.fingerprint("text").alias("fingerprint"))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint32(15)) * _HASH_MULTIPLIER
    return values ^ values >> np.uint32(13)


def _combine_hashes(
    left: np.ndarray, right: np.ndarray, right_width: int
) -> np.ndarray:
    return left * np.uint32(pow(int(_HASH_MULTIPLIER), right_width, 1 << 32)) + right


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each window of ``width`` values with an associative ``combine``, by doubling."""
    if width == 1:
        return values
    half = width // 2
    halves = _sliding_reduce(values, half, combine)
    doubled = combine(halves[:-half], halves[half:], half)
    return combine(doubled[:-1], values[2 * half :], 1) if width % 2 else doubled


def _covered_length(starts: list[int], lengths: list[int]) -> int:
    """Count the code points covered by at least one passage."""
    total = max_end = 0
    for start, length in sorted(zip(starts, lengths)):
        total += max(start + length - max(start, max_end), 0)
        max_end = max(max_end, start + length)
    return total


def _read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into unique anchor keys (occurrence number and hash) and positions."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), ANCHOR_DTYPE)
    hashes = anchors["hash"].astype(np.int64)
    return arrays.cumulative_count(hashes) << 32 | hashes, anchors["gap"].cumsum(
        dtype=np.int64
    )
