"""Order MinHash sketches (Marçais et al., 2019) of word shingles, with exact verification.

The similarity of two texts with ``n`` and ``m`` shingles is ``L / (n + m - L)``, where ``L`` is
the length of their longest common subsequence (LCS). For in-place edits this equals the Jaccard
similarity; reordering passages lowers it.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txguard.llm import arrays

_INDEX_BITS = np.uint64((1 << 32) - 1)
_USED_SENTINEL = np.iinfo(np.uint64).max
_ROWS_PER_WINDOW = 256
_NARROW_BAND = 32
_EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing (LSH) scheme that produces ``bands`` keys per text.

    Each key combines the ``picks`` shingles with the smallest hashes, in text order. Texts with
    similarity ``s`` share a key with probability of about ``1 - (1 - s**picks)**bands``, which is
    99.98% at 0.8 with the defaults.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 4
    bands: int = 16

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes in text order, and per-text offsets.

        Case and punctuation around words are ignored. A text with fewer than ``shingle_words``
        words yields a single shingle, and all texts with no words yield the same one.
        """
        words = arrays.split_words(texts)
        lowered = pc.utf8_lower(words.vocabulary)
        stripped = pc.ascii_trim(lowered, string.punctuation)
        hashes = arrays.hash_strings(
            pc.if_else(pc.equal(stripped, ""), lowered, stripped)
        )[words.codes]
        windows = arrays.hash_windows(hashes, words.offsets, self.shingle_words)
        lengths = np.diff(words.offsets)
        offsets = arrays.lengths_to_offsets(
            np.maximum(lengths - self.shingle_words + 1, 1)
        )
        starts = np.where(lengths > 0, words.offsets[:-1], len(windows))
        window_indices = starts[arrays.offsets_to_segment_ids(offsets)] + arrays.places(
            offsets
        )
        return np.append(windows, np.uint64(0))[window_indices], offsets

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count ``n`` and band ``keys``."""
        shingles, offsets = self.shingles(texts)
        labeled = label_occurrences(shingles, offsets)
        index = np.arange(len(labeled), dtype=np.uint64)
        keys = np.empty((len(texts), self.bands), np.uint64)
        for band, multiplier in enumerate(
            arrays.mix64(np.arange(self.bands)) | np.uint64(1)
        ):
            # Pack the index into the low bits so that the minimum rank also gives the argmin.
            ranks = labeled * multiplier
            ranks &= ~_INDEX_BITS
            ranks |= index
            selected = np.empty((self.picks, len(texts)), np.int64)
            for positions in selected:
                min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
                argmin = (min_ranks & _INDEX_BITS).view(np.int64)
                positions[:] = np.where(
                    min_ranks == _USED_SENTINEL, offsets[:-1], argmin
                )
                ranks[positions] = _USED_SENTINEL
            key = np.full(len(texts), multiplier)
            for positions in np.sort(selected, axis=0):
                key = arrays.mix64(key + shingles[positions])
            keys[:, band] = key
        key_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, keys.ravel().view(np.int64)
        )
        return arrays.make_struct_array(n=np.diff(offsets), keys=key_lists)

    def is_match(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the threshold. The result is exact."""
        min_overlap = math.ceil(
            self.overlap_share() * (len(left) + len(right)) - _EPSILON
        )
        sorted_right = np.sort(right)
        in_right = (
            sorted_right[
                np.minimum(np.searchsorted(sorted_right, left), len(right) - 1)
            ]
            == left
        )
        if min(np.count_nonzero(in_right), len(right)) < min_overlap:
            return False
        # An alignment with enough matches skips at most this many shingles of either text.
        max_band = max(len(left), len(right)) - min_overlap
        narrow_band = min(abs(len(left) - len(right)) + _NARROW_BAND, max_band)
        return any(
            banded_lcs_length(left, right, b) >= min_overlap
            for b in sorted({narrow_band, max_band})
        )

    def overlap_share(self) -> float:
        """Return the minimum LCS length required for a match, as a fraction of ``n + m``."""
        return self.threshold / (1 + self.threshold)


def label_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence number so that repeats within a text are distinct.

    The k-th occurrence of a shingle gets the same label in every text.
    """
    occurrences = arrays.cumulative_count(
        shingles ^ arrays.mix64(arrays.offsets_to_segment_ids(offsets))
    )
    return arrays.mix64(shingles + occurrences.view(np.uint64))


def banded_lcs_length(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return a lower bound on the LCS length, no less than the best within ``band`` diagonals.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). Each row of the alignment table is
    an integer with one bit per column, which is zero where the length increases. The columns form
    a sliding window along the diagonal.
    """
    prefix_lcs, row, col_start, width = 0, 0, 0, 0
    for row_start in range(0, min(len(left), len(right) + band), _ROWS_PER_WINDOW):
        shift = max(row_start - band, 0) - col_start
        prefix_lcs += shift - (row & ((1 << shift) - 1)).bit_count()
        col_start += shift
        columns = right[col_start : row_start + _ROWS_PER_WINDOW + band]
        window_mask = (1 << len(columns)) - 1
        row = (row >> shift) | (window_mask >> (width - shift) << (width - shift))
        width = len(columns)
        is_equal = left[row_start : row_start + _ROWS_PER_WINDOW, None] == columns
        match_masks = np.packbits(is_equal, axis=1, bitorder="little").tobytes()
        row_bytes = -(-width // 8)
        for offset in range(0, len(match_masks), row_bytes):
            matches = row & int.from_bytes(
                match_masks[offset : offset + row_bytes], "little"
            )
            row = ((row + matches) | (row - matches)) & window_mask
    return prefix_lcs + width - row.bit_count()
