"""Pre-tokenization for byte-level BPE, with a cache to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from txguard.llm import arrays

# The GPT-2 style pre-tokenization pattern. ``WordSplitter`` reproduces its matches exactly.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Larger blocks deduplicate more words and amortize the cache lookup, which runs once per block.
ENCODER_BLOCK_BYTES = 3 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NUM_CODE_POINTS = 0x110000


class WordSplitter:
    """Vectorized pre-tokenizer that finds a block's word boundaries from character classes."""

    def __init__(self) -> None:
        code_points = np.arange(_NUM_CODE_POINTS, dtype="<u4").tobytes()
        all_chars = code_points.decode("utf-32-le", "surrogatepass")
        self._classes = np.full(_NUM_CODE_POINTS, _OTHER, np.uint8)
        for char_class, property_name in (
            (_LETTER, "L"),
            (_NUMBER, "N"),
            (_SPACE, "White_Space"),
        ):
            for match in regex.finditer(rf"\p{{{property_name}}}+", all_chars):
                self._classes[match.start() : match.end()] = char_class

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words and each text's offsets into them."""
        data, offsets = arrays.get_utf8_bytes(texts)
        classes = self._classes_of_bytes(data)
        is_whitespace = classes == _SPACE
        follows_space = (
            arrays.shift_within_segments(data == ord(" "), offsets, -1) & ~is_whitespace
        )
        starts = (
            classes != arrays.shift_within_segments(classes, offsets, -1, fill=255)
        ) & ~follows_space
        # The last character of a whitespace run either prefixes the next word or is its own word.
        is_run_end = is_whitespace & arrays.shift_within_segments(
            ~is_whitespace, offsets, 1
        )
        while len(continuations := np.flatnonzero(is_run_end & (data & 0xC0 == 0x80))):
            is_run_end[continuations], is_run_end[continuations - 1] = False, True
        starts |= is_run_end
        _mark_contractions(starts, data, offsets)
        boundaries = np.append(np.flatnonzero(starts), len(data))
        return arrays.array_from_bytes(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _classes_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each byte, decoding only non-ASCII characters."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        encoded = data[non_ascii]
        code_points = np.frombuffer(
            encoded.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classes[code_points][np.cumsum(encoded >= 0xC0) - 1]
        return classes


def _mark_contractions(
    starts: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(starts & (data == ord("'")))
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(suffix)]
        for step, letter in enumerate(suffix.encode(), 1):
            matches = matches[data[matches + step] == letter]
        starts[matches + 1] = False
        match_ends = matches + len(suffix) + 1
        starts[match_ends[match_ends < len(starts)]] = True


class TextEncoder:
    """Encodes texts as lists of token ids, calling ``encode_words`` only on cache misses.

    The cache is cleared when it exceeds ``cache_bytes``, which affects only performance.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        cache_bytes: int = 32 << 20,
    ) -> None:
        self._split = WordSplitter()
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        words, offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any missing words."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        missing = np.flatnonzero(cache_indices < 0)
        if len(missing):
            cache_indices[missing] = len(self._words) + np.arange(len(missing))
            new_words = distinct_words.take(missing)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return cache_indices
