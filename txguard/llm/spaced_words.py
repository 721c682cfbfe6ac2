"""Cached word-level encoding for tokenizers that split on whitespace and discard it.

Normalization and pre-tokenization dominate a tokenizer's runtime. A word of plain letters, with
optional trailing punctuation, needs neither, so it takes a fast path: it is lowercased and passed
directly to the tokenizer's model. The set of plain letters is found by probing the tokenizer. All
other words go through the full pipeline.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txguard.llm import arrays

# The end of the Latin, Greek and Cyrillic blocks, whose letters never compose with each other.
_ALPHABETS_END = 0x530
_CLOSING_MARKS = ".,;:!?"
_CACHE_BYTES = 24 << 20
_BYTES_PER_CALL = 1 << 14


class SpacedWordEncoder:
    """Encodes word by word, producing the same ids as running the tokenizer on whole texts."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        if not self._adds_up(" one two.\n\tthree ", ["one", "two.", "three"]):
            raise ValueError("need a tokenizer that splits at white space and drops it")
        self._plain_letters = self._find_plain_letters()
        self._stems, self._others = _WordCache(self._by_model), _WordCache(
            self._in_full
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them."""
        words = arrays.split_words(texts)
        stems = pc.ascii_rtrim(words.vocabulary, _CLOSING_MARKS)
        is_plain = pc.equal(pc.utf8_ltrim(stems, self._plain_letters), "")
        suffixes = pc.utf8_ltrim(words.vocabulary, self._plain_letters)
        ids = pc.binary_join_element_wise(
            self._stems(pc.if_else(is_plain, pc.utf8_lower(stems), "")),
            self._others(pc.if_else(is_plain, suffixes, words.vocabulary)),
            b"",
        )
        data, offsets = arrays.get_utf8_bytes(
            ids.cast(pa.large_binary()).take(words.codes)
        )
        return data.view("<u4"), offsets[words.offsets] // 4

    def _adds_up(self, text: str, words: list[str]) -> bool:
        text_ids, *word_ids = self._in_full(pa.array([text, *words])).to_pylist()
        return text_ids == b"".join(word_ids)

    def _find_plain_letters(self) -> str:
        """Return the letters for which the fast path matches the full pipeline in any position."""
        if not all(
            self._adds_up(f"one{mark}", ["one", mark]) for mark in _CLOSING_MARKS
        ):
            return ""
        letters = [
            letter for letter in map(chr, range(_ALPHABETS_END)) if letter.isalpha()
        ]
        probes = pa.array([f"{letter}a{letter}b{letter}" for letter in letters])
        ids_match = pc.equal(
            self._by_model(pc.utf8_lower(probes)), self._in_full(probes)
        )
        return "".join(pa.array(letters).filter(ids_match).to_pylist())

    def _by_model(self, words: pa.Array) -> pa.Array:
        """Encode words directly with the model, using its byte-level alphabet.

        Printable bytes other than space map to themselves; the rest map to code points from 256 up.
        """
        is_remapped = np.array(
            [not chr(byte).isprintable() or byte == ord(" ") for byte in range(256)]
        )
        alphabet = np.where(
            is_remapped, 255 + np.cumsum(is_remapped), np.arange(256)
        ).astype("<u2")
        data, offsets = arrays.get_utf8_bytes(words)
        mapped_text = alphabet[data].tobytes().decode("utf-16-le")
        bounds = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for start, stop in zip(bounds, bounds[1:]):
            ids += [token.id for token in tokenize(mapped_text[start:stop])]
            id_offsets.append(len(ids))
        return _pack_ids(ids, np.array(id_offsets))

    def _in_full(self, words: pa.Array) -> pa.Array:
        parts = []
        for block in arrays.blocks(words, _BYTES_PER_CALL):
            encoding = self._tokenizer.encode(
                block.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            parts.append(
                _pack_ids(
                    encoding.ids,
                    np.searchsorted(encoding.word_ids, range(len(block) + 1)),
                )
            )
        return pa.concat_arrays(parts)


class _WordCache:
    """Calls ``encode`` only on cache misses. Clearing the full cache affects only performance."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([""]), pa.array([b""])

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        num_cached = len(self._words)
        # Dictionary encoding preserves first-occurrence order, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        if len(self._words) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, self._encode(self._words[num_cached:])]
            )
        return self._ids.take(dict_encoded.indices[num_cached:])


def _pack_ids(ids: list[int], offsets: np.ndarray) -> pa.Array:
    """Pack each word's token ids into a binary value of little-endian 32-bit integers."""
    return arrays.array_from_bytes(
        np.array(ids, "<u4").view(np.uint8), 4 * offsets, pa.binary()
    )
