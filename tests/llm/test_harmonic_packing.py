"""Test harmonic packing against the reference tokenizer and direct counts. Texts are synthetic."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
    get_tokenizer_path,
)
from txguard.llm import harmonic_packing, queries, spaced_words
from txguard.llm.harmonic_packing import chunk_documents, split_remainder, pack_pieces

EDGE_CASE_TEXTS = [
    "İSTANBUL ΟΔΟΣ Straße é ́x J̌",
    "no break line\u0085next\x1cfile",
    "don't 'S'll 12.5% ...'s",
    "<|startoftext|>a<|endoftext|>",
    " ",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(packed_rows, capacity):
    """Return each sequence's piece lengths, asserting they are contiguous and within capacity."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length)
    assert all(sum(lengths) <= capacity for lengths in lengths_by_sequence.values())
    return list(lengths_by_sequence.values())


@pytest.mark.parametrize("max_padding", [0, 0.03, 0.2, 1])
def test_split_remainder_respects_max_padding(max_padding):
    for length in range(1, 2048):
        piece_lengths = split_remainder(length, 2048, max_padding)
        padded_length = sum(
            2048 // (2048 // piece_length) for piece_length in piece_lengths
        )
        assert (
            sum(piece_lengths) == length and padded_length <= (1 + max_padding) * length
        )
        assert len(piece_lengths) <= (1 if max_padding == 1 else 5)


def test_word_encoder_matches_tokenizer_on_random_text(path, encode):
    rng = random.Random(1)
    common_chars = list("abeJIsStT'.,!?:; \n\t\x0b\x1c\xa0İΣ1\u0301\u030c")
    alphabets = [
        common_chars,
        common_chars + list(map(chr, range(0x600))),
        list(map(chr, range(0x3100))),
    ]
    texts = [
        "".join(rng.choices(alphabet, k=12))
        for alphabet in alphabets
        for _ in range(5000)
    ]
    with open(path, encoding="utf-8") as file:
        ids, offsets = spaced_words.SpacedWordEncoder(file.read())(pa.array(texts))
    assert [[*text_ids, 1] for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


@pytest.mark.parametrize("cache_bytes", [0, 1 << 26])
def test_each_token_is_in_exactly_one_piece(
    spark, path, encode, cache_bytes, monkeypatch
):
    monkeypatch.setattr(spaced_words, "_CACHE_BYTES", cache_bytes)
    monkeypatch.setattr(harmonic_packing, "_BLOCK_BYTES", 500)
    rows = EDGE_CASE_ROWS + [
        (100 + n, text) for n, text in enumerate_texts(EDGE_CASE_TEXTS)
    ]
    packed_rows = pack_pieces(
        chunk_documents(create_documents_df(spark, rows), path, 128), 128
    ).collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array(encode(text), "<u4")
        lengths = [128] * (len(ids) // 128) + split_remainder(len(ids) % 128, 128, 0.03)
        for start, length in zip(accumulate(lengths, initial=0), lengths):
            expected.append(
                (doc_id, start, length, len(ids), ids[start:][:length].tobytes())
            )
    assert normalize_rows(
        (*row[:4], bytes(row.ids)) for row in packed_rows
    ) == normalize_rows(expected)
    get_sequence_lengths(packed_rows, 128)


@pytest.mark.parametrize(("tasks", "fan_in"), [(1, 64), (9, 2)])
def test_size_classes_fill_all_but_their_last_sequences(spark, tasks, fan_in):
    rng = random.Random(3)
    lengths = [rng.randint(1, 100) for _ in range(2000)] + [30] * 1000
    rows = [(length, "clash", "clash", "kept") for length in lengths]
    pieces_df = spark.createDataFrame(rows, ["length", "offset", "sequence_id", "row"])
    packed_rows = pack_pieces(pieces_df.repartition(tasks), 100, fan_in).collect()
    assert normalize_rows(row[:2] for row in packed_rows) == normalize_rows(
        (length, "kept") for length in lengths
    )

    sequences = get_sequence_lengths(packed_rows, 100)
    size_class_counts = Counter(100 // length for length in lengths)
    full_sequence_counts = Counter(
        len(seq) for seq in sequences if {100 // n for n in seq} == {len(seq)}
    )
    assert all(
        full_sequence_counts[size] >= count // size
        for size, count in size_class_counts.items()
    )
    assert len(sequences) < sum(
        -(-count // size) for size, count in size_class_counts.items()
    )


def test_manifest_has_correct_checksums_and_low_padding(spark, data_root, encode):
    data_dir = str(data_root / "sf0.001")
    packed_rows = queries.harmonic_manifest(spark, data_dir).collect()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    ids_by_doc = {row.doc_id: np.array(encode(row.text), "<u4") for row in docs}
    for row in packed_rows:
        assert row.doc_tokens == len(ids_by_doc[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            ids_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(row.length for row in packed_rows) == total_tokens
    assert 2048 * len(get_sequence_lengths(packed_rows, 2048)) < 1.03 * total_tokens


def test_accepts_empty_table_and_rejects_invalid_input(spark, path):
    assert (
        pack_pieces(chunk_documents(create_documents_df(spark, []), path)).collect()
        == []
    )
    with pytest.raises(ValueError, match="white space"):
        chunk_documents(
            create_documents_df(spark, []), get_tokenizer_path(queries.TOKENIZER_FILE)
        )
    for length in (None, 2049):
        with pytest.raises(PythonException, match="between 1 and 2048"):
            pack_pieces(spark.createDataFrame([(length,)], "length int"))
