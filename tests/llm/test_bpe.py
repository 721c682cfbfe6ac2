import base64
import random
import string
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_documents_df,
    enumerate_texts,
    get_tokenizer_path,
)
from txguard.llm import bpe
from txguard.llm.token_words import SPLIT_PATTERN, TextEncoder, WordSplitter

WORD_SPLITTER = WordSplitter()
EDGE_CASE_TEXT_STRATEGY = st.text(
    "ast'relvmd 1.\n\r\x1c\x85 é中²🙂", max_size=12
) | st.text(max_size=6)


def load_reference_encoder(path: str):
    pairs = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_word_splitter_matches_regex(texts):
    words, offsets = WORD_SPLITTER(pa.array(texts))
    words_per_text = pa.ListArray.from_arrays(offsets, words).to_pylist()
    assert words_per_text == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(2)
    long_words = [
        "".join(rng.choices(alphabet, k=400))
        for alphabet in ("ab", "ethaon", "=-*", " \n", "日本語")
    ]
    long_words.append("".join(rng.choices(string.ascii_lowercase, k=40_000)))
    rows = EDGE_CASE_ROWS + enumerate_texts(
        long_words + ["=" * n for n in range(60, 70)]
    )
    encode = load_reference_encoder(get_tokenizer_path(name))
    vocabulary = bpe.Vocabulary(get_tokenizer_path(name))
    result = bpe.encode_and_decode(
        create_documents_df(spark, rows), vocabulary
    ).collect()
    expected = (
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )
    assert normalize_rows(
        (row.doc_id, row.ids, bytes(row.decoded)) for row in result
    ) == normalize_rows(expected)


@pytest.mark.parametrize("seed", range(4))
def test_encoding_matches_tiktoken_for_any_rank_order_and_length(spark, tmp_path, seed):
    """Use synthetic rank files in which a merge often creates a lower-ranked pair."""
    rng = random.Random(seed)
    candidate_tokens = [
        bytes(byte_values)
        for size in (2, 3, 4)
        for byte_values in product(b"ab", repeat=size)
    ]
    merged_tokens = rng.sample(candidate_tokens, 20) if seed else [b"aba", b"ab"]
    tokens = [bytes([byte]) for byte in range(256)] + merged_tokens
    path = tmp_path / "ranks.tiktoken"
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["ab" * 32, "ab" * 33, "a" * 99]
    texts += ["".join(rng.choices("ab", k=size)) for size in range(0, 200, 5)]
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, enumerate_texts(texts)), bpe.Vocabulary(path)
    )
    expected = map(load_reference_encoder(path), texts)
    assert [row.ids for row in encoded_df.orderBy("doc_id").collect()] == list(expected)


def test_decodes_stored_token_ids(spark):
    vocabulary = bpe.Vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, [(1, "Hello, world"), (2, None)]), vocabulary
    )
    invalid_ids_df = spark.sql("VALUES (3L, NULL), (4L, array(-1, NULL, 64))")
    decoded_rows = bpe.decode_documents(
        encoded_df.union(invalid_ids_df), vocabulary
    ).collect()
    assert {row.doc_id: bytes(row.decoded) for row in decoded_rows} == {
        1: b"Hello, world",
        2: b"",
        3: b"",
        4: b"a",
    }
    assert (
        bpe.encode_and_decode(create_documents_df(spark, []), vocabulary).collect()
        == []
    )


def test_cache_eviction_does_not_change_output():
    def encode_as_bytes(words: pa.Array) -> pa.Array:
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    encode = TextEncoder(encode_as_bytes, cache_bytes=60)
    for text in ["one two one", "two three", "", "four one two five six", "one"]:
        assert encode(pa.array([text])).to_pylist() == [list(text.encode())]
